"""Schemas and readers for the exchange's tables, stored as ``<name>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession

# The eight trade fields, in trade file column order.
TRADE_TYPES = {
    "symbol": "STRING",
    "trade_system": "STRING",
    "moment": "TIMESTAMP_NTZ",
    "deal_id": "BIGINT",
    "price": "DECIMAL(15,4)",
    "volume": "INT",
    "open_pos": "INT",
    "direction": "STRING",
}
TRADE_FIELDS = tuple(TRADE_TYPES)
TRADE_SCHEMA = ", ".join(
    f"{field} {sql_type}" for field, sql_type in TRADE_TYPES.items()
)

SCHEMAS = {
    "trades": f"{TRADE_SCHEMA}, received_at TIMESTAMP_NTZ",
    "trade_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "trade_corrections": """correction_id BIGINT, deal_id BIGINT, kind STRING,
                            new_price DECIMAL(15,4), new_volume INT, issued_at TIMESTAMP_NTZ,
                            reason STRING""",
    "old_candles": """symbol STRING, moment STRING, open_price DECIMAL(13,1),
                      high_price DECIMAL(13,1), low_price DECIMAL(13,1),
                      close_price DECIMAL(13,1)""",
    "candle_configs": "config_name STRING, config_xml STRING",
    "instruments": """symbol STRING, underlying STRING, sector STRING, kind STRING, expiry DATE,
                      tick_size DECIMAL(15,4), lot_size INT, title STRING""",
    "trading_sessions": """session_id BIGINT, trade_date DATE, session_name STRING,
                           opens_at TIMESTAMP_NTZ, closes_at TIMESTAMP_NTZ""",
    "symbol_renames": "old_symbol STRING, new_symbol STRING, renamed_on DATE",
    "events": """event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING,
                 value DOUBLE, props STRING""",
}

# Timestamps and deal IDs are nearly unique, so Parquet dictionary encoding only adds overhead.
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{struct_prefix}{column}": "false"
    for struct_prefix in ("", "opening.", "closing.")
    for column in ("moment", "deal_id", "received_at")
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed trades recorded from the live feed, one row per delivery."""
    return read_table(spark, data_dir, "trades")


def read_archived_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read candles archived by earlier runs, renaming the columns to match published candles."""
    archive_df = read_table(spark, data_dir, "old_candles")
    return archive_df.toDF("symbol", "moment", "open", "high", "low", "close")
