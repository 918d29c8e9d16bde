"""Read and write published candles as headerless CSV: symbol, moment, open, high, low, close."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr

from wickwork.functions.prices import PUBLISHED_PRICE_TYPE
from wickwork.functions.text import quote_csv_field
from wickwork.sources.location import HadoopPath, write_folder_atomically
from wickwork.sources.named_files import escape_name, write_named_files

_PRICE_COLUMNS = ("open", "high", "low", "close")
_SCHEMA = "symbol STRING, moment STRING, " + ", ".join(
    f"{col_name} {PUBLISHED_PRICE_TYPE}" for col_name in _PRICE_COLUMNS
)
_CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The parser's default buffers take megabytes per file, which is slow for many small files.
_CSV_BUFFER_OPTIONS = {"inputBufferSize": 1024, "maxColumns": 1024}


def write_candle_files(
    candles: DataFrame, output_dir: str, *, clean: bool = False, sort: bool = False
) -> int:
    """Write formatted candles to one ``<symbol>.csv`` per symbol and return the file count.

    Path-unsafe characters are percent-encoded in file names, and candles without a symbol go to
    ``%.csv``. Existing files for these symbols are overwritten. Other files are kept unless
    ``clean`` is set, which empties the directory after the candles are computed. If ``sort`` is
    set, each file is sorted by ``moment`` in ascending order.

    High-volume symbols are partitioned by day across the cluster. The final single-task copy is
    bounded by the date range: at most about 20 MB per day of quarter-second candles.
    """
    price_cols = [
        expr(f"coalesce(CAST({col_name} AS STRING), '')") for col_name in _PRICE_COLUMNS
    ]
    lines = candles.fillna("", ["symbol", "moment"]).select(
        expr("symbol AS name"),
        expr("substr(moment, 1, 8) AS section"),
        expr(f"{'moment' if sort else 0} AS position"),
        concat_ws(
            ",", quote_csv_field("symbol"), quote_csv_field("moment"), *price_cols
        ).alias("line"),
    )
    return write_named_files(lines, output_dir, suffix=".csv", clean=clean)


def read_candle_files(
    spark: SparkSession, input_dir: str, symbol: str | None = None
) -> DataFrame:
    """Read a directory's candle files, or only one symbol's file, with ``moment`` as a string."""
    pattern = f"{'*' if symbol is None else escape_name(symbol)}.csv"
    # multiLine makes files unsplittable, so enable it only if a symbol contains a line break.
    multi_line = HadoopPath(spark, input_dir).count("*%0[AD]*") > 0
    reader = spark.read.schema(_SCHEMA).options(
        **_CSV_DIALECT_OPTIONS, **_CSV_BUFFER_OPTIONS
    )
    candles = reader.csv(str(input_dir), multiLine=multi_line, pathGlobFilter=pattern)
    return candles.fillna("", ["symbol", "moment"])


def write_partitioned_candles(
    candles: DataFrame, output_dir: str, partition_col: str
) -> None:
    """Write formatted candles to a new directory, partitioned by ``partition_col``."""
    output_df = candles.select(partition_col, "symbol", "moment", *_PRICE_COLUMNS)
    writer = output_df.write.partitionBy(partition_col).options(**_CSV_DIALECT_OPTIONS)
    write_folder_atomically(candles.sparkSession, output_dir, writer.csv)


def read_partitioned_candles(
    spark: SparkSession, input_dir: str, partition_col: str
) -> DataFrame:
    """Read `write_partitioned_candles` output. Filters on ``partition_col`` prune partitions."""
    reader = spark.read.schema(f"{_SCHEMA}, {partition_col} STRING").options(
        **_CSV_DIALECT_OPTIONS
    )
    candles = reader.csv(str(input_dir), multiLine=True).fillna("", [partition_col])
    return candles.select(partition_col, "symbol", "moment", *_PRICE_COLUMNS)
