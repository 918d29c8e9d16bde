"""Batch processing of parameter files, given as a table of ``config_name`` and ``config_xml``."""

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from wickwork.functions.clock import DAY_MS, MINUTE_MS, millis_of_day
from wickwork.operators.candles import (
    MERGEABLE_COLUMNS,
    format_candles,
    merge_candles,
    to_single_trade_candles,
    build_time_candles,
)
from wickwork.operators.trades import (
    filter_nonblank_symbols,
    with_trade_date,
    filter_by_dates,
)
from wickwork.parameters import CandleParameters, InvalidParameters

_RESOLVED_SCHEMA = pa.schema(
    {
        "config_name": pa.string(),
        "is_valid": pa.bool_(),
        "width_ms": pa.int64(),
        "date_from": pa.date32(),
        "date_to": pa.date32(),
        "time_from": pa.string(),
        "time_to": pa.string(),
        "problem": pa.string(),
    }
)


def resolve_configs(configs: DataFrame) -> DataFrame:
    """Parse each config's five parameters with defaults, or report its error in ``problem``."""
    raw_configs = configs.select("config_name", "config_xml")
    return raw_configs.mapInArrow(_resolve_batches, from_arrow_schema(_RESOLVED_SCHEMA))


def build_candles_per_config(
    trades: DataFrame, resolved_configs: DataFrame
) -> DataFrame:
    """Build the formatted candles for every valid config, labelled by ``config_name``.

    Configs whose width is a whole number of minutes share pre-aggregated one-minute candles. Only
    the remaining configs are joined to individual trades.
    """
    configs = resolved_configs.where(
        "is_valid AND date_from < date_to AND time_from < time_to"
    ).selectExpr("*", f"least(width_ms, {DAY_MS}) % {MINUTE_MS} = 0 AS whole_minutes")
    # Seed the union with an empty DataFrame so it has a schema even if no config selects anything.
    matched_dfs = [
        _join_matching_configs(to_single_trade_candles(trades), configs).limit(0)
    ]
    date_ranges = (
        configs.groupBy("whole_minutes")
        .agg(F.min("date_from"), F.max("date_to"))
        .collect()
    )
    for whole_minutes, date_from, date_to in date_ranges:
        trades_in_range = filter_by_dates(
            filter_nonblank_symbols(trades), date_from, date_to
        )
        partial_candles = (
            build_time_candles(trades_in_range, MINUTE_MS)
            if whole_minutes
            else to_single_trade_candles(trades_in_range)
        )
        matched_dfs.append(
            _join_matching_configs(
                partial_candles, configs.where(col("whole_minutes") == whole_minutes)
            )
        )

    keys = ["start_ms", "trade_date", "symbol", "config_name"]
    candles = merge_candles(
        reduce(DataFrame.unionByName, matched_dfs), keys
    ).selectExpr(
        "*",
        "CAST(trade_date AS TIMESTAMP_NTZ) + INTERVAL 1 MILLISECOND * start_ms AS candle_start",
    )
    return format_candles(candles, "config_name")


def _join_matching_configs(partial_candles: DataFrame, configs: DataFrame) -> DataFrame:
    """Join partial candles to every matching config and add the bucket's offset from midnight.

    Each config is exploded to one row per minute of the day it covers, making this an equi-join.
    """
    start, end = (
        f"INT(left({t}, 2)) * 60 + INT(right({t}, 2))" for t in ("time_from", "time_to")
    )
    config_minutes = configs.selectExpr(
        "*", f"explode(sequence({start}, {end} - 1)) AS minute"
    )
    return (
        with_trade_date(partial_candles, "first_moment")
        .withColumn("ms", millis_of_day("first_moment"))
        .join(config_minutes, expr(f"minute = ms DIV {MINUTE_MS}"))
        .where("date_from <= trade_date AND trade_date < date_to")
        .selectExpr(
            "config_name",
            "symbol",
            "trade_date",
            "ms - ms % width_ms AS start_ms",
            *MERGEABLE_COLUMNS,
        )
    )


def _resolve_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            _resolve(row["config_name"], row["config_xml"]) for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _RESOLVED_SCHEMA)


def _resolve(name: str, config_xml: str | None) -> dict:
    try:
        parameters = CandleParameters.from_xml(config_xml)
    except InvalidParameters as error:
        return {"config_name": name, "is_valid": False, "problem": str(error)}
    return {
        "config_name": name,
        "is_valid": True,
        "width_ms": parameters.width_ms,
        "date_from": parameters.date_from,
        "date_to": parameters.date_to,
        "time_from": f"{parameters.time_from:%H%M}",
        "time_to": f"{parameters.time_to:%H%M}",
    }
