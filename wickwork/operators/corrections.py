"""Trade corrections (cancellations and amendments) issued by the exchange.

Only the latest correction for each deal applies, so an amendment reinstates a cancelled deal. Null
fields in an amendment fall back to the trade's original values.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

CORRECTION_TYPE = """STRUCT<issued_at: TIMESTAMP_NTZ, correction_id: BIGINT, kind: STRING,
                            new_price: DECIMAL(15,4), new_volume: INT>"""

# Caps the broadcast bitmap of corrected deals at about one million 64-bit words.
_BITMAP_BITS = 2**26


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest ``correction`` for each ``deal_id``, as a struct that sorts by issue order.

    The result is meant to be joined to trades, and Spark broadcasts it when it is small enough.
    Otherwise the rebalance hint forces a new shuffle on this side of the join too, which AQE needs
    in order to split partitions skewed by a null or heavily duplicated deal ID.
    """
    correction = "struct(issued_at, correction_id, kind, new_price, new_volume)"
    return (
        corrections.filter("kind IN ('cancel', 'amend')")
        .groupBy("deal_id")
        .agg(expr(f"CAST(max({correction}) AS {CORRECTION_TYPE}) AS correction"))
        .hint("rebalance")
    )


def with_maybe_corrected(trades: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add ``maybe_corrected``, which is false only for trades with no matching correction.

    Deal ID hashes are looked up in a fixed-size broadcast bitmap to avoid shuffling trades. The
    false positive rate is about 1.5% per million corrected deals, so an exact join must follow.
    """
    bit_index = f"pmod(xxhash64(BIGINT(deal_id)), {_BITMAP_BITS})"
    word_index = expr(f"{bit_index} DIV 64")
    mask = f"shiftleft(1L, INT({bit_index} % 64))"
    bitmap = corrections.groupBy(word_index.alias("word")).agg(
        expr(f"bit_or({mask}) AS bits")
    )
    joined = trades.withColumn("word", word_index).join(
        broadcast(bitmap), "word", "left"
    )
    is_bit_set = f"deal_id IS NOT NULL AND (nvl(bits, 0) & {mask}) != 0"
    return joined.selectExpr(*trades.columns, f"{is_bit_set} AS maybe_corrected")


def with_correction_applied(trades: DataFrame) -> DataFrame:
    """Set ``price``, ``volume``, ``amended`` and ``cancelled`` from each trade's ``correction``.

    Requires the ``original_price`` and ``original_volume`` columns.
    """
    is_amended = "correction.kind <=> 'amend'"
    corrected_columns = {
        name: expr(
            f"coalesce(if({is_amended}, correction.new_{name}, NULL), original_{name})"
        )
        for name in ("price", "volume")
    }
    is_cancelled = expr("correction.kind <=> 'cancel'")
    return trades.withColumns(
        {**corrected_columns, "amended": expr(is_amended), "cancelled": is_cancelled}
    )


def with_original_values(trades: DataFrame) -> DataFrame:
    """Add ``original_price`` and ``original_volume`` to trades that are still uncorrected."""
    return trades.selectExpr(
        "*", "price AS original_price", "volume AS original_volume"
    )


def apply_corrections(trades: DataFrame, corrections: DataFrame) -> DataFrame:
    """Drop cancelled trades, apply amendments and add the ``amended`` flag."""
    joined = with_original_values(trades).join(
        get_latest_corrections(corrections), "deal_id", "left"
    )
    active_trades = with_correction_applied(joined).filter("NOT cancelled")
    return active_trades.selectExpr(*trades.columns, "amended")
