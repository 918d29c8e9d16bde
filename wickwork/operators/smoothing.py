"""Exponential smoothing of candle series using only window functions.

The recurrence ``y[t] = decay * y[t - 1] + x[t]`` unrolls to a running sum::

    y[t] = decay**t * sum(x[j] / decay**j for j <= t)

These terms would overflow on a long series, so the sum is computed in blocks, and each block adds
the decayed carry from the previous one. Blocks are long enough that older contributions decay to
less than 1e-250 of their original value, far below double precision.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from wickwork.operators.candles import symbol_window

_DECAY_OVER_BLOCK = 1e-250


def with_step(candles: DataFrame, time_column: str = "candle_start") -> DataFrame:
    """Add ``step``, the zero-based index of each candle in its symbol's series."""
    return candles.withColumn("step", row_number().over(symbol_window(time_column)) - 1)


def with_decaying_sums(
    candles: DataFrame, decay: float, **input_exprs: str
) -> DataFrame:
    """Add an exponentially decaying sum of each named SQL expression. Requires ``step``."""
    return _with_recurrences(
        candles, {name: (decay, expr) for name, expr in input_exprs.items()}
    )


def with_exponential_averages(
    candles: DataFrame, value_expr: str, **spans: int
) -> DataFrame:
    """Add an EMA per span, seeded with the first value and using ``alpha = 2 / (span + 1)``."""
    alphas = {name: 2 / (span + 1) for name, span in spans.items()}
    recurrences = {
        name: (1 - alpha, f"({value_expr}) * if(step = 0, 1D, {alpha!r}D)")
        for name, alpha in alphas.items()
    }
    return _with_recurrences(candles, recurrences)


def with_wilder_average(
    candles: DataFrame, period: int, first_step: int, **value_exprs: str
) -> DataFrame:
    """Add Wilder's moving average of each named expression, whose values start at ``first_step``.

    Each average is null until ``period`` values are available, is seeded with their mean, and is
    then smoothed with ``alpha = 1 / period``.
    """
    decay = 1 - 1 / period
    seed_step = first_step + period - 1
    # Scale up the warm-up values to offset their decay, so they are equally weighted in the seed.
    input_exprs = {
        name: f"({expr}) / pow({decay!r}D, greatest({seed_step} - step, 0)) / {period}"
        for name, expr in value_exprs.items()
    }
    averaged = with_decaying_sums(candles, decay, **input_exprs)
    return averaged.withColumns(
        {name: F.expr(f"if(step >= {seed_step}, {name}, NULL)") for name in value_exprs}
    )


def _with_recurrences(
    candles: DataFrame, recurrences: dict[str, tuple[float, str]]
) -> DataFrame:
    """Add a column per ``(decay, input)`` pair, sharing one window for the cross-block carry."""
    frame_prefix = "ORDER BY candle_start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    block_sums, result_columns = [], {}
    for name, (decay, input_expr) in recurrences.items():
        if not 0 < decay < 1:
            raise ValueError(f"the decay must lie between 0 and 1, not {decay}")
        block_size = math.ceil(math.log(_DECAY_OVER_BLOCK) / math.log(decay))
        weight = f"pow({decay!r}D, step % {block_size})"
        block_sums.append(
            f"""{weight} * sum(({input_expr}) / {weight})
                OVER (PARTITION BY symbol, step DIV {block_size} {frame_prefix} CURRENT ROW) AS {name}"""
        )
        carry = f"""last(if(step % {block_size} = {block_size - 1}, {name}, NULL), true)
                    OVER (PARTITION BY symbol {frame_prefix} 1 PRECEDING)"""
        result_columns[name] = F.expr(
            f"{name} + {decay!r}D * {weight} * coalesce({carry}, 0)"
        )
    return candles.selectExpr("*", *block_sums).withColumns(result_columns)
