"""Exact window calculations over skewed groups that are too large for one task.

``Window.partitionBy("symbol")`` sends all of a symbol's trades to one task. `slice_groups` instead
uses a bounded sample to split each skewed group into contiguous sort-key ranges (slices), and
evaluates the windows per slice. Cross-slice state (preceding aggregates, neighbouring rows) is
reduced to a few rows per slice and passed to the slices that need it.

The sample also estimates the row count, which determines the number of shuffle partitions. Spark
would size these by compressed bytes, leaving each task with millions of trades to sort.

Sampling only affects partitioning; results are the same for any slice boundaries. If no group is
skewed, the plan is a single ordinary window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import Literal, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    collect_set,
    explode,
    lag,
    lead,
    rand,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wickwork.sources.workspace import materialize

SLICE_ROWS_SETTING = "spark.wickwork.sliceRows"
TASK_ROWS_SETTING = "spark.wickwork.taskRows"

_TASK_ROWS = 500_000
_DRAWS_PER_SLICE = 8
# Caps the number of slice boundaries, and so the size of every broadcast table in this module.
# Once the cap is reached, slices get larger instead.
_MAX_CUTS = 65_536


class WindowFrame(Enum):
    """The SQL window frame that an aggregate covers within a group."""

    BEFORE_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    UP_TO_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    UP_TO_LAST_TIE = "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    WHOLE_GROUP = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class WindowAggregate(NamedTuple):
    """A windowed sum, min, max or last of a SQL expression, ignoring nulls."""

    function: Literal["sum", "min", "max", "last"]
    expression: str
    frame: WindowFrame = WindowFrame.UP_TO_ROW

    def over(self, values: str, window: str) -> str:
        """Return SQL that aggregates ``values`` over a window specification."""
        ignore_nulls = " IGNORE NULLS" if self.function == "last" else ""
        return f"{self.function}({values}){ignore_nulls} OVER ({window})"

    def grouped(self, sort_key: str) -> str:
        """Return the equivalent GROUP BY aggregate, using ``sort_key`` to resolve ``last``."""
        if self.function == "last":
            return (
                f"max_by({self.expression}, nvl2({self.expression}, {sort_key}, NULL))"
            )
        return f"{self.function}({self.expression})"

    def combined(self, earlier: str, later: str) -> str:
        """Return SQL that merges two consecutive partial aggregates."""
        return {
            "sum": f"coalesce({earlier} + {later}, {earlier}, {later})",
            "min": f"least({earlier}, {later})",
            "max": f"greatest({earlier}, {later})",
            "last": f"coalesce({later}, {earlier})",
        }[self.function]


@dataclass(frozen=True)
class Slices:
    """Rows tagged with a ``slice`` index that is non-decreasing in their group's sort order.

    The ``crowded`` column flags rows of skewed groups, which have multiple slices. `any_crowded` is
    true if any group is skewed, and `split_ties` if rows with equal sort keys may span slices.
    `n_tasks` is the partition count for window operations, or ``None`` for small inputs.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    any_crowded: bool = False
    split_ties: bool = False
    n_tasks: int | None = None

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that identify a slice."""
        return (*self.keys, "crowded", "slice")

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by slice and ordered by the sort columns."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition rows for `window`. Spark skips the shuffle if the partitioning matches."""
        # Spark drops constant window partition keys, so including them here would add a shuffle.
        return _repartition_by_keys(
            rows, self.slice_keys if self.any_crowded else self.keys, self.n_tasks
        )

    def attach(self, slice_lookup: DataFrame) -> Slices:
        """Left-join a lookup table with at most one row per slice of the skewed groups."""
        return replace(
            self, rows=_join_lookup(self.rows, slice_lookup, [*self.keys, "slice"])
        )

    def with_totals(self, **totals: WindowAggregate) -> Slices:
        """Add window aggregates computed over each full group, across slice boundaries."""
        slice_window = f"PARTITION BY {', '.join(self.slice_keys)} ORDER BY {', '.join(self.order)}"
        window_exprs = (
            f"{agg.over(agg.expression, f'{slice_window} {agg.frame.value}')} AS {name}"
            for name, agg in totals.items()
        )
        partials = replace(
            self, rows=self.spread(self.rows).selectExpr("*", *window_exprs)
        )
        if not self.any_crowded:
            return partials

        merge_exprs = []
        for name, agg in totals.items():
            expr = agg.combined(f"{name}_before", name)
            if agg.frame is WindowFrame.WHOLE_GROUP:
                expr = f"if(crowded, {name}_at_end, {name})"
            elif agg.frame is WindowFrame.UP_TO_LAST_TIE and self.split_ties:
                # Only the last rows of a slice can have ties in later slices.
                expr = f"if({_sort_key_sql(self.order)} = slice_end, {name}_at_end, {expr})"
            merge_exprs.append(f"{expr} AS {name}")
        joined = partials.attach(self._totals_across_slices(totals))
        return replace(
            self, rows=joined.rows.selectExpr(*self.rows.columns, *merge_exprs)
        )

    def _totals_across_slices(self, totals: dict[str, WindowAggregate]) -> DataFrame:
        """Compute each aggregate before and at the end of every slice of a skewed group."""
        sort_key = _sort_key_sql(self.order)
        slice_aggs = (
            self.rows.filter("crowded")
            .groupBy(*self.keys, "slice")
            .agg(
                F.expr(f"max({sort_key}) AS slice_end"),
                *(
                    F.expr(f"{agg.grouped(sort_key)} AS {name}")
                    for name, agg in totals.items()
                ),
            )
        )
        partition_by = f"PARTITION BY {', '.join(self.keys)}"
        preceding = f"{partition_by} ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window_exprs = []
        for name, agg in totals.items():
            sort_column = (
                "slice_end" if agg.frame is WindowFrame.UP_TO_LAST_TIE else "slice"
            )
            end_window = f"{partition_by} ORDER BY {sort_column} {agg.frame.value}"
            window_exprs.append(f"{agg.over(name, preceding)} AS {name}_before")
            window_exprs.append(f"{agg.over(name, end_window)} AS {name}_at_end")
        return slice_aggs.selectExpr(*self.keys, "slice", "slice_end", *window_exprs)

    def with_neighbours(
        self, reach: int, columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> Slices:
        """Add ``columns(window)``, which may read up to ``reach`` preceding and following rows.

        Each slice is padded with copies of the rows just outside its boundaries. The order of tied
        rows is nondeterministic, so only read neighbouring values that the sort columns determine.
        """
        if not self.any_crowded:
            return replace(
                self, rows=self.spread(self.rows).withColumns(columns(self.window))
            )

        source_rows = self.rows.selectExpr("*", "slice AS home")
        is_boundary_row = (
            lag("slice", reach).over(self.window).isNull()
            | lead("slice", reach).over(self.window).isNull()
        )
        group_window = Window.partitionBy(*self.keys).orderBy("home", *self.order)
        overlap_rows = (
            self.spread(source_rows.filter("crowded"))
            .withColumn("at_edge", is_boundary_row)
            .filter("at_edge")
            .withColumn(
                "borrowers",
                collect_set("home").over(group_window.rowsBetween(-reach, reach)),
            )
            .withColumn("slice", explode("borrowers"))
            .filter("slice != home")
            .drop("at_edge", "borrowers")
        )
        padded_window = Window.partitionBy(*self.slice_keys).orderBy(
            "home", *self.order
        )
        rows = self.spread(
            source_rows.unionByName(materialize(overlap_rows))
        ).withColumns(columns(padded_window))
        return replace(self, rows=rows.filter("slice = home").drop("home"))


def slice_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    distinct: bool = False,
) -> Slices:
    """Range-partition each skewed ``keys`` group by ``order`` (ascending, nulls first).

    Runs one sampling job. Set ``distinct`` if the rows were just aggregated by these key and sort
    columns. Sampling is then hash-based, so Spark can push it below the aggregation.
    """
    keys, order = tuple(keys), tuple(order)
    skewed_groups, schema, n_tasks = _sample_skewed_groups(rows, keys, order, distinct)
    if skewed_groups.num_rows == 0:
        unsliced = rows.selectExpr("*", "false AS crowded", "0 AS slice")
        return Slices(unsliced, keys, order, n_tasks=n_tasks)

    boundaries = rows.sparkSession.createDataFrame(skewed_groups, schema).drop(
        "repeats"
    )
    max_boundaries = pc.max(pc.list_value_length(skewed_groups["cuts"])).as_py()
    if not pc.any(skewed_groups["repeats"]).as_py():
        sliced = _binary_search_boundaries(
            rows, boundaries, keys, order, max_boundaries
        )
        return Slices(sliced, keys, order, any_crowded=True, n_tasks=n_tasks)

    # A repeated boundary is a hot sort key that fills several slices, e.g. from mass duplicates.
    # Salt its rows across those slices and checkpoint them so every pass sees the same assignment.
    hot_keys = (
        boundaries.selectExpr(*keys, "posexplode(cuts) AS (slice, cut)")
        .groupBy(*keys, "cut")
        .agg(F.expr("min(slice) AS first_slice"), F.expr("count(*) AS n_slices"))
        .filter("n_slices > 1")
        .selectExpr(*keys, "cut.*", "first_slice", "n_slices")
    )
    salted = _join_lookup(rows, hot_keys, [*keys, *order], "inner").selectExpr(
        *rows.columns,
        "true AS crowded",
        "CAST(first_slice + pmod(hash(monotonically_increasing_id()), n_slices) AS INT) AS slice",
    )
    unsalted = _binary_search_boundaries(
        _join_lookup(rows, hot_keys, [*keys, *order], "anti"),
        boundaries,
        keys,
        order,
        max_boundaries,
    )
    sliced = unsalted.unionByName(materialize(salted))
    return Slices(
        sliced, keys, order, any_crowded=True, split_ties=True, n_tasks=n_tasks
    )


def split_skewed_groups(
    rows: DataFrame, keys: Sequence[str], *, n_quiet: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of non-skewed groups and of skewed groups (``None`` if there are none).

    If there are many non-skewed rows, they are repartitioned by key into partitions of bounded
    size. Callers that know no group is skewed can pass the row count as ``n_quiet`` to skip the
    sampling job.
    """
    if n_quiet is not None:
        return (
            _repartition_by_keys(
                rows, keys, _choose_partition_count(rows.sparkSession, n_quiet)
            ),
            None,
        )
    skewed_groups, schema, n_tasks = _sample_skewed_groups(
        rows, keys, keys, distinct=False
    )
    if skewed_groups.num_rows == 0:
        return _repartition_by_keys(rows, keys, n_tasks), None
    skewed_keys = rows.sparkSession.createDataFrame(skewed_groups, schema).select(*keys)
    non_skewed = _join_lookup(rows, skewed_keys, keys, "anti")
    return _repartition_by_keys(non_skewed, keys, n_tasks), _join_lookup(
        rows, skewed_keys, keys, "semi"
    )


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the configured rows per slice, or 100,000 to 8 million depending on cluster size."""
    default_rows = min(
        max(12_500 * spark.sparkContext.defaultParallelism, 100_000), 8_000_000
    )
    return int(spark.conf.get(SLICE_ROWS_SETTING, None) or default_rows)


def exceeds_skew_threshold(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a group of ``n_rows`` rows fills at least two slices."""
    return n_rows >= 2 * get_rows_per_slice(spark)


def _sample_skewed_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], distinct: bool
) -> tuple[pa.Table, StructType, int | None]:
    """Sample the rows and return the skewed groups, their schema and the overall partition count.

    A group is skewed if it is estimated to fill at least two slices. ``cuts`` holds its sorted
    slice boundaries, and ``repeats`` flags whether they contain duplicates.
    """
    hash_fraction = f"pmod(xxhash64({', '.join([*keys, *order])}), {2**40}) / {2**40}"
    sampled_groups = (
        rows.selectExpr(*dict.fromkeys([*keys, *order]))
        .withColumn("draw", F.expr(hash_fraction) if distinct else rand(seed=0))
        .filter(f"draw < {_DRAWS_PER_SLICE} / {get_rows_per_slice(rows.sparkSession)}")
        .orderBy("draw")
        .limit(_MAX_CUTS * _DRAWS_PER_SLICE)
        .groupBy(*keys)
        .agg(
            F.expr(f"sort_array(collect_list({_sort_key_sql(order)})) AS places"),
            F.expr("max(draw) AS last_draw"),
        )
        .selectExpr(
            "*",
            f"filter(places, (place, i) -> i > 0 AND i % {_DRAWS_PER_SLICE} = 0) AS cuts",
            "size(filter(cuts, (cut, i) -> cut = get(cuts, i + 1))) > 0 AS repeats",
        )
    )
    is_skewed = size("places") >= 2 * _DRAWS_PER_SLICE
    summary = sampled_groups.agg(
        collect_list(when(is_skewed, struct(*keys, "cuts", "repeats"))).alias(
            "crowded"
        ),
        # The largest ``draw`` value approximates the effective sampling fraction.
        F.expr("nvl(try_divide(sum(size(places)) - 1, max(last_draw)), 0) AS n_rows"),
    )
    arrow_summary = summary.toArrow()
    return (
        pa.Table.from_struct_array(arrow_summary["crowded"][0].values),
        summary.schema["crowded"].dataType.elementType,
        _choose_partition_count(rows.sparkSession, arrow_summary["n_rows"][0].as_py()),
    )


def _choose_partition_count(spark: SparkSession, n_rows: float) -> int | None:
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_SETTING, None) or _TASK_ROWS)
    )
    return (
        max(n_partitions, spark.sparkContext.defaultParallelism)
        if n_partitions > 1
        else None
    )


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], n_tasks: int | None
) -> DataFrame:
    """Repartition by key if ``n_tasks`` is set. The explicit count prevents AQE coalescing."""
    return rows.repartition(n_tasks, *keys) if n_tasks else rows


def _binary_search_boundaries(
    rows: DataFrame,
    boundaries: DataFrame,
    keys: tuple[str, ...],
    order: tuple[str, ...],
    max_boundaries: int,
) -> DataFrame:
    """Assign each row a slice by binary search of the boundaries, unrolled to stay in codegen."""
    sliced = _join_lookup(rows, boundaries, keys).selectExpr(
        "*",
        "cuts IS NOT NULL AS crowded",
        f"nvl2(cuts, {_sort_key_sql(order)}, NULL) AS own",
        "0 AS slice",
    )
    for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        is_past_boundary = f"get(cuts, slice + {step - 1}) < own"
        sliced = sliced.withColumn(
            "slice", F.expr(f"slice + if({is_past_boundary}, {step}, 0)")
        )
    return sliced.drop("cuts", "own")


def _join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join a lookup table on null-safe equality. `_MAX_CUTS` bounds the table's size."""
    aliases = {key: f"{key}_sought" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = rows.join(broadcast(lookup.withColumnsRenamed(aliases)), condition, how)
    return joined.drop(*aliases.values())


def _sort_key_sql(order: Sequence[str]) -> str:
    return f"struct({', '.join(order)})"
