"""Test that sliced calculations match native window functions and slice sizes stay bounded."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead, struct

from wickwork.operators import slicing
from wickwork.operators.slicing import (
    SLICE_ROWS_SETTING,
    WindowFrame,
    WindowAggregate,
    slice_groups,
    split_skewed_groups,
)

N_ROWS = 6000

# At least a third of the rows share a partition key, and in some cases a sort key too.
SKEW_CASES = {
    "crowded key": ("if(id % 3 = 0, 'hot', STRING(id % 200))", "id DIV 6"),
    "crowded null key": (
        "if(id % 3 = 0, NULL, STRING(id % 200))",
        "nullif(id % 701, 3)",
    ),
    "flood of ties": (
        "if(id % 2 = 0, 'hot', STRING(id % 200))",
        "if(id % 6 = 0, id, 3000)",
    ),
    "flood of nulls": ("'hot'", "if(id % 3 = 0, NULL, id)"),
}


@pytest.fixture(params=SKEW_CASES)
def rows(request, spark):
    key_expr, order_expr = SKEW_CASES[request.param]
    return spark.range(N_ROWS, numPartitions=3).selectExpr(
        f"{key_expr} AS key",
        f"{order_expr} AS place",
        "nullif(pmod(hash(id), 1000), 7) AS value",
    )


def to_row_multiset(df) -> Counter:
    return Counter(df.drop("crowded", "slice").collect())


def test_slices_are_bounded_in_size_and_preserve_sort_order(setting, rows):
    setting(SLICE_ROWS_SETTING, 100)
    sliced_df = slice_groups(rows, ["key"], ["place"]).rows
    assert to_row_multiset(sliced_df) == to_row_multiset(rows)
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 400
    )

    window = Window.partitionBy("key").orderBy("slice", "place")
    lagged_df = sliced_df.withColumn("before", lag(struct("place")).over(window))
    assert lagged_df.filter("before > struct(place)").isEmpty()


@pytest.mark.parametrize("rows_per_slice", [8, 150, 10**9])
def test_sliced_aggregates_match_native_window(setting, rows, rows_per_slice):
    setting(SLICE_ROWS_SETTING, rows_per_slice)
    slices = slice_groups(rows, ["key"], ["place"])
    aggregates = {
        f"{function}_{frame.name}": WindowAggregate(function, "value", frame)
        for function in ("sum", "min", "max")
        for frame in (WindowFrame.UP_TO_LAST_TIE, WindowFrame.WHOLE_GROUP)
    }
    window_exprs = [
        f"{function}(value) OVER (PARTITION BY key ORDER BY place {frame.value})"
        for function, _, frame in aggregates.values()
    ]
    assert to_row_multiset(slices.with_totals(**aggregates).rows) == to_row_multiset(
        rows.selectExpr("*", *window_exprs)
    )

    numbered_df = slices.with_totals(number=WindowAggregate("sum", "1")).rows.drop(
        "value"
    )
    row_number_expr = "row_number() OVER (PARTITION BY key ORDER BY place)"
    assert to_row_multiset(numbered_df) == to_row_multiset(
        rows.selectExpr("key", "place", row_number_expr)
    )


def test_last_value_is_forward_filled_across_all_null_slices(setting, rows):
    setting(SLICE_ROWS_SETTING, 40)
    last_agg = WindowAggregate(
        "last", "if(place % 500 = 0, -place, NULL)", WindowFrame.UP_TO_LAST_TIE
    )
    sliced_df = slice_groups(rows, ["key"], ["place"]).with_totals(latest=last_agg).rows
    window_expr = (
        f"last({last_agg.expression}, true) OVER (PARTITION BY key ORDER BY place)"
    )
    assert to_row_multiset(sliced_df) == to_row_multiset(
        rows.selectExpr("*", window_expr)
    )


def test_split_skewed_groups_keeps_each_group_intact(setting, rows):
    assert split_skewed_groups(rows, ["key"])[1] is None
    setting(SLICE_ROWS_SETTING, 100)
    non_skewed_df, skewed_df = split_skewed_groups(rows, ["key"])
    assert to_row_multiset(non_skewed_df) + to_row_multiset(
        skewed_df
    ) == to_row_multiset(rows)
    assert skewed_df.select("key").distinct().count() == 1
    assert non_skewed_df.select("key").intersect(skewed_df.select("key")).isEmpty()


@pytest.mark.parametrize(("rows_per_slice", "reach"), [(8, 20), (150, 3)])
def test_lag_and_lead_cross_slice_boundaries(setting, rows, rows_per_slice, reach):
    def build_lag_lead_columns(window):
        return {
            "far": lag("place", reach).over(window),
            "next": lead("place").over(window),
        }

    setting(SLICE_ROWS_SETTING, rows_per_slice)
    sliced_df = (
        slice_groups(rows, ["key"], ["place"])
        .with_neighbours(reach, build_lag_lead_columns)
        .rows
    )
    expected_df = rows.withColumns(
        build_lag_lead_columns(Window.partitionBy("key").orderBy("place"))
    )
    # The order of tied rows is nondeterministic, even in a native window.
    assert to_row_multiset(sliced_df.drop("value")) == to_row_multiset(
        expected_df.drop("value")
    )
    assert to_row_multiset(sliced_df.drop("far", "next")) == to_row_multiset(rows)


def test_slice_size_grows_to_respect_max_boundary_count(spark, setting, monkeypatch):
    setting(SLICE_ROWS_SETTING, 8)
    monkeypatch.setattr(slicing, "_MAX_CUTS", 10)
    df = spark.range(N_ROWS).selectExpr("'hot' AS key", "id AS place")
    sizes = slice_groups(df, ["key"], ["place"]).rows.groupBy("slice").count().collect()
    assert len(sizes) <= 11
    assert sum(size for _, size in sizes) == N_ROWS
    assert max(size for _, size in sizes) < N_ROWS / 4
