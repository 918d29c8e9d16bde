"""Test deal id gap detection regardless of batch boundaries. All trades are synthetic."""

import random
from datetime import datetime

import pytest

from tests.comparing import assert_matches_sql
from tests.made_up import at, frame, trade, write_tables
from wickwork.operators.quality import find_missing_deal_ranges
from wickwork.plans.quality import DEAL_ID_GAPS_SQL, deal_id_gaps

BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_duplicates_across_batches_update_timestamps_without_adding_gaps(
    spark, setting, tmp_path
):
    setting(BATCH_ROWS_SETTING, 5)
    deals = [
        *((deal_id, "10:00") for deal_id in (1, 2, 3, 4, 5)),
        *((2, "18:00"), (4, "18:00"), (9, None), (None, "10:00"), (12, None)),
        *((5, "11:00"), (5, None), (9, "13:00"), (9, "12:00"), (12, None)),
    ]
    data_dir = write_tables(
        tmp_path, {"trades": [trade(time, deal_id=n) for n, time in deals]}
    )
    assert sorted(deal_id_gaps(spark, data_dir).collect()) == [
        (6, 8, at("11:00"), at("12:00")),
        (10, 11, at("13:00"), None),
    ]


@pytest.mark.parametrize("batch_rows", [1, 7, 1_000])
def test_duplicate_ids_at_block_boundaries_match_sql(
    spark, setting, tmp_path, batch_rows
):
    setting(BATCH_ROWS_SETTING, batch_rows)
    rng = random.Random(0)
    boundaries = [0, *(sign * 2**bits for sign in (-1, 1) for bits in range(8, 64, 8))]
    ids = [
        boundary + rng.randint(-5, 5) for boundary in boundaries * 2 for _ in range(7)
    ]
    ids += [-(2**63), 1 - 2**63, None, 2**63 - 1] * 5
    times = [
        None,
        None,
        datetime(1899, 12, 31),
        datetime(2019, 3, 10, 2, 30),
        "10:00",
        "11:00",
    ]
    data_dir = write_tables(
        tmp_path, {"trades": [trade(rng.choice(times), deal_id=n) for n in ids]}
    )
    assert_matches_sql(deal_id_gaps(spark, data_dir), DEAL_ID_GAPS_SQL, data_dir)


@pytest.mark.parametrize("deal_id", [None, 7])
def test_single_or_null_deal_id_produces_no_gaps(spark, deal_id):
    trades_df = frame(spark, [trade("10:00", deal_id=deal_id)] * 2)
    assert find_missing_deal_ranges(trades_df).collect() == []
