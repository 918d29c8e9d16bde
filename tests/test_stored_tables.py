"""Tests for stored tables: idempotency, failure recovery and late-arriving changes."""

from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql.functions import col

from tests.comparing import assert_matches_sql
from tests.made_up import HEADER, at, frame, trade
from wickwork.functions.clock import HOUR_MS
from wickwork.jobs.candle_store import CandleStore
from wickwork.jobs.ingest import TradeIngest
from wickwork.jobs.spike_filter import filter_spikes
from wickwork.jobs.trade_store import TradeStore
from wickwork.operators.candles import OHLC
from wickwork.plans.upkeep import TRADE_CORRECTIONS_MERGE_SQL
from wickwork.sources.stored_table import PartitionedTable
from wickwork.sources.tables import read_table, read_trades

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2019, 12, day) for day in (2, 3, 4, 5))


def to_row_multiset(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def correction(
    correction_id: int, deal_id: int, kind: str, price: int | None = None
) -> dict:
    new_price = None if price is None else Decimal(price)
    fields = {
        "deal_id": deal_id,
        "kind": kind,
        "new_price": new_price,
        "issued_at": at("20:00"),
    }
    return {"correction_id": correction_id, **fields}


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> PartitionedTable:
        table = PartitionedTable(
            spark, tmp_path, "part INT, value STRING", partition_by="part"
        )
        table.append(
            spark.sql("VALUES (1, 'a'), (2, 'b'), (NULL, 'c') AS t(part, value)"), 0
        )
        return table

    def test_replace_overwrites_only_listed_and_written_partitions(self, spark, table):
        snapshot_df = table.read()
        table.replace(
            spark.sql("VALUES (1, 'new') AS t(part, value)"), partitions=[None]
        )
        assert to_row_multiset(table.read()) == Counter([(1, "new"), (2, "b")])
        assert to_row_multiset(table.read([2, 7])) == Counter([(2, "b")])
        assert to_row_multiset(snapshot_df) == Counter(
            [(1, "a"), (2, "b"), (None, "c")]
        )
        assert len(table.superseded()) == 2

    def test_append_is_idempotent_per_batch_id(self, spark, table):
        for batch_id in (0, 1, 1, 0):
            table.append(spark.sql("VALUES (1, 'more') AS t(part, value)"), batch_id)
        assert to_row_multiset(table.read([1])) == Counter([(1, "a"), (1, "more")])

    def test_compaction_preserves_rows_and_last_batch_id(self, spark, table):
        table.append(spark.sql("VALUES (1, 'more') AS t(part, value)"), batch_id=1)
        rows_before = to_row_multiset(table.read())
        table.compact(max_folders=1)
        assert to_row_multiset(table.read()) == rows_before
        assert len(table.read().inputFiles()) == 3
        assert table.has_batch(1)

    def test_compaction_skips_compacted_files_and_vacuum_deletes_superseded(
        self, spark, table
    ):
        def append_and_compact() -> set[str]:
            table.append(spark.sql("VALUES (1, 'more') AS t(part, value)"))
            table.compact(max_folders=1)
            return set(table.read([1]).inputFiles())

        first_files, _, third_files = (append_and_compact() for _ in range(3))
        assert first_files < third_files and len(third_files) == 2
        table.vacuum()
        assert len(list(Path(table.path).glob("revision=*"))) == 3
        assert to_row_multiset(table.read([1])) == Counter(
            {(1, "a"): 1, (1, "more"): 3}
        )

    def test_writer_deletes_only_its_own_expired_revisions(self, spark, table):
        existing_dirs = set(Path(table.path).glob("revision=*"))
        writer = PartitionedTable(
            spark, table.path, table.schema.toDDL(), "part", retention_seconds=0
        )
        for i in range(4):
            writer.replace(spark.sql(f"SELECT 1 AS part, '{i}' AS value"), [2, None])
        remaining_dirs = set(Path(table.path).glob("revision=*"))
        assert existing_dirs < remaining_dirs
        assert len(remaining_dirs - existing_dirs) == 2
        assert to_row_multiset(table.read()) == Counter([(1, "3")])

    def test_failed_replace_leaves_table_unchanged(self, spark, table):
        rows_before = to_row_multiset(table.read())
        value_expr = "if(id < 8, 'x', raise_error('no')) AS value"
        failing_df = spark.range(9).selectExpr("1 AS part", value_expr)
        with pytest.raises(SparkRuntimeException):
            table.replace(failing_df, batch_id=1)
        assert to_row_multiset(table.read()) == rows_before
        assert not table.has_batch(1)


class TestCandleStore:
    HISTORY = (
        trade("2019-12-02 10:30", 5, deal_id=1),
        trade("2019-12-03 10:30", 6, deal_id=2),
        trade("2019-12-03 10:40", 7, deal_id=3),
        trade("2019-12-04 10:30", 8, deal_id=4),
    )

    @pytest.fixture
    def store(self, spark, tmp_path) -> CandleStore:
        store = CandleStore(spark, tmp_path / "candles", HOUR_MS)
        store.apply_batch(frame(spark, list(self.HISTORY)), batch_id=1)
        return store

    def test_late_trade_updates_candle_once_without_rewriting_other_dates(
        self, spark, store
    ):
        other_files = store.table.read([TUESDAY, WEDNESDAY]).inputFiles()
        for _ in range(2):
            reopened_store = CandleStore(spark, store.table.path, HOUR_MS)
            reopened_store.apply_batch(frame(spark, [trade("10:05", 9)]), batch_id=2)
        monday_df = store.candles().filter(col("trade_date") == MONDAY)
        columns = (*OHLC, "n_trades", "first_batch", "last_batch")
        assert to_row_multiset(monday_df, *columns) == Counter([(9, 9, 5, 5, 2, 1, 2)])
        assert sorted(store.table.read([TUESDAY, WEDNESDAY]).inputFiles()) == sorted(
            other_files
        )

    def test_backfill_overwrites_date_range_including_empty_dates(self, spark, store):
        monday_files = store.table.read([MONDAY]).inputFiles()
        history = frame(
            spark, [trade("2019-12-02 10:00", 1), trade("2019-12-03 10:00", 2)]
        )
        for _ in range(2):
            store.backfill(history, TUESDAY, THURSDAY)
            expected = [(MONDAY, 5, False), (TUESDAY, 2, True)]
            assert to_row_multiset(
                store.candles(), "trade_date", "close", "rebuilt"
            ) == Counter(expected)
        assert store.table.read([MONDAY]).inputFiles() == monday_files

    def test_restate_reports_changes_once_and_updates_table(
        self, spark, store, tmp_path
    ):
        history = frame(
            spark, [*self.HISTORY, trade("2019-12-05 10:30", None, deal_id=5)]
        )
        corrections = frame(
            spark,
            [
                correction(1, 3, "amend", 2),
                correction(2, 4, "cancel"),
                correction(3, 5, "amend", 9),
            ],
            "trade_corrections",
        )
        changes = store.restate(history, corrections, tmp_path / "first")
        expected = [("updated", 2), ("deleted", None), ("inserted", 9)]
        assert to_row_multiset(changes, "change", "close") == Counter(expected)
        assert store.restate(history, corrections, tmp_path / "second").isEmpty()
        expected_closes = [(MONDAY, 5), (TUESDAY, 2), (THURSDAY, 9)]
        assert to_row_multiset(store.candles(), "trade_date", "close") == Counter(
            expected_closes
        )

    def test_restate_retry_after_failure_rebuilds_only_affected_candle(
        self, spark, store, tmp_path, monkeypatch
    ):
        other_trade = trade("2019-12-03 15:00", 1, deal_id=9)
        store.apply_batch(frame(spark, [other_trade]), batch_id=2)
        corrections = frame(spark, [correction(1, 3, "cancel")], "trade_corrections")
        args = (
            frame(spark, [*self.HISTORY, other_trade]),
            corrections,
            tmp_path / "changes",
        )
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(store.table, "append", None)
            store.restate(*args)
        for _ in range(2):
            assert to_row_multiset(store.restate(*args), "change", "close") == Counter(
                [("updated", 6)]
            )
        assert store.table.read().filter("rebuilt").count() == 1

        store.apply_batch(frame(spark, [trade("2019-12-03 10:35", 3)]), batch_id=3)
        tuesday_df = store.candles().filter(col("trade_date") == TUESDAY)
        actual = to_row_multiset(
            tuesday_df,
            "high",
            "close",
            "n_trades",
            "first_batch",
            "last_batch",
            "rebuilt",
        )
        assert actual == Counter([(6, 3, 2, 1, 3, True), (1, 1, 1, 2, 2, False)])


def test_merge_corrections_is_order_independent_and_idempotent(
    spark, tmp_path, awkward_dir
):
    store = TradeStore(spark, tmp_path)
    store.load(read_trades(spark, awkward_dir))
    corrections = read_table(spark, awkward_dir, "trade_corrections")
    for remainder in range(3):
        version = store.table.version()
        store.merge_corrections(corrections.filter(f"correction_id % 3 = {remainder}"))
        assert store.table.version() == version
    files_before = sorted(store.trades().inputFiles())
    store.merge_corrections(corrections)
    assert sorted(store.trades().inputFiles()) == files_before

    merged_df = store.trades().select(
        "symbol", "moment", "deal_id", "price", "volume", "amended"
    )
    assert_matches_sql(merged_df, TRADE_CORRECTIONS_MERGE_SQL, awkward_dir)

    store.compact()
    assert set(to_row_multiset(store.pending.read(), "deal_id")) == {(12345,)}
    store.merge_corrections(corrections.filter("correction_id % 3 = 0"))
    compacted_df = store.trades().select(*merged_df.columns)
    assert_matches_sql(compacted_df, TRADE_CORRECTIONS_MERGE_SQL, awkward_dir)


class TestIngest:
    # Synthetic CSV lines: one valid, and one with a malformed price.
    GOOD, BAD = (
        "A,F,20191202100000000,1,5,x,1,B",
        '"A,1",F,20191202100000000,2,5..0,1,1,B',
    )

    def deliver(self, input_dir: Path, file_name: str) -> Path:
        input_dir.mkdir(exist_ok=True)
        (input_dir / file_name).write_text("\r\n".join([HEADER, self.GOOD, self.BAD]))
        return input_dir

    def test_deduplicates_files_by_name_across_directories(self, spark, tmp_path):
        ingest = TradeIngest(spark, tmp_path / "tables")
        ingest.load(self.deliver(tmp_path / "inbox", "one.csv"))
        ingest.load(self.deliver(tmp_path / "inbox", "two.csv"))
        ingest.load(self.deliver(tmp_path / "resent", "one.csv"))
        file_names = ("one.csv", "two.csv")
        accepted = to_row_multiset(
            ingest.accepted.read([MONDAY]), "file_name", "price", "volume"
        )
        assert accepted == Counter((name, 5, None) for name in file_names)
        rejected = to_row_multiset(
            ingest.quarantine.read(), "file_name", "line_text", "verdict"
        )
        assert rejected == Counter((name, self.BAD, "bad_price") for name in file_names)

    def test_ingests_exactly_once_after_failure_between_table_writes(
        self, spark, tmp_path
    ):
        inbox = self.deliver(tmp_path / "inbox", "one.csv")
        failing_job = TradeIngest(spark, tmp_path / "tables")
        failing_job.quarantine = None
        with pytest.raises(StreamingQueryException):
            failing_job.load(inbox)
        assert failing_job.accepted.read().count() == 1

        restarted_job = TradeIngest(spark, tmp_path / "tables")
        restarted_job.load(inbox)
        counts = to_row_multiset(restarted_job.counts(), "verdict", "n_lines")
        assert counts == Counter([("accepted", 1), ("bad_price", 1)])


def test_spikes_are_quarantined_with_median_price(spark, tmp_path):
    prices = [500, 100, 101, 102, 103, 200, 104, 105, 106, 107, 108]
    trades = [trade(f"10:{minute:02}", price) for minute, price in enumerate(prices)]
    candles = filter_spikes(frame(spark, trades), tmp_path / "spikes")
    assert to_row_multiset(candles, *OHLC, "n_trades", "n_spikes") == Counter(
        [(500, 500, 100, 108, 10, 1)]
    )
    spikes = spark.read.parquet(str(tmp_path / "spikes"))
    assert to_row_multiset(spikes, "moment", "price", "median") == Counter(
        [(at("10:05"), 200, 105)]
    )
