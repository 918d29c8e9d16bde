"""End-to-end tests of the candle job against manually computed output."""

from datetime import date, time
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.made_up import HEADER, config_xml, frame, trade
from wickwork import (
    CandleParameters,
    InvalidParameters,
    build_candles,
    format_candles,
    read_candle_files,
    read_trade_files,
    run_candle_job,
    write_candle_files,
)
from wickwork.sources import named_files

# Synthetic out-of-order trades, with timestamp ties at open and close and trades on every boundary.
CLEAN_TRADES = """
    AAA1,F,20110111100459999,6,101.25,1,500,B
    AAA1,F,20110111100000000,3,100.50,2,500,S
    AAA1,F,20110111095959999,1,999.00,1,500,B
    AAA1,F,20110111100000000,2,100.04,1,500,B
    AAA1,F,20110111100459999,5,99.94,3,500,S
    AAA1,F,20110111100230000,40,103.35,1,500,B
    AAA1,F,20110111100500000,7,102.00,1,500,B
    AAA1,F,20110111175959999,8,99.95,1,500,S
    AAA1,F,20110111180000000,9,1.00,1,500,S
    AAA1,F,20110112100100000,10,104.00,1,500,B
    BBB2,F,20110111100100000,11,-1.25,,,
    BBB2,F,20191231120000000,12,7.00,1,20,B
    BBB2,F,20200101120000000,13,8.00,1,20,B
    CCC3,F,20110111090000000,14,5.00,1,10,B
""".split()

DEFAULT_CANDLES = """
    AAA1,20110111100000000,100.0,103.4,99.9,101.3
    AAA1,20110111100500000,102.0,102.0,102.0,102.0
    AAA1,20110111175500000,100.0,100.0,100.0,100.0
    AAA1,20110112100000000,104.0,104.0,104.0,104.0
    BBB2,20110111100000000,-1.3,-1.3,-1.3,-1.3
    BBB2,20191231120000000,7.0,7.0,7.0,7.0
"""
SEVEN_MINUTE_CANDLES = """
    AAA1,20110111095500000,100.0,100.5,100.0,100.5
    AAA1,20110111100200000,103.4,103.4,99.9,102.0
    AAA1,20110111175800000,100.0,100.0,100.0,100.0
    AAA1,20110112095500000,104.0,104.0,104.0,104.0
    BBB2,20110111095500000,-1.3,-1.3,-1.3,-1.3
    BBB2,20191231115400000,7.0,7.0,7.0,7.0
"""
TWO_DAY_CANDLES = """
    AAA1,20110111000000000,100.0,103.4,99.9,100.0
    AAA1,20110112000000000,104.0,104.0,104.0,104.0
    BBB2,20110111000000000,-1.3,-1.3,-1.3,-1.3
    BBB2,20191231000000000,7.0,7.0,7.0,7.0
"""
QUARTER_SECOND_CANDLES = """
    AAA1,20110111100459750,99.9,101.3,99.9,101.3
    AAA1,20110111100500000,102.0,102.0,102.0,102.0
"""


def write_trade_file(directory: Path, lines: list[str]) -> str:
    path = directory / "trades.csv"
    path.write_text("\n".join([HEADER, *lines]))
    return str(path)


def to_expected_files(candles: str) -> dict[str, str]:
    files = {}
    for line in candles.split():
        name = f"{line.partition(',')[0]}.csv"
        files[name] = f"{files.get(name, '')}{line}\n"
    return files


def content(directory: Path) -> dict[str, str]:
    return {path.name: path.read_text() for path in directory.iterdir()}


@pytest.fixture
def trades(tmp_path) -> str:
    return write_trade_file(tmp_path, CLEAN_TRADES)


@pytest.fixture
def used_output(tmp_path) -> Path:
    output_dir = tmp_path / "output"
    output_dir.mkdir()
    for name in ("AAA1.csv", "CCC3.csv", "notes 10:30.txt"):
        (output_dir / name).write_text("old\n")
    return output_dir


@pytest.mark.parametrize(
    ("parameters", "expected"),
    [
        (CandleParameters(), DEFAULT_CANDLES),
        (CandleParameters(420_000), SEVEN_MINUTE_CANDLES),
        (CandleParameters(172_800_000), TWO_DAY_CANDLES),
        (
            CandleParameters(
                250, date(2011, 1, 11), date(2011, 1, 12), time(10, 4), time(10, 6)
            ),
            QUARTER_SECOND_CANDLES,
        ),
        (CandleParameters(time_from=time(18), time_to=time(10)), ""),
    ],
    ids=["defaults", "seven minutes", "two days", "quarter second", "reversed hours"],
)
def test_writes_exactly_one_sorted_file_per_symbol(
    spark, tmp_path, trades, parameters, expected
):
    output_dir = tmp_path / "new" / "output"
    n_files = run_candle_job(spark, trades, parameters, output_dir, sort=True)
    assert content(output_dir) == to_expected_files(expected)
    assert n_files == len(to_expected_files(expected))


def test_malformed_fields_become_null_without_affecting_other_fields(spark, tmp_path):
    # Synthetic rows: unparseable price and timestamp, missing id, padded symbol, five-decimal price.
    lines = [
        "DDD4,F,20110111100000000,1,x,1,1,B",
        "DDD4,F,20110111100100000,2,5.00,1,1,B",
        "DDD4,F,junk,3,900.00,1,1,B",
        "EEE5,F,20110111100000000,4,1.00,1,1,B",
        "EEE5,F,20110111100000000,,2.00,1,1,B",
        "FFF6,F,20110111100000000,5,3.00,1,1,B",
        " FFF6,F,20110111100100000,6,4.00,1,1,B",
        "GGG7,F,20110111100000000,7,1.24996,1,1,B",
        ",F,20110111100000000,8,1,1,1,B",
    ]
    run_candle_job(
        spark, write_trade_file(tmp_path, lines), output_dir=tmp_path / "output"
    )
    assert sorted("".join(content(tmp_path / "output").values()).split()) == [
        "DDD4,20110111100000000,,5.0,5.0,5.0",
        "EEE5,20110111100000000,2.0,2.0,1.0,1.0",
        "FFF6,20110111100000000,3.0,3.0,3.0,3.0",
        "FFF6,20110111100000000,4.0,4.0,4.0,4.0",
        "GGG7,20110111100000000,1.3,1.3,1.3,1.3",
    ]


def test_reading_one_symbol_scans_only_its_file(spark, tmp_path):
    lines = [
        f"{symbol},F,20110111100000000,1,5,1,1,B" for symbol in ("A*", "AB", '"A,""B"')
    ]
    output_dir = tmp_path / "output"
    run_candle_job(spark, write_trade_file(tmp_path, lines), output_dir=output_dir)
    for symbol in ("A*", 'A,"B'):
        candles_df = read_candle_files(spark, output_dir, symbol)
        assert candles_df.collect() == [(symbol, "20110111100000000", 5, 5, 5, 5)]
        assert len(candles_df.inputFiles()) == 1
    assert read_candle_files(spark, output_dir, "never traded").isEmpty()


def test_direct_write_preserves_candles_with_null_symbol(spark, tmp_path):
    null_symbol_df = build_candles(frame(spark, [trade("10:00", 5, symbol=None)]))
    write_candle_files(format_candles(null_symbol_df), tmp_path)
    assert content(tmp_path) == {"%.csv": ",20191202100000000,5.0,5.0,5.0,5.0\n"}


def test_loads_parameters_from_xml_file(spark, tmp_path, trades):
    config_path = tmp_path / "config.xml"
    config_path.write_text(config_xml(width=420_000))
    run_candle_job(spark, trades, config_path, tmp_path / "output", sort=True)
    assert content(tmp_path / "output") == to_expected_files(SEVEN_MINUTE_CANDLES)


def test_warns_when_no_parameter_file_is_given(spark, tmp_path, trades, caplog):
    run_candle_job(spark, trades, output_dir=tmp_path / "output")
    assert "No parameter file given" in caplog.text


def test_overwrites_only_files_for_symbols_with_new_candles(spark, trades, used_output):
    run_candle_job(spark, trades, output_dir=used_output, sort=True)
    unchanged_files = {"CCC3.csv": "old\n", "notes 10:30.txt": "old\n"}
    assert content(used_output) == to_expected_files(DEFAULT_CANDLES) | unchanged_files


def test_clean_archives_existing_output(spark, tmp_path, trades, used_output):
    original_files = content(used_output)
    run_candle_job(spark, trades, output_dir=used_output, clean=True, sort=True)
    assert content(used_output) == to_expected_files(DEFAULT_CANDLES)
    assert [
        content(archive) for archive in (tmp_path / "output.retired").iterdir()
    ] == [original_files]


def test_clean_preserves_output_directory_and_follows_symlink(
    spark, tmp_path, trades, used_output
):
    used_output.chmod(0o700)
    original_stat = used_output.stat()
    link = tmp_path / "link"
    link.symlink_to(used_output)
    run_candle_job(spark, trades, output_dir=link, clean=True, sort=True)
    assert link.is_symlink() and content(used_output) == to_expected_files(
        DEFAULT_CANDLES
    )
    assert used_output.stat()[:2] == (original_stat.st_mode, original_stat.st_ino)


def test_clean_falls_back_to_hidden_archive_inside_output(spark, trades, used_output):
    original_files = content(used_output)
    used_output.with_name("output.retired").write_text("in the way")
    run_candle_job(spark, trades, output_dir=used_output, clean=True)
    assert [content(archive) for archive in (used_output / "_retired").iterdir()] == [
        original_files
    ]
    assert read_candle_files(spark, used_output).count() == len(DEFAULT_CANDLES.split())


def test_read_failure_preserves_existing_output(spark, tmp_path, used_output):
    original_files = content(used_output)
    corrupt_file = tmp_path / "trades.csv.gz"
    corrupt_file.write_text("made up: not compressed at all")
    with pytest.raises(Exception, match="trades.csv.gz"):
        run_candle_job(spark, corrupt_file, output_dir=used_output, clean=True)
    assert content(used_output) == original_files


def test_only_spaces_count_as_blank_across_input_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 200)
    (tmp_path / "trades.csv").write_text(
        "\n".join([" ", "\t", *CLEAN_TRADES, "", "\t"])
    )
    trades_df = read_trade_files(spark, tmp_path)
    assert trades_df.rdd.getNumPartitions() > 2
    assert sorted(row.symbol for row in trades_df.collect()) == ["\t"] + [
        t[:4] for t in CLEAN_TRADES
    ]


def test_skipped_cleanup_leaves_no_spool_files_near_output(
    spark, tmp_path, trades, monkeypatch
):
    monkeypatch.setattr(named_files, "_discard", lambda directory: None)
    run_candle_job(spark, trades, output_dir=tmp_path / "output")
    assert {path.suffix for path in tmp_path.rglob("*") if path.is_file()} == {".csv"}


def test_invalid_arguments_fail_before_modifying_output(
    spark, tmp_path, trades, used_output
):
    original_files = content(used_output)
    config_path = tmp_path / "config.xml"
    config_path.write_text(config_xml(width=0))
    with pytest.raises(InvalidParameters):
        run_candle_job(spark, trades, config_path, used_output, clean=True)
    with pytest.raises(FileNotFoundError):
        run_candle_job(spark, trades, tmp_path / "absent.xml", used_output, clean=True)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_candle_job(spark, tmp_path / "absent.csv", None, used_output, clean=True)
    with pytest.raises(ValueError, match="take the input away"):
        run_candle_job(spark, used_output / "AAA1.csv", None, used_output, clean=True)
    assert content(used_output) == original_files


def test_failed_run_leaves_no_partial_files_and_retry_succeeds(spark, tmp_path, trades):
    output_dir = tmp_path / "output"
    conflicting_dir = output_dir / "BBB2.csv"
    conflicting_dir.mkdir(parents=True)
    with pytest.raises(PythonException):
        run_candle_job(spark, trades, output_dir=output_dir, sort=True)
    conflicting_dir.rmdir()
    assert content(output_dir).items() <= to_expected_files(DEFAULT_CANDLES).items()

    run_candle_job(spark, trades, output_dir=output_dir, sort=True)
    assert content(output_dir) == to_expected_files(DEFAULT_CANDLES)


def test_moves_stale_staging_directory_out_of_output(spark, tmp_path, trades):
    staging_dir = tmp_path / "output" / "_staging-killed"
    staging_dir.mkdir(parents=True)
    (staging_dir / "half.draft").write_text("AAA1,2011")
    run_candle_job(spark, trades, output_dir=tmp_path / "output", sort=True)
    assert content(tmp_path / "output") == to_expected_files(DEFAULT_CANDLES)
