import subprocess
import sys
from pathlib import Path

import pytest

from tests.made_up import HEADER, config_xml
from wickwork import cli
from wickwork.streaming.live_candles import LiveCandles

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object) -> int:
    return cli.main([str(arg) for arg in args])


@pytest.fixture
def inbox(tmp_path) -> Path:
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [
        HEADER,
        "A,F,20191202100000000,1,5,1,1,B",
        "A,F,20191202100100000,2,6,1,1,B",
        "noise",
    ]
    (input_dir / "trades.csv").write_text("\n".join(lines))
    return input_dir


def test_candles_and_compare_commands(tmp_path, inbox, capsys):
    config_path = tmp_path / "minute.xml"
    config_path.write_text(config_xml(width=60_000))
    assert run("candles", inbox, "--outdir", tmp_path / "five") == 0
    flags = ("--config", config_path, "--clean-output-dir", "--sort-by-moment")
    assert run("candles", inbox, "--outdir", tmp_path / "one", *flags) == 0
    assert (
        tmp_path / "five" / "A.csv"
    ).read_text() == "A,20191202100000000,5.0,6.0,5.0,6.0\n"

    assert run("compare", tmp_path / "five", tmp_path / "five") == 0
    assert run("compare", tmp_path / "five", tmp_path / "one") == cli.EXIT_MISMATCH
    assert "3 lines differ" in capsys.readouterr().out


def test_ingest_and_follow_commands(spark, tmp_path, inbox, capsys):
    assert run("ingest", inbox, tmp_path / "tables") == 0
    assert "field_count" in capsys.readouterr().out
    assert run("follow", inbox, tmp_path / "live") == 0
    assert LiveCandles(spark, tmp_path / "live").read().count() == 1


def test_plans_can_be_listed_and_run(spark, tmp_path, sample_dir, capsys):
    assert run("plans") == 0
    assert "distinct_symbols" in capsys.readouterr().out
    assert (
        run("run", "distinct_symbols", sample_dir, "--output", tmp_path / "result") == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "symbol",
        "n_candles",
    ]


def test_exits_with_failure_code_on_error(tmp_path):
    args = ["candles", tmp_path / "absent.csv", "--outdir", tmp_path / "output"]
    result = subprocess.run(
        [sys.executable, "-m", "wickwork", *args],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
        check=False,
    )
    assert result.returncode == cli.EXIT_FAILURE
    assert "absent.csv" in result.stderr
    assert not (tmp_path / "output").exists()
