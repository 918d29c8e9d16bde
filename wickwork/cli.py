"""Command-line interface.

The exit status is 0 on success, 1 on failure, 2 on a usage error, and 3 if ``compare`` finds a
difference.
"""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wickwork.jobs.candle_job import DEFAULT_OUTPUT, load_parameters, run_candle_job
from wickwork.jobs.ingest import TradeIngest
from wickwork.operators.quality import diff_rows
from wickwork.plans import catalog
from wickwork.sources.candle_files import read_candle_files
from wickwork.sources.trade_files import stream_trade_files
from wickwork.sources.workspace import cached
from wickwork.streaming.live_candles import LiveCandles
from wickwork.streaming.running import finish

log = logging.getLogger(__name__)

EXIT_FAILURE = 1
EXIT_MISMATCH = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wickwork").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except Exception:
        log.exception("The command failed")
        return EXIT_FAILURE


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wickwork", description="Candles from exchange trades."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    candles = add_command("candles", _candles)
    candles.add_argument("input", help="a trade CSV file, a folder of them, or a glob")
    candles.add_argument(
        "--config", help="XML parameter file; without it the defaults apply"
    )
    candles.add_argument(
        "--outdir", default=DEFAULT_OUTPUT, help="default: %(default)s"
    )
    candles.add_argument(
        "--clean-output-dir",
        action="store_true",
        help="once the input is read, move what the output folder holds to <outdir>.retired",
    )
    candles.add_argument(
        "--sort-by-moment", action="store_true", help="order each file by time"
    )

    compare = add_command("compare", _compare)
    compare.add_argument("first", help="output folder of one run")
    compare.add_argument("second", help="output folder of another")

    ingest = add_command("ingest", _ingest)
    follow = add_command("follow", _follow)
    for subparser in (ingest, follow):
        subparser.add_argument("inbox", help="folder in which trade CSV files arrive")
        subparser.add_argument(
            "store", help="folder for the tables and the progress made"
        )
    follow.add_argument(
        "--config", help="XML parameter file; without it the defaults apply"
    )
    follow.add_argument(
        "--every", help="keep running at this interval, such as '30 seconds'"
    )

    run = add_command("run", _run)
    run.add_argument(
        "plan", choices=sorted(catalog()), metavar="plan", help="see 'wickwork plans'"
    )
    run.add_argument("data_dir", help="folder with the exchange's Parquet tables")
    run.add_argument(
        "--output", help="new folder for the result as Parquet; else show some rows"
    )

    add_command("plans", _plans)
    return parser


def _get_spark_session() -> SparkSession:
    builder = SparkSession.builder.appName("wickwork")
    # Let Spark clean up this run's checkpoints once no DataFrame references them.
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()


def _candles(options: argparse.Namespace) -> None:
    """Aggregate trade files into one candle file per symbol."""
    run_candle_job(
        _get_spark_session(),
        options.input,
        options.config,
        options.outdir,
        clean=options.clean_output_dir,
        sort=options.sort_by_moment,
    )


def _compare(options: argparse.Namespace) -> int:
    """Compare the candle files of two runs, line by line."""
    dfs = (
        read_candle_files(_get_spark_session(), path)
        for path in (options.first, options.second)
    )
    with cached(diff_rows(*dfs)) as differences:
        n_lines = differences.count()
        print(f"{n_lines} lines differ")
        if n_lines:
            differences.orderBy("symbol", "moment").show(truncate=False)
    return EXIT_MISMATCH if n_lines else 0


def _ingest(options: argparse.Namespace) -> None:
    """Load new trade files into a typed table and quarantine invalid lines."""
    ingest = TradeIngest(_get_spark_session(), options.store)
    ingest.load(options.inbox)
    totals = ingest.counts().groupBy("verdict").sum("n_lines")
    totals.toDF("verdict", "n_lines").orderBy("verdict").show()


def _follow(options: argparse.Namespace) -> None:
    """Incrementally update a candle table as trade files arrive."""
    spark = _get_spark_session()
    job = LiveCandles(spark, options.store, load_parameters(spark, options.config))
    finish(job.start(stream_trade_files(spark, options.inbox), options.every))


def _run(options: argparse.Namespace) -> None:
    """Run a built-in plan on a directory of tables."""
    result = catalog()[options.plan](_get_spark_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _plans(options: argparse.Namespace) -> None:
    """List the built-in plans."""
    sys.stdout.write(
        "".join(f"{name:28}{plan.__doc__}\n" for name, plan in catalog().items())
    )
