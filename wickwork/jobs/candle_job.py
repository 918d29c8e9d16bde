"""Batch job that reads trade CSV files and writes one candle CSV file per symbol."""

import logging
import time

from pyspark.sql import SparkSession

from wickwork.operators.candles import published_candles
from wickwork.parameters import DEFAULT_PARAMETERS, CandleParameters
from wickwork.sources.candle_files import write_candle_files
from wickwork.sources.location import HadoopPath
from wickwork.sources.trade_files import read_trade_files

log = logging.getLogger(__name__)

DEFAULT_OUTPUT = "./output"


def run_candle_job(
    spark: SparkSession,
    input_path: str,
    config: str | CandleParameters | None = None,
    output_dir: str = DEFAULT_OUTPUT,
    *,
    clean: bool = False,
    sort: bool = False,
) -> int:
    """Write ``<symbol>.csv`` for every symbol that has candles, and return the number of files.

    ``config`` is the path of an XML parameter file, or the parameters themselves. Invalid
    parameters or a missing or unreadable input raise and leave the output unchanged. Files for
    other symbols are kept unless ``clean`` is set; ``sort`` orders each file by time.

    Each file is replaced atomically, so an interrupted run leaves no partial file. Rerun to finish.
    """
    parameters = load_parameters(spark, config)
    if clean and f"{HadoopPath(spark, input_path)}/".startswith(
        f"{HadoopPath(spark, output_dir)}/"
    ):
        raise ValueError(f"cleaning {output_dir} would take the input away")
    candles = published_candles(read_trade_files(spark, input_path), parameters)
    start_time = time.monotonic()
    n_files = write_candle_files(candles, output_dir, clean=clean, sort=sort)
    log.info(
        "Wrote %d files to %s in %.1f s",
        n_files,
        output_dir,
        time.monotonic() - start_time,
    )
    return n_files


def load_parameters(
    spark: SparkSession, config: str | CandleParameters | None
) -> CandleParameters:
    """Load parameters from any Hadoop file system; warn and use the defaults if none are given."""
    if config is None:
        log.warning(
            "No parameter file given, using the defaults: %s", DEFAULT_PARAMETERS
        )
        return DEFAULT_PARAMETERS
    if isinstance(config, CandleParameters):
        return config
    return CandleParameters.from_xml(HadoopPath(spark, config).read_bytes())
