"""Candles and market analytics from exchange trades, on Apache Spark."""

import sys

from pyspark import cloudpickle

from wickwork.jobs.candle_job import run_candle_job
from wickwork.operators.candles import build_candles, format_candles, published_candles
from wickwork.operators.trades import as_trades
from wickwork.parameters import CandleParameters, InvalidParameters
from wickwork.sources.candle_files import read_candle_files, write_candle_files
from wickwork.sources.trade_files import read_trade_files

__all__ = [
    "CandleParameters",
    "InvalidParameters",
    "as_trades",
    "build_candles",
    "format_candles",
    "published_candles",
    "read_candle_files",
    "read_trade_files",
    "run_candle_job",
    "write_candle_files",
]

# Pickle task-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
