"""Validate multiple parameter files and build candles for each valid one."""

import logging

from pyspark.sql import DataFrame

from wickwork.operators.configs import build_candles_per_config, resolve_configs
from wickwork.sources.candle_files import write_partitioned_candles
from wickwork.sources.workspace import materialize

log = logging.getLogger(__name__)


def validate_configs(configs: DataFrame) -> DataFrame:
    """Resolve ``(config_name, config_xml)`` rows and log why each invalid file is rejected."""
    resolved = materialize(resolve_configs(configs))
    for rejected in resolved.filter("NOT is_valid").toLocalIterator():
        log.warning(
            "Rejected parameter file %s: %s", rejected.config_name, rejected.problem
        )
    return resolved


def run_configs(trades: DataFrame, configs: DataFrame, output_dir: str) -> DataFrame:
    """Write each valid config's candles under ``config_name=<name>`` in a new folder.

    Invalid configs are logged and skipped. Returns all configs with their validation results.
    """
    resolved = validate_configs(configs)
    write_partitioned_candles(
        build_candles_per_config(trades, resolved), output_dir, "config_name"
    )
    return resolved
