"""Read, parse and restore trade CSV files.

Files are UTF-8 encoded. Blank lines are skipped, and the first non-blank line is dropped as the
header regardless of its contents. Fields are mapped by position and extra fields are ignored.
Empty, missing or malformed fields become null without affecting the rest of the row.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, size
from pyspark.sql.streaming import DataStreamReader

from wickwork.functions.clock import parse_timestamp
from wickwork.functions.text import (
    get_csv_field,
    parse_integer,
    parse_price,
    percent_decode,
    split_csv,
)
from wickwork.sources.named_files import write_named_files
from wickwork.sources.tables import TRADE_FIELDS

_LINES_PER_SECTION = 100_000


def read_trade_files(spark: SparkSession, path: str) -> DataFrame:
    """Read typed trades from a file, folder or glob. Fail fast if the path matches nothing."""
    return parse_trade_lines(_filter_data_lines(spark.read.text(str(path)))).selectExpr(
        *TRADE_FIELDS
    )


def stream_trade_files(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    *,
    by_name: bool = False,
) -> DataFrame:
    """Stream parsed lines from files arriving in a folder, including the source ``file_name``.

    Files are identified by full path, or by file name only if ``by_name`` is set.
    """
    raw_df = (
        create_file_stream_reader(spark, files_per_batch)
        .options(fileNameOnly=by_name)
        .text(str(folder))
    )
    file_name = percent_decode("_metadata.file_name").alias("file_name")
    return parse_trade_lines(_filter_data_lines(raw_df, file_name))


def parse_trade_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the eight typed trade columns and add its field count, ``n_fields``."""
    raw_fields_df = lines_df.withColumn(
        "fields", _evaluate_once(split_csv("line_text"))
    ).withColumns(
        {
            name: get_csv_field("fields", index)
            for index, name in enumerate(TRADE_FIELDS)
        }
    )
    typed_df = raw_fields_df.withColumn(
        "moment", _evaluate_once(parse_timestamp("moment"))
    ).withColumns(
        {
            "deal_id": parse_integer("deal_id"),
            "price": parse_price("price"),
            "volume": parse_integer("volume", "INT"),
            "open_pos": parse_integer("open_pos", "INT"),
            "n_fields": size("fields"),
        }
    )
    return typed_df.drop("fields")


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive stream reader that processes each file once, regardless of its age."""
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def restore_trade_files(lines_df: DataFrame, folder: str) -> int:
    """Restore files from archived ``(file_name, line_no, line_text)`` rows; return the file count."""
    sectioned_df = lines_df.selectExpr(
        "file_name AS name",
        f"lpad(CAST(line_no DIV {_LINES_PER_SECTION} AS STRING), 14, '0') AS section",
        "line_no AS position",
        "line_text AS line",
    )
    return write_named_files(sectioned_df, folder)


def _filter_data_lines(raw_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Drop blank lines and headers, and return the remaining lines as ``line_text``.

    Spark's CSV reader would also skip lines containing only tabs or control characters, and fail
    the job on a line with too many commas. The text reader avoids both problems but provides no
    line numbers, so the header is identified as the first non-blank line of a file's first split.
    """
    lines_df = raw_df.filter("trim(value) != ''").select(
        expr("make_valid_utf8(value) AS line_text"),
        *extra_cols,
        expr(
            "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0) AS head"
        ),
    )
    return lines_df.mapInArrow(_drop_headers, lines_df.drop("head").schema.toNullable())


def _drop_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    previous_marker = 0
    for batch in batches:
        split_markers = np.append(previous_marker, batch["head"].to_numpy())
        is_header = (split_markers[1:] != split_markers[:-1]) & (split_markers[1:] != 0)
        previous_marker = split_markers[-1]
        lines = batch.drop_columns("head")
        yield lines.filter(~is_header) if is_header.any() else lines


def _evaluate_once(column: Column) -> Column:
    # Use explode as a predicate pushdown barrier. Otherwise Spark would push downstream filters
    # below the projection and re-evaluate the expression in every comparison.
    return explode(array(column))
