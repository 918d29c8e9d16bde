"""Synthetic documents for tests."""

import random
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = """text_key key words seed at score label size digest length start ids offset outline
    count rank first shard sequence_id secrets scan counts limits document listed""".split()

_VOCABULARY_RNG = random.Random(0)
VOCABULARY = [
    "".join(
        _VOCABULARY_RNG.choices(string.ascii_lowercase, k=_VOCABULARY_RNG.randint(3, 8))
    )
    for _ in range(3000)
]


def generate_text(n_words: int, seed: object) -> str:
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=n_words))


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Return the text with the words at the given positions replaced by new ones."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable, clashing: bool = False) -> DataFrame:
    """Build a DataFrame from texts, ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    records = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    ids, texts, langs, sources = (
        [(*row, "en", "web")[i] for row in records] for i in range(4)
    )
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs, pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(records), pa.string())
        for name in CONFLICTING_COLUMNS
        if clashing
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicate rows and a duplicate id."""
    duplicate_row = (5, generate_text(60, "twice"), "en", "web")
    return [
        (1, None, None, None),
        (2, "", "en", None),
        (3, " \n\t ", None, "web"),
        (4, generate_text(400_000, "long"), "en", "web"),
        duplicate_row,
        duplicate_row,
        (5, generate_text(70, "same id"), "en", "web"),
        (None, generate_text(80, "no id"), None, None),
        (-7, "Ünï cödé 漢字 🙂 \x00 text", "zh", "web"),
    ]


def listed(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
