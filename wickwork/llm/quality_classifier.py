"""Document quality classification using logistic regression on hashed word n-grams."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wickwork.llm.linear import (
    MAX_EXAMPLES,
    Features,
    Ftrl,
    LinearModel,
    count_hashes,
    sample_labelled_texts,
)
from wickwork.llm.texts import (
    from_utf8_bytes,
    hash_strings,
    lengths_to_offsets,
    split_words,
    to_utf8_bytes,
)
from wickwork.sources.workspace import cached

_CHAR_CLASSES = {
    b"A": string.ascii_uppercase.encode(),
    b"a": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    b"0": string.digits.encode(),
}
_CHAR_CLASS_TABLE = bytes.maketrans(
    b"".join(_CHAR_CLASSES.values()),
    b"".join(symbol * len(chars) for symbol, chars in _CHAR_CLASSES.items()),
)


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_words: int = 2,
    max_examples: int = MAX_EXAMPLES,
    learner: Ftrl = Ftrl(),
) -> LinearModel:
    """Train a quality classifier on ``labels`` (``doc_id`` and ``label``, where 1 is high quality).

    Training uses at most ``max_examples`` labelled ids, deduplicated by text. Null ids and labels
    are skipped, and conflicting labels are averaged. If no document is labelled, every text scores
    0.5. A document's score depends only on its full text; null is treated as empty.
    """
    with cached(sample_labelled_texts(documents, labels, max_examples)) as examples:
        return learner.fit(examples, partial(word_ngrams, max_words=max_words))


def filter_by_quality_score(
    documents: DataFrame, model: LinearModel, threshold: float = 0.5
) -> DataFrame:
    """Return rows scoring at least ``threshold``, preserving all columns and duplicate rows."""
    return documents.filter(model.score("text") >= threshold)


def word_ngrams(texts: pa.LargeStringArray, max_words: int = 2) -> Features:
    """Extract hashed n-grams of lowercased words and of word shapes, for n up to ``max_words``.

    Shape features generalize to words and languages not seen in training. Each value is the square
    root of the n-gram's relative frequency, so vectors have unit L2 norm regardless of word count.
    """
    words = split_words(texts)
    remaining = words.remaining()
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shape_hashes = hash_strings(_to_word_shapes(words.vocabulary), seed=1)[words.codes]
    is_repeat = (words.codes[1:] == words.codes[:-1]) & (remaining[:-1] > 1)
    shape_hashes[1:][is_repeat] = hash_strings(pa.array(["the same word again"]))

    rows, hashes = [], []
    for n in range(1, max_words + 1):
        is_start = remaining >= n
        rows += [words.rows[is_start]] * 2
        hashes += [
            words.ngrams(word_hashes, n)[is_start],
            words.ngrams(shape_hashes, n)[is_start],
        ]
    rows, feature_indices, counts = count_hashes(
        np.concatenate(rows), np.concatenate(hashes)
    )
    return Features(
        rows, feature_indices, np.sqrt(counts / np.bincount(rows, counts)[rows])
    )


def _to_word_shapes(vocabulary: pa.LargeStringArray) -> pa.LargeStringArray:
    """Collapse runs of uppercase letters, other letters or digits: ``Sale99!!`` becomes ``Aa0!!``."""
    offsets, data = to_utf8_bytes(vocabulary)
    classes = np.frombuffer(data.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8)
    keep_mask = np.ones(len(classes) + 1, bool)
    keep_mask[1:-1] = (classes[1:] != classes[:-1]) | ~np.isin(
        classes[1:], list(b"".join(_CHAR_CLASSES))
    )
    keep_mask[offsets] = True
    return from_utf8_bytes(
        lengths_to_offsets(keep_mask)[offsets], classes[keep_mask[:-1]]
    )
