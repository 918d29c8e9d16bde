"""Logistic regression on hashed text features, trained with follow-the-regularized-leader (FTRL).

Uses the per-coordinate FTRL-Proximal updates from McMahan et al., "Ad Click Prediction: a View
from the Trenches" (2013). Each task trains on one shard of the examples, and the resulting weights
are averaged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from wickwork.llm.texts import chunks, map_texts

SLOT_BITS = 22
MAX_EXAMPLES = 20_000

_BIAS_SLOT = 1 << SLOT_BITS


class Features(NamedTuple):
    """A sparse COO matrix with one row per text, sorted by row, with unique slots in each row."""

    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray


Featurizer = Callable[[pa.LargeStringArray], Features]
Example = tuple[np.ndarray, np.ndarray]


def count_hashes(rows: np.ndarray, hashes: np.ndarray) -> Features:
    """Count occurrences per (row, slot), given each occurrence's row index and 64-bit hash."""
    keys = np.sort((rows << SLOT_BITS) | (hashes >> (64 - SLOT_BITS)).view(np.int64))
    starts = np.flatnonzero(np.diff(keys, prepend=-1) > 0)
    counts = np.diff(starts, append=len(keys))
    keys = keys[starts]
    return Features(keys >> SLOT_BITS, keys & (_BIAS_SLOT - 1), counts)


@dataclass(frozen=True)
class LinearModel:
    """A trained model, stored as its featurizer and non-zero weights."""

    featurize: Featurizer
    slots: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1. Null or empty text is scored on the bias alone."""
        return map_texts(text, self.probabilities, pa.float64())

    def probabilities(self, texts: pa.LargeStringArray) -> pa.Array:
        """Compute `score` for a batch of texts as the sigmoid of their sparse dot products."""
        weights = np.zeros(_BIAS_SLOT + 1, np.float32)
        weights[self.slots] = self.weights
        rows, slots, values = self.featurize(texts)
        margins = np.bincount(rows, weights[slots] * values, len(texts)) + float(
            weights[_BIAS_SLOT]
        )
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer with L1 and L2 regularization.

    The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. Each task holds about
    ``shard_examples`` texts and trains for ``epochs`` epochs, or more if needed to reach
    ``min_updates``. With ``evidence_only``, features are scaled by how confidently they indicate
    label 1, so a text cannot score high just because it contains many neutral words.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.0
    epochs: int = 3
    min_updates: int = 4000
    shard_examples: int = 4000
    evidence_only: bool = False

    def fit(self, examples: DataFrame, featurize: Featurizer) -> LinearModel:
        """Train on distinct texts with a ``label`` from 0 to 1. The input is read twice.

        The model does not depend on row order. With no examples, it scores every text 0.5.
        """
        n_shards = max(1, math.ceil(examples.count() / self.shard_examples))

        def train_shard(shard: pa.Table) -> pa.Table:
            return self._learn_shard(shard, featurize)

        keyed = examples.selectExpr(
            "text", "CAST(label AS DOUBLE)", "xxhash64(text) AS key"
        )
        shards = keyed.withColumn("shard", pmod("key", lit(n_shards))).groupBy("shard")
        shard_weights = shards.applyInArrow(train_shard, "slot BIGINT, weight DOUBLE")
        mean_weight = (F.sum("weight") / n_shards).cast("float")
        averaged = (
            shard_weights.groupBy(col("slot").cast("int")).agg(mean_weight).toArrow()
        )
        return LinearModel(
            featurize, *(column.to_numpy() for column in averaged.columns)
        )

    def follow_the_leader(
        self, examples: list[Example], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run sequential FTRL updates and return ``(slots, weights)`` for the non-zero weights."""
        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        z, n = np.zeros((2, _BIAS_SLOT + 1), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(max(self.epochs, math.ceil(self.min_updates / len(examples)))):
            for i in rng.permutation(len(examples)):
                slots, values = examples[i]
                z_old = z[slots].astype(float)
                n_old = n[slots].astype(float)
                weights = self._leader(z_old, n_old)
                gradient = (
                    0.5 + 0.5 * math.tanh(weights @ values / 2) - labels[i]
                ) * values
                n[slots] = n_new = n_old + gradient**2
                sigma = (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha
                z[slots] = z_old + gradient - sigma * weights
        slots = np.flatnonzero((z > self.l1) | (z < -self.l1))
        return slots, self._leader(z[slots].astype(float), n[slots])

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def _learn_shard(self, shard: pa.Table, featurize: Featurizer) -> pa.Table:
        # Sort the featurized examples rather than the texts to avoid copying the text data.
        order = np.argsort(shard["key"].to_numpy())
        examples = _build_examples(shard["text"], featurize)
        examples, labels = [examples[i] for i in order], shard["label"].to_numpy()[
            order
        ]
        if self.evidence_only:
            scale = _compute_log_odds_lower_bounds(examples, labels)
            scaled = ((slots, values * scale[slots]) for slots, values in examples)
            examples = [
                (slots[values != 0], values[values != 0]) for slots, values in scaled
            ]
        slots, weights = self.follow_the_leader(examples, labels)
        if self.evidence_only:
            weights *= scale[slots]
        return pa.table({"slot": slots, "weight": weights})


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` labelled IDs by hash and return their distinct texts.

    ``labels`` has ``doc_id`` and ``label``. Null IDs and labels are skipped. Conflicting labels for
    the same ID or text are averaged, so duplicates count as a single example.
    """
    mean_label = avg("label").alias("label")
    doc_labels = (
        labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(mean_label)
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.selectExpr("doc_id", "coalesce(text, '') AS text")
    return (
        texts.join(broadcast(sampled_labels), "doc_id").groupBy("text").agg(mean_label)
    )


def _build_examples(texts: pa.ChunkedArray, featurize: Featurizer) -> list[Example]:
    """Return ``(slots, values)`` for each text, with the bias feature prepended."""
    examples = []
    for chunk in chain.from_iterable(map(chunks, texts.chunks)):
        rows, slots, values = featurize(chunk)
        starts = np.searchsorted(rows, np.arange(len(chunk)))
        split_indices = (starts + np.arange(len(chunk)))[1:]
        slots = np.split(
            np.insert(slots.astype(np.int32), starts, _BIAS_SLOT), split_indices
        )
        values = np.split(
            np.insert(values.astype(np.float32), starts, 1), split_indices
        )
        examples += zip(slots, values, strict=True)
    return examples


def _compute_log_odds_lower_bounds(
    examples: list[Example], labels: np.ndarray
) -> np.ndarray:
    """Return each slot's log odds ratio for label 1 minus two standard errors, floored at 0."""
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    n_pos = np.full(_BIAS_SLOT + 1, prior, np.float32)
    n_neg = np.full(_BIAS_SLOT + 1, 1 - prior, np.float32)
    for (slots, _), label in zip(examples, labels.tolist(), strict=True):
        n_pos[slots] += label
        n_neg[slots] += 1 - label
    log_odds_ratio = np.log(n_pos / n_neg) + math.log((1 - prior) / prior)
    lower_bounds = np.maximum(log_odds_ratio - 2 * np.sqrt(1 / n_pos + 1 / n_neg), 0)
    lower_bounds[_BIAS_SLOT] = 1
    return lower_bounds
