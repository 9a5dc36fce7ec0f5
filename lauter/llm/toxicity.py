"""Toxicity scoring with a factorization machine over hashed term features.

Terms are lowercased words and their byte prefixes, which act as language-agnostic stems. Each term
is hashed into a fixed-size table of weights and latent factors. The factors capture interactions:
a group mention is neutral alone but informative alongside an insult. The table is pruned only by
regularization. Feature values scale with the square root of relative term frequency, so a long
non-toxic text does not score as toxic through length alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

from lauter.llm.arrays import list_array, row_numbers, struct_array
from lauter.llm.factorization import (
    FEATURES_SCHEMA,
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from lauter.llm.frames import make_text_udf, valid_utf8_text
from lauter.llm.words import Words, count_terms
from lauter.operators.joins import materialize_lookup

_HASH_BITS = 18
_STEM_BYTES = 6


class ToxicityModel(NamedTuple):
    """A toxicity classifier backed by a factorization machine over hashed terms."""

    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that `text` is toxic. The text must not be null."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(self.machine.probability(_extract_features(texts)))

        return make_text_udf(predict_proba, "double", slice_rows=512)(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    max_labels: int = 500_000,
) -> ToxicityModel:
    """Train on the `text` of documents that have a `toxic` value of 0 or 1 in `labels`.

    If there are more than `max_labels` labels, a deterministic uniform sample of at most that size
    is used. The default is small enough to broadcast, so the join does not shuffle the corpus.

    Duplicate texts count once per label, so a text with both labels is an example of each class.
    Labels with a null or unknown id are ignored. With no labels, every text scores 0.
    """
    sampled_labels = materialize_lookup(sample_labels(labels, max_labels))
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    features = make_text_udf(_extract_features, FEATURES_SCHEMA)(valid_utf8_text())
    examples = labelled_docs.select("label", features.alias("features"))
    return ToxicityModel(fit_factorization_machine(examples, 2**_HASH_BITS, training))


def sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Return distinct valid (`doc_id`, `label`) rows, downsampled if they exceed `max_labels`."""
    valid_labels = labels.selectExpr("doc_id", "try_cast(toxic AS int) AS label")
    valid_labels = valid_labels.filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    ).distinct()
    # Filter first, or every task would send a full sample to the task that applies the limit.
    bucket = pmod(xxhash64("doc_id"), max(valid_labels.count(), 1))
    return (
        valid_labels.filter(bucket < max_labels)
        .orderBy(bucket, "doc_id", "label")
        .limit(max_labels)
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed solely from each row's full `text`.

    Null or empty text gets the same score as text with no known terms.
    """
    return docs.withColumn("score", model.score(valid_utf8_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return docs.filter(model.score(valid_utf8_text()) < threshold)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every term, and the word count of each row."""
    words = Words(texts)
    row_idx = row_numbers(words.offsets)
    stemmed_idx = np.flatnonzero(words.lengths > _STEM_BYTES)
    hashes = np.concatenate([words.hashes(), words.hashes(_STEM_BYTES)[stemmed_idx]])
    terms = (hashes >> (64 - _HASH_BITS)).view(np.int64)
    return (
        np.concatenate([row_idx, row_idx[stemmed_idx]]),
        terms,
        np.diff(words.offsets),
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    row_idx, terms, word_counts = _hash_terms(texts)
    bags = count_terms(row_idx, terms, len(texts))
    values = np.sqrt(
        100 * bags.counts / word_counts[row_numbers(bags.offsets)], dtype=np.float32
    )
    return list_array(
        struct_array(feature=bags.terms.astype(np.int32), value=values), bags.offsets
    )
