"""Toxicity of texts, by logistic regression on word n-grams and skip-grams.

The weights are learned with the FTRL-proximal method: every coordinate has its
own learning rate, and an L1 penalty keeps most weights at exactly zero. What
is left is a short table that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moradia.llm.labelled import fold, in_one_task, training_texts
from moradia.llm.text import LETTER_OR_DIGIT, mix, pieces, words

# Labelled documents that the weights are learned from, at most.
TRAINING_DOCUMENTS = 8000
PASSES = 8
RATE, RATE_OFFSET, L1, L2 = 1.0, 1.0, 8.0, 1.0
# Features in fewer than this share of the sample are not learned (at least 3 documents).
LEAST_SHARE = 0.001
# The name of the constant term among the features.
CONSTANT = 0

_TABLE_BITS = 22


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, word pairs and pairs with one word between, with their documents' places.

    Words are runs of letters and digits in lower case.
    """
    hashes, first = words(texts, LETTER_OR_DIGIT)
    document = np.repeat(np.arange(len(texts)), np.diff(first))
    features, owners = [hashes], [document]
    for gap in (1, 2):
        together = document[gap:] == document[:-gap]
        features.append(mix(hashes[:-gap] * np.uint64(3) + mix(hashes[gap:] + np.uint64(gap)))[together])
        owners.append(document[gap:][together])
    return np.concatenate(features), np.concatenate(owners)


def learn(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes and weights, learned from ``texts`` in the order given; the first is the constant."""
    features, owners = [], []
    seen = np.zeros(1 << _TABLE_BITS, np.int32)
    shift = np.uint64(64 - _TABLE_BITS)
    for start in range(0, len(texts), 256):
        found, document = ngrams(pa.array(texts[start : start + 256], pa.string()))
        order = np.lexsort((found, document))
        found, document = found[order], document[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (document[1:] != document[:-1])
        features.append(found[new])
        owners.append(document[new] + start)
        seen += np.bincount((found[new] >> shift).astype(np.int64), minlength=len(seen)).astype(np.int32)
    common = max(3, int(LEAST_SHARE * len(texts)))
    keep = [seen[(f >> shift).astype(np.int64)] >= common for f in features]
    names, place = np.unique(np.concatenate([f[k] for f, k in zip(features, keep)] or [np.zeros(0, np.uint64)]), return_inverse=True)
    bounds = np.searchsorted(np.concatenate([o[k] for o, k in zip(owners, keep)] or [np.zeros(0)]), np.arange(len(texts) + 1))
    # The constant has the last place.
    z, n = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for _ in range(PASSES):
        for i, label in enumerate(labels):
            at = np.append(place[bounds[i] : bounds[i + 1]], len(names))
            weights = ftrl_weights(z[at], n[at])
            slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / RATE * weights
            n[at] += slope**2
    weights = ftrl_weights(z, n)
    used = np.flatnonzero(weights[:-1])
    return np.append(np.uint64(CONSTANT), names[used]), np.append(weights[-1], weights[used])


def ftrl_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights from the sums of adjusted gradients ``z`` and of squared gradients ``n``."""
    return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((RATE_OFFSET + np.sqrt(n)) / RATE + L2))


def fit_toxicity(sample: DataFrame) -> pd.DataFrame:
    """The table of weights (``feature``, ``weight``), learned in one task from a bounded ``sample``.

    ``sample`` has ``doc_id``, ``text`` and ``label``, as ``training_texts`` gives it.
    """

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": pd.Series(dtype=object), "label": pd.Series(dtype=int)}), *frames])
        features, weights = learn(list(rows["text"].fillna("")), rows["label"].to_numpy(int))
        yield pd.DataFrame({"feature": features.astype(np.int64), "weight": weights})

    return in_one_task(sample).mapInPandas(train, "feature long, weight double").toPandas()


def score_toxicity(documents: DataFrame, weights: pd.DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of each row of ``documents``.

    Null and empty texts get the score of a text without known features.
    """
    table = weights[weights["feature"] != CONSTANT].astype({"feature": np.uint64}).sort_values("feature")
    names, values = table["feature"].to_numpy(), table["weight"].to_numpy()
    constant = float(weights.loc[weights["feature"] == CONSTANT, "weight"].sum())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most features are told unknown by a table of their first bits.
        shift = np.uint64(64 - _TABLE_BITS)
        maybe = np.zeros(1 << _TABLE_BITS, bool)
        maybe[(names >> shift).astype(np.int64)] = True
        for piece in pieces(batches, "text"):
            features, owners = ngrams(piece.column("text"))
            known = maybe[(features >> shift).astype(np.int64)]
            found = pd.DataFrame({"owner": owners[known], "feature": features[known]}).drop_duplicates()
            at = np.minimum(np.searchsorted(names, found["feature"]), max(len(names) - 1, 0))
            hit = names[at] == found["feature"] if len(names) else np.zeros(len(found), bool)
            total = constant + np.bincount(found["owner"][hit], values[at[hit]] if len(names) else None, minlength=piece.num_rows)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def classify_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Learns from ``labels`` (``doc_id``, ``toxic``) outside the fold
    ``held_out``, from at most TRAINING_DOCUMENTS rows. Only texts are scored.
    Without labels every score is 0.5.
    """
    weights = fit_toxicity(training_texts(documents, labels, "toxic", folds, held_out, TRAINING_DOCUMENTS))
    return score_toxicity(documents, weights).select(
        "doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
