"""Quality of documents, from a linear-chain model of their lines.

A conditional random field labels every line good or bad. A line's evidence is
its own measures and those of the lines before and after it; the chain adds how
likely good and bad lines follow each other. The forward-backward method gives
each line's probability of being good, and a document's score is their mean,
weighted by the lines' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moradia.llm.labelled import fold, in_one_task, training_texts
from moradia.llm.text import LETTER_OR_DIGIT, SPACE, byte_class, flatten, pieces, runs, span_hashes

# Labelled documents that the model is learned from, at most.
TRAINING_DOCUMENTS = 4000
STEPS, STEP_SIZE, SHRINKAGE = 150, 0.1, 1e-3
# Lines of a long document that are worked through one after the other, beside its other lines.
SECTION_LINES = 64

_NOT_LINE_END = ~byte_class(b"\n\r")
# Shares of a line's bytes that are measured: upper case, digits, marks of
# ordinary punctuation, other marks, white space and bytes of non-ASCII letters.
_SHARES = np.stack(
    [
        byte_class(bytes(range(65, 91))),
        byte_class(b"0123456789"),
        byte_class(b".,;:'\"-()?"),
        byte_class(b"!#$%&*+/<=>@[\\]^_`{|}~"),
        SPACE,
        byte_class(bytes(range(128, 256))),
    ]
)
MEASURES = len(_SHARES) + 5


def measure_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of all non-empty lines, their lengths in bytes, and where each text's lines start.

    Besides shares of kinds of bytes: length, word length, how often a word
    equals the one before it, the share of ordinary words, and whether the
    line repeats the one before.
    """
    flat, bounds = flatten(texts)
    starts, ends = runs(_NOT_LINE_END[flat], bounds)
    first = np.searchsorted(starts, bounds)
    n, lengths = len(starts), ends - starts
    if not n:
        return np.zeros((0, MEASURES)), lengths, first
    shares = [np.add.reduceat(share[flat], starts, dtype=np.int64) / lengths for share in _SHARES]
    word_starts, word_ends = runs(~SPACE[flat], bounds)
    hashes = span_hashes(flat, word_starts, word_ends)
    line = np.searchsorted(starts, word_starts, "right") - 1
    words = np.maximum(np.bincount(line, minlength=n), 1)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    plain = LETTER_OR_DIGIT[flat[word_starts]] & LETTER_OR_DIGIT[flat[np.maximum(word_ends - 2, word_starts)]]
    whole = span_hashes(flat, starts, ends)
    repeated = np.zeros(n)
    repeated[1:] = whole[1:] == whole[:-1]
    measures = [
        *shares,
        np.log1p(lengths) / 5,
        np.log1p(np.bincount(line, word_ends - word_starts, minlength=n) / words),
        np.bincount(line, again, minlength=n) / words,
        np.bincount(line, plain, minlength=n) / words,
        repeated,
    ]
    return np.stack(measures, axis=1), lengths, first


def with_neighbours(measures: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's measures, those of the lines before and after it in its text, and a constant."""
    before, after = np.zeros_like(measures), np.zeros_like(measures)
    before[1:], after[:-1] = measures[:-1], measures[1:]
    inner = first[first < len(measures)]
    before[inner] = 0
    after[first[first > 0] - 1] = 0
    return np.concatenate([measures, before, after, np.ones((len(measures), 1))], axis=1)


def chain_marginals(evidence: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each move between states.

    ``evidence`` is each line's log odds of being good, ``moves`` the 2 x 2
    scores of a line's state (row) followed by the next one's (column); 1 is
    good. ``first`` says where each chain starts, and the end of the last. Chains
    are worked through in sections that run side by side; what a section passes on
    to its neighbours is found first.
    """
    odds = np.clip(evidence, -30, 30)
    emit = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], axis=1)
    step = np.exp(moves - moves.max())
    sections = -(-np.diff(first) // SECTION_LINES)
    place = np.arange(sections.sum()) - np.repeat(np.cumsum(sections) - sections, sections)
    starts = np.repeat(first[:-1], sections) + place * SECTION_LINES
    counts = np.minimum(np.repeat(first[1:], sections) - starts, SECTION_LINES)
    before, after = _passed_on(emit, step, starts, counts, place, np.flatnonzero(np.repeat(sections, sections) > 1))

    forward, backward = np.ones_like(emit), np.ones_like(emit)
    order = np.argsort(-counts, kind="stable")
    for t in range(counts.max(initial=0)):
        side = order[: np.searchsorted(-counts[order], -t, "left")]
        at = starts[side] + t
        forward[at] = _shares_of(before[side] * emit[at])
        before[side] = forward[at] @ step
        at = starts[side] + counts[side] - 1 - t
        backward[at] = _shares_of(after[side])
        after[side] = (emit[at] * backward[at]) @ step.T

    good = _shares_of(forward * backward)[:, 1]
    followed = np.ones(len(emit), bool)
    followed[first[1:][np.diff(first) > 0] - 1] = False
    line = np.flatnonzero(followed)
    pair = forward[line, :, None] * step * (emit[line + 1] * backward[line + 1])[:, None, :]
    return good, (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def _shares_of(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


def _passed_on(
    emit: np.ndarray, step: np.ndarray, starts: np.ndarray, counts: np.ndarray, place: np.ndarray, several: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the states of each section's first line by the lines before, and of its last line by those after.

    ``several`` are the sections of chains with more than one, and ``place`` is
    a section's place in its chain. A section's lines act on what it passes on
    like one 2 x 2 matrix, so a chain is walked section by section.
    """
    before, after = np.ones((len(starts), 2)), np.ones((len(starts), 2))
    if not len(several):
        return before, after
    acts = emit[starts][:, :, None] * np.eye(2)
    for t in range(1, counts[several].max()):
        longer = several[counts[several] > t]
        product = acts[longer] @ step * emit[starts[longer] + t][:, None, :]
        acts[longer] = product / product.sum(axis=(1, 2), keepdims=True)
    by_place = several[np.argsort(place[several], kind="stable")]
    later = np.split(by_place, np.flatnonzero(np.diff(place[by_place])) + 1)[1:]
    for side in later:
        before[side] = _shares_of(np.einsum("ni,nij->nj", before[side - 1], acts[side - 1]) @ step)
    for side in reversed(later):
        after[side - 1] = _shares_of(np.einsum("nij,nj->ni", acts[side], after[side]) @ step.T)
    return before, after


def learn(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the lines' evidence and scores of moves, by gradient ascent.

    All lines of a document take its label, since lines have none of their own.
    """
    parts, targets, bounds = [np.zeros((0, 3 * MEASURES + 1))], [], [0]
    for start in range(0, len(texts), 256):
        measures, _, first = measure_lines(pa.array(texts[start : start + 256], pa.string()))
        parts.append(with_neighbours(measures, first))
        for label, a, b in zip(labels[start:], first[:-1], first[1:]):
            targets += [label] * (b - a)
            bounds += [bounds[-1] + b - a] if b > a else []
    lines, target, first = np.concatenate(parts), np.asarray(targets, float), np.asarray(bounds)
    weights, moves = np.zeros(lines.shape[1]), np.zeros((2, 2))
    if not len(lines):
        return weights, moves
    centre, scale = lines.mean(axis=0), lines.std(axis=0) + 1e-6
    centre[-1], scale[-1] = 0, 1
    lines = (lines - centre) / scale
    follows = np.ones(len(lines), bool)
    follows[first[:-1]] = False
    seen = np.bincount((2 * np.roll(target, 1) + target)[follows].astype(int), minlength=4).reshape(2, 2)
    theta = np.zeros(len(weights) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        good, expected = chain_marginals(lines @ theta[:-4], theta[-4:].reshape(2, 2), first)
        slope = np.concatenate([lines.T @ (target - good), (seen - expected).ravel()]) / len(lines) - SHRINKAGE * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += STEP_SIZE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = theta[:-4] / scale
    weights[-1] -= weights[:-1] @ centre[:-1]
    return weights, theta[-4:].reshape(2, 2)


def fit_quality(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The model, learned in one task from a bounded ``sample`` with ``doc_id``, ``text`` and ``label``."""

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": pd.Series(dtype=object), "label": pd.Series(dtype=int)}), *frames])
        weights, moves = learn(list(rows["text"].fillna("")), rows["label"].to_numpy(int))
        yield pd.DataFrame({"weights": [weights], "moves": [moves.ravel()]})

    row = in_one_task(sample).mapInPandas(train, "weights array<double>, moves array<double>").first()
    if row is None:
        return np.zeros(3 * MEASURES + 1), np.zeros((2, 2))
    return np.asarray(row["weights"]), np.asarray(row["moves"]).reshape(2, 2)


def score_quality(documents: DataFrame, weights: np.ndarray, moves: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each row of ``documents``.

    Null texts and texts without a line score 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            measures, lengths, first = measure_lines(piece.column("text"))
            good, _ = chain_marginals(with_neighbours(measures, first) @ weights, moves, first)
            document = np.repeat(np.arange(piece.num_rows), np.diff(first))
            total = np.bincount(document, lengths, minlength=piece.num_rows)
            scores = np.bincount(document, good * lengths, minlength=piece.num_rows) / np.maximum(total, 1)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.clip(scores, 0, 1))], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def classify_quality(documents: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and ``predicted``.

    Learns from ``labels`` (``doc_id``, ``quality``) outside the fold
    ``held_out``, from at most TRAINING_DOCUMENTS rows. Only texts are scored, in
    full. Without labels every text with a line scores 0.5; null and empty texts
    score 0. Repeated rows each get their row, and empty tables give none.
    """
    weights, moves = fit_quality(training_texts(documents, labels, "quality", folds, held_out, TRAINING_DOCUMENTS))
    return score_quality(documents, weights, moves).select(
        "doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
