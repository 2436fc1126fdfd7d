"""Text quality classifier: naive Bayes features in a linear support vector machine.

A document is the set of its hashed n-grams: words, and runs of one to three word shapes
(case, punctuation, digits, length, repetition of the word before). Each n-gram's indicator
is scaled by the log ratio of its frequency in good and bad documents, and a hinge-loss model
is fitted on these by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from jobledger.llm.text_arrays import NOT_SPACE, gram_hashes, mix, slices, split_words, word_hashes
from jobledger.llm.training import bounded_sample

FEATURE_BITS = 18
COST = 1.0
EPOCHS = 15

_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])


def _shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A small number for the look of each word."""

    def share(table: np.ndarray) -> np.ndarray:
        """0 for none of the word's bytes, 1 for some, 2 for more than half."""
        total = np.concatenate([[0], np.cumsum(table[data])])
        count = total[ends] - total[starts]
        return (count > 0).astype(np.uint64) + (2 * count > ends - starts)

    again = np.zeros(len(starts), np.uint64)
    again[1:] = hashes[1:] == hashes[:-1]
    last = data[ends - 1] if len(ends) else np.zeros(0, np.uint8)
    last = np.where(_LETTER[last], 0, last).astype(np.uint64)
    size = np.minimum(np.log2(np.maximum(ends - starts, 1)), 6).astype(np.uint64)
    out = last
    for part, values in ((share(_UPPER), 3), (share(_LETTER), 3), (share(_DIGIT), 3), (again, 2), (size, 7)):
        out = out * np.uint64(values) + part
    return out


def features(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct feature numbers of each text."""
    starts, ends, firsts = split_words(data, offsets, NOT_SPACE)
    hashes = word_hashes(data, starts, ends)
    shapes = mix(_shapes(data, starts, ends, hashes))
    doc = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    keys = []
    for kind, grams, size in ((1, hashes, 1), *((n + 1, gram_hashes(shapes, n), n) for n in (1, 2, 3))):
        own = doc[: len(grams)]
        whole = own == doc[size - 1 :]
        buckets = mix(grams[whole] + np.uint64(kind)) >> np.uint64(64 - FEATURE_BITS)
        keys.append(own[whole] << FEATURE_BITS | buckets.astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    bounds = np.searchsorted(keys, np.arange(len(firsts)) << FEATURE_BITS)
    return np.split(keys & ((1 << FEATURE_BITS) - 1), bounds[1:-1])


@dataclass
class QualityModel:
    """Weight of each feature, and the line that turns a margin into a probability."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, own: np.ndarray) -> float:
        scaled = self.ratios[own]
        return float(self.weights[own] @ scaled) / max(1e-9, float(np.sqrt(scaled @ scaled))) + self.bias

    def score(self, own: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(own) + self.shift, -30, 30))))


def _log_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    counts = np.ones((2, 1 << FEATURE_BITS))
    for own, label in zip(rows, good):
        counts[int(label), own] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def _fit_hinge(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Dual coordinate descent; both classes weigh the same in total."""
    rng = np.random.default_rng(11)
    weights, bias = np.zeros(len(ratios)), 0.0
    signs = np.where(good, 1.0, -1.0)
    share = max(1, int(good.sum())), max(1, int((~good).sum()))
    caps = COST * len(rows) / 2 / np.where(good, *share)
    scaled = [ratios[own] / max(1e-9, np.linalg.norm(ratios[own])) for own in rows]
    alphas = np.zeros(len(rows))
    for _ in range(EPOCHS):
        for n in rng.permutation(len(rows)):
            slope = signs[n] * (weights[rows[n]] @ scaled[n] + bias) - 1
            after = min(max(alphas[n] - slope / 2, 0.0), caps[n])
            if after != alphas[n]:
                step = (after - alphas[n]) * signs[n]
                weights[rows[n]] += step * scaled[n]
                bias += step
                alphas[n] = after
    return weights, bias


def _fit_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the margin, with smoothed targets."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x, line = np.stack([margins, np.ones(len(margins))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (line - [1, 0])), -5, 5)
    return max(float(line[0]), 1e-3), float(line[1])


def train_quality_model(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    most_rows: int = 10_000,
) -> QualityModel:
    """Fits a model on about ``most_rows`` rows labelled 1 (good) or 0 (bad).

    One row in five is kept from the fit and calibrates the scores. Null texts count as
    empty. Raises ``ValueError`` unless both labels occur.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), (F.col(label_col) == 1).alias("good")
    ).where("good is not null")
    sample = bounded_sample(rows, "id", most_rows)
    good = np.array(sample["good"].to_pylist(), bool)
    if good.all() or not good.any():
        raise ValueError("both good and bad documents are needed to learn from")
    texts = sample["text"].combine_chunks()
    found = [own for _, _, data, offsets in slices(texts) for own in features(data, offsets)]
    held = np.arange(len(found)) % 5 == 0
    if len({*good[held]}) < 2 or len({*good[~held]}) < 2:
        held[:] = False
    fitted = [own for own, out in zip(found, held) if not out]
    ratios = _log_ratios(fitted, good[~held])
    model = QualityModel(ratios, *_fit_hinge(fitted, good[~held], ratios))
    used = held if held.any() else ~held
    margins = np.array([model.margin(own) for own, use in zip(found, used) if use])
    model.slope, model.shift = _fit_line(margins, good[used])
    return model


def _scored(model, texts: pa.Array) -> Iterator[float]:
    for _, _, data, offsets in slices(texts):
        yield from map(model.value.score, features(data, offsets))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs``.

    Whole texts are read; null texts count as empty, and texts without words get the score of
    the model's bias alone.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scored(shared, batch["text"]), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, least_score: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least_score``, all columns as they are."""
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([score >= least_score for score in _scored(shared, batch.column(at))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
