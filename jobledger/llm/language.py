"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its character runs of two to four bytes inside
words; a linear layer turns the mean into a probability for each language. Both are trained
by stochastic gradient descent on a bounded sample. Because everything before the softmax is
linear, scoring needs only one small table of per-subword class scores, whatever the length
of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from jobledger.llm.text_arrays import LOWER, mix, slices
from jobledger.llm.training import bounded_sample

UNKNOWN = "und"
BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 4
#: Share of right answers on the calibration rows that rejection may cost.
REJECTED_SHARE = 0.01

_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 0 for b in range(256)], np.uint32)[LOWER]


def _subwords(data: np.ndarray, offsets: np.ndarray):
    """(first byte, bucket) of every run of two to four bytes within a word and its edges."""
    letters = _LETTERS[data]
    padded = np.concatenate([letters, np.zeros(4, np.uint32)])
    ends = np.repeat(offsets[1:], np.diff(offsets))
    at = np.arange(len(data))
    for size in (2, 3, 4):
        value, inner = np.full(len(data), size, np.uint64), np.ones(len(data), bool)
        for step in range(size):
            part = padded[step : step + len(data)]
            value = value << np.uint64(8) | part
            if 0 < step < size - 1:
                inner &= part > 0
        kept = np.flatnonzero(inner & (at + size <= ends) & ((value & np.uint64(0xFFFF)) > 0))
        yield kept, (mix(value[kept]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Class scores of every subword bucket, with temperature and rejection threshold."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums, counts = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for at, buckets in _subwords(data, offsets):
            bounds = np.searchsorted(at, offsets)
            counts += np.diff(bounds)
            for label in range(len(self.languages)):
                total = np.concatenate([[0.0], np.cumsum(self.scores[label][buckets])])
                sums[:, label] += total[bounds[1:]] - total[bounds[:-1]]
        return sums / np.maximum(counts, 1)[:, None] + self.bias

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _softmax(self.logits(data, offsets) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets and their shares for each text."""
    out = []
    for _, _, data, offsets in slices(texts):
        parts = list(_subwords(data, offsets))
        for a, b in zip(offsets[:-1], offsets[1:]):
            own = np.concatenate([buckets[slice(*np.searchsorted(at, [a, b]))] for at, buckets in parts])
            buckets, counts = np.unique(own, return_counts=True)
            out.append((buckets, counts / max(1, len(own))))
    return out


def train_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", most_rows: int = 8000
) -> LanguageModel:
    """Fits a model on about ``most_rows`` rows with a text and a label.

    One row in five is kept from the gradient steps; on these the temperature and the
    rejection threshold are chosen. Raises ``ValueError`` if no row has text and label.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")
    ).where("text is not null and label is not null")
    sample = bounded_sample(rows, "id", most_rows)
    if not len(sample):
        raise ValueError("there is no labelled text to learn from")
    names, labels = np.unique(np.array(sample["label"].to_pylist()), return_inverse=True)
    bags = _bags(sample["text"].combine_chunks())
    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    fitted = np.array([n for n in range(len(bags)) if n % 5 or len(bags) < 5])
    steps = EPOCHS * len(fitted)
    for step, n in enumerate(np.concatenate([rng.permutation(fitted) for _ in range(EPOCHS)])):
        buckets, shares = bags[n]
        rate = 0.5 * (1 - step / steps) + 0.01
        mean = shares.astype(np.float32) @ embeddings[buckets]
        error = _softmax(mean @ weights + bias)
        error[labels[n]] -= 1
        back = weights @ error
        weights -= rate * np.outer(mean, error)
        bias -= 0.1 * rate * error
        embeddings[buckets] -= (rate * 20 * shares[:, None] * back).astype(np.float32)
    model = LanguageModel(names.tolist(), np.ascontiguousarray((embeddings @ weights).T), bias)
    held = [n for n in range(len(bags)) if n % 5 == 0]
    logits = np.array([model.scores[:, bags[n][0]] @ bags[n][1] + bias for n in held])
    return _calibrated(model, logits, labels[held])


def _calibrated(model: LanguageModel, logits: np.ndarray, labels: np.ndarray) -> LanguageModel:
    def loss(temperature: float) -> float:
        return -np.log(_softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-9).mean()

    model.temperature = min(np.geomspace(0.05, 20, 60), key=loss)
    best = _softmax(logits / model.temperature)
    right = best.argmax(axis=1) == labels
    if right.any():
        model.least_score = float(np.quantile(best.max(axis=1)[right], REJECTED_SHARE))
    return model


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for every row of ``docs``.

    Whole texts are read. ``rejected`` marks scores below the model's calibrated threshold.
    A text that is null or has no letter is ``und`` with score 0 and counts as rejected.
    """
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch["text"]):
                found = shared.value.probabilities(data, offsets)
                plain = np.concatenate([[0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122))])
                known = plain[offsets[1:]] > plain[offsets[:-1]]
                for n in np.flatnonzero(~known & (np.diff(offsets) > 0)):
                    known[n] = any(map(str.isalpha, data[offsets[n] : offsets[n + 1]].tobytes().decode()))
                score = np.where(known, found.max(axis=1), 0.0)
                names = np.array([*shared.value.languages, UNKNOWN], object)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first:end],
                        pa.array(names[np.where(known, found.argmax(axis=1), -1)], pa.string()),
                        pa.array(score),
                        pa.array(~known | (score < shared.value.least_score)),
                    ],
                    ["doc_id", "lang_pred", "score", "rejected"],
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
