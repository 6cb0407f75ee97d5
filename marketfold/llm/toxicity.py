"""Toxicity of texts: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Only the n-grams that labelled texts tie to a class most surely carry weight, so that long harmless
texts do not add up to a high score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfold.llm.worker import text_slices
from marketfold.session import materialize, to_pandas

SIZES = (4, 5, 6)
BUCKET_BITS = 20
MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 1024
TRAINING_TASKS = 8

# Bytes as the n-grams see them: ASCII capitals in lower case, line ends and tabs as spaces.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32


@dataclass(frozen=True)
class Model:
    """``weight`` and ``slot`` of each n-gram bucket (slot -1: not a feature), and the bias."""

    slot: np.ndarray
    weights: np.ndarray
    bias: float


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Where each text begins in the joined bytes, and for each size the bucket of the n-gram at each
    byte. Spaces around every text keep n-grams from reaching into the next."""
    gap = b" " * SIZES[-1]
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    starts = np.cumsum([0, *(len(e) + len(gap) for e in encoded[:-1])])
    raw = _PLAIN[np.frombuffer(gap + gap.join(encoded) + gap, np.uint8)].astype(np.uint64)

    def buckets() -> Iterator[np.ndarray]:
        state = np.zeros(len(raw), np.uint64)
        for size in range(SIZES[-1]):
            state = state[: len(raw) - size] * np.uint64(0x100000001B3) + raw[size:]
            if size + 1 in SIZES:
                yield ((state ^ state >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15 + 2 * size)
                       >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            state = state[:-1] if size + 1 < SIZES[-1] else state

    return starts, buckets()


def features_of(texts: list[str | None], slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs: the distinct features of each text."""
    starts, each = ngrams(texts)
    found = []
    for buckets in each:
        slots = slot[buckets]
        at = np.flatnonzero(slots >= 0)
        found.append(np.searchsorted(starts, at, side="right").clip(1) * np.int64(MAX_FEATURES) - MAX_FEATURES + slots[at])
    pairs = np.unique(np.concatenate(found))
    return pairs // MAX_FEATURES, pairs % MAX_FEATURES


def fit(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Train on ``text`` and ``label`` (1 or 0; other rows are left out).

    About ``max_rows`` rows are used at most, drawn by a hash of the text; that bounds what the driver gathers:
    one count vector per task, then one row of feature bits per text. Without rows of both classes, every
    text scores the share of label 1, or 0.5 without any rows.
    """
    rows = labelled.where("label in (0, 1)").select("text", F.col("label").cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    sample = materialize(drawn.repartition(TRAINING_TASKS), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BUCKET_BITS), np.uint16)
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label, np.unique(np.concatenate(list(ngrams([text])[1])))] += 1
        yield pa.RecordBatch.from_pydict({"seen": [seen.tobytes()]})

    vectors = to_pandas(sample.select("text", "label").mapInArrow(count, "seen binary"))["seen"]
    clean, toxic = sum((np.frombuffer(v, np.uint16).reshape(2, -1).astype(np.float64) for v in vectors),
                       np.zeros((2, 1 << BUCKET_BITS)))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    slot = np.full(1 << BUCKET_BITS, -1, np.int32)
    if not n_clean or not n_toxic:
        share = min(max((n_toxic + 1e-3) / (n_clean + n_toxic + 2e-3), 1e-3), 1 - 1e-3)
        return Model(slot, np.zeros(MAX_FEATURES, np.float32), float(np.log(share / (1 - share))))
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    sureness = np.abs(ratio) / np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    chosen = np.argsort(-sureness, kind="stable")[:MAX_FEATURES]
    slot[chosen] = np.arange(MAX_FEATURES)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                bits = np.zeros((part.num_rows, MAX_FEATURES), bool)
                bits[features_of(part.column(0).to_pylist(), slot)] = True
                yield pa.RecordBatch.from_pydict({"bits": [np.packbits(b).tobytes() for b in bits], "label": part.column(1)})

    marked = to_pandas(sample.select("text", "label").mapInArrow(mark, "bits binary, label int"))
    x = np.unpackbits(np.frombuffer(b"".join(marked["bits"]), np.uint8)).reshape(-1, MAX_FEATURES).astype(np.float32)
    scale = ratio[chosen].astype(np.float32)
    weights, bias = logistic(x * scale, marked["label"].to_numpy(np.float32))
    return Model(slot, weights * scale, bias)


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression with an L2 penalty, by accelerated gradient steps."""
    weights = ahead = np.zeros(x.shape[1], np.float32)
    bias = bias_ahead = float(np.log(y.mean() / (1 - y.mean())))
    rate = 4 / max(float(np.square(x).sum(1).mean()) + 1, 1)
    for k in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead + bias_ahead, -30, 30))) - y
        new, new_bias = ahead - rate * (x.T @ error / len(y) + penalty * ahead), bias_ahead - rate * float(error.mean())
        ahead = new + k / (k + 3) * (new - weights)
        bias_ahead = new_bias + k / (k + 3) * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``: how likely each text has label 1, from 0 to 1. A null or empty text has no features
    and gets the score of such texts. All rows and columns are kept; a column called ``out`` is replaced."""
    @F.pandas_udf("double")
    def likelihood(texts: pd.Series) -> pd.Series:
        scores = np.full(len(texts), model.bias)
        batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.large_string())})
        at = 0
        for part in text_slices(batch):
            row, feature = features_of(part.column(0).to_pylist(), model.slot)
            np.add.at(scores, at + row, model.weights[feature])
            at += part.num_rows
        return pd.Series(1 / (1 + np.exp(-np.clip(scores, -30, 30))))

    return docs.withColumn(out, likelihood(F.coalesce(text, F.lit(""))))


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a row is kept from training, by the crc32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
