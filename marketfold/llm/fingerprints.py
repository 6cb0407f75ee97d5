"""Similarity digests of documents: improbable byte windows, kept in a chain of Bloom filters.

A window is the rarer, the more information its byte pairs carry under the statistics of all documents.
The rarest window of each neighbourhood is a feature; equal stretches of two texts give equal features.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.llm.worker import text_slices
from marketfold.session import to_pandas

WINDOW = 8
# A feature is the rarest of 2 ** STEPS windows in a row. This is the same for all texts, so that near copies
# of any length share their features.
STEPS = 3
FILTER_BYTES = 256
FILTER_FEATURES = 128
HASHES = 5
_MIX = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(WINDOW)], np.uint64)


def pair_information(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Bits of information of each of the 65,536 byte pairs, from their counts in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for part in text_slices(batch):
                data = "".join(t or "" for t in part.column(0).to_pylist()).encode()
                raw = np.frombuffer(data, np.uint8).astype(np.uint16)
                total += np.bincount(raw[:-1] << 8 | raw[1:], minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield from pa.table({"pair": seen, "n": total[seen]}).to_batches()

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "pair long, n long")
    table = to_pandas(counts.groupBy("pair").agg(F.sum("n").alias("n")))
    total = np.ones(1 << 16)
    total[table["pair"].to_numpy(np.int64)] += table["n"].to_numpy(np.float64)
    return (np.log2(total.sum()) - np.log2(total)).astype(np.float32)


def rarest_ahead(rarity: np.ndarray, steps: int) -> np.ndarray:
    """For each window, whether none of the next 2 ** ``steps`` - 1 windows is rarer."""
    highest = np.concatenate([rarity, np.full((1 << steps) - 1, -1)])
    for step in range(steps):
        highest = np.maximum(highest[: -(1 << step)], highest[1 << step:])
    return rarity == highest


def features(text: str, information: np.ndarray) -> np.ndarray:
    """Distinct hashes of the improbable windows of a text, in order; a text shorter than a window is
    one feature itself."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if len(raw) < WINDOW:
        return np.array([np.sum((raw + np.uint64(1)) * _MIX[: len(raw)])], np.uint64)[: len(raw)]
    pairs = information[raw[:-1].astype(np.uint16) << 8 | raw[1:]]
    sums = np.concatenate([[0], np.cumsum((pairs * 1024).astype(np.int64))])
    rarity = sums[WINDOW - 1:] - sums[: len(sums) - WINDOW + 1]
    chosen = np.flatnonzero(rarest_ahead(rarity, STEPS) | rarest_ahead(rarity[::-1], STEPS)[::-1])
    windows = np.lib.stride_tricks.sliding_window_view(raw, WINDOW)[chosen]
    hashes = (windows + np.uint64(1)) @ _MIX
    hashes ^= hashes >> np.uint64(29)
    return hashes[np.sort(np.unique(hashes, return_index=True)[1])]


def fingerprint(text: str, information: np.ndarray) -> list[np.ndarray]:
    """Bloom filters (as bits) of the features of a text, each filled before the next one begins."""
    found = features(text, information)
    filters = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BYTES * 8), bool)
    row = np.arange(len(found)) // FILTER_FEATURES
    for k in range(HASHES):
        filters[row, (found * np.uint64(2 * k + 0x632BE59BD9B4E019) >> np.uint64(40)) % np.uint64(FILTER_BYTES * 8)] = True
    return list(filters)


def written(filters: list[np.ndarray]) -> str:
    """A fingerprint as text."""
    return ".".join(base64.b64encode(np.packbits(bits)).decode() for bits in filters)


def likeness(a: list[np.ndarray], b: list[np.ndarray]) -> float:
    """How much of the smaller fingerprint is in the other one, from 0 to 1: for each of its filters the
    best overlap of bits with any filter there, less what chance gives. Two empty ones are alike."""
    if not a or not b:
        return float(len(a) == len(b))
    if len(a) > len(b) or len(a) == len(b) and sum(map(np.sum, a)) > sum(map(np.sum, b)):
        a, b = b, a
    x, y = np.array(a, np.float32), np.array(b, np.float32)
    ones_x, ones_y = x.sum(1)[:, None], y.sum(1)[None, :]
    chance = ones_x * ones_y / x.shape[1]
    most = np.minimum(ones_x, ones_y)
    score = np.clip((x @ y.T - chance) / np.maximum(most - chance, 1), 0, 1)
    return float(np.average(score.max(1), weights=ones_x[:, 0]))


def fingerprint_documents(docs: DataFrame, information: np.ndarray, text: str = "text",
                          out: str = "fingerprint") -> DataFrame:
    """Add ``out``, the fingerprint of each text. Equal texts have equal fingerprints; a null or empty
    text has an empty one. All rows and columns are kept; a column called ``out`` is replaced."""
    @F.pandas_udf("string")
    def mark(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: written(fingerprint(t or "", information)))

    return docs.withColumn(out, mark(F.coalesce(text, F.lit(""))))


def in_runs(docs: DataFrame, run_rows: int = 2000) -> DataFrame:
    """Deal documents out in runs of neighbours by ``doc_id``, each run sorted and followed by the first
    document of the next run (``follows`` is true), the last run by the first of all.

    The runs begin at ids that are quantiles of all ids, one for about ``run_rows`` rows, so only that
    short list passes through the driver, and the texts move once.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("at"), "doc_id", "text")
    total, first = rows.agg(F.count("*"), F.min("at")).first()
    runs = max(1, total // run_rows)
    shares = [i / runs for i in range(1, runs)]
    starts = np.unique(np.array([first or 0, *(rows.agg(F.percentile_approx("at", shares, 10 * max(runs, 1000))).first()[0]
                                               if shares and total else [])], np.int64))

    @F.pandas_udf("int")
    def run_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids.to_numpy(), side="right") - 1).astype("int32")

    @F.pandas_udf("boolean")
    def begins(ids: pd.Series) -> pd.Series:
        return ids.isin(starts)

    last = len(starts) - 1
    own = F.struct(F.col("run"), F.lit(False).alias("follows"))
    before = F.struct(F.when(F.col("run") == 0, last).otherwise(F.col("run") - 1).alias("run"), F.lit(True).alias("follows"))
    places = F.when(begins("at"), F.array(own, before)).otherwise(F.array(own))
    dealt = rows.withColumn("run", run_of("at")).withColumn("place", F.explode(places)).select("place.*", "at", "doc_id", "text")
    return dealt.repartition(len(starts), "run").sortWithinPartitions("run", "follows", "at", "text")


EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def edit_report(docs: DataFrame, share: int = 4) -> DataFrame:
    """How fingerprints react to an edit: the last 1/``share`` of each text is replaced by as much of the
    beginning of the next document by ``doc_id`` (after the last one, the first).

    Returns each document with both fingerprints, their likeness, and that to the next document. Null
    texts count as empty. Null ids come first; rows that repeat an id follow each other by their texts.
    An empty table gives no rows.
    """
    information = pair_information(docs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in EDITED.split(", ")]
        held = None
        for batch in batches:
            rows = []
            for run, follows, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("run", "follows", "doc_id", "text"))):
                text = text or ""
                marks = fingerprint(text, information)
                if held and held[0] == run:
                    _, held_id, before, old = held
                    n = len(before) // share
                    edited = before[: len(before) - n] + text[:n]
                    changed = fingerprint(edited, information)
                    rows.append((held_id, len(before), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                                 written(old), written(changed), likeness(old, changed), likeness(old, marks)))
                held = None if follows else (run, doc_id, text, marks)
            if rows:
                columns = [pa.array(c) for c in zip(*rows)]
                columns[0] = columns[0].cast(pa.int64())
                yield pa.RecordBatch.from_arrays(columns, names)

    return in_runs(docs).mapInArrow(compare, EDITED)
