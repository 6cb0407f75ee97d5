"""Exact top-k inner products over a bit-sliced index.

The index keeps each component of the vectors as bitmaps, one for each binary digit, with a bit for every
row. A query adds the digits of all products with bitmap arithmetic, 64 rows an operation, which gives the
digits of the scores. The highest scores are then picked digit by digit, from the most significant one down.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.llm.files import create, read_file, task_file
from marketfold.session import materialize, new_run_dir

# Rows of an index file, and queries of a query file.
INDEX_ROWS = 32_768
QUERY_ROWS = 64
SCALE = 1024

FILES = "path string, rows long"
FOUND = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``q``, each component times 1024 rounded down. Rows take no part (and are left out)
    whose id or vector is null, that hold a null or non-finite component, or one so large that a
    score might not fit a long."""
    x = F.transform(column, lambda v: F.floor(v.cast("double") * SCALE).cast("double"))
    # The square of the limit times the number of components stays below 2^62.
    fits = F.forall("x", lambda v: F.coalesce(F.abs(v) < F.sqrt(F.lit(2.0 ** 62) / F.greatest(F.size("x"), F.lit(1))), F.lit(False)))
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), x.alias("x")).where(fits)
            .select("vec_id", F.col("x").cast("array<long>").alias("q")))


def _saved(path: str, **arrays: np.ndarray) -> None:
    held = io.BytesIO()
    np.savez(held, **arrays)
    with create(path) as file:
        file.write(held.getvalue())


def _loaded(path: str):
    return np.load(io.BytesIO(read_file(path)))


def _matrix(rows: list[np.ndarray]) -> np.ndarray:
    """Vectors as rows; a shorter one has zeros for what it lacks."""
    out = np.zeros((len(rows), max(map(len, rows))), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def sliced(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bitmaps of the binary digits of each component above its minimum, lowest digit first: the bitmaps,
    how many digits each component has, and the minima."""
    low = vectors.min(axis=0)
    above = (vectors - low).astype(np.uint64)
    digits = np.array([int(m).bit_length() for m in above.max(axis=0)], np.int64)
    words = -(-len(vectors) // 64)
    maps = np.zeros((int(digits.sum()), words * 8), np.uint8)
    at = 0
    for column, n in zip(above.T, digits):
        for digit in range(n):
            packed = np.packbits(((column >> np.uint64(digit)) & np.uint64(1)).astype(bool), bitorder="little")
            maps[at, :len(packed)] = packed
            at += 1
    return maps.view("<u8"), digits, low


class SlicedIndex:
    """One index file: rows sorted by id, and the bitmaps of their components."""

    def __init__(self, ids: np.ndarray, maps: np.ndarray, digits: np.ndarray, low: np.ndarray):
        self.ids, self.maps, self.digits, self.low = ids, maps, digits, low
        self.first = np.cumsum(digits) - digits
        every = np.zeros(maps.shape[1] * 64 if len(maps) else -(-len(ids) // 64) * 64, bool)
        every[:len(ids)] = True
        self.every = np.packbits(every, bitorder="little").view("<u8")

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """The digits of all scores as bitmaps, lowest first, and a constant to add to each score."""
        query = np.pad(query, (0, max(0, len(self.low) - len(query))))[:len(self.low)]
        base = sum(int(w) * int(v) for w, v in zip(query, self.low))
        places: dict[int, list[int]] = {}
        for component in np.flatnonzero(query).tolist():
            weight, n = int(query[component]), int(self.digits[component])
            if weight < 0:  # -w * v is w * (all ones - v) less a constant
                base += weight * ((1 << n) - 1)
            for bit in range(abs(weight).bit_length()):
                if abs(weight) >> bit & 1:
                    for digit in range(n):
                        row = int(self.first[component]) + digit
                        places.setdefault(bit + digit, []).append(~row if weight < 0 else row)
        out, carried, place = [], np.empty((0, len(self.every)), np.uint64), 0
        while place <= max(places, default=-1) or len(carried):
            rows = np.array(places.get(place, []), np.int64)
            held = np.concatenate([self.maps[rows[rows >= 0]], ~self.maps[~rows[rows < 0]], carried])
            carries = []
            while len(held) > 1:  # full adders: three bitmaps of one place make one, and one of the next place
                n = max(1, len(held) // 3)
                a, b = held[:n], held[n:2 * n]
                c = held[2 * n:3 * n] if len(held) > 2 else np.zeros_like(a)
                odd = a ^ b
                carries.append((a & b) | (odd & c))
                held = np.concatenate([odd ^ c, held[3 * n:]])
            out.append(held[0] if len(held) else np.zeros_like(self.every))
            carried = np.concatenate(carries) if carries else carried[:0]
            place += 1
        return out, base

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest scores, ties to smaller ids, without the query's own row."""
        digits, base = self.scores(query)
        count = lambda rows: int(np.bitwise_count(rows).sum())
        own = np.zeros(len(self.every) * 64, bool)
        own[:len(self.ids)] = self.ids == query_id
        level = self.every & ~np.packbits(own, bitorder="little").view("<u8")
        sure, n_sure = np.zeros_like(level), 0
        for digit in reversed(digits):
            high = level & digit
            n = count(high)
            if n_sure + n > k:
                level = high
            else:
                sure, n_sure, level = sure | high, n_sure + n, level & ~digit
        # What is left has one score: the smallest ids fill the places that remain.
        rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        chosen = np.concatenate([rows(sure), rows(level)[:k - n_sure]])
        score = np.full(len(chosen), base, np.int64)
        for place, digit in enumerate(digits):
            score += ((digit[chosen // 64] >> (chosen % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << place
        return self.ids[chosen], score


def _filed(vectors: DataFrame, label: str, rows: int, make) -> DataFrame:
    """Write vectors as files of at most ``rows`` rows; returns their list."""
    folder = new_run_dir(vectors.sparkSession, label)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, number = [], [], 0

        def close() -> pa.RecordBatch:
            order = np.argsort(ids, kind="stable")
            _saved(path := task_file(folder, number, ".npz"), ids=np.array(ids, np.int64)[order], **make(_matrix([held[i] for i in order])))
            return pa.RecordBatch.from_pydict({"path": [path], "rows": [len(ids)]})

        for batch in batches:
            column = batch.column("q")
            values, ends = column.flatten().to_numpy(), column.offsets.to_numpy() - column.offsets[0].as_py()
            for i, vec_id in enumerate(batch.column("vec_id").to_pylist()):
                ids.append(vec_id)
                held.append(values[ends[i]:ends[i + 1]])
                if len(ids) == rows:
                    yield close()
                    ids, held, number = [], [], number + 1
        if ids:
            yield close()

    return materialize(vectors.mapInArrow(write, FILES), f"{label}-list")


def build_index(vectors: DataFrame, rows: int = INDEX_ROWS) -> DataFrame:
    """Write the bit-sliced index of quantised ``vectors``; returns its files (``path``, ``rows``)."""
    # Whole files, without moving rows between tasks.
    packed = vectors.coalesce(max(1, -(-vectors.count() // rows)))
    return _filed(packed, "bit-slices", rows, lambda m: dict(zip(("maps", "digits", "low"), sliced(m))))


def top_k(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` highest inner products of each query with
    all rows of the index but its own; ties go to the smaller ``vec_id``.

    ``queries`` are quantised vectors. An id that repeats among them is one query, with its smallest vector; one
    that repeats in the index has all its rows ranked. Where vectors differ in length, what the shorter one lacks
    counts as zero. With fewer than ``k`` rows there are fewer ranks, and an empty table gives none.

    Every query meets every row, in blocks: each task takes pairs of an index file and a query file, and
    passes on at most ``k`` rows a query.
    """
    one_each = queries.groupBy(F.col("vec_id")).agg(F.min("q").alias("q"))
    files = _filed(one_each.coalesce(max(1, -(-queries.count() // (16 * QUERY_ROWS)))), "queries", QUERY_ROWS, lambda m: {"q": m})
    pairs = index.select("path").crossJoin(files.select(F.col("path").alias("queries")))
    slots = 4 * index.sparkSession.sparkContext.defaultParallelism
    n = index.count() * files.count()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, held = None, None
        for batch in batches:
            for path, some in sorted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if path != opened:
                    opened, file = path, _loaded(path)
                    held = SlicedIndex(file["ids"], file["maps"], file["digits"], file["low"])
                asked = _loaded(some)
                for query_id, query in zip(asked["ids"].tolist(), asked["q"]):
                    ids, score = held.top(query_id, query, k)
                    yield pa.RecordBatch.from_pydict({"query_id": np.full(len(ids), query_id, np.int64), "vec_id": ids, "score": score})

    found = pairs.repartition(max(1, min(n, max(slots, n // 64)))).mapInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
