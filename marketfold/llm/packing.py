"""Pack documents into fixed-length training sequences with little padding.

Documents are dealt at random into groups; in each group, first-fit decreasing places the pieces, and a
tournament tree over the free room of the sequences finds the first one with enough room.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.tokens import text_encoder

SEQUENCE_TOKENS = 2048
GROUP_DOCS = 4000

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: items from the largest to the smallest (ties in the given order),
    each into the first bin that has room.

    The inner nodes of the tree hold the most free room below them, so a search goes down one path.
    """
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable"):
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack_group(ids: list[int | None], encoded: list[bytes], first_sequence: int, capacity: int) -> tuple[pa.Table, int]:
    """Pieces of one group of documents, and the number of sequences they fill.

    A document longer than a sequence is cut into full sequences and a rest; full ones need no search.
    """
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, encoded[i]))
    pieces = [(i, start, min(capacity, len(encoded[i]) // 4 - start))
              for i in order for start in range(0, len(encoded[i]) // 4, capacity)]
    bins, offsets = first_fit_decreasing(np.array([p[2] for p in pieces], np.int64), capacity)
    table = pa.table({
        "doc_id": pa.array([ids[i] for i, _, _ in pieces], pa.int64()),
        "start": pa.array([start for _, start, _ in pieces], pa.int64()),
        "length": pa.array([n for _, _, n in pieces], pa.int64()),
        "ids": pa.array([encoded[i][4 * start: 4 * (start + n)] for i, start, n in pieces], pa.binary()),
        "doc_tokens": pa.array([len(encoded[i]) // 4 for i, _, _ in pieces], pa.int64()),
        "sequence_id": pa.array(first_sequence + bins),
        "offset": pa.array(offsets),
    })
    return table, int(bins.max(initial=-1)) + 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
                   group_docs: int = GROUP_DOCS) -> DataFrame:
    """Pieces of all documents, placed in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is a tokenizer file that every task can read. Each text is encoded whole and followed
    by ``end_id``. A piece has its ``ids`` as little-endian unsigned 32-bit integers, its ``start`` in
    the document, and its ``sequence_id`` and ``offset``; a sequence has no gaps from offset 0 on.

    A null or empty text is a document of its end id alone. Rows with a null ``doc_id`` and repeated
    rows are packed like any other. Other columns are left out. An empty table gives no pieces.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        ids: list[int | None] = []
        encoded: list[bytes] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                encoded.append(encoder.encode(text.as_py() or "") + end)
                if len(ids) >= group_docs:
                    table, used = pack_group(ids, encoded, sequence, capacity)
                    sequence, ids, encoded = sequence + used, [], []
                    yield from table.to_batches(1000)
        if ids:
            yield from pack_group(ids, encoded, sequence, capacity)[0].to_batches(1000)

    dealt = docs.select(F.col("doc_id").cast("long"), "text").repartition(F.xxhash64("doc_id", F.lit("packing")))
    return dealt.mapInArrow(pack, PIECES)
