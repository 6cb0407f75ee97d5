"""Write the token ids of a corpus as searchable files in document order, and read them back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.llm.files import create, read_file, task_file
from marketfold.llm.tokens import text_encoder
from marketfold.llm.wavelet import TokenShard, write_shard
from marketfold.session import materialize, new_run_dir

SHARD_TOKENS = 4_000_000

SHARDS = "path string, part int, shard int, docs long, tokens long"
DOCS = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A file holds whole documents and is closed at ``shard_tokens`` tokens, so a task keeps no more than
    that and one document in memory. Returns the list of files: ``path``, ``part`` and ``shard`` (their
    order), the counts of documents and tokens, and ``start``, the tokens in all files before.

    A null or empty text is its end id alone. Repeated ids keep all their rows, in the order of their
    texts; rows with a null id come first and are read back with id -2^63. An empty table gives no files.
    """
    folder = new_run_dir(docs.sparkSession, "token-files")
    end = np.array([end_id], "<u4").tobytes()
    null_id = np.iinfo(np.int64).min

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        shard, ids, ends, held, tokens = 0, [], [], [], 0

        def close() -> pa.RecordBatch:
            path = task_file(folder, shard, ".wvm")
            with create(path) as file:
                file.write(write_shard(np.array(ids, np.int64), np.array(ends, np.int64),
                                       np.frombuffer(b"".join(held), "<u4")))
            return pa.RecordBatch.from_pydict({
                "path": [path], "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
                "docs": [len(ids)], "tokens": [tokens]})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                encoded = encoder.encode(text.as_py() or "") + end
                ids.append(null_id if doc_id is None else doc_id)
                held.append(encoded)
                tokens += len(encoded) // 4
                ends.append(tokens)
                if tokens >= shard_tokens:
                    yield close()
                    shard, ids, ends, held, tokens = shard + 1, [], [], [], 0
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    files = materialize(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, SHARDS), "token-file-list")
    # Offsets need one row per task in one place, then only the files of each task.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (files.groupBy("part").agg(F.sum("tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start")))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (files.join(parts, "part").withColumn("start", F.col("part_start") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
            .drop("part_start"))


def over_files(files: DataFrame) -> DataFrame:
    """Deal a short list of files out to the tasks that read them."""
    tasks = max(1, min(files.count(), 4 * files.sparkSession.sparkContext.defaultParallelism))
    return files.repartition(tasks, "path")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: its ``start`` among all tokens, and its ``ids`` as little-endian
    unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(read_file(row["path"]))
                starts = np.concatenate([[0], shard.ends[:-1]])
                ids = pa.Array.from_buffers(pa.binary(), len(starts), [
                    None, pa.py_buffer((np.append(starts, shard.ends[-1]) * 4).astype(np.int32)),
                    pa.py_buffer(shard.decode())])
                table = pa.table({"doc_id": shard.doc_ids, "start": starts + row["start"],
                                  "n_tokens": shard.ends - starts, "ids": ids})
                yield from table.to_batches(1000)

    return over_files(files.select("path", "start")).mapInArrow(read, DOCS)


def find_token(files: DataFrame, token: int) -> DataFrame:
    """Every occurrence of a token: ``doc_id`` and ``position`` in the document, looked up in the files
    without decoding them."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                shard = TokenShard(read_file(path))
                found = shard.occurrences(token)
                doc = np.searchsorted(shard.ends, found, side="right")
                starts = np.concatenate([[0], shard.ends[:-1]])
                yield from pa.table({"doc_id": shard.doc_ids[doc], "position": found - starts[doc]}).to_batches()

    return over_files(files.select("path")).mapInArrow(find, "doc_id long, position long")
