"""Align the tokens of two tokenizers over the same texts, and count which tokens go together.

Both tokenizers cut the same bytes, so every token is a byte interval. Intervals that overlap coalesce into
groups: all tokens are sorted by their starts, and a group ends where the next start reaches the largest end
so far. Tokens of one group are linked. A pair of ids that is linked in many documents is a good translation.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.llm.files import create, open_stream, task_file
from marketfold.llm.tokens import TextEncoder
from marketfold.llm.worker import text_slices, worker_state
from marketfold.session import materialize, new_run_dir

# Words that a worker remembers with their tokens (about 400 bytes each), and the parts of words that its encoder does.
CACHED_WORDS = 400_000
CACHED_PARTS = 200_000
# A file of aligned documents is closed at so many linked pairs of ids, counted once per document.
BLOCK_PAIRS = 6_000_000
# Groups with more links than this have their repeated ids folded before the links are listed.
PLAIN_LINKS = 64
# Ids of the second tokenizer stay below this, so that a pair is one number.
SECOND_IDS = 1 << 20

BLOCKS = "block long, pair long, docs long, path string"
DOCS = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
        "groups_sha256 string")


def piece_spelling(model) -> list[bytes]:
    """The bytes that each piece of a sentencepiece model stands for."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def byte_spelling(tokenizer) -> list[bytes]:
    """The bytes that each token of a byte-level tokenizer stands for."""
    # The printable stand-ins of the 256 bytes: visible Latin-1 characters are themselves, others follow from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    spelling = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        spelling[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
    return spelling


def coalesce(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of each interval: intervals that overlap, directly or through others, share one. Groups
    count from 0 in the order of their starts."""
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    breaks = np.zeros(len(order), np.int64)
    breaks[1:] = start[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks)
    return group


def _folded(group: np.ndarray, ids: np.ndarray, large: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens by group as (group, id, times), where the large groups list each id once."""
    ones = np.ones(len(ids), np.int64)
    if not large.any():
        return group, ids, ones
    fold = large[group]
    once, times = np.unique(group[fold] * SECOND_IDS * 2 + ids[fold], return_counts=True)
    groups = np.concatenate([group[~fold], once // (SECOND_IDS * 2)])
    order = np.argsort(groups, kind="stable")
    return (groups[order], np.concatenate([ids[~fold], once % (SECOND_IDS * 2)])[order],
            np.concatenate([ones[~fold], times])[order])


def linked_pairs(group_a, ids_a, group_b, ids_b, n_groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links as (group, pair of ids as one number, times)."""
    large = np.bincount(group_a, minlength=n_groups) * np.bincount(group_b, minlength=n_groups) > PLAIN_LINKS
    group_a, ids_a, times_a = _folded(group_a, ids_a, large)
    group_b, ids_b, times_b = _folded(group_b, ids_b, large)
    n_b = np.bincount(group_b, minlength=n_groups)
    first_b = np.cumsum(n_b) - n_b
    fan = n_b[group_a]
    a = np.repeat(np.arange(len(ids_a)), fan)
    b = _spread(fan, first_b[group_a])
    return group_a[a], ids_a[a] * SECOND_IDS + ids_b[b], times_a[a] * times_b[b]


def _spread(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``counts[i]`` places in a row from each ``starts[i]`` on."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - starts, counts)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their values."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[:len(keys)])
    return keys[order][first], np.add.reduceat(values[order], first) if len(first) else values


class _Index(dict):
    """Numbers words as they first occur, and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class Aligner:
    """Aligns texts. Neither tokenizer joins a character and a single space after it (for the pieces, that is
    checked here), so all tokens end there, and each distinct word is encoded and aligned once per worker."""

    def __init__(self, tokenizer: str, pieces: str):
        import sentencepiece

        self.a = TextEncoder(tokenizer, CACHED_PARTS)
        self.a.tokenizer.encode_special_tokens = True  # their strings are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.spelling_a, self.spelling_b = byte_spelling(self.a.tokenizer), piece_spelling(self.b)
        self.length_a, self.length_b = (np.array([len(s) for s in spelling], np.int64) for spelling in (self.spelling_a, self.spelling_b))
        self.cuts = not any(" " in piece.lstrip(b" ").decode("latin-1") for piece in self.spelling_b)
        # Every id as text with what follows it in a digest: another of its kind, the other kind, or the next group.
        self.text = [f"{i}{mark}" for spelling in (self.spelling_a, self.spelling_b) for mark in ",|;" for i in range(len(spelling))]
        self._forget()

    def _forget(self) -> None:
        self.index = _Index()
        self.listed: list[str] = []  # the groups of each word as text
        self.counts = np.zeros((0, 4), np.int64)  # A tokens, B tokens, groups, links
        self.n_pairs = self.pairs = self.times = np.zeros(0, np.int64)

    def _words(self, text: str | None) -> list[str]:
        if not text or not self.cuts:
            return [text] if text else []
        if "  " in text or text[0] == " " or text[-1] == " ":
            return re.split("(?<=[^ ]) (?=[^ ])", text)
        return text.split(" ")

    def _learn(self, words: list[str]) -> None:
        """Encode new words, with the space before them, and align their tokens."""
        spaced = [" " + word for word in words]
        both = list(zip(map(self.a.encode, spaced), (array("I", ids).tobytes() for ids in self.b.encode(words, num_threads=1))))
        exact = lambda k, spelling, some, text: b"".join(map(spelling.__getitem__, memoryview(b"".join([x[k] for x in some])).cast("I"))) == text.encode()
        sides = ((0, self.spelling_a), (1, self.spelling_b))
        if not all(exact(*side, both, "".join(spaced)) for side in sides):  # some word is not spelt exactly: it has no tokens
            both = [x if all(exact(*side, [x], word) for side in sides) else (b"", b"") for x, word in zip(both, spaced)]
        n_a, n_b = (np.array([len(x[k]) // 4 for x in both], np.int64) for k in (0, 1))
        ids_a, ids_b = (np.frombuffer(b"".join([x[k] for x in both]), "<u4").astype(np.int64) for k in (0, 1))
        end_a, end_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        group = coalesce(np.concatenate([end_a - self.length_a[ids_a], end_b - self.length_b[ids_b]]), np.concatenate([end_a, end_b]))
        group_a, group_b = group[:len(ids_a)], group[len(ids_a):]
        n_groups = int(group_a[-1]) + 1 if len(group_a) else 0
        in_a, in_b = np.bincount(group_a, minlength=n_groups), np.bincount(group_b, minlength=n_groups)
        word = np.repeat(np.arange(len(words)), n_a)[np.cumsum(in_a) - 1] if n_groups else np.zeros(0, np.int64)

        # Tokens as a digest lists them: those of one group together, the first tokenizer's before the second's.
        last = lambda g: np.append(g[1:] != g[:-1], True)[:len(g)]
        listed = np.empty(len(group), np.int64)
        size_a, size_b = len(self.length_a), len(self.length_b)
        listed[np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[group_a]] = ids_a + size_a * last(group_a)
        listed[np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]] = ids_b + 3 * size_a + 2 * size_b * last(group_b)
        texts = list(map(self.text.__getitem__, listed.tolist()))
        self.listed += ["".join(texts[end - n:end]) for end, n in zip(np.cumsum(n_a + n_b).tolist(), (n_a + n_b).tolist())]

        of_group, pair, times = linked_pairs(group_a, ids_a, group_b, ids_b, n_groups)
        count = lambda weights: np.bincount(word, weights, len(words)).astype(np.int64)
        self.counts = np.concatenate([self.counts, np.stack([n_a, n_b, np.bincount(word, minlength=len(words)), count(in_a * in_b)], axis=1)])
        self.n_pairs = np.append(self.n_pairs, np.bincount(word[of_group], minlength=len(words)))
        self.pairs, self.times = np.append(self.pairs, pair), np.append(self.times, times)

    def align(self, texts: list[str | None]) -> pa.Table:
        """One row per text: the counts, the digest, and the distinct linked pairs with how often each occurs."""
        cut = [self._words(text) for text in texts]
        if len(self.index) > CACHED_WORDS:
            self._forget()
        words = [list(map(self.index.__getitem__, some)) for some in cut]
        self._learn(self.index.new)
        self.index.new = []
        unspelt = set(np.flatnonzero(self.counts[:, 0] == 0).tolist())
        words = [[] if unspelt and not unspelt.isdisjoint(some) else some for some in words]
        digests = [hashlib.sha256("".join(map(self.listed.__getitem__, some))[:-1].encode()).hexdigest() if some else "" for some in words]
        doc = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        word = np.fromiter(chain.from_iterable(words), np.int64, len(doc))
        count = lambda column: np.bincount(doc, self.counts[word, column], len(texts)).astype(np.int64)

        once, repeats = np.unique(doc * len(self.index) + word, return_counts=True)
        of_doc, distinct = np.divmod(once, max(1, len(self.index)))
        n = self.n_pairs[distinct]
        place = _spread(n, (np.cumsum(self.n_pairs) - self.n_pairs)[distinct])
        pairs, inverse = np.unique(self.pairs[place], return_inverse=True)
        keys, times = _summed(np.repeat(of_doc, n) * max(1, len(pairs)) + inverse, self.times[place] * np.repeat(repeats, n))
        offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * max(1, len(pairs))).astype(np.int32))
        return pa.table({
            "n_a": count(0), "n_b": count(1), "n_groups": count(2), "n_links": count(3), "groups_sha256": digests,
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs[keys % max(1, len(pairs))])),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times))})


def align_tokenizers(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Align the byte-level tokenizer file ``tokenizer`` (A) with the sentencepiece model ``pieces`` (B).

    Returns per document its counts of A and B tokens, of groups and of links (``n_a``, ``n_b``, ``n_groups``,
    ``n_links``); ``n_best``, the links whose pair of ids is linked in as many documents as any pair of that A
    id; ``count_sum``, the documents that hold the pair, summed over the links; and ``groups_sha256``, a
    digest of the groups.

    Tasks write the distinct links of their documents to files and return only the counts of each pair,
    which are added up over all documents and joined back to the files that hold the pair. A task holds one
    file's counts, and the tokens of 1 MB of text or of one longer text.

    A text that is null, empty or not spelt exactly by both tokenizers has no tokens: zeros and an empty
    digest. Repeated rows and ids, and null ids, are documents of their own. Other columns are ignored.
    """
    folder = new_run_dir(docs.sparkSession, "token-alignment")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_state(f"aligner {tokenizer} {pieces}", lambda: Aligner(tokenizer, pieces))
        part, number = TaskContext.get().partitionId(), 0
        file = writer = path = None
        counts, held, size = [], 0, 0

        def close() -> Iterator[pa.RecordBatch]:
            writer.close()
            file.close()
            pairs, n = _summed(*map(np.concatenate, zip(*counts)))
            block = np.full(len(pairs) + 1, (part << 24) + number, np.int64)
            yield from pa.table({"block": block, "pair": np.append(pairs, -1), "docs": np.append(n, 0),
                                 "path": pa.array([None] * len(pairs) + [path], pa.string())}).to_batches(100_000)

        for batch in batches:
            for some in text_slices(batch):
                table = aligner.align(some.column("text").to_pylist()).append_column("doc_id", some.column("doc_id"))
                if writer is None:
                    file = create(path := task_file(folder, number, ".arrow"))
                    writer = pa.ipc.new_stream(file, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
                writer.write_table(table)
                pairs = table["pairs"].combine_chunks().flatten().to_numpy()
                counts.append((pairs, np.ones(len(pairs), np.int64)))
                held += len(pairs)
                size += len(pairs)
                if held >= BLOCK_PAIRS // 4:  # keep what is held small
                    counts, held = [_summed(*map(np.concatenate, zip(*counts)))], 0
                if size >= BLOCK_PAIRS:
                    yield from close()
                    number, writer, counts, held, size = number + 1, None, [], 0, 0
        if writer is not None:
            yield from close()

    blocks = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, BLOCKS), "aligned-pairs")
    held = blocks.where("pair >= 0").select("block", "pair", "docs")
    # An A id has at most as many pairs as there are B ids, so these windows are small.
    same_a = Window.partitionBy(F.shiftright("pair", 20))
    totals = held.groupBy("pair").agg(F.sum("docs").alias("docs"))
    totals = totals.select("pair", "docs", (F.col("docs") == F.max("docs").over(same_a)).alias("best"))
    looked_up = held.select("block", "pair").join(totals, "pair").select("block", "pair", "docs", "best", F.lit(None).cast("string").alias("path"))
    files = blocks.where("pair < 0").select("block", "pair", "docs", F.lit(False).alias("best"), "path")

    columns = [field.split()[0] for field in DOCS.split(", ")]

    def score(table: pa.Table) -> pa.Table:
        table = table.sort_by("pair")
        pairs, total, best = (table[c].to_numpy() for c in ("pair", "docs", "best"))
        out = []
        with open_stream(table["path"][0].as_py()) as file:
            for batch in pa.ipc.open_stream(file):
                found = np.searchsorted(pairs, batch.column("pairs").flatten().to_numpy())
                times = batch.column("times").flatten().to_numpy()
                ends = batch.column("pairs").offsets.to_numpy()
                summed = lambda values: np.diff(np.append(0, np.cumsum(values))[ends])
                rows = pa.table(batch).append_column("n_best", [summed(times * best[found])])
                out.append(rows.append_column("count_sum", [summed(times * total[found])]).select(columns))
        return pa.concat_tables(out)

    return looked_up.unionByName(files).groupBy("block").applyInArrow(score, DOCS)
