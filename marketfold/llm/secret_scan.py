"""Secrets in text: known key formats, and values in a credential context that are hard to guess.

How hard a value is to guess comes from its cheapest reading as a row of words, dates, repeats,
keyboard walks and plain characters, found by dynamic programming. The words are common parts of
passwords and the most frequent words of the documents themselves, whatever their language.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold.session import materialize, to_pandas

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"(AKIA[A-Z0-9]+)")
HEX = re.compile(r"([0-9a-f]{16,})")
# Shortest values that count, in the order of the kinds.
FORMATS = {"assign": 12, "access": 18, "hex": 16}
# A value after a name that speaks of credentials, with more names and looser writing than "assign".
CONTEXT = re.compile(r"""(?:passphrase|password|passwd|pwd|passcode|secret|token|credentials?|auth|bearer|api[ _-]?key|"""
                     r"""private[ _-]?key|access[ _-]?key)["']?\s?(?:[:=]|is\b|=>)\s?["']?([^\s"'<>]{8,})""",
                     re.ASCII | re.IGNORECASE)
# How the names in both patterns begin: plain searches for these are much faster than the patterns.
STEMS = ("pass", "pwd", "secret", "token", "credential", "auth", "bearer", "api", "private", "access")
MIN_GUESSES_LOG10 = 10.0
# Marks that close a phrase or a statement; at the end of a value they are no part of it.
CLOSING = ",;:)]}"

# Common parts of passwords, the most common first: the rank is the number of guesses.
WORDS = ("password", "admin", "welcome", "login", "user", "test", "secret", "master", "dragon", "monkey", "letmein",
         "love", "hello", "root", "guest", "changeme", "default", "shadow", "sunshine", "princess", "football",
         "baseball", "superman", "batman", "pass", "word", "summer", "winter", "spring", "autumn", "monday", "friday",
         "january", "december", "company", "server", "system", "access", "token", "example", "sample", "demo", "temp",
         "abc", "the", "and", "for", "your", "name", "here", "none", "null", "true", "false", "value", "key")
KEYBOARD = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "qazwsxedcrfvtgbyhnujmikolp")
LEET = str.maketrans("@4301!5$7", "aaeoiisst")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]?\d(?:[-/.]?[0-3]?\d)?)?|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d")

_RANKS = {word: i + 1 for i, word in enumerate(WORDS)}
# Letters of the longest word that is looked up.
LONGEST_WORD = 24
# Words of the documents that every task gets, the most frequent ones; a rarer word reads as plain characters.
RANKED_WORDS = 200_000
# Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 200_000
PLAIN_WORD = re.compile(r"[^\W\d_]{3,%d}" % LONGEST_WORD)
_WALKS = tuple(walk for row in KEYBOARD for walk in (row, row[::-1]))


def character_cost(c: str) -> float:
    """log10 of the choices for one plain character."""
    return math.log10(10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 33)


def readings(value: str, start: int, ranks: Mapping[str, int] = _RANKS) -> Iterator[tuple[int, float]]:
    """(end, log10 guesses) of each pattern that begins at ``start``; ``ranks`` are those of known words."""
    low = value[start: start + LONGEST_WORD].lower()
    plain = low.translate(LEET)
    for n in range(3, len(low) + 1):
        rank = ranks.get(low[:n]) or ranks.get(plain[:n], 0) * 2
        if rank:
            capitals = 2 if value[start: start + n] != low[:n] else 1
            yield start + n, math.log10(2 * rank * capitals)
    if match := DATE.match(value, start):
        yield match.end(), math.log10(365 * 100 if match.end() - start > 4 else 100)
    end = start + 1
    while end < len(value) and value[end] == value[start]:
        end += 1
    if end - start >= 3:
        yield end, character_cost(value[start]) + math.log10(end - start)
    for walk in _WALKS:
        at, n = walk.find(low[:1]), 0
        while at >= 0 and n < len(low) and at + n < len(walk) and low[n] == walk[at + n]:
            n += 1
        if n >= 3:
            yield start + n, math.log10(len(_WALKS) * 10 * n)


def guesses_log10(value: str, ranks: Mapping[str, int] = _RANKS) -> float:
    """log10 of the guesses for the cheapest way to cut a value into patterns and plain characters."""
    cost = [0.0] + [math.inf] * len(value)
    for start in range(len(value)):
        cost[start + 1] = min(cost[start + 1], cost[start] + character_cost(value[start]))
        if start and value[start] == value[start - 1] == value[start - 2 if start > 1 else 0]:
            continue  # inside a repeat: it was read as a whole from its first character
        for end, guesses in readings(value, start, ranks):
            cost[end] = min(cost[end], cost[start] + guesses)
    return cost[-1]


def named_values(text: str, pattern: re.Pattern) -> Iterator[re.Match]:
    """Matches of a pattern that begins with one of the stems, from left to right without overlaps."""
    low = text.lower()
    if len(low) != len(text):  # a few capitals become two characters in lower case
        yield from pattern.finditer(text)
        return
    starts = []
    for stem in STEMS:
        at = low.find(stem)
        while at >= 0:
            starts.append(at)
            at = low.find(stem, at + 1)
    end = 0
    for start in sorted(starts):
        if start >= end and (match := pattern.match(text, start)):
            yield match
            end = match.end()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word of letters occurs in the ``text`` of all documents (``word``, ``n``), in lower
    case. Values named as credentials do not count, so that no password becomes a known word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})
        for batch in batches:
            for text in batch.column(0).to_pylist():
                at = 0
                for match in named_values(text or "", CONTEXT):
                    held.update(PLAIN_WORD.findall(text[at:match.start(1)].lower()))
                    at = match.end(1)
                held.update(PLAIN_WORD.findall((text or "")[at:].lower()))
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_ranks(docs: DataFrame, most: int = RANKED_WORDS) -> dict[str, int]:
    """The rank of each known word: of common parts of passwords, and of the words that occur more than
    once in the ``text`` of the documents, down to the frequency at which they would be more than ``most``."""
    counts = materialize(count_words(docs).where("n > 1"), "word-counts")
    least, total = 2, 0
    for n, words in counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        total += words
        if total > most:
            least = n + 1
            break
    found = to_pandas(counts.where(F.col("n") >= least)).sort_values(["n", "word"], ascending=[False, True])["word"]
    ranks = {word: i + 1 for i, word in enumerate(found)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in _RANKS.items()}


def secret_spans(text: str, min_guesses: float = MIN_GUESSES_LOG10, has_hex: bool = True,
                 ranks: Mapping[str, int] = _RANKS) -> list[tuple[int, int, str, int, float]]:
    """Secrets of one text as (start, rank of the kind, kind, end, log10 guesses), in order.
    ``has_hex`` false says that it has no run of 16 hexadecimal digits; ``ranks`` are those of known words."""
    matches = (named_values(text, ASSIGN) if ":" in text or "=" in text else (),
               ACCESS.finditer(text) if "AKIA" in text else (), HEX.finditer(text) if has_hex else ())
    found = [(match.start(), rank, kind, match.end(), guesses_log10(match[1], ranks))
             for rank, ((kind, least), each) in enumerate(zip(FORMATS.items(), matches))
             for match in each if len(match[1]) >= least]
    known = sorted((start, end) for start, _, _, end, _ in found)
    for match in named_values(text, CONTEXT):
        start, end = match.span(1)
        inside = [(s, e) for s, e in known if s < end and start < e]
        open_at = start
        for s, e in inside:
            open_at = max(open_at, e) if s <= open_at else open_at
        if inside and not text[open_at:end].strip(CLOSING):
            continue
        guesses = guesses_log10(match[1], ranks)
        if inside or guesses >= min_guesses:  # what is left of a value with a known secret is secret too
            found.append((start, len(FORMATS), "credential", end, guesses))
    return sorted(found)


_HEX_BYTES = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))


def with_hex_runs(texts: pa.Array) -> np.ndarray:
    """For each text, whether a run of 16 hexadecimal digits may start in it, from all bytes at once."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if not len(texts) or ends[0] == ends[-1]:
        return np.zeros(len(texts), bool)
    run = _HEX_BYTES[np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]: ends[-1]]]
    for step in (1, 2, 4, 8):
        run = run[:-step] & run[step:]
    before = np.searchsorted(np.flatnonzero(run), ends - ends[0])
    return before[1:] > before[:-1]


SPANS = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("rank", T.IntegerType()),
    T.StructField("kind", T.StringType()), T.StructField("end", T.IntegerType()),
    T.StructField("guesses_log10", T.DoubleType())]))


def redacted(text: str | None, spans: list) -> str | None:
    """The text with each stretch of secrets replaced by the name of its first kind."""
    if not spans:
        return text
    parts, at = [], 0
    for start, _, kind, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def find_secrets(docs: DataFrame, text: str = "text", out: str = "secrets", redact: bool = False,
                 min_guesses: float = MIN_GUESSES_LOG10) -> DataFrame:
    """Add ``out``: the spans of secrets in each text, offsets in code points, the end exclusive.

    Spans in a known format are all kept; a ``credential`` is a value named as one that takes
    10 ** ``min_guesses`` guesses or more, or that goes on beyond a known format. Words that are frequent
    in the texts take few guesses; they are counted first, which reads the documents once more. With ``redact`` the spans are also replaced in the text.

    A null or empty text has no spans and stays as it is. All rows and columns are kept, repeated rows
    included; a column that is already called ``out`` is replaced. An empty table stays empty.
    """
    kept = docs.drop(out)
    schema = T.StructType([*kept.schema.fields, T.StructField(out, SPANS)])
    at = kept.columns.index(text)
    names = ("start", "rank", "kind", "end", "guesses_log10")
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs.select(F.col(text).alias("text"))))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            spans = [secret_spans(t, min_guesses, hexes, ranks.value) if t else []
                     for t, hexes in zip(texts, with_hex_runs(batch.column(at)))]
            columns = list(batch.columns)
            if redact:
                columns[at] = pa.array([redacted(t, s) for t, s in zip(texts, spans)], pa.string())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()),
                                       ("end", pa.int32()), ("guesses_log10", pa.float64())]))
            columns.append(pa.array([[dict(zip(names, s)) for s in row] for row in spans], kind))
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, out])

    return kept.mapInArrow(scan, schema)
