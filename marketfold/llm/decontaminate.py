"""Find documents that give away benchmark questions, also where numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of a question's
template that occur in a document are found by a hash join; the values behind the placeholders must
then change in a consistent way for the match to count. Only questions need to show by capitals which
words are names: a document may have any word in their place, in any case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.shingles import mixed, powers, text_bytes, window_hashes
from marketfold.llm.worker import text_slices
from marketfold.session import broadcast_bounded, materialize, to_pandas

WINDOW_WORDS = 8
# Plain words that a window needs at least, so that rows of numbers or names are no match.
PLAIN_WORDS = 4
# Share of a question's windows that a document must hold.
MIN_SHARE = 0.3
FILTER_BITS = 1 << 22

UNITS = ("mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs day days week weeks month months year years "
         "second seconds minute minutes hour hours meter meters metre metres mile miles foot feet inch inches gram grams "
         "kilogram kilograms pound pounds liter liters litre litres dollar dollars euro euros cent cents percent usd eur gbp "
         "mph kmh kph hz khz mhz ghz w kw v j kj n pa degree degrees").split()

PLAIN, NUMBER, NAME, UNIT = range(4)

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_DIGIT = (_BYTES >= 48) & (_BYTES < 58)
_CAPITAL = (_BYTES >= 65) & (_BYTES < 91)
_LETTER = _CAPITAL | (_BYTES >= 97) & (_BYTES < 123) | (_BYTES >= 128)
_LETTER_VALUE = np.where(_LETTER, np.where(_CAPITAL, _BYTES + 32, _BYTES) + 1, 0).astype(np.uint64)
_SENTENCE_END = np.isin(_BYTES, np.frombuffer(b".!?:\n", np.uint8))


def word_codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the letters of each word, without its case and punctuation."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    data = data[starts[0]:]
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    spans = np.diff(np.append(starts - starts[0], len(data)))
    place = letters[:-1] - np.repeat(letters[starts - starts[0]], spans)
    values = _LETTER_VALUE[data] * powers(0x100000001B3, int(place.max()) + 1)[place]
    return mixed(np.add.reduceat(values, starts - starts[0]))


def unit_codes() -> np.ndarray:
    """The hashes of all units."""
    data, ends = text_bytes(pa.array(UNITS))
    return np.sort(word_codes(data, ends[:-1]))


def templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(codes, kinds, bounds, starts, data): the template of each text, word by word, with where its
    words begin and end in the list, and the bytes that they came from.

    A word with a digit is a number, a unit after one is a unit, and a capitalised word that does not open a
    sentence is a name; names keep the codes of their letters. Marks without letters or digits are left out.
    """
    data, ends = text_bytes(texts)
    # Accented capitals of Western European languages are C3 80 to C3 9E in UTF-8, small letters 32 later.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97))
    capital = _CAPITAL[np.append(data, np.zeros(3, np.uint8))]
    capital[accented] = True
    data = data.copy()
    data[accented + 1] += 32
    inside = ~_SPACE[data]
    begins = inside & ~np.concatenate([[False], inside[:-1]])[: len(inside)]
    first = ends[:-1][ends[:-1] < ends[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int8), np.zeros(len(ends), np.int64), starts, data
    digit = np.logical_or.reduceat(_DIGIT[data], starts)
    lettered = np.logical_or.reduceat(_LETTER[data], starts)
    ended = np.concatenate([[True], np.logical_or.reduceat(_SENTENCE_END[data], starts)[:-1]])
    ended |= np.isin(starts, first)
    codes = word_codes(data, starts)
    kinds = np.zeros(len(starts), np.int8)
    # In capitals throughout, a word is no name.
    second = starts + 1 + (data[starts] == 0xC3)
    kinds[capital[starts] & ~capital[second] & ~ended] = NAME
    units = unit_codes()
    after_number = np.concatenate([[False], digit[:-1]])
    kinds[after_number & (units[np.minimum(np.searchsorted(units, codes), len(units) - 1)] == codes)] = UNIT
    kinds[digit] = NUMBER
    codes = np.where((kinds == PLAIN) | (kinds == NAME), codes, kinds.astype(np.uint64))
    kept = digit | lettered
    return codes[kept], kinds[kept], np.searchsorted(starts[kept], ends), starts[kept], data


def named_windows(codes: np.ndarray, names: int) -> np.ndarray:
    """A hash for each window, with names at the places whose bits are set in ``names``."""
    codes, n = codes.astype(np.uint64), max(len(codes) - WINDOW_WORDS + 1, 0)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(0x9E3779B97F4A7C15, WINDOW_WORDS)):
        total += np.uint64(NAME) * factor if names >> k & 1 else codes[k: k + n] * factor
    return mixed(total)


def filter_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that stand for each hash."""
    last = np.uint64(FILTER_BITS - 1)
    return (hashes & last).astype(np.int64), (hashes >> np.uint64(32) & last).astype(np.int64)


WINDOWS = "id long, place int, window long, names int, slots array<string>, windows int"


def template_windows(texts: DataFrame, patterns: list[int] | None = None, passes: np.ndarray | None = None) -> DataFrame:
    """Windows of the template of each ``text``: where they begin (``place``), their hash, which places hold
    ``names`` (as bits), the values of their placeholders in order, and how many ``windows`` the text has.

    With ``patterns``, each window is read once with names at the places of each pattern, whatever its words
    look like, and only windows whose hash has its bits set in ``passes`` are kept.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                codes, kinds, bounds, starts, data = templates(part.column("text"))
                n = len(codes) - WINDOW_WORDS + 1
                if n <= 0:
                    continue
                row = np.searchsorted(bounds, np.arange(n), side="right") - 1
                whole = np.arange(n) + WINDOW_WORDS <= bounds[row + 1]
                value = lambda w: bytes(data[starts[w]: starts[w] + 64]).split(maxsplit=1)[0].strip(b".,;:!?()\"'").decode("utf-8", "replace").lower()
                if patterns is None:
                    plain = np.concatenate([[0], np.cumsum(kinds == PLAIN)])
                    valid = whole & (plain[WINDOW_WORDS:] - plain[:-WINDOW_WORDS] >= PLAIN_WORDS)
                    named = sum((kinds[k: k + n] == NAME).astype(np.int32) << k for k in range(WINDOW_WORDS))
                    readings = [(window_hashes(np.where(kinds == NAME, np.uint64(NAME), codes), WINDOW_WORDS), valid, named)]
                else:
                    readings = ((named_windows(codes, names), whole, np.broadcast_to(np.int32(names), n)) for names in patterns)
                for hashes, valid, named in readings:
                    total = np.bincount(row[valid], minlength=part.num_rows)
                    if passes is not None:
                        one, two = filter_places(hashes)
                        valid = valid & passes[one] & passes[two]
                    at = np.flatnonzero(valid)
                    slots = [[value(i + k) for k in range(WINDOW_WORDS) if names >> k & 1 or kinds[i + k] in (NUMBER, UNIT)]
                             for i, names in zip(at.tolist(), named[at].tolist())]
                    yield pa.RecordBatch.from_pydict({
                        "id": part.column("id").take(pa.array(row[at])), "place": pa.array((at - bounds[row[at]]).astype(np.int32)),
                        "window": hashes[at].view(np.int64), "names": pa.array(named[at]), "slots": pa.array(slots, pa.list_(pa.string())),
                        "windows": pa.array(total[row[at]].astype(np.int32))})

    return texts.mapInArrow(cut, WINDOWS)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """One row for each document and question that it gives away: ``doc_id``, ``item_id``, the ``share``
    of the question's windows that it holds, each counted once, and ``changed``, whether values differ.

    Every occurrence of a number, name or unit of the question must be the same value in the document; two
    of its values may become one. Questions of fewer than eight words are never found. Null texts and rows with
    a null id give nothing; repeated rows give one result. Without questions there are no leaks.
    """
    items = materialize(template_windows(benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("id"), "text").distinct())
                        .select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "window", "names",
                                F.col("slots").alias("item_slots"), F.col("windows").alias("item_windows")), "question-windows")
    # A bitmap of fixed size keeps nearly all other windows out of the join, which then compares hashes.
    patterns = [r.names for r in items.select("names").distinct().collect()]
    last = FILTER_BITS - 1
    places = F.explode(F.array(F.expr(f"window & {last}"), F.expr(f"shiftright(window, 32) & {last}")))
    passes = np.zeros(FILTER_BITS, bool)
    passes[to_pandas(items.select(places.alias("bit")).distinct())["bit"].to_numpy(np.int64)] = True
    found = template_windows(docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text"), patterns, passes)
    pairs = found.drop("windows").join(broadcast_bounded(items), ["window", "names"])
    values = F.arrays_zip(F.col("item_slots").alias("asked"), F.col("slots").alias("given"))
    # Windows of one copy lie on one diagonal: as far apart in the document as in the question.
    copies = (pairs.withColumn("value", F.explode_outer(values))
              .groupBy(F.col("id").alias("doc_id"), "item_id", "item_windows", (F.col("place") - F.col("item_place")).alias("diagonal"))
              .agg(F.collect_set("item_place").alias("held"), F.collect_set("value").alias("values")))
    consistent = F.size("values") == F.size(F.array_distinct(F.transform("values", lambda v: v["asked"])))
    changed = F.exists("values", lambda v: v["asked"] != v["given"]).alias("changed")
    # A window counts once, however often the document repeats it.
    return (copies.where(consistent).select("doc_id", "item_id", "item_windows", changed, F.explode("held").alias("item_place"))
            .groupBy("doc_id", "item_id")
            .agg((F.count_distinct("item_place") / F.first("item_windows")).alias("share"), F.max("changed").alias("changed"))
            .where(F.col("share") >= min_share))
