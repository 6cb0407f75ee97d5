"""Text quality by perplexity under a model of trusted text.

The model is an interpolated Kneser-Ney model with modified discounts over characters. Its counts are
tables in Spark, keyed by rows of up to five characters (grams), and grow with the trusted text.

What a text costs is a sum over its grams. A gram of the model adds how much more likely its last
character is after the others than after all but the first, and what the discounts leave to characters
that never followed it; a gram that the model lacks adds nothing. Scoring is thus a join of the grams of
the documents to the model. The most frequent grams go to every task and are summed there; only the others
are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfold.llm.shingles import mixed
from marketfold.llm.worker import text_slices
from marketfold.session import broadcast_bounded, materialize, to_pandas

ORDER = 5
# Each text is read between these two characters, so that its first and last ones have neighbours too.
START, END = "\x02", "\x03"
# Texts whose grams a task counts at a time.
COUNTED_BYTES = 2_000_000
# The most frequent grams go to every task, about this many, in two tables of fixed size: the second one is
# for grams whose slot in the first is taken. Each has its slots by other bits of the hash (first bit, bits).
FREQUENT_GRAMS = 400_000
SLOTS = ((42, 22), (0, 20))
# Bits for each of the other grams, and the most bits, of the filter that keeps unknown grams out of the join.
FILTER_BITS_PER_GRAM = 16
MAX_FILTER_BITS = 27
# Trusted ids are broadcast up to this many; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
# A text of n characters counts as if it also had this many of the mean of its language.
PRIOR_SYMBOLS = 100
QUANTILE = 0.99
# How far beyond that quantile, as a share of its distance from the median, texts are still kept.
MARGIN = 1.0

_FACTORS = mixed(np.arange(1, ORDER + 1, dtype=np.uint64)) | np.uint64(1)


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts in a row, each text after ``ORDER - 1`` starts and before an end, and
    where each text begins among them."""
    joined = "".join(START * (ORDER - 1) + (text or "") + END for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = np.fromiter((len(text or "") + ORDER for text in texts), np.int64, len(texts))
    return np.where(codes == 0, np.uint32(0xFFFD), codes), np.concatenate([[0], np.cumsum(lengths)])


def gram_hashes(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For one character, two, and so on up to ``ORDER``: a hash of the gram that ends at each place."""
    padded = np.concatenate([np.full(ORDER - 1, ord(END), np.uint64), codes.astype(np.uint64)])
    total = np.zeros(len(codes), np.uint64)
    for k, factor in enumerate(_FACTORS):
        total = total + padded[ORDER - 1 - k: len(padded) - k] * factor
        yield total


def count_grams(texts: DataFrame) -> DataFrame:
    """How often each gram of ``ORDER`` characters occurs in ``text`` (``gram``, ``n``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, size=COUNTED_BYTES):
                codes, begins = characters([text for text in part.column(0).to_pylist() if text])
                if not len(codes):
                    continue
                predicted = np.ones(len(codes), bool)
                predicted[(begins[:-1, None] + np.arange(ORDER - 1)).ravel()] = False
                at = np.flatnonzero(predicted)
                for hashes in gram_hashes(codes):  # only the last ones are kept, those of whole grams
                    pass
                _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
                rows = codes[at[first][:, None] + np.arange(1 - ORDER, 1)]
                yield pa.RecordBatch.from_pydict({"gram": pa.array(np.ascontiguousarray(rows).view(f"<U{ORDER}").ravel()), "n": n})

    return texts.select("text").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def gram_weights(trusted: DataFrame) -> tuple[DataFrame, float]:
    """(weights, unknown): for each gram of the ``text`` of all ``trusted`` rows the bits that it saves
    (``weight``) and how often it occurs (``seen``), and the bits of a character that never occurs."""
    level = materialize(count_grams(trusted).withColumn("seen", F.col("n")), "gram-counts")
    levels = [level]
    for _ in range(ORDER - 1):  # shorter grams count by how many characters come before them
        level = level.groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"), F.sum("seen").alias("seen"))
        levels.insert(0, level)
    counts = levels[0].withColumn("size", F.lit(1))
    for size, level in enumerate(levels[1:], 2):
        counts = counts.unionByName(level.withColumn("size", F.lit(size)))
    counts = materialize(counts, "gram-levels")
    discount = F.lit(0.0)
    found = counts.groupBy("size").agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)))
    for row in found.collect():  # one row for each size
        one, two, more = discounts(row.n1, row.n2, row.n3, row.n4)
        discount = F.when(F.col("size") == row.size, F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)).otherwise(discount)
    placed = counts.withColumn("context", F.expr("substring(gram, 1, size - 1)")).withColumn("off", discount)
    contexts = materialize(placed.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("left"),
                                                         F.sum("seen").alias("seen")), "gram-contexts")
    first = contexts.where("context = ''").first()
    if first is None:
        return counts.select("gram", F.lit(0.0).alias("weight"), "seen"), 8.0
    unknown = first.left / (counts.where("size = 1").count() + 1)
    shares = placed.join(contexts.drop("seen"), "context").select("gram", "size", "seen", "left", ((F.col("n") - F.col("off")) / F.col("total")).alias("share"))
    shares = materialize(shares, "gram-shares")
    likely = shares.where("size = 1").select("gram", "seen", (F.col("share") + unknown).alias("p"), F.lit(unknown).alias("otherwise"))
    saved = [likely]
    for size in range(2, ORDER + 1):
        shorter = likely.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter"))
        otherwise = F.col("left") * F.col("shorter")
        likely = (shares.where(F.col("size") == size).withColumn("suffix", F.expr("substring(gram, 2)")).join(shorter, "suffix")
                  .select("gram", "seen", (F.col("share") + otherwise).alias("p"), otherwise.alias("otherwise")))
        saved.append(likely)
    weights = contexts.where("context != ''").select(F.col("context").alias("gram"), F.log2("left").alias("weight"), "seen")
    for likely in saved:
        weights = weights.unionByName(likely.select("gram", F.log2(F.col("p") / F.col("otherwise")).alias("weight"), "seen"))
    return weights.groupBy("gram").agg(F.sum("weight").alias("weight"), F.max("seen").alias("seen")), -float(np.log2(unknown))


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken off counts of one, two, and three or more, from how many grams have counts of one to four."""
    seen, base = (n1, n2, n3, n4), n1 / max(1, n1 + 2 * n2)
    off = [k - (k + 1) * base * seen[k] / seen[k - 1] if seen[k - 1] else k / 2 for k in (1, 2, 3)]
    one, two, more = (float(min(max(d, 0.1), k * 0.95)) for k, d in zip((1, 2, 3), off))
    return one, two, more


@dataclass(frozen=True)
class QualityModel:
    """The grams of trusted text, and the perplexities at which it lies."""

    # Sent once for all uses, as every executor keeps a copy on disk. For each slot of each table of frequent grams: the
    # rest of the gram's hash, and its weight. Then a bit for the hash of each other gram.
    shared: Broadcast[tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]]
    others: DataFrame  # the other grams: hash, weight, and whether they occur once
    unknown: float
    trusted: DataFrame  # doc_id
    limits: DataFrame | None = None  # lang, mean and limit, in bits for each character
    mean: float = 6.0
    limit: float = float("inf")


def slots(hashes: np.ndarray, first: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each hash in a table of frequent grams, and the tag that tells it from others there."""
    return (hashes >> np.uint64(first) & np.uint64((1 << bits) - 1)).astype(np.int64), (hashes >> np.uint64(8)).astype(np.uint32)


def train(trusted: DataFrame, ids: DataFrame) -> QualityModel:
    """The model of the ``text`` of all ``trusted`` rows, whose ids are ``ids``, still without limits."""
    weights, unknown = gram_weights(trusted)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column(0).to_pylist()
            codes = np.frombuffer("".join(gram.rjust(ORDER, START) for gram in grams).encode("utf-32-le"), np.uint32)
            size = np.fromiter(map(len, grams), np.int64, len(grams))
            found = np.stack([h[ORDER - 1::ORDER] for h in gram_hashes(codes)]) if grams else np.zeros((ORDER, 0), np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(found[size - 1, np.arange(len(grams))].view(np.int64)), *batch.columns[1:]], ["hash", "weight", "seen"])

    table = materialize(weights.mapInArrow(hashed, "hash long, weight double, seen long"), "gram-weights")
    total = table.count()
    share = max(0.0, 1 - FREQUENT_GRAMS / max(total, 1))
    least = max(1, table.agg(F.percentile_approx("seen", share, 10_000)).first()[0] or 1) if share else 1
    # Grams that occur once are never sent: a trusted text must not count those that only it has.
    waiting, others, frequent = table.where(F.col("seen") > least), table, []
    for first, bits in SLOTS:
        slot = F.shiftrightunsigned("hash", first).bitwiseAND((1 << bits) - 1)
        placed = materialize(waiting.groupBy(slot.alias("slot")).agg(F.max_by(F.struct("hash", "weight"), F.struct("seen", "hash")).alias("top"))
                             .select("top.*"), "frequent-grams")
        top = to_pandas(placed)  # one for each slot at most
        tags, saved = np.zeros(1 << bits, np.uint32), np.zeros(1 << bits, np.float32)
        at, tag = slots(top["hash"].to_numpy(np.int64).view(np.uint64), first, bits)
        tags[at], saved[at] = tag, top["weight"].to_numpy(np.float32)
        frequent.append((tags, saved))
        waiting, others = (rows.join(placed.select("hash"), "hash", "left_anti") for rows in (waiting, others))
    others = materialize(others.select("hash", "weight", (F.col("seen") == 1).alias("once")), "other-grams")
    bits = min(MAX_FILTER_BITS, max(15, int(total * FILTER_BITS_PER_GRAM).bit_length()))
    bit = F.shiftrightunsigned("hash", 64 - bits)
    known = np.zeros((1 << bits) // 32768 * 4096, np.uint8)
    parts = others.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(32767)).alias("bits"))
    for row in parts.toLocalIterator():  # 4 KB each, 4,096 at most
        known[row.part * 4096: (row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return QualityModel(trusted.sparkSession.sparkContext.broadcast((frequent, known)), others, unknown, ids)


def levels(docs: DataFrame, key: str, model: QualityModel) -> DataFrame:
    """The ``symbols`` of each text and the mean ``bits`` of one, by ``key``; repeated keys give one row.
    A trusted text does not profit from grams that only it has."""
    shared, unknown = model.shared, model.unknown
    marked = docs.join(broadcast_bounded(model.trusted.withColumn("trusted", F.lit(True)), BROADCAST_IDS), "doc_id", "left")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known = shared.value
        shift = np.uint64(64 - (len(known) * 8).bit_length() + 1)
        for batch in batches:
            for part in text_slices(batch):
                codes, begins = characters(part.column("text").to_pylist())
                total, places, rare = np.zeros(len(codes), np.float32), [], []
                for hashes in gram_hashes(codes):
                    at = slice(None)
                    for (tags, saved), table in zip(frequent, SLOTS):
                        slot, tag = slots(hashes[at], *table)
                        hit = tags[slot] == tag
                        total[at] += saved[slot] * hit
                        at = np.flatnonzero(~hit) if isinstance(at, slice) else at[~hit]
                    bit = (hashes[at] >> shift).astype(np.int64)
                    at = at[known[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1]
                    places.append(at)
                    rare.append(hashes[at])
                # The last start is read for what may follow it; those before it belong to no gram of the text.
                places, rare = np.concatenate(places), np.concatenate(rare)
                row = np.searchsorted(begins, places, side="right") - 1
                symbols = np.diff(begins) - ORDER + 1
                inside = (places - begins[row] >= ORDER - 2) & (symbols[row] > 1)
                order = np.argsort(row[inside], kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(row[inside], minlength=part.num_rows))])
                sums = np.concatenate([[0], np.cumsum(total, dtype=np.float64)])
                bits = symbols * unknown - (sums[begins[1:]] - sums[begins[:-1] + ORDER - 2])
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("trusted"), pa.array(np.where(symbols > 1, symbols, 0)), pa.array(np.where(symbols > 1, bits, 0.0)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare[inside][order].view(np.int64)))],
                    ["key", "trusted", "symbols", "bits", "rare"])

    read = materialize(marked.select(F.col(key).alias("key"), "trusted", "text")
                       .mapInArrow(score, "key long, trusted boolean, symbols long, bits double, rare array<long>"), "text-grams")
    joined = read.select("key", "trusted", F.explode("rare").alias("hash")).join(model.others, "hash").where("trusted is null or not once")
    parts = read.select("key", "symbols", "bits", F.lit(1).alias("rows")).unionByName(
        joined.select("key", F.lit(0).cast("long").alias("symbols"), (-F.col("weight")).alias("bits"), F.lit(0).alias("rows")))
    return (parts.groupBy(F.col("key").alias(key))
            .agg((F.sum("symbols") / F.sum("rows")).alias("symbols"), F.try_divide(F.sum("bits"), F.sum("symbols")).alias("bits")))


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key for each, in a column whose name they do not have yet."""
    key = "text_key"
    while key in docs.columns:
        key += "_"
    return docs.withColumn(key, F.xxhash64(F.col("doc_id"), F.col("text"))), key


def pulled(bits: Column, symbols: Column, mean: Column) -> Column:
    """Bits of a character, with some of the mean added to those of the text."""
    return (F.coalesce(bits, F.lit(0.0)) * symbols + PRIOR_SYMBOLS * mean) / (symbols + PRIOR_SYMBOLS)


def fit_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> QualityModel:
    """Learn from the ``text`` and ``lang`` of the documents that ``trusted_ids`` names.

    A language's limit lies beyond the ``quantile`` of all its trusted texts by ``margin`` times that
    quantile's distance from their median. Each of them is read without the grams that only it has, as
    a model finds text that it has seen too easy. If nothing is trusted, there is no limit.
    """
    ids = materialize(trusted_ids.select("doc_id").where("doc_id is not null").distinct(), "trusted-ids")
    trusted, key = keyed(docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
                         .join(broadcast_bounded(ids, BROADCAST_IDS), "doc_id", "left_semi"))
    model = train(trusted, ids)
    known = materialize(trusted.select(key, "lang").join(levels(trusted, key, model), key).where("symbols > 0"), "trusted-levels")
    mean = F.sum(F.col("bits") * F.col("symbols")) / F.sum("symbols")
    overall = known.agg(mean).first()[0]
    if overall is None:
        return model
    means = known.where("lang is not null").groupBy("lang").agg(mean.alias("mean"))
    found = (known.join(broadcast_bounded(means), "lang").groupBy("lang")
             .agg(F.first("mean").alias("mean"), F.percentile_approx(pulled(F.col("bits"), F.col("symbols"), F.col("mean")), [0.5, quantile], 10_000).alias("q")))
    limits = materialize(found.select("lang", "mean", (F.col("q")[1] + margin * (F.col("q")[1] - F.col("q")[0])).alias("limit")), "language-limits")
    highest = limits.agg(F.max("limit")).first()[0]
    return QualityModel(**vars(model) | {"limits": limits, "mean": overall, "limit": float("inf") if highest is None else highest})


def rate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``perplexity`` (per character), the ``threshold`` of the language, and ``keep``.

    A null language, or one without trusted text, takes the mean of all and the highest threshold. Short
    texts are pulled towards the mean; a null or empty text has just that mean, and is kept. All rows and
    columns stay as they are, repeated rows included; columns of these three names are replaced.
    """
    kept = docs.drop("perplexity", "threshold", "keep")
    rows, key = keyed(kept)
    found = levels(rows.select("doc_id", "text", key), key, model)
    mean, limit = F.lit(model.mean), F.lit(model.limit)
    rated = rows.join(found.select(key, F.struct("symbols", "bits").alias(f"{key}_level")), key, "left")
    if model.limits is not None:
        limits = model.limits.select(F.col("lang").alias(f"{key}_lang"), F.struct("mean", "limit").alias(f"{key}_limit"))
        rated = rated.join(broadcast_bounded(limits), F.col("lang").cast("string") == F.col(f"{key}_lang"), "left")
        mean, limit = F.coalesce(f"{key}_limit.mean", mean), F.coalesce(f"{key}_limit.limit", limit)
    bits = pulled(F.col(f"{key}_level.bits"), F.col(f"{key}_level.symbols"), mean)
    return rated.select(*kept.columns, F.pow(F.lit(2.0), bits).alias("perplexity"), F.pow(F.lit(2.0), limit).alias("threshold"),
                        (bits <= limit).alias("keep"))
