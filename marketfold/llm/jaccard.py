"""Exact similarity join of documents on their word shingles.

The documents and their shingles form a sparse incidence matrix. Its product with itself, whose entries
are the numbers of shared shingles, is taken in blocks of columns, and only over the few columns of each
document that a similar one cannot all avoid. Pairs whose counts stay below what their sizes demand are
dropped; the rest are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfold.llm.components import connected_components, spanning_links
from marketfold.llm.shingles import mixed, shingle_sets
from marketfold.llm.worker import text_slices
from marketfold.session import materialize, to_pandas

SHINGLE_WORDS = 5
# Two sets are similar when shared * 100 >= SIMILAR * (size of their union).
SIMILAR = 75
# Common shingles known to every task; the order of columns begins with the rare ones.
COMMON_SHINGLES = 1 << 17
# Columns with more sets than this are joined through a few pairs first.
CROWD = 4
# Hints that each set follows; the rest of a crowded column is completed later.
HINTS = 12
# Times that sets still apart are compared with those that look most like them, before crowded columns are completed.
ROUNDS = 2
# A set's sketch: for each of so many groups of shingles, whether it holds an odd number of them. Sets have a finer
# sketch too, with four groups for each shingle at least, as a coarse one looks alike for all large sets.
SKETCH_BITS = 1024
SKETCH = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]
BLOCKS = 256
BLOCK_ENTRIES = 500_000
# Entries that a task gathers before it hands them on.
BATCH_ENTRIES = 250_000
FILTER_BITS = 1 << 22
# Shingles of each side that a task compares at a time.
CELL_SHINGLES = 2_000_000

# ``rest``: how many shingles the set has from this column on, in the order of ``first_columns``.
ENTRY = np.dtype([("column", "<u8"), ("set", "<i8"), ("size", "<i4"), ("rest", "<i4")])


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles, the same for equal sets."""
    return int(mixed(np.array([shingles.sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def must_share(size: np.ndarray | int) -> np.ndarray | int:
    """The fewest shingles of a set that any similar set has too."""
    return (size * SIMILAR + 99) // 100


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The finer sketch of a set. Two sketches of one length differ in no more bits than their sets do in shingles.
    A sketch's halves, one laid over the other by XOR, are the sketch of half the length."""
    bits = max(2 * SKETCH_BITS, 4 << max(len(shingles) - 1, 0).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def describe_sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """(sets, common, counts): a row with ``doc_id``, ``set``, ``size`` and sketch for each document, and the
    shingles that most documents share, sorted, with their counts.

    Tasks report what repeats among the distinct sets of a batch. That list steers only the order of
    columns, on which the result does not depend, so it may be cut to a fixed length.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sizes, sketches, distinct = [], [], [], {}
            for part in text_slices(batch):
                for shingles in shingle_sets(part.column("text"), SHINGLE_WORDS):
                    names.append(set_id(shingles))
                    sizes.append(len(shingles))
                    sketches.append(sketch(shingles))
                    distinct[names[-1]] = shingles
            coarse = [np.bitwise_xor.reduce(s.reshape(-1, len(SKETCH))) for s in sketches]
            fine = pa.ListArray.from_arrays(np.cumsum([0, *map(len, sketches)], dtype=np.int32), np.concatenate([np.zeros(0, np.int64), *sketches]))
            every = np.concatenate([np.zeros(0, np.uint64), *distinct.values()])
            distinct.clear()
            every.sort()
            often = np.unique(every[3:][every[3:] == every[:-3]])  # in four sets or more
            counts = np.searchsorted(every, often, "right") - np.searchsorted(every, often)
            repeated = np.stack([often.view(np.int64), counts], 1).astype("<i8").tobytes()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "set": pa.array(names, pa.int64()), "size": pa.array(sizes, pa.int32()),
                **dict(zip(SKETCH, np.array(coarse, np.int64).reshape(-1, len(SKETCH)).T.copy())), "fine": fine,
                "repeated": pa.array([repeated] + [None] * (batch.num_rows - 1), pa.binary())})

    rows = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, f"doc_id long, set long, size int, {', '.join(f'{c} long' for c in SKETCH)}, fine array<long>, repeated binary"), "shingle-sets")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column(0).to_pylist():
                pairs = np.frombuffer(packed, "<i8").reshape(-1, 2)
                yield pa.RecordBatch.from_pydict({"shingle": pairs[:, 0], "n": pairs[:, 1]})

    counted = rows.where("repeated is not null").select("repeated").mapInArrow(unpack, "shingle long, n long")
    top = to_pandas(counted.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES))
    common = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(common)
    return rows.drop("repeated"), common[order], top["n"].to_numpy(np.int64)[order]


def first_columns(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The columns of a set that a similar set cannot all lack, rare ones before common ones. All sets order
    their shingles alike, so two sets share no more than either has from their first common column on."""
    needed = len(shingles) - must_share(len(shingles)) + 1
    if not len(common):
        return shingles[:needed]
    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    known = common[at] == shingles
    rare = shingles[~known]
    if len(rare) >= needed:
        return rare[:needed]
    frequent = shingles[known]
    return np.concatenate([rare, frequent[np.argsort(counts[at[known]], kind="stable")][: needed - len(rare)]])


def incidence(docs: DataFrame, common: np.ndarray, counts: np.ndarray, blocks: int) -> DataFrame:
    """Entries of the matrix, packed by batch and ``block`` of columns; equal sets of a batch enter once."""
    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate(held)
        block = (entries["column"] % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        present, starts = np.unique(block[order], return_index=True)
        return pa.RecordBatch.from_pydict({"block": present, "entries": [part.tobytes() for part in np.split(entries[order], starts[1:])]})

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entered, held = set(), []
            for part in text_slices(batch):
                for shingles in shingle_sets(part.column(0), SHINGLE_WORDS):
                    if len(shingles) and (name := set_id(shingles)) not in entered:
                        columns = first_columns(shingles, common, counts)
                        entries = np.empty(len(columns), ENTRY)
                        entries["column"], entries["set"], entries["size"] = columns, name, len(shingles)
                        entries["rest"] = len(shingles) - np.arange(len(columns))
                        entered.add(name)
                        held.append(entries)
                if sum(map(len, held)) >= BATCH_ENTRIES:
                    yield packed(held)
                    held = []
            if held:
                yield packed(held)

    return docs.select("text").mapInArrow(enter, "block long, entries binary")


PRODUCT = "column long, a long, size_a int, b long, size_b int, shared int, rest int, hint boolean"


def enough(shared: Column, size_a: str, size_b: str) -> Column:
    """Whether sets of these sizes are similar if they share so many shingles."""
    return shared * (100 + SIMILAR) >= (F.col(size_a) + F.col(size_b)) * SIMILAR


def counted_pairs(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two lists of entries whose sizes allow them to be similar, the smaller name
    first, how often each occurs, and the most that both have left at one of its columns."""
    close = np.minimum(x["size"], y["size"]) >= must_share(np.maximum(x["size"], y["size"]))
    x, y = x[close], y[close]
    swap = x["set"] > y["set"]
    x, y = np.where(swap, y, x), np.where(swap, x, y)
    order = np.lexsort((y["set"], x["set"]))
    x, y = x[order], y[order]
    new = np.flatnonzero(np.concatenate([[True], (x["set"][1:] != x["set"][:-1]) | (y["set"][1:] != y["set"][:-1])])[: len(x)])
    rest = np.minimum(x["rest"], y["rest"])
    return x[new], y[new], np.diff(np.append(new, len(x))), np.maximum.reduceat(rest, new) if len(new) else rest


def block_product(table: pa.Table) -> pa.Table:
    """Shared columns of each pair of sets within one block (``a`` < ``b``).

    A crowded column lists its members (``b`` null), to be completed once it is known which of them are
    connected anyway. To connect them, it gives hints: the pairs of one set with all others, of neighbours
    by size, and of neighbours in an order that differs from column to column.
    """
    entries = np.unique(np.concatenate([np.frombuffer(e.as_py(), ENTRY) for e in table.column("entries")]))
    starts = np.flatnonzero(np.concatenate([[True], entries["column"][1:] != entries["column"][:-1]]))
    members = np.diff(np.append(starts, len(entries)))
    none = np.zeros(0, np.int64)
    pairs, hints, crowds = ([none], [none]), ([none], [none]), [none]
    for n in np.unique(members[members > 1]):
        rows = starts[members == n][:, None] + np.arange(n)
        if n <= CROWD:
            i, j = np.triu_indices(n, 1)
            pairs[0].append(rows[:, i].ravel())
            pairs[1].append(rows[:, j].ravel())
            continue
        by_size = np.take_along_axis(rows, np.argsort(entries["size"][rows], axis=1, kind="stable"), 1)
        spread = mixed(entries["set"][rows].view(np.uint64) ^ entries["column"][rows])
        by_chance = np.take_along_axis(rows, np.argsort(spread, axis=1), 1)
        hints[0].extend([np.repeat(rows[:, 0], n - 1), by_size[:, :-1].ravel(), by_chance[:, :-1].ravel()])
        hints[1].extend([rows[:, 1:].ravel(), by_size[:, 1:].ravel(), by_chance[:, 1:].ravel()])
        crowds.append(rows.ravel())
    parts = []
    for (left, right), hint in ((pairs, False), (hints, True)):
        x, y, shared, rest = counted_pairs(entries[np.concatenate(left)], entries[np.concatenate(right)])
        parts.append(pa.table({"column": pa.nulls(len(x), pa.int64()), "a": x["set"], "size_a": x["size"], "b": y["set"],
                               "size_b": y["size"], "shared": shared.astype(np.int32), "rest": rest, "hint": np.full(len(x), hint)}))
    crowd, n = entries[np.concatenate(crowds)], sum(map(len, crowds))
    parts.append(pa.table({"column": crowd["column"].view(np.int64), "a": crowd["set"], "size_a": crowd["size"], "b": pa.nulls(n, pa.int64()),
                           "size_b": pa.nulls(n, pa.int32()), "shared": pa.nulls(n, pa.int32()), "rest": crowd["rest"], "hint": np.zeros(n, bool)}))
    return pa.concat_tables(parts)


def sketches_allow(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs of sets whose sizes and sketches allow them to be similar, with how far their sketches are
    ``apart`` for their sizes."""
    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("set").alias(end), F.col("size").alias(f"n_{end}"), F.col("fine").alias(f"sketch_{end}")), end)

    def fitted(end: str, other: str) -> Column:  # sets of similar sizes have sketches of one length, or one of twice the other's
        size, longer = F.size(other), F.size(end) > F.size(other)
        halves = F.zip_with(F.slice(end, F.lit(1), size), F.slice(end, size + 1, size), lambda x, y: x.bitwiseXOR(y))
        return F.when(longer, halves).otherwise(F.col(end))

    pairs = pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILAR)
    differ = F.aggregate(F.zip_with(fitted("sketch_a", "sketch_b"), fitted("sketch_b", "sketch_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda n, x: n + x)
    total = F.col("n_a") + F.col("n_b")
    return (pairs.withColumn("differ", differ).where(F.col("differ") * (100 + SIMILAR) <= total * (100 - SIMILAR))
            .withColumn("apart", F.col("differ") / total).drop("n_a", "n_b", "sketch_a", "sketch_b", "differ"))


def compare_cell(table: pa.Table) -> pa.Table:
    """The similar pairs of one cell, which holds pairs of sets (``b`` given) and the shingles of all their sets."""
    held, pairs, found = {}, [], []
    for batch in table.to_batches():  # the sets stay where they are
        shingles = batch.column("shingles")
        values, ends = shingles.values.to_numpy(), shingles.offsets.to_numpy()
        for i, (a, b, doc_id) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("a", "b", "doc_id")))):
            if b is None:
                held[a] = doc_id, values[ends[i]:ends[i + 1]]
            else:
                pairs.append((a, b))
    for a, b in pairs:
        (doc_a, x), (doc_b, y) = held[a], held[b]
        shared = len(np.intersect1d(x, y, assume_unique=True))
        if shared * 100 >= (len(x) + len(y) - shared) * SIMILAR:
            found.append((a, b, doc_a, doc_b))
    return pa.table(list(np.array(found, np.int64).reshape(-1, 4).T.copy()), ["a", "b", "doc_a", "doc_b"])


def similar_pairs(pairs: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs of sets (``a``, ``b``) that are similar in full, as links of their documents.

    Pairs are dealt to cells with the sets they need, so that a set is sent once for many pairs: each pair goes
    where the smallest set within two steps leads, and sets that have neighbours in common meet there. Where
    too many do, both sides are cut into chunks, and a cell holds one chunk of each.

    Only documents that stand for a set in some pair are read again. They are found through a bitmap of
    fixed size, so other documents may pass it; the join on their ids leaves those out.
    """
    pairs = materialize(pairs.select("a", "b"), "pairs")
    both = pairs.union(pairs.select("b", "a"))
    near = both.groupBy("a").agg(F.least("a", F.min("b")).alias("near"))
    lead = both.join(near.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("near").alias("lead"))
    led = (pairs.join(lead, "a").join(lead.select(F.col("a").alias("b"), F.col("lead").alias("other")), "b")
           .select("a", "b", F.least("lead", "other").alias("lead")))
    side = lambda end: led.select("lead", F.lit(end).alias("side"), F.col(end).alias("set")).distinct()
    members = materialize(side("a").union(side("b")).join(classes.select("set", "doc_id", "size"), "set"), "sets-wanted")
    total = members.agg(F.sum("size")).first()[0] or 0
    chunks = lambda end: F.ceil(F.coalesce(F.sum(F.when(F.col("side") == end, F.col("size"))), F.lit(1)) / CELL_SHINGLES).alias(f"n_{end}")
    leads = members.groupBy("lead").agg(chunks("a"), chunks("b"))
    bucket = F.pmod(F.xxhash64("lead"), F.lit(total // CELL_SHINGLES + 1)).alias("bucket")
    chunk = lambda name, end: F.pmod(F.xxhash64(name), F.col(f"n_{end}"))
    tasks = materialize(led.join(leads, "lead").select("a", "b", bucket, chunk("a", "a").alias("x"), chunk("b", "b").alias("y")), "pairs-dealt")
    cells = lambda end: tasks.select(F.col(end).alias("set"), "bucket", "x", "y")
    sent = cells("a").union(cells("b")).distinct().join(members.select("set", "doc_id").distinct(), "set")

    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).cast("int").alias("place")
    passes = np.zeros(FILTER_BITS, bool)
    passes[to_pandas(members.select(place).distinct())["place"].to_numpy(np.int64)] = True

    def read_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(passes[batch.column(0).to_numpy()]))
            for part in text_slices(chosen):
                sets = list(shingle_sets(part.column("text"), SHINGLE_WORDS))
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "set": pa.array(map(set_id, sets), pa.int64()),
                                                  "shingles": pa.ListArray.from_arrays(ends, values)})

    known = docs.where("doc_id is not null").select(place, F.col("doc_id").cast("long"), "text")
    read = known.mapInArrow(read_again, "doc_id long, set long, shingles array<long>")
    held = read.join(sent, ["doc_id", "set"]).withColumnRenamed("set", "a")
    return (held.unionByName(tasks, allowMissingColumns=True).groupBy("bucket", "x", "y")
            .applyInArrow(compare_cell, "a long, b long, doc_a long, doc_b long"))


def connected_first(waiting: DataFrame, docs: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(links, found, groups, waiting): the similar pairs found among those ``waiting``, the components they make,
    as nodes and for each set, and the pairs that are left between different components.

    Each round compares just enough pairs to connect all that may be connected, those that look most alike, as
    they are the likeliest to be similar in full. A set whose pair fails gets its next best one in the next round,
    so few sets of a large group are left apart from it when all their pairs have to be ruled out. Pairs that are not
    ``open`` are tried in the first round only.
    """
    links, ends = None, waiting
    for _ in range(ROUNDS):
        first = spanning_links(ends, F.asc("apart"))
        chosen = first.select("a", "b").distinct()
        more = materialize(similar_pairs(chosen, docs, classes), "similar-sets")
        links = more if links is None else links.union(more)
        found = connected_components(links.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))
        groups = materialize(classes.join(found, F.col("doc_id") == F.col("node"), "left")
                             .select("set", F.coalesce("component", "doc_id").alias("component")), "components")
        part = lambda end: groups.select(F.col("set").alias(end), F.col("component").alias(f"part_{end}"))
        ends = materialize(waiting.where("open").join(chosen, ["a", "b"], "left_anti").join(part("a"), "a").join(part("b"), "b")
                           .where("part_a <> part_b").select("part_a", "part_b", "a", "b", "open", "apart"), "waiting")
        waiting = ends.select("a", "b", "open", "apart")
        if ends.isEmpty():
            break
    return links, found, groups, waiting.select("a", "b")


def linked_sets(docs: DataFrame, sets: DataFrame, classes: DataFrame, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``node`` and ``component`` for the documents that stand for a set with a similar other set."""
    blocks = max(BLOCKS, (sets.agg(F.sum("size")).first()[0] or 0) * (100 - SIMILAR) // 100 // BLOCK_ENTRIES)
    products = materialize(incidence(docs, common, counts, blocks).groupBy("block").applyInArrow(block_product, PRODUCT), "shared-counts")
    crowd = products.where("b is null").select("column", F.col("a").alias("set"), F.col("size_a").alias("size"), "rest")
    # Similar sets whose first common column is crowded are found when that column is completed; the others are
    # among these pairs. What two sets share outside their first columns is bounded by the rest of the larger one,
    # and what they share in crowded columns by the number that either has.
    outside = lambda size: F.ceil(F.col(size) * SIMILAR / 100)
    crowded = materialize(crowd.groupBy("set").agg(F.count("*").alias("crowded")), "crowded-columns")
    pairs = (products.where("b is not null and not hint").groupBy("a", "b", "size_a", "size_b")
             .agg(F.sum("shared").alias("shared"), F.max("rest").alias("rest")).where(enough(F.col("rest"), "size_a", "size_b")))
    for end in ("a", "b"):
        pairs = pairs.join(crowded.select(F.col("set").alias(end), F.col("crowded").alias(f"crowded_{end}")), end, "left")
    unseen = F.least(F.coalesce("crowded_a", F.lit(0)), F.coalesce("crowded_b", F.lit(0)))
    pairs = pairs.where(enough(F.col("shared") + unseen + F.greatest(outside("size_a"), outside("size_b")) - 1, "size_a", "size_b"))
    # Of the hints, each set follows those to the sets with which it shares most.
    best = Window.partitionBy("b").orderBy(F.desc("shared"), "a")
    hints = (products.where("hint").groupBy("a", "b", "size_a", "size_b").agg(F.sum("shared").alias("shared"), F.max("rest").alias("rest"))
             .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= HINTS))
    allowed = lambda some: (sketches_allow(some.select("a", "b", enough(F.col("rest"), "size_a", "size_b").alias("open")), classes)
                            .select("a", "b", "open", "apart"))
    links, found, groups, waiting = connected_first(materialize(allowed(pairs).union(allowed(hints)).distinct(), "candidates"), docs, classes)

    # Complete the crowded columns: members outside the column's largest component against all others,
    # where sizes and sketches allow them to be similar and this can be their first common column.
    placed = materialize(crowd.join(groups, "set"), "crowds")
    main = (placed.groupBy("column", "component").count().groupBy("column")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    apart = placed.join(main, "column").drop("parts").join(classes.select("set", *SKETCH), "set")
    others = apart.select("column", F.col("set").alias("b"), F.col("size").alias("size_b"), F.col("rest").alias("rest_b"), F.col("component").alias("part_b"),
                          *(F.col(c).alias(f"{c}_b") for c in SKETCH))
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH), F.lit(0))
    possible = ((F.col("component") != F.col("part_b")) & (F.least("size", "size_b") * 100 >= F.greatest("size", "size_b") * SIMILAR)
                & enough(F.least("rest", "rest_b"), "size", "size_b")
                & (differ * (100 + SIMILAR) <= (F.col("size") + F.col("size_b")) * (100 - SIMILAR)))
    left = apart.where("component <> main").alias("l").join(others.alias("o"), (F.col("l.column") == F.col("o.column")) & possible)
    left = left.select(F.least("set", "b").alias("a"), F.greatest("set", "b").alias("b")).distinct()
    left = materialize(sketches_allow(left, classes).select("a", "b").union(waiting).distinct(), "candidates")
    if left.isEmpty():
        return found
    more = similar_pairs(left, docs, classes)
    return connected_components(links.union(more).select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))


def group_similar(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that it
    reaches through similar texts, its own included.

    A null, empty or blank text has no shingles and stays alone. Rows with equal texts are always in one
    group. A row with a null id is given the group of equal texts, or null where there is none. Repeated
    rows each get a row. An empty table gives no rows.
    """
    sets, common, counts = describe_sets(docs)
    classes = materialize(sets.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), *(F.first(c).alias(c) for c in [*SKETCH, "fine"]))
                          .where("doc_id is not null"), "distinct-sets")
    found = linked_sets(docs, sets, classes, common, counts)
    groups = materialize(classes.join(found, F.col("doc_id") == F.col("node"), "left")
                         .select(F.col("set").alias("of"), F.coalesce("component", "doc_id").alias("group")), "groups")
    grouped = sets.join(groups, (F.col("set") == F.col("of")) & (F.col("size") > 0), "left")
    return grouped.select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                          F.coalesce("group", "doc_id").alias("component_id"))
