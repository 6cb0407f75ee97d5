"""The return panel and its moments: coverage rules, means, covariance and correlation.

The panel stays long, ``(name, date, daily_return)``. Pairwise moments come from a blocked Gram
product: names are hashed into blocks, and each pair of blocks is folded into dense per-pair sums with
NumPy (``n``, ``Σa``, ``Σb``, ``Σa²``, ``Σb²``, ``Σab`` over shared dates). No self-join on date emits
pairs row by row, and no task holds more than two name blocks.

Dense solver models are size-checked against MAX_MATRIX_NAMES.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold.functions.ids import consecutive_ids
from marketfold.session import DIMENSION_ROWS, broadcast_bounded, is_bounded, materialize, require_bounded, to_pandas

DATE_COVERAGE = 0.7
ASSET_COVERAGE = 0.8
# Largest number of instruments that a dense solver model may have.
MAX_MATRIX_NAMES = 4000

PAIR_SCHEMA = T.StructType([
    T.StructField("name_a", T.StringType()), T.StructField("name_b", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("sa", T.DoubleType()),
    T.StructField("sb", T.DoubleType()), T.StructField("saa", T.DoubleType()),
    T.StructField("sbb", T.DoubleType()), T.StructField("sab", T.DoubleType()),
])


def panel_dates(returns: DataFrame, coverage: float = DATE_COVERAGE) -> DataFrame:
    """Dates on which at least ``floor(coverage * N)`` instruments have a return, N = instruments with
    any return. ``stocks`` is that date's count. The product is taken in floating point."""
    n = returns.select(F.countDistinct("name")).scalar()
    by_date = returns.groupBy("date").agg(F.count(F.lit(1)).alias("stocks"))
    return by_date.where(F.col("stocks") >= F.floor(F.lit(float(coverage)) * n))


def panel_returns(returns: DataFrame, dates: DataFrame) -> DataFrame:
    """Returns on panel dates. The date list is one row per trading day, so it is broadcast."""
    return returns.join(F.broadcast(dates.select("date")), "date", "left_semi")


def panel_assets(panel: DataFrame, dates: DataFrame, coverage: float = ASSET_COVERAGE) -> DataFrame:
    """Instruments with at least ``floor(coverage * T)`` returns on the T panel dates."""
    t = dates.select(F.count(F.lit(1))).scalar()
    counts = panel.groupBy("name").agg(F.count(F.lit(1)).alias("returns"))
    return counts.where(F.col("returns") >= F.floor(F.lit(float(coverage)) * t))


def mean_returns(panel: DataFrame, dates: DataFrame, assets: DataFrame) -> DataFrame:
    """Per instrument with a panel return: ``mean_filled`` = sum / T for panel assets (holes count 0),
    NULL for the others, and ``mean_present`` = mean of the returns it has."""
    t = dates.select(F.count(F.lit(1))).scalar()
    sums = panel.groupBy("name").agg(F.sum("daily_return").alias("s"), F.avg("daily_return").alias("mean_present"))
    flagged = sums.join(assets.select("name", F.lit(True).alias("_asset")), "name", "left")
    return flagged.select(
        "name", F.when(F.col("_asset"), F.col("s") / t).alias("mean_filled"), "mean_present")


# ---------------------------------------------------------------------------------------------
# Pairwise sums

# Names per block of the pairwise layout: one task holds the returns of two name blocks.
BLOCK_NAMES = 1000
# Largest number of (date, name) cells one pairwise task holds at once.
TASK_CELLS = 4_000_000
# Pairs that a task hands on at a time.
BATCH_PAIRS = 200_000


def packed_returns(panel: DataFrame, *keys: str | Column) -> DataFrame:
    """The ``days`` (as numbers) and ``returns`` of each instrument and key, as two arrays in a row."""
    cells = F.collect_list(F.struct(F.unix_date("date").alias("day"), F.col("daily_return").alias("r")))
    packed = panel.groupBy("name", *keys).agg(cells.alias("_cells"))
    return packed.select("*", F.col("_cells.day").alias("days"), F.col("_cells.r").alias("returns")).drop("_cells")


def dense_returns(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(days, matrix) of packed returns: a line for each row, and NaN where it has no return."""
    days, returns = (rows.column(c).combine_chunks() for c in ("days", "returns"))
    lengths = pc.fill_null(pc.list_value_length(days), 0).to_numpy(zero_copy_only=False)
    line = np.repeat(np.arange(len(rows)), lengths)
    known, place = np.unique(days.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
    at = line * len(known) + place
    if len(at) and np.bincount(at).max() > 1:
        raise ValueError("an instrument has more than one return on a date")
    matrix = np.full(len(rows) * len(known), np.nan)
    matrix[at] = returns.flatten().to_numpy(zero_copy_only=False)
    return known, matrix.reshape(len(rows), len(known))


def _pair_block(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of every pair of a name of one block and a name of another, in both orders."""
    rows = pa.Table.from_batches(batches)
    _, x = dense_returns(rows)
    m = (~np.isnan(x)).astype(float)
    x = np.where(m > 0, x, 0.0)
    block, names = rows.column("block").to_numpy(), rows.column("name").combine_chunks()
    ia, ib = (np.flatnonzero(block == k.as_py()) for k in key)
    xa, ma, na = x[ia], m[ia], names.take(pa.array(ia))
    if key[0] == key[1]:
        sa, saa = xa @ ma.T, (xa * xa) @ ma.T
        yield from _pair_batches(na, na, ma @ ma.T, sa, sa.T, saa, saa.T, xa @ xa.T)
        return
    xb, mb, nb = x[ib], m[ib], names.take(pa.array(ib))
    n, sa, sb, saa, sbb, sab = ma @ mb.T, xa @ mb.T, ma @ xb.T, (xa * xa) @ mb.T, ma @ (xb * xb).T, xa @ xb.T
    yield from _pair_batches(na, nb, n, sa, sb, saa, sbb, sab)
    yield from _pair_batches(nb, na, n.T, sb.T, sa.T, sbb.T, saa.T, sab.T)


def _pair_batches(first: pa.Array, second: pa.Array, n: np.ndarray, *sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    step = max(1, BATCH_PAIRS // max(len(second), 1))
    for start in range(0, len(first) if len(second) else 0, step):
        count = n[start:start + step]
        a, b = np.indices(count.shape)
        shared = pa.array(count.ravel().astype(np.int64), mask=count.ravel() == 0)
        yield pa.RecordBatch.from_arrays([first.take(pa.array(a.ravel() + start)), second.take(pa.array(b.ravel())), shared,
                                          *(pa.array(s[start:start + step].ravel()) for s in sums)], PAIR_SCHEMA.names)


def every_pair(panel: DataFrame, names: DataFrame | None = None, block_names: int = BLOCK_NAMES,
               task_cells: int = TASK_CELLS) -> DataFrame:
    """The sums of ``pair_sums`` for every ordered pair of ``names`` (those of the panel by default), with
    ``n`` NULL where two instruments share no date.

    Blocked layout of the Gram product ``XᵀX`` of the dates x names panel: an instrument's returns travel
    as one row, names are hashed into blocks, and each pair of blocks is one dense NumPy product. It is
    complete, so pairs are neither shuffled nor added up afterwards. The longer the history, the fewer
    names a block has, so a task holds about ``task_cells`` cells.
    """
    packed = packed_returns(panel)
    if names is not None:
        packed = names.select("name").distinct().join(packed, "name", "left")
    packed = packed.where("name is not null")
    est = panel.agg(F.approx_count_distinct("date").alias("dates")).first()
    size = max(1, min(block_names, task_cells // (2 * max(est["dates"], 1))))
    blocks = max(1, math.ceil((panel if names is None else names).agg(F.approx_count_distinct("name")).first()[0] / size))
    spread = (packed.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
              .withColumn("bi", F.least("block", "other")).withColumn("bj", F.greatest("block", "other")).drop("other"))
    return spread.groupBy("bi", "bj").applyInArrow(_pair_block, PAIR_SCHEMA)


def pair_sums(panel: DataFrame, block_names: int = BLOCK_NAMES, task_cells: int = TASK_CELLS) -> DataFrame:
    """Per ordered pair of instruments sharing at least one date: shared-date count and the sums
    ``sa, sb, saa, sbb, sab`` of their returns over those dates."""
    return every_pair(panel, None, block_names, task_cells).where("n is not null")


def name_index(names: DataFrame, column: str = "name", driver_rows: int = DIMENSION_ROWS) -> DataFrame:
    """``(idx, name)`` for the distinct names, ``idx`` = 0, 1, ... in ascending name order.

    A list proven to hold at most ``driver_rows`` names (a dimension) is numbered on the driver;
    a longer one is numbered in parallel over range partitions and written once, so every reader
    sees the same numbering.
    """
    distinct = names.select(F.col(column).alias("name")).where(F.col("name").isNotNull()).distinct()
    if is_bounded(distinct, driver_rows):
        # Python's code-point order equals Spark's binary (UTF-8 byte) order of strings.
        ordered = sorted(r["name"] for r in distinct.collect())
        return names.sparkSession.createDataFrame(list(enumerate(ordered)), "idx long, name string")
    return consecutive_ids(distinct, "name", base=-1, id_col="idx").select("idx", "name")


def pair_grid(index: DataFrame) -> DataFrame:
    """Every ordered pair ``(name_a, name_b)`` of an indexed name list, generated by ``spark.range``
    over ``N * N`` ids and two lookups on the index (broadcast while it is within the dimension
    bound; no cross join)."""
    spark = index.sparkSession
    n = index.count()
    ids = spark.range(0, n * n)
    lookup = broadcast_bounded(index, DIMENSION_ROWS)
    a = lookup.select(F.col("idx").alias("ia"), F.col("name").alias("name_a"))
    b = lookup.select(F.col("idx").alias("ib"), F.col("name").alias("name_b"))
    return (ids.select((F.col("id") / n).cast("long").alias("ia"), (F.col("id") % n).alias("ib"))
            .join(a, "ia").join(b, "ib").select("name_a", "name_b"))


def _all_sums(panel: DataFrame, names: DataFrame, sums: DataFrame | None) -> DataFrame:
    """Every ordered pair of ``names`` with its sums, which may be given."""
    if sums is None:
        return every_pair(panel, names)
    return pair_grid(name_index(names)).join(sums, ["name_a", "name_b"], "left")


def _centered(s_xy: str, s_x: str, s_y: str, n: str) -> F.Column:
    return F.col(s_xy) - F.col(s_x) * F.col(s_y) / F.col(n)


def covariance_pairwise(panel: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Sample covariance of each ordered pair over the dates both have (divisor shared - 1), NULL with
    fewer than two shared dates; every ordered pair of instruments with a panel return appears."""
    return _all_sums(panel, panel, sums).select(
        "name_a", "name_b", F.when(F.col("n") >= 2, _centered("sab", "sa", "sb", "n") / (F.col("n") - 1)).alias("cov"))


def covariance_filled(panel: DataFrame, dates: DataFrame, assets: DataFrame,
                      sums: DataFrame | None = None) -> DataFrame:
    """Sample covariance of the zero-filled panel (panel assets x panel dates), divisor T - 1.

    With holes as zeros, ``cov = (Σab - Σa Σb / T) / (T - 1)`` where ``Σab`` runs over shared dates and
    ``Σa`` over all of a's dates, so the filled grid is never built.
    """
    t = dates.select(F.count(F.lit(1))).scalar()
    kept = panel.join(broadcast_bounded(assets.select("name"), DIMENSION_ROWS), "name", "left_semi")
    totals = kept.groupBy("name").agg(F.sum("daily_return").alias("s"))
    totals = broadcast_bounded(materialize(totals, "asset_totals"), DIMENSION_ROWS)
    ta = totals.select(F.col("name").alias("name_a"), F.col("s").alias("ta"))
    tb = totals.select(F.col("name").alias("name_b"), F.col("s").alias("tb"))
    joined = _all_sums(kept, assets, sums).join(ta, "name_a").join(tb, "name_b")
    cov = F.when(t >= 2, (F.coalesce("sab", F.lit(0.0)) - F.col("ta") * F.col("tb") / t) / (t - 1))
    return joined.select("name_a", "name_b", cov.alias("cov"))


# Variances below this fraction of the raw second moment are rounding noise of a constant series.
_ZERO_VARIANCE = 1e-12


def correlation(panel: DataFrame, names: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of each ordered pair over the panel dates both have, for every pair of
    ``names``. NULL with fewer than two shared dates or a zero variance on either side; the diagonal
    is exactly 1 where defined."""
    va = _centered("saa", "sa", "sa", "n")
    vb = _centered("sbb", "sb", "sb", "n")
    ok = ((F.col("n") >= 2) & (va > F.lit(_ZERO_VARIANCE) * F.col("saa"))
          & (vb > F.lit(_ZERO_VARIANCE) * F.col("sbb")))
    # Rounding can overshoot [-1, 1] slightly; clamp defined values only (greatest/least skip NULLs).
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), _centered("sab", "sa", "sb", "n") / F.sqrt(va * vb)))
    r = F.when(ok & (F.col("name_a") == F.col("name_b")), F.lit(1.0)).when(ok, clamped)
    return _all_sums(panel, names, sums).select("name_a", "name_b", r.alias("corr"))


def returns_pivot(panel: DataFrame) -> DataFrame:
    """The panel as a wide table: one row per date, and one column per instrument, in ascending order."""
    names = sorted(r["name"] for r in panel.select("name").distinct().collect())
    return panel.groupBy("date").pivot("name", names).agg(F.avg("daily_return")).orderBy("date")


def equal_weight_benchmark(panel: DataFrame) -> DataFrame:
    """Per panel date, the sum of that date's returns divided by N (instruments with any panel return),
    so a missing return counts as 0."""
    n = panel.select(F.countDistinct("name")).scalar()
    return panel.groupBy("date").agg((F.sum("daily_return") / n).alias("bench_return"))


def _square(pdf: pd.DataFrame, names: list[str], column: str, fill: float) -> np.ndarray:
    pos = {nm: i for i, nm in enumerate(names)}
    out = np.full((len(names), len(names)), fill)
    ia = pdf["name_a"].map(pos).to_numpy()
    ib = pdf["name_b"].map(pos).to_numpy()
    out[ia, ib] = pdf[column].to_numpy(dtype=float)
    return out


def filled_moments(panel: DataFrame, dates: DataFrame, assets: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Zero-filled mean vector and covariance of the panel assets as NumPy arrays, for solvers.

    One pair-sums pass over the assets' panel returns is collected (N² small rows, N checked against
    MAX_MATRIX_NAMES): the diagonal gives each name's total ``Σa``, so ``μ = Σa / T`` and
    ``Σ = (Σab - Σa Σb / T) / (T - 1)`` with holes as zeros.
    """
    require_bounded(assets.select("name"), MAX_MATRIX_NAMES, "panel assets for a dense model")
    t = dates.count()
    kept = panel.join(broadcast_bounded(assets.select("name"), DIMENSION_ROWS), "name", "left_semi")
    pdf = to_pandas(pair_sums(kept))
    names = sorted(pdf.loc[pdf["name_a"] == pdf["name_b"], "name_a"])
    if not names:
        return [], np.zeros(0), np.zeros((0, 0))
    diag = pdf[pdf["name_a"] == pdf["name_b"]].set_index("name_a")["sa"]
    totals = diag.reindex(names).to_numpy(dtype=float)
    sab = _square(pdf, names, "sab", 0.0)
    mu = totals / t
    sigma = (sab - np.outer(totals, totals) / t) / (t - 1) if t >= 2 else np.full_like(sab, np.nan)
    return names, mu, sigma


def pairwise_moments(panel: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Mean of present returns and pairwise covariance (undefined cells as 0) of every instrument
    with a panel return, as NumPy arrays, from one collected pair-sums pass."""
    require_bounded(panel.select("name").distinct(), MAX_MATRIX_NAMES, "panel instruments for a dense model")
    pdf = to_pandas(pair_sums(panel))
    names = sorted(pdf.loc[pdf["name_a"] == pdf["name_b"], "name_a"])
    if not names:
        return [], np.zeros(0), np.zeros((0, 0))
    d = pdf[pdf["name_a"] == pdf["name_b"]].set_index("name_a").reindex(names)
    mu = d["sa"].to_numpy(dtype=float) / d["n"].to_numpy(dtype=float)
    n = pdf["n"].to_numpy(dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        cov = np.where(n >= 2, (pdf["sab"] - pdf["sa"] * pdf["sb"] / n) / (n - 1), 0.0)
    pdf = pdf.assign(cov=cov)
    return names, mu, _square(pdf, names, "cov", 0.0)
