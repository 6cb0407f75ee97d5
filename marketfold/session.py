"""Session helpers: where jobs keep their tables, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bounds on the row count of tables that operators broadcast to every task. A table above its
# bound is joined with a shuffle instead (and AQE may still broadcast it if it proves small at runtime).
DIMENSION_ROWS = 200_000
LOOKUP_ROWS = 100_000


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs.

    Uses the cluster's ``spark.checkpoint.dir``. Where that is unset (a local session, a test) the
    session's warehouse folder is used and registered as the checkpoint folder too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        # spark.checkpoint.dir cannot be changed on a running session; register the folder instead.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marketfold"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{label}/run-{uuid.uuid4().hex[:12]}"


_BOUND_CHECKS: dict[tuple[int, int], bool] = {}


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads no more than ``max_rows + 1`` of them.

    Results are remembered per query plan until ``forget_size_checks`` runs, which happens whenever a
    job opens its tables and at the start of every stream micro-batch. (A new read of a path that has
    been appended to has the same plan hash, so a longer memory could broadcast a table that has
    grown past its bound.)
    """
    key = (df.semanticHash(), max_rows)
    if key not in _BOUND_CHECKS:
        _BOUND_CHECKS[key] = df.limit(max_rows + 1).count() <= max_rows
    return _BOUND_CHECKS[key]


def forget_size_checks() -> None:
    """Drop remembered size checks, so the next check of each table counts it again."""
    _BOUND_CHECKS.clear()


def materialize(df: DataFrame, label: str = "intermediate") -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared storage folder and continue from it.

    Used for intermediate tables that a job reads several times (scalar subqueries, size checks,
    several joins): the plan runs once, the lineage is cut, and a lost executor costs a re-read of
    the written files, not a recomputation. (``Dataset.checkpoint`` would evaluate an uncached plan
    twice.) The shuffle files behind the table are deleted once it is written, so a job of many steps
    holds those of one step at a time.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(key, before)
    return spark.read.parquet(path)


def broadcast_bounded(df: DataFrame, max_rows: int = DIMENSION_ROWS) -> DataFrame:
    """Hint a broadcast join only for a table proven to hold at most ``max_rows`` rows."""
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def require_bounded(df: DataFrame, max_rows: int, what: str) -> None:
    """Fail clearly when a table that must be shipped to every task is larger than ``max_rows``."""
    if not is_bounded(df, max_rows):
        raise ValueError(f"{what} has more than {max_rows} rows; raise the limit or split the job")


def to_pandas(df: DataFrame):
    """Collect a size-checked table to the driver as a pandas frame through Arrow record batches
    (not row by row), restoring the session's Arrow setting afterwards."""
    spark = df.sparkSession
    key = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        return df.toPandas()
    finally:
        spark.conf.set(key, before)
