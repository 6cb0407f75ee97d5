"""Combining landed inputs: regional instrument lists, per-feed bar files and per-profile allocations.

Each is one scan or one keyed aggregate, so nothing is stacked on the driver: many landed files are
read by a single multi-path scan, and a priority merge is a ``max_by`` per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_universe(lists: list[DataFrame]) -> DataFrame:
    """Merge instrument lists given in priority order: on a repeated name the later list wins.

    Lists may have different column orders; columns missing from a list are NULL. One aggregate keyed
    on ``name`` keeps, per name, the row of the highest-priority list (the last row of that list when
    a list repeats a name, by its position in the list's scan).
    """
    if not lists:
        raise ValueError("no instrument lists given")
    tagged = [df.select("*", F.lit(i).alias("_priority"),
                        F.monotonically_increasing_id().alias("_position")) for i, df in enumerate(lists)]
    stacked = tagged[0]
    for df in tagged[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    cols = [c for c in stacked.columns if c not in ("name", "_priority", "_position")]
    best = F.max_by(F.struct(*cols), F.struct("_priority", "_position"))
    return stacked.groupBy("name").agg(best.alias("_row")).select("name", *[F.col(f"_row.{c}").alias(c) for c in cols])


def existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths (globs allowed) that match at least one file or folder, checked on the file
    system's metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for p in paths:
        hp = jvm.org.apache.hadoop.fs.Path(p)
        matches = hp.getFileSystem(conf).globStatus(hp)
        if matches is not None and len(matches) > 0:
            found.append(p)
    return found


def read_landings(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Stack the landed Parquet files of several feeds in one scan, keeping duplicate rows.

    Paths that do not exist (a feed that failed to land) are skipped, as are unreadable files; empty
    files give no rows. ``source_file`` names the file each row came from.
    """
    found = existing_paths(spark, paths)
    if not found:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("source_file", T.StringType())]))
    return (spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(*found)
            .select("*", F.col("_metadata.file_path").alias("source_file")))


def read_profile_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """The per-profile allocation files written by the optimisation run (``profile=<name>/``
    sub-folders), as one table ``(profile, stock, weight)``; whichever profiles exist are read."""
    schema = T.StructType([T.StructField("stock", T.StringType()), T.StructField("weight", T.DoubleType()),
                           T.StructField("profile", T.StringType())])
    return (spark.read.schema(schema).option("header", True).option("escape", '"').csv(folder)
            .select("profile", "stock", "weight"))
