"""CSV files written with a header line. ``file_import`` reads them.

Text fields follow the common quoting convention (doubled quotes inside quoted fields, embedded
newlines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a header CSV.

    ``single_file`` funnels the rows through one task; use it only for small report tables.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def write_csv_by(df: DataFrame, path: str, key: str) -> None:
    """One CSV file for each value of ``key``, in a folder of its own, with all columns inside.

    Text keeps its outer spaces, and times their microseconds. All rows of one value pass through one task.
    """
    folder = F.concat(F.lit("_"), F.coalesce(F.col(key).cast("string"), F.lit("")))  # so that empty text has a name too
    (df.withColumn("file", F.hex(folder.cast("binary"))).repartition("file").write.partitionBy("file")
     .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))
