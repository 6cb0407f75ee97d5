"""Import folders of delimited text files, one table from many files, without losing any silently.

Every file is parsed whole, in one task: it gives all its rows, or none and a reason. A bad file costs no other
file any row.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketfold.functions.columns import nan_to_null
from marketfold.session import materialize

# Larger files are reported, not read: a task holds one file and its rows.
MAX_FILE_BYTES = 512 << 20


@dataclass
class ImportedFiles:
    """``rows`` of all readable files, and a ``report`` with a line per file: ``file``, its count of ``rows`` and
    its ``problem``, null for a file that was read and has rows."""

    rows: DataFrame
    report: DataFrame


def parse_file(content: bytes, schema: pa.Schema, packed: bool = False) -> pa.Table:
    """The rows of one file, which has a header line and the columns of ``schema`` in any order.

    Quoted fields keep their text as it is, line breaks and outer spaces included; an empty field without
    quotes is null. Raises an error for anything that does not fit.
    """
    content = gzip.decompress(content) if packed else content
    texts = csv.read_csv(
        io.BytesIO(content), csv.ReadOptions(block_size=len(content) + 1, use_threads=False),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(column_types={name: pa.string() for name in schema.names}, include_columns=schema.names, null_values=[""],
                           strings_can_be_null=True, quoted_strings_can_be_null=False))
    # An empty number or time is missing, in quotes too.
    given = lambda column: pc.if_else(pc.equal(column, ""), None, column)
    return pa.table([texts[f.name] if f.type == pa.string() else given(texts[f.name]).cast(f.type) for f in schema], schema)


def import_files(spark: SparkSession, folder: str, schema: T.StructType) -> ImportedFiles:
    """Read all files under ``folder`` (sub-folders too) as one table; ``.gz`` files are unpacked.

    Repeated rows are kept and NaN becomes null. Files whose names start with ``_`` or ``.`` are no data, as
    everywhere in Spark. An empty folder gives an empty table and report.
    """
    fields = to_arrow_schema(T.StructType([T.StructField(f.name, f.dataType) for f in schema]))
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    names = [*fields.names, "_file", "_rows", "_problem"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = None
                try:
                    rows = parse_file(content.as_py(), fields, path.endswith(".gz"))
                    problem = None if rows.num_rows else "no rows"
                except (pa.ArrowException, KeyError, OSError, EOFError, zlib.error) as error:
                    problem = f"unreadable: {error}"
                n = rows.num_rows if rows is not None else 0
                if n:
                    extra = [pa.nulls(n, pa.string()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())]
                    yield from pa.table([*rows.columns, *extra], names).to_batches(100_000)
                report = [pa.array([path]), pa.array([n]), pa.array([problem], pa.string())]
                yield pa.RecordBatch.from_arrays([*(pa.nulls(1, f.type) for f in fields), *report], names)

    small = listed.where(F.col("length") <= MAX_FILE_BYTES).select("path", "content")
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema])
    out = materialize(small.mapInArrow(read, T.StructType(nullable.fields + [
        T.StructField("_file", T.StringType()), T.StructField("_rows", T.LongType()), T.StructField("_problem", T.StringType())])), "imported-files")
    value = lambda f: nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
    report = out.where("_file is not null").select(F.col("_file").alias("file"), F.col("_rows").alias("rows"), F.col("_problem").alias("problem"))
    # Spark's scans skip files without any byte, its list of files does not.
    every = spark.createDataFrame([(re.sub("^file:/+", "file:/", unquote(f)),) for f in listed.inputFiles()], "file string")
    others = (every.join(report, "file", "left_anti").join(listed.select(F.col("path").alias("file"), "length"), "file", "left")
              .select("file", F.lit(0).cast("long").alias("rows"),
                      F.when(F.col("length") > 0, f"larger than {MAX_FILE_BYTES} bytes").otherwise("empty file").alias("problem")))
    return ImportedFiles(out.where("_file is null").select(*(value(f) for f in schema)), report.unionByName(others))
