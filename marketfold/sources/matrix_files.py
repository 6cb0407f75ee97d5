"""Wide matrix files: comma-separated text with one line per row label and one field per column, of any width.

Spark never sees the columns as columns. A line is put together from its cells, and read back into them.
"""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.session import DIMENSION_ROWS, broadcast_bounded

# Cells in one batch of rows on their way back to Spark.
BATCH_CELLS = 500_000
# Cells in one file, about, as a task reads a file at once; a line is never cut.
FILE_CELLS = 500_000

CELLS = "row_label string, name string, value double"


def quoted(text: Column) -> Column:
    """A text field that comes back character for character."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def write_matrix(cells: DataFrame, path: str, row: str, column: str, value: str) -> None:
    """Write long cells as a folder of wide files, each with the header line; labels ascend.

    Every label among the cells gets its line or column, and missing values are empty fields. A line, and the
    header with all column names, is one row of text.
    """
    spark = cells.sparkSession
    columns = sorted(r[0] for r in cells.select(column).distinct().collect())
    place = broadcast_bounded(spark.createDataFrame(list(enumerate(columns)), "_place int, _column string"), DIMENSION_ROWS)
    header = ",".join('"' + name.replace('"', '""') + '"' for name in [row, *columns])
    given = F.when(F.col(value).isNotNull(), F.struct("_place", F.col(value).cast("string").alias("text")))
    lines = (cells.join(place, cells[column] == F.col("_column")).groupBy(F.col(row).cast("string").alias("label"))
             .agg(F.array_sort(F.collect_list(given)).alias("cells")))
    before = lambda i: F.coalesce(F.get("cells", i - 1)["_place"], F.lit(-1))
    fields = F.transform("cells", lambda cell, i: F.concat(F.repeat(F.lit(","), cell["_place"] - before(i)), cell["text"]))
    rest = F.repeat(F.lit(","), len(columns) - 1 - before(F.size("cells")))

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = True
        for batch in batches:
            if first and batch.num_rows:
                first = False
                yield pa.RecordBatch.from_pydict({"value": [header]})
            yield batch

    files = math.ceil(cells.select(row).distinct().count() * len(columns) / FILE_CELLS)
    (lines.repartitionByRange(max(1, files), "label").sortWithinPartitions("label")
     .select(F.concat(quoted(F.col("label")), F.array_join(fields, ""), rest).alias("value"))
     .mapInArrow(with_header, "value string").write.text(path))


def parse_matrix(content: bytes) -> Iterator[pa.RecordBatch]:
    """The cells of one wide file that are not empty."""
    header = next(csv.reader(io.TextIOWrapper(io.BytesIO(content), "utf-8", newline="")), [])
    if len(header) < 2:
        return
    fields = [str(i) for i in range(len(header))]
    table = arrow_csv.read_csv(
        io.BytesIO(content), arrow_csv.ReadOptions(block_size=len(content) + 1, use_threads=False, column_names=fields, skip_rows_after_names=1),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(column_types={"0": pa.string()} | dict.fromkeys(fields[1:], pa.float64()), null_values=[""]))
    names = pa.array(header[1:], pa.string())
    rows = max(1, BATCH_CELLS // len(names))
    for start in range(0, table.num_rows, rows):
        some = table.slice(start, rows)
        given = np.stack([~c.is_null().to_numpy() for c in some.columns[1:]], axis=1)
        values = np.stack([c.to_numpy() for c in some.columns[1:]], axis=1)
        row, column = np.nonzero(given)
        yield pa.RecordBatch.from_arrays([some.column(0).combine_chunks().take(pa.array(row)), names.take(pa.array(column)),
                                          pa.array(values[row, column])], ["row_label", "name", "value"])


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Wide files as long ``(row_label, name, value)`` rows, without the empty fields. A task reads whole files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield from parse_matrix(content.as_py())

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, CELLS)
