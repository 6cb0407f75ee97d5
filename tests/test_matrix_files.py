"""Wide files of any width and any names come back cell by cell. All values are invented."""

import glob

from pyspark.sql import functions as F

from marketfold.sources import matrix_files
from marketfold.sources.matrix_files import read_matrix, write_matrix

NAMES = ["a", "A", " lead", "trail ", 'q"uo"te', "co,mma", "line\nbreak", "cr\r\nx", "東京", "", "NaN", "\\"]


def test_names_and_values_come_back_exactly(spark, scratch):
    value = lambda i, j: None if (i + j) % 3 == 0 or i == 4 or j == 5 else (0.1 + i) * 10.0 ** (j - 6)
    cells = [(a, b, value(i, j)) for i, a in enumerate(NAMES) for j, b in enumerate(NAMES)]
    write_matrix(spark.createDataFrame(cells, "r string, c string, v double"), f"{scratch}/m", "r", "c", "v")
    found = read_matrix(spark, f"{scratch}/m").collect()
    assert sorted(map(tuple, found)) == sorted(c for c in cells if c[2] is not None)
    with open(glob.glob(f"{scratch}/m/part-*")[0], newline="") as file:
        assert file.read().startswith('"r","","' + " lead")


def test_five_thousand_columns(spark, scratch):
    cells = spark.range(0, 5000 * 40).select((F.col("id") % 40).alias("r"), F.concat(F.lit("name"), F.floor(F.col("id") / 40)).alias("c"),
                                             (F.col("id") / 7).alias("v")).where("id % 11 != 0")
    write_matrix(cells, f"{scratch}/m", "r", "c", "v")
    found = read_matrix(spark, f"{scratch}/m").select(F.col("row_label").cast("long").alias("r"), F.col("name").alias("c"), F.col("value").alias("v"))
    assert found.count() == cells.count() and found.exceptAll(cells).isEmpty()


def test_a_large_matrix_has_more_files_not_larger_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(matrix_files, "FILE_CELLS", 500)
    cells = spark.range(0, 60 * 50).select((F.col("id") % 60).alias("r"), F.floor(F.col("id") / 60).cast("string").alias("c"), (F.col("id") / 7).alias("v"))
    write_matrix(cells, f"{scratch}/m", "r", "c", "v")
    lines = [sum(1 for _ in open(file)) - 1 for file in glob.glob(f"{scratch}/m/part-*")]
    assert sum(lines) == 60 and max(lines) * 50 <= 2 * 500
    assert read_matrix(spark, f"{scratch}/m").count() == 60 * 50


def test_an_empty_matrix(spark, scratch):
    write_matrix(spark.createDataFrame([], "r string, c string, v double"), f"{scratch}/m", "r", "c", "v")
    assert read_matrix(spark, f"{scratch}/m").count() == 0
