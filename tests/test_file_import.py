"""Text files come back exactly, and bad ones are reported by name. All rows here are invented."""

import datetime as dt
import gzip
import os

from pyspark.sql import types as T

from marketfold.sources.csv_io import write_csv_by
from marketfold.sources.file_import import import_files
from marketfold.sources.tables import BARS

NAMES = ["a", " lead", "trail ", 'q"uo"te', "co,mma", "back\\slash", "line\nbreak", "cr\rx", "crlf\r\nx", "東京", "", "NaN", "null", '"', '\\"', "a", "A", "\t", "\n"]


def test_files_come_back_exactly(spark, scratch):
    at, day = dt.datetime(2024, 1, 2, 3, 4, 5, 123456), dt.date(2024, 1, 2)
    rows = [(n, n, day, 0.1 + i, 1e-7, float("nan"), None, None if i % 2 else i, at) for i, n in enumerate(NAMES)]
    write_csv_by(spark.createDataFrame(rows, BARS), f"{scratch}/files", "symbol")
    bad = {"empty.csv": b"", "header.csv": (",".join(BARS.names) + "\n").encode(), "cut.csv.gz": gzip.compress(b"name,symbol\n" * 99)[:30],
           "columns.csv": b"name,symbol\na,b\n", "number.csv": (",".join(BARS.names) + "\na,b,2024-01-02,x,1,1,1,1,\n").encode()}
    for name, content in bad.items():
        with open(f"{scratch}/files/{name}", "wb") as file:
            file.write(content)
    with open(f"{scratch}/files/packed.csv.gz", "wb") as file:
        file.write(gzip.compress((",".join(reversed(BARS.names)) + "\n,7,,,,2.5,2024-01-02,S,packed\n").encode()))
    found = import_files(spark, f"{scratch}/files", BARS)
    expected = [(*r[:5], None, *r[6:]) for r in rows] + [("packed", "S", day, 2.5, None, None, None, 7, None)]
    assert sorted(map(str, map(tuple, found.rows.collect()))) == sorted(map(str, expected))
    report = {os.path.basename(r.file): r.problem for r in found.report.collect() if r.problem}
    assert report.keys() == bad.keys() and report["empty.csv"] == "empty file" and report["header.csv"] == "no rows"
    assert found.report.agg({"rows": "sum"}).first()[0] == len(expected)


def test_empty_folder(spark, scratch):
    found = import_files(spark, scratch, T.StructType([T.StructField("name", T.StringType())]))
    assert found.rows.count() == 0 and found.report.count() == 0
