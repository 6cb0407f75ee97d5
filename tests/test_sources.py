"""Landed-input edges: instrument list merges, multi-feed bar scans and allocation files. All rows
here are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from marketfold.sources import landings as L
from marketfold.sources.tables import BARS

INSTR = "name string, symbol string, market string, currency string"


def test_later_instrument_list_wins_on_a_repeated_name(spark):
    india = spark.createDataFrame([("Acme", "ACM.NS", "India", "INR"), ("Bolt", "BLT.NS", "India", "INR")], INSTR)
    us = spark.createDataFrame([("Acme", "ACM", "US", "USD"), ("Core", "COR", "US", None)], INSTR)
    # A list with another column order and a column the others lack.
    eu = spark.createDataFrame([("EUR", "Dyn", "DYN.DE", "Europe", "tech")],
                               "currency string, name string, symbol string, market string, sector string")
    got = {r["name"]: r.asDict() for r in L.union_universe([india, us, eu]).collect()}
    assert set(got) == {"Acme", "Bolt", "Core", "Dyn"}
    assert (got["Acme"]["symbol"], got["Acme"]["market"]) == ("ACM", "US")
    assert got["Bolt"]["market"] == "India" and got["Core"]["currency"] is None
    assert got["Dyn"]["sector"] == "tech" and got["Acme"]["sector"] is None


def test_landings_scan_skips_missing_and_broken_feeds(spark, scratch):
    row = ("Acme", "ACM", dt.date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 10, dt.datetime(2024, 1, 3))
    bars = spark.createDataFrame([row, row], BARS)
    bars.write.parquet(f"{scratch}/feed_a")
    bars.limit(0).write.parquet(f"{scratch}/feed_empty")
    os.makedirs(f"{scratch}/feed_broken")
    # Deliberately corrupted file, made up for the test.
    with open(f"{scratch}/feed_broken/part-0.parquet", "wb") as fh:
        fh.write(b"not a parquet file")
    got = L.read_landings(spark, [f"{scratch}/feed_a", f"{scratch}/feed_empty", f"{scratch}/feed_broken",
                                  f"{scratch}/feed_missing"], BARS)
    assert got.count() == 2
    assert got.where(F.col("source_file").contains("feed_a")).count() == 2
    none = L.read_landings(spark, [f"{scratch}/nothing_here"], BARS)
    assert none.count() == 0 and "source_file" in none.columns


def test_allocation_files_round_trip(spark, scratch):
    alloc = spark.createDataFrame([("Aggressive", "Acme", 60.0), ("Aggressive", "Bolt", 40.0),
                                   ("Conservative", "Acme", 100.0)], "profile string, stock string, weight double")
    alloc.write.partitionBy("profile").option("header", True).csv(f"{scratch}/portfolios")
    got = sorted(tuple(r) for r in L.read_profile_allocations(spark, f"{scratch}/portfolios").collect())
    assert got == sorted(tuple(r) for r in alloc.collect())
