"""Streaming jobs run to completion over the landed tables (``availableNow``), then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketfold.operators import quotes as Q
from marketfold.session import new_run_dir
from marketfold.sources.tables import Tables
from marketfold.streaming import prices as SP
from marketfold.streaming import quotes as SQ


def stream_quote_log(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    run = new_run_dir(spark, "stream_quote_log")
    q = SQ.quote_log_stream(t.stream("quotes"), t.instruments, f"{run}/live_prices", f"{run}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{run}/live_prices").select(*Q.LOG_COLS)


def stream_quote_board(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    run = new_run_dir(spark, "stream_quote_board")
    q = SQ.quote_board_stream(t.stream("quotes"), t.instruments, f"{run}/board", f"{run}/_checkpoint")
    q.awaitTermination()
    return SQ.read_board(spark, f"{run}/board")


def stream_price_refresh(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    run = new_run_dir(spark, "stream_price_refresh")
    q = SP.price_refresh_stream(t.stream("bars"), t.instruments, t.fx_rates, f"{run}/prices",
                                f"{run}/returns_updates", f"{run}/_checkpoint")
    q.awaitTermination()
    return SP.read_returns(spark, f"{run}/returns_updates")
