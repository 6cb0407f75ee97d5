"""Quote streams: the append-only quote log and the live quote board.

Both read landed quote files as a stream and join the instrument table as a static side. The log
uses the file sink, whose commit log makes each micro-batch land exactly once across restarts. The
board is a streaming aggregate keyed on instrument (one state row per instrument, so state stays
bounded whatever the quote volume); each micro-batch writes the complete board as a snapshot folder
named by its batch id, so a replayed batch rewrites the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketfold.operators import quotes as Q


def quote_log_stream(quotes_stream: DataFrame, instruments: DataFrame, log_path: str, checkpoint: str,
                     available_now: bool = True, trigger_seconds: int = 60) -> StreamingQuery:
    """Start the job that resolves, enriches and appends arriving quotes to the log at ``log_path``."""
    rows = Q.quote_log(quotes_stream, instruments)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", log_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def quote_board_stream(quotes_stream: DataFrame, instruments: DataFrame, board_path: str, checkpoint: str,
                       available_now: bool = True, trigger_seconds: int = 60) -> StreamingQuery:
    """Start the job that keeps the newest resolved quote per instrument.

    The newest is the largest ``(quoted_at, fetched_at, price, prev_close)``, so a late snapshot with
    an older quote time never replaces a newer one.
    """
    board = Q.quote_board(Q.quote_log(quotes_stream, instruments))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{board_path}/batch_id={batch_id}")

    writer = (board.writeStream.outputMode("complete").foreachBatch(write_snapshot)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_board(spark: SparkSession, board_path: str) -> DataFrame:
    """The latest board snapshot."""
    snaps = spark.read.parquet(board_path)
    latest = snaps.select(F.max("batch_id")).scalar()
    return snaps.where(F.col("batch_id") == latest).drop("batch_id")
