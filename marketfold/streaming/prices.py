"""Bar stream: absorb overlapping landed batches into the stored prices (first write wins) and
refresh the daily returns of the instruments each batch touched.

``lag`` is not available on a stream, and a watermark de-duplication would keep state per bar, so
the merge runs in ``foreachBatch`` against the stored table: validate, pick the first landed bar per
(name, date), anti-join the stored keys, append. Returns are then recomputed from the store for the
touched instruments only and written as a change set ``updates/batch_id=N``; the current returns of
an instrument are those of the newest change set that contains it. Every write of a batch is keyed by
its batch id or by the stored keys, so replaying a batch after a restart adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketfold.operators import prices as P
from marketfold.operators import returns as R
from marketfold.session import forget_size_checks, materialize


def _apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, instruments: DataFrame,
                 fx_rates: DataFrame, store_path: str, updates_path: str) -> None:
    classified = P.classify_bars(batch, instruments)
    loadable = P.to_stored(P.first_landed(classified.where(F.col("reason").isNull())))
    # The touched instruments come from the batch's loadable bars, not from the rows this run inserts:
    # a replay after the append but before the change set was written inserts nothing, yet must still
    # write that change set. Recomputing returns from the store is idempotent.
    touched = materialize(loadable.select("name").distinct())
    if touched.isEmpty():
        return
    winners = loadable
    stored = P.read_if_exists(spark, store_path)
    if stored is not None:
        winners = winners.join(stored.select("name", "date"), ["name", "date"], "left_anti")
    # Written out first, not cached: the rows are defined by an anti-join against the store, and a cached
    # plan that reads the store would be re-evaluated (to nothing) once the store is appended to.
    new_rows = materialize(winners.withColumn("year", F.year("date")))
    if not new_rows.isEmpty():
        new_rows.write.mode("append").partitionBy("year").parquet(store_path)
    history = P.read_store(spark, store_path).join(touched, "name", "left_semi")
    rets = R.daily_returns(R.usd_closes(history, instruments, fx_rates))
    rets.write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}")


def price_refresh_stream(bars_stream: DataFrame, instruments: DataFrame, fx_rates: DataFrame,
                         store_path: str, updates_path: str, checkpoint: str,
                         available_now: bool = True, trigger_seconds: int = 300) -> StreamingQuery:
    """Start the job that merges arriving bars into the store and refreshes touched returns."""
    spark = bars_stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        forget_size_checks()
        _apply_batch(spark, batch, batch_id, instruments, fx_rates, store_path, updates_path)

    writer = bars_stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_returns(spark: SparkSession, updates_path: str) -> DataFrame:
    """Current returns: for every instrument, the rows of the newest change set that contains it."""
    updates = spark.read.parquet(updates_path)
    newest = updates.groupBy("name").agg(F.max("batch_id").alias("batch_id"))
    return (updates.join(newest, ["name", "batch_id"], "left_semi")
            .select("name", "date", "daily_return", "gap_days"))
