"""Streams against their batch definitions (including a restart with new files), and the text
classifier's held-out accuracy. Input files here are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from marketfold.operators import classifier as C
from marketfold.operators import prices as P
from marketfold.operators import quotes as Q
from marketfold.operators import returns as R
from marketfold.operators import sentiment as S
from marketfold.plans import sql_quotes
from marketfold.sources.tables import BARS, QUOTES
from marketfold.streaming import prices as SP
from marketfold.streaming import quotes as SQ

D = dt.date
TS = dt.datetime


def _split_write(df, folder, parts, order):
    """Write ``df`` as ``parts`` files, in ``order``, one file per call (like separate landings)."""
    bucket = F.pmod(F.xxhash64(*order), F.lit(parts))
    for k in range(parts):
        df.where(bucket == k).coalesce(1).write.mode("append").parquet(folder)


def test_quote_log_stream_restarts_without_loss(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    quotes = spark.read.parquet(f"{base}/quotes.parquet")
    instruments = spark.read.parquet(f"{base}/instruments.parquet")
    landing = f"{scratch}/landing"
    bucket = F.pmod(F.xxhash64("name", "quoted_at", "fetched_at"), F.lit(3))
    quotes.where(bucket != 2).write.parquet(landing)
    stream = spark.readStream.schema(QUOTES).parquet(landing)
    log, ckpt = f"{scratch}/log", f"{scratch}/ckpt"
    SQ.quote_log_stream(stream, instruments, log, ckpt).awaitTermination()
    first = spark.read.parquet(log).count()
    # A new file lands; the restarted job picks up only that file.
    quotes.where(bucket == 2).write.mode("append").parquet(landing)
    SQ.quote_log_stream(spark.readStream.schema(QUOTES).parquet(landing), instruments, log, ckpt).awaitTermination()
    # Restarting again with nothing new adds nothing.
    SQ.quote_log_stream(spark.readStream.schema(QUOTES).parquet(landing), instruments, log, ckpt).awaitTermination()
    out = spark.read.parquet(log).select(*Q.LOG_COLS)
    assert first < out.count()
    assert_same(out, duck(sql_quotes.QUOTE_LOG_SQL, base))


def test_quote_board_stream_over_several_batches(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    quotes = spark.read.parquet(f"{base}/quotes.parquet")
    instruments = spark.read.parquet(f"{base}/instruments.parquet")
    landing = f"{scratch}/landing"
    _split_write(quotes, landing, 4, ["fetched_at", "name"])
    stream = spark.readStream.schema(QUOTES).option("maxFilesPerTrigger", 1).parquet(landing)
    SQ.quote_board_stream(stream, instruments, f"{scratch}/board", f"{scratch}/ckpt").awaitTermination()
    board = SQ.read_board(spark, f"{scratch}/board")
    assert spark.read.parquet(f"{scratch}/board").select("batch_id").distinct().count() >= 2
    assert_same(board, duck(sql_quotes.QUOTE_BOARD_SQL, base))


def test_price_stream_first_write_wins_and_touches_only_changed(spark, scratch):
    instruments = spark.createDataFrame(
        [(n, "S", "US", None, "USD", None, TS(2020, 1, 1)) for n in ("A", "B")],
        "name string, symbol string, market string, sector string, currency string, search_alias string, "
        "listed_at timestamp_ntz")
    fx = spark.createDataFrame([("USD", 1.0)], "currency string, fx_rate double")

    def bars(rows):
        return spark.createDataFrame([(n, "S", d, c, c, c, c, 1, f) for n, d, c, f in rows], BARS)

    landing = f"{scratch}/landing"
    bars([("A", D(2024, 1, 1), 10.0, TS(2024, 1, 2)), ("A", D(2024, 1, 2), 11.0, TS(2024, 1, 3)),
          ("B", D(2024, 1, 1), 5.0, TS(2024, 1, 2)), ("B", D(2024, 1, 2), 6.0, TS(2024, 1, 3))]
         ).coalesce(1).write.parquet(landing)
    store, updates, ckpt = f"{scratch}/prices", f"{scratch}/updates", f"{scratch}/ckpt"

    def run():
        stream = spark.readStream.schema(BARS).parquet(landing)
        SP.price_refresh_stream(stream, instruments, fx, store, updates, ckpt).awaitTermination()

    run()
    # A re-landed batch: a corrected close for a stored key (ignored) and a new day for A only.
    bars([("A", D(2024, 1, 2), 99.0, TS(2024, 1, 5)), ("A", D(2024, 1, 3), 12.1, TS(2024, 1, 5))]
         ).coalesce(1).write.mode("append").parquet(landing)
    run()
    run()
    stored = {(r["name"], r["date"]): float(r["close"]) for r in P.read_store(spark, store).collect()}
    assert stored[("A", D(2024, 1, 2))] == 11.0 and len(stored) == 5
    changesets = spark.read.parquet(updates)
    touched = {r["batch_id"]: sorted(x["name"] for x in changesets.where(F.col("batch_id") == r["batch_id"])
                                     .select("name").distinct().collect())
               for r in changesets.select("batch_id").distinct().collect()}
    assert sorted(touched.values()) == [["A"], ["A", "B"]]
    got = {(r["name"], r["date"]): r["daily_return"] for r in SP.read_returns(spark, updates).collect()}
    assert got[("A", D(2024, 1, 3))] == pytest.approx(12.1 / 11.0 - 1)
    assert got[("B", D(2024, 1, 2))] == pytest.approx(0.2)
    batch = R.daily_returns(R.usd_closes(P.read_store(spark, store), instruments, fx))
    assert batch.count() == len(got)


def test_classifier_learns_lexicon_labels(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    articles = spark.read.parquet(f"{base}/articles.parquet")
    lexicon = spark.read.parquet(f"{base}/lexicon.parquet")
    labelled = C.model_input(articles).join(C.weak_labels(S.lexicon_sentiment(articles, lexicon)), "article_id")
    model = C.train_text_classifier(labelled.where(~C.holdout(labelled)))
    held_out = labelled.where(C.holdout(labelled))
    majority = held_out.groupBy("label").count().agg(F.max("count")).first()[0] / held_out.count()
    acc = C.accuracy(model, held_out)
    assert acc > majority + 0.1, (acc, majority)
    scored = C.classify(model, C.model_input(articles))
    assert scored.where(~F.col("label").isin("positive", "negative", "neutral")).count() == 0
    assert scored.where((F.col("score") < 1 / 3 - 1e-9) | (F.col("score") > 1)).count() == 0


def test_python_model_hook(spark):
    # A made-up stand-in model: positive when the text mentions "gain".
    def factory():
        return lambda texts: [("positive", 0.9) if "gain" in t else ("neutral", 0.6) for t in texts]

    inputs = spark.createDataFrame([(1, "a gain", "a gain"), (2, "flat", "flat")],
                                   "article_id long, full_text string, text string")
    out = {r["article_id"]: (r["label"], r["score"]) for r in C.classify_with(inputs, factory).collect()}
    assert out == {1: ("positive", 0.9), 2: ("neutral", 0.6)}


def test_optimisation_run_writes_one_allocation_per_profile(spark, data_root):
    from marketfold.plans import optimisation
    from marketfold.session import storage_root

    base = os.path.join(data_root, "sf0.01")
    summary = {r["portfolio"]: r for r in optimisation.portfolio_optimization_run(spark, base, candidates=200).collect()}
    profiles = {r["profile"]: r for r in optimisation.risk_profile_portfolios(spark, base).collect()}
    assert {"max_sharpe", "min_variance"} | set(profiles) == set(summary)
    for prof, row in profiles.items():
        assert (summary[prof]["ret_pct"], summary[prof]["risk_pct"], summary[prof]["holdings"]) == (
            row["ret_pct"], row["risk_pct"], row["holdings"])
    runs = sorted(os.listdir(f"{storage_root(spark)}/optimisation"),
                  key=lambda d: os.path.getmtime(f"{storage_root(spark)}/optimisation/{d}"))
    folder = f"{storage_root(spark)}/optimisation/{runs[-1]}/portfolios"
    written = spark.read.option("header", True).option("inferSchema", True).csv(folder)
    assert {r["profile"] for r in written.select("profile").distinct().collect()} == set(profiles)
    for prof in profiles:
        part = [f for f in os.listdir(f"{folder}/profile={prof}") if f.endswith(".csv")]
        assert len(part) == 1
        weights = [float(line.split(",")[1]) for line in open(f"{folder}/profile={prof}/{part[0]}").read().split("\n")[1:] if line]
        assert weights == sorted(weights, reverse=True) and sum(weights) == pytest.approx(100, abs=0.5)


def test_price_batch_replay_after_append_still_writes_change_set(spark, scratch):
    """A batch replayed after its rows reached the store (but before its change set was written)
    inserts nothing again and still writes the change set of the instruments it carries."""
    instruments = spark.createDataFrame(
        [("A", "S", "US", None, "USD", None, TS(2020, 1, 1))],
        "name string, symbol string, market string, sector string, currency string, search_alias string, "
        "listed_at timestamp_ntz")
    fx = spark.createDataFrame([("USD", 1.0)], "currency string, fx_rate double")
    batch = spark.createDataFrame(
        [("A", "S", D(2024, 1, 1), 10.0, 10.0, 10.0, 10.0, 1, TS(2024, 1, 2)),
         ("A", "S", D(2024, 1, 2), 11.0, 11.0, 11.0, 11.0, 1, TS(2024, 1, 3))], BARS)
    store = f"{scratch}/prices"
    SP._apply_batch(spark, batch, 0, instruments, fx, store, f"{scratch}/updates_first")
    # The replay: same rows and batch id, into a change-set folder without the first run's output.
    SP._apply_batch(spark, batch, 0, instruments, fx, store, f"{scratch}/updates_replay")
    assert P.read_store(spark, store).count() == 2
    replayed = spark.read.parquet(f"{scratch}/updates_replay/batch_id=0")
    assert {(r["date"], round(r["daily_return"], 12)) for r in replayed.collect()} == {(D(2024, 1, 2), 0.1)}
