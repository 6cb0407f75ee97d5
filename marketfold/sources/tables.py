"""The landed tables: names, schemas and readers.

Tables live as Parquet under one folder, ``<base>/<name>.parquet``. Readers select only the columns an
operator needs, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketfold.session import forget_size_checks

TS = T.TimestampNTZType()

INSTRUMENTS = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("market", T.StringType(), False),
    T.StructField("sector", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("search_alias", T.StringType()),
    T.StructField("listed_at", TS, False),
])

BARS = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("date", T.DateType(), False),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", TS, False),
])

QUOTES = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("symbol", T.StringType(), False),
    T.StructField("quoted_at", TS, False),
    T.StructField("fetched_at", TS, False),
    T.StructField("fast_last_price", T.DoubleType()),
    T.StructField("fast_regular_price", T.DoubleType()),
    T.StructField("fast_prev_close", T.DoubleType()),
    T.StructField("info_current_price", T.DoubleType()),
    T.StructField("info_regular_price", T.DoubleType()),
    T.StructField("info_nav_price", T.DoubleType()),
    T.StructField("info_prev_close", T.DoubleType()),
    T.StructField("hist_last_close", T.DoubleType()),
    T.StructField("hist_prev_close", T.DoubleType()),
])

ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType(), False),
    T.StructField("query", T.StringType(), False),
    T.StructField("relevance_rank", T.IntegerType(), False),
    T.StructField("published_at", TS, False),
    T.StructField("fetched_at", TS, False),
    T.StructField("language", T.StringType(), False),
    T.StructField("source_name", T.StringType(), False),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("url", T.StringType(), False),
])

NEWS_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType(), False),
    T.StructField("query", T.StringType(), False),
    T.StructField("requested_at", TS, False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("body", T.StringType()),
])

HOLDINGS = T.StructType([
    T.StructField("portfolio_id", T.LongType(), False),
    T.StructField("profile", T.StringType()),
    T.StructField("name", T.StringType(), False),
    T.StructField("weight_pct", T.DoubleType(), False),
    T.StructField("saved_at", TS, False),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType(), False),
    T.StructField("investment", T.LongType(), False),
    T.StructField("profile", T.StringType(), False),
    T.StructField("max_weight", T.DoubleType(), False),
    T.StructField("risk_free", T.DoubleType(), False),
    T.StructField("markets", T.ArrayType(T.StringType())),
    T.StructField("min_weight", T.DoubleType(), False),
    T.StructField("created_at", TS, False),
])

LEXICON = T.StructType([
    T.StructField("token", T.StringType(), False),
    T.StructField("valence", T.DoubleType(), False),
])

FX_RATES = T.StructType([
    T.StructField("currency", T.StringType(), False),
    T.StructField("fx_rate", T.DoubleType(), False),
])

RISK_PROFILES = T.StructType([
    T.StructField("profile", T.StringType(), False),
    T.StructField("max_weight", T.DoubleType(), False),
])

SCHEMAS = {
    "instruments": INSTRUMENTS,
    "bars": BARS,
    "quotes": QUOTES,
    "articles": ARTICLES,
    "news_payloads": NEWS_PAYLOADS,
    "holdings": HOLDINGS,
    "scenarios": SCENARIOS,
    "lexicon": LEXICON,
    "fx_rates": FX_RATES,
    "risk_profiles": RISK_PROFILES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table from ``base``; Parquet carries its own schema."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the landed tables under one folder: ``Tables(spark, base).bars``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        # A job starts here: size checks from earlier jobs may describe tables that have since grown.
        forget_size_checks()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The table read as a file stream with its declared schema.

        The path is given as a glob (``<name>.parquet*``) so that a table landed as one file and a
        table landed as a folder of files are both accepted by the file stream source; new files
        that land under the pattern are picked up by later micro-batches.
        """
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(table_path(self.base, name) + "*")
