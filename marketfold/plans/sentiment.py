"""News sentiment jobs: from raw payloads and landed articles to instrument scores and reports."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.operators import classifier as C
from marketfold.operators import sentiment as S
from marketfold.operators.returns import ranked_ends
from marketfold.plans import common
from marketfold.session import DIMENSION_ROWS, broadcast_bounded, new_run_dir
from marketfold.sources.csv_io import write_csv
from marketfold.sources.tables import Tables


def flatten_news_payload(spark: SparkSession, base: str) -> DataFrame:
    return S.flatten_news_payloads(Tables(spark, base).news_payloads)


def match_articles(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.match_articles(t.articles, t.instruments)


def recent_articles(spark: SparkSession, base: str, as_of=S.DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base)
    return S.recent_articles(t.articles, t.instruments, as_of)


def clean_text(spark: SparkSession, base: str, stop_words: list[str] | None = None) -> DataFrame:
    """Normalised article text; the stop words default to Spark ML's English list."""
    words = StopWordsRemover.loadDefaultStopWords("english") if stop_words is None else stop_words
    return S.clean_text(Tables(spark, base).articles, words)


def lexicon_sentiment(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.lexicon_sentiment(t.articles, t.lexicon)


def news_price_reaction(spark: SparkSession, base: str) -> DataFrame:
    """Returns that followed positive, negative and neutral articles, per instrument."""
    t = Tables(spark, base)
    return S.price_reaction(t.articles, t.instruments, S.lexicon_sentiment(t.articles, t.lexicon), common.returns(t))


def top_headlines(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.top_headlines(S.recent_articles(t.articles, t.instruments))


def recent_scores(t: Tables, recent: DataFrame) -> DataFrame:
    """Lexicon scores of the articles that appear in ``recent`` (all their landed rows are read, so an
    article scores the same as in the full article table)."""
    needed = t.articles.join(broadcast_bounded(recent.select("article_id").distinct(), DIMENSION_ROWS),
                             "article_id", "left_semi")
    return S.lexicon_sentiment(needed, t.lexicon)


def stock_scores(t: Tables) -> DataFrame:
    recent = S.recent_articles(t.articles, t.instruments)
    return S.stock_sentiment(t.instruments, recent, recent_scores(t, recent))


def stock_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return stock_scores(Tables(spark, base))


def sentiment_counts(spark: SparkSession, base: str) -> DataFrame:
    return S.sentiment_counts(stock_scores(Tables(spark, base)))


def market_mood(spark: SparkSession, base: str) -> DataFrame:
    return S.market_mood(stock_scores(Tables(spark, base)))


def sentiment_by_group(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return S.sentiment_by_group(stock_scores(t), t.instruments)


def explode_headlines(spark: SparkSession, base: str) -> DataFrame:
    return S.explode_headlines(stock_scores(Tables(spark, base)))


def headline_feed(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    return S.headline_feed(S.explode_headlines(stock_scores(Tables(spark, base))), name)


def sentiment_ranking(spark: SparkSession, base: str) -> DataFrame:
    return ranked_ends(stock_scores(Tables(spark, base)), "score", 5, out_cols=("label",))


def fitted_classifier(t: Tables):
    """A TF-IDF logistic-regression classifier trained on the articles, labelled by their lexicon
    scores (held-out articles excluded), and the held-out rows for measuring it."""
    inputs = C.model_input(t.articles)
    labels = C.weak_labels(S.lexicon_sentiment(t.articles, t.lexicon))
    labelled = inputs.join(labels, "article_id")
    train = labelled.where(~C.holdout(labelled))
    return C.train_text_classifier(train), labelled.where(C.holdout(labelled))


def classify_articles(spark: SparkSession, base: str) -> DataFrame:
    """Label and score of every distinct article from the three-class text model."""
    t = Tables(spark, base)
    model, _ = fitted_classifier(t)
    return C.classify(model, C.model_input(t.articles)).drop("full_text")


def ensemble_scores(t: Tables) -> DataFrame:
    """Per instrument: lexicon and classifier means over its recent articles, combined and labelled."""
    recent = S.recent_articles(t.articles, t.instruments)
    lex = recent_scores(t, recent)
    model, _ = fitted_classifier(t)
    needed = t.articles.join(broadcast_bounded(recent.select("article_id").distinct(), DIMENSION_ROWS),
                             "article_id", "left_semi")
    clf = C.classify(model, C.model_input(needed)).select(
        "article_id", S.classifier_compound(F.col("label"), F.col("score"), F.col("full_text")).alias("c"))
    per = (recent.join(lex.select("article_id", "compound"), "article_id", "left")
           .join(clf, "article_id", "left")
           .groupBy("name").agg(F.avg("compound").alias("lexicon_compound"),
                                F.avg("c").alias("classifier_compound"),
                                F.count(F.lit(1)).alias("articles_found")))
    everyone = t.instruments.select("name").join(per, "name", "left")
    out = S.ensemble(everyone.select("name", "lexicon_compound"), everyone.select("name", "classifier_compound"))
    return out.join(everyone.select("name", F.coalesce("articles_found", F.lit(0)).cast("long").alias("articles_found")), "name")


def sentiment_ensemble(spark: SparkSession, base: str) -> DataFrame:
    return ensemble_scores(Tables(spark, base))


def sentiment_run(spark: SparkSession, base: str) -> DataFrame:
    """The full news run: both scorers per instrument, combined and labelled, written as a scores
    file and a headlines file (one row per kept headline with its instrument's label and score)."""
    t = Tables(spark, base)
    scores = ensemble_scores(t).persist()
    run = new_run_dir(spark, "sentiment")
    write_csv(scores, f"{run}/sentiment_scores.csv")
    recent = S.recent_articles(t.articles, t.instruments)
    heads = S.top_headlines(recent).join(scores.select("name", "sentiment_label", "combined_score"), "name")
    exploded = heads.select("name", "sentiment_label", "combined_score",
                            F.posexplode("headlines").alias("pos", "headline"))
    write_csv(exploded.select(F.col("name").alias("stock"), "headline",
                              F.col("sentiment_label").alias("sentiment"), F.col("combined_score").alias("score")),
              f"{run}/headlines.csv")
    out = spark.read.option("header", True).option("escape", '"').option("inferSchema", True).csv(
        f"{run}/sentiment_scores.csv")
    scores.unpersist()
    return out
