"""News sentiment: payload flattening, article matching and selection, lexicon scoring, the text
classifier, and the per-instrument, per-group and market roll-ups.

Article text is scored per distinct article. Token work is ``explode`` (narrow) followed by a
broadcast join to the lexicon and an aggregate on ``article_id``; because the articles were already
grouped by ``article_id``, that aggregate reuses the partitioning and adds no shuffle. Heavy news
coverage of one instrument spreads over its articles, and the per-instrument top-10 selection is a
``WindowGroupLimit`` that trims each task's rows before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold.functions.text import (LETTERS_DIGITS, article_text, clean, fold_case,
                                       letter_tokens_lower, tokens)
from marketfold.session import DIMENSION_ROWS, LOOKUP_ROWS, broadcast_bounded, materialize

BAND = 0.15
LEXICON_WEIGHT, CLASSIFIER_WEIGHT = 0.3, 0.7
# Normalisation constant of the compound score s / sqrt(s^2 + alpha).
ALPHA = 15.0
RECENT_DAYS = 7
RECENT_LIMIT = 10
HEADLINES = 5
DEFAULT_AS_OF = "2025-01-01 00:00:00"
LABELS = ("positive", "negative", "neutral")

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("totalResults", T.LongType()),
    T.StructField("articles", T.ArrayType(T.StructType([
        T.StructField("source", T.StructType([T.StructField("id", T.StringType()),
                                              T.StructField("name", T.StringType())])),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
    ]))),
])


def band_label(score: Column, band: float = BAND, labels=("positive", "negative", "neutral")) -> Column:
    """``labels[0]`` above ``band``, ``labels[1]`` below ``-band``, else ``labels[2]``."""
    return F.when(score > band, labels[0]).when(score < -band, labels[1]).otherwise(labels[2])


def flatten_news_payloads(payloads: DataFrame) -> DataFrame:
    """One row per article of each news response whose body is valid JSON with an ``articles`` array.

    NULL bodies, error objects, bodies without the key and truncated JSON parse to no array and
    yield no rows. ``position`` is the 1-based index; ``published_at`` is the UTC time as given,
    NULL where it is no time.
    """
    # Inside brackets, a body with more text after its JSON value is no array of one element.
    whole = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1
    parsed = payloads.where(whole).select("payload_id", "query",
                             F.from_json("body", PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"}).alias("j"))
    exploded = parsed.select("payload_id", "query", F.posexplode("j.articles").alias("pos", "a"))
    published = F.regexp_replace("a.publishedAt", r"(Z|[+-]00:?00)$", "").try_cast("timestamp_ntz")
    return exploded.select(
        "payload_id", "query", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("a.title").alias("title"), F.col("a.description").alias("description"),
        F.col("a.url").alias("url"), F.col("a.source.name").alias("source_name"),
        published.alias("published_at"))


def distinct_articles(articles: DataFrame) -> DataFrame:
    """One row per ``article_id`` with its title and description.

    Repeats normally carry the same text; when they do not, the text of the best-ranked, earliest
    landed row is used (then the smallest text), so the choice is deterministic.
    """
    order = [c for c in ("relevance_rank", "fetched_at") if c in articles.columns]
    best = F.min(F.struct(*order, article_text().alias("text"), "title", "description"))
    return (articles.groupBy("article_id").agg(best.alias("b"))
            .select("article_id", F.col("b.title").alias("title"), F.col("b.description").alias("description")))


def instrument_terms(instruments: DataFrame) -> DataFrame:
    """``(name, term, terms)``: the case-folded letter/digit tokens of each instrument's search alias,
    or of its name when the alias is NULL, and how many distinct terms it has."""
    key = F.coalesce("search_alias", "name")
    toks = F.array_distinct(F.transform(tokens(key, LETTERS_DIGITS), fold_case))
    per = instruments.select("name", toks.alias("toks")).where(F.size("toks") > 0)
    return per.select("name", F.explode("toks").alias("term"), F.size("toks").alias("terms"))


def match_articles(articles: DataFrame, instruments: DataFrame) -> DataFrame:
    """``(name, article_id)`` for every article whose text contains every term of the instrument.

    Each instrument is looked up by its rarest term alone, and its other terms are checked in the articles
    that hold it. A word that many instruments share so brings up only those that have nothing rarer.
    """
    words = F.array_distinct(F.transform(tokens(article_text(), LETTERS_DIGITS), fold_case))
    arts = materialize(distinct_articles(articles).select("article_id", words.alias("words")), "article-words")
    terms = instrument_terms(instruments)
    known = broadcast_bounded(terms.select("term").distinct(), DIMENSION_ROWS)
    held = arts.select(F.explode("words").alias("term")).join(known, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    # A term that no article holds has no count and comes first: its instrument matches nothing.
    rarest = (terms.join(held, "term", "left").groupBy("name")
              .agg(F.min(F.struct("n", "term")).alias("rarest"), F.collect_set("term").alias("terms"))
              .select("name", "rarest.term", "terms"))
    return (arts.select("article_id", "words", F.explode("words").alias("term")).join(broadcast_bounded(rarest, DIMENSION_ROWS), "term")
            .where(F.size(F.array_except("terms", "words")) == 0).select("name", "article_id"))


def price_reaction(articles: DataFrame, instruments: DataFrame, scores: DataFrame, returns: DataFrame) -> DataFrame:
    """Per instrument and tone of its English articles: how many there were, the mean return that followed, and
    the share of returns above 0.

    An article counts once for each instrument whose search key is its query, on the day it was first published.
    Its return is that of the instrument's first later date that has one; articles without any are left out.

    Articles are counted by day and tone first, so an instrument in every headline has no more rows than days.
    Then returns and articles form one timeline per instrument, and one pass from its end finds each next return.
    """
    keys = broadcast_bounded(instruments.select("name", F.coalesce("search_alias", "name").alias("query")), DIMENSION_ROWS)
    published = (articles.where(F.col("language") == "en").groupBy("query", "article_id")
                 .agg(F.min("published_at").alias("published_at")).join(keys, "query"))
    counted = (published.join(scores.select("article_id", band_label(F.col("compound")).alias("tone")), "article_id")
               .groupBy("name", F.to_date("published_at").alias("date"), "tone").agg(F.count(F.lit(1)).alias("articles")))
    timeline = returns.select("name", "date", F.struct("daily_return").alias("next"), F.lit(False).alias("news")).unionByName(
        counted.withColumn("news", F.lit(True)), allowMissingColumns=True)
    # Backwards in time, articles of a day come before its return, so they see only later ones.
    onwards = Window.partitionBy("name").orderBy(F.desc("date"), F.desc("news")).rowsBetween(Window.unboundedPreceding, 0)
    followed = (timeline.withColumn("next", F.last("next", ignorenulls=True).over(onwards)).where("news and next is not null")
                .select("name", "tone", "articles", "next.daily_return"))
    share = lambda value: F.sum(F.col("articles") * value) / F.sum("articles")
    return followed.groupBy("name", "tone").agg(
        F.sum("articles").alias("articles"), share(F.col("daily_return")).alias("mean_return"),
        share((F.col("daily_return") > 0).cast("double")).alias("share_up"))


def _ts(value) -> Column:
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


def recent_articles(articles: DataFrame, instruments: DataFrame, as_of=DEFAULT_AS_OF,
                    days: int = RECENT_DAYS, limit: int = RECENT_LIMIT) -> DataFrame:
    """Per instrument, the ``limit`` most relevant English articles published in
    ``[as_of - days, as_of]``, matched by the search key (alias, else name) equal to the query.

    An article keeps its best relevance rank per instrument; ties by article id. Instruments sharing
    a key all get the article.
    """
    end = _ts(as_of)
    start = end - F.make_dt_interval(F.lit(days))
    keys = broadcast_bounded(
        instruments.select("name", F.coalesce("search_alias", "name").alias("query")), DIMENSION_ROWS)
    picked = (articles.where((F.col("language") == "en") & (F.col("published_at") >= start)
                             & (F.col("published_at") <= end))
              .select("query", "article_id", "relevance_rank", "title", "description")
              .join(keys, "query"))
    best = (picked.groupBy("name", "article_id")
            .agg(F.min(F.struct("relevance_rank", "title", "description")).alias("b"))
            .select("name", "article_id", F.col("b.relevance_rank").alias("relevance_rank"),
                    F.col("b.title").alias("title"), F.col("b.description").alias("description")))
    w = Window.partitionBy("name").orderBy("relevance_rank", "article_id")
    return (best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
            .select("name", "rank", "article_id", "title", "description"))


def clean_text(articles: DataFrame, stop_words: list[str]) -> DataFrame:
    """Per distinct article: lower-cased letter tokens without stop words, joined by single spaces."""
    return distinct_articles(articles).select("article_id", clean(article_text(), stop_words).alias("clean"))


def lexicon_sentiment(articles: DataFrame, lexicon: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Lexicon score of each distinct article's raw text.

    Every token occurrence found in the lexicon adds its valence; ``compound = s / sqrt(s² + alpha)``
    (0 with no hits). ``pos``, ``neg`` and ``neu`` are the shares of positive valence, absolute
    negative valence and unmatched tokens in their total; text without tokens gives (0, 0, 0, 1).
    """
    arts = distinct_articles(articles)
    toks = arts.select("article_id", F.explode_outer(letter_tokens_lower(article_text())).alias("token"))
    lex = broadcast_bounded(lexicon.select("token", "valence"), LOOKUP_ROWS)
    scored = toks.join(lex, "token", "left")
    v = F.col("valence")
    agg = scored.groupBy("article_id").agg(
        F.sum(v).alias("s"), F.count(v).alias("hits"),
        F.coalesce(F.sum(F.when(v > 0, v)), F.lit(0.0)).alias("p"),
        F.coalesce(F.sum(F.when(v < 0, -v)), F.lit(0.0)).alias("q"),
        F.count_if(F.col("token").isNotNull() & v.isNull()).alias("u"))
    d = F.col("p") + F.col("q") + F.col("u")
    return agg.select(
        "article_id",
        F.when(F.col("hits") > 0, F.col("s") / F.sqrt(F.col("s") * F.col("s") + F.lit(alpha)))
        .otherwise(F.lit(0.0)).alias("compound"),
        F.when(d > 0, F.col("p") / d).otherwise(F.lit(0.0)).alias("pos"),
        F.when(d > 0, F.col("q") / d).otherwise(F.lit(0.0)).alias("neg"),
        F.when(d > 0, F.col("u") / d).otherwise(F.lit(1.0)).alias("neu"))


def headline_list(rank: str = "rank", title: str = "title", k: int = HEADLINES) -> Column:
    """Aggregate: the first ``k`` non-NULL titles in rank order, as given."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(title).alias("t"))))
    kept = F.filter(ordered, lambda x: x["t"].isNotNull())
    return F.transform(F.slice(kept, 1, k), lambda x: x["t"])


def top_headlines(recent: DataFrame, k: int = HEADLINES) -> DataFrame:
    """Per instrument with recent articles, its first ``k`` non-NULL titles (bounded: ``limit`` rows
    per instrument reach the aggregate)."""
    return recent.groupBy("name").agg(headline_list(k=k).alias("headlines"))


def stock_sentiment(instruments: DataFrame, recent: DataFrame, scores: DataFrame,
                    band: float = BAND) -> DataFrame:
    """One row per instrument: recent article count, mean lexicon compound (0 without articles), a
    label decided before rounding, confidence ``|score|``, and the first five headlines."""
    per = (recent.join(scores.select("article_id", "compound"), "article_id", "left")
           .groupBy("name").agg(F.count(F.lit(1)).alias("articles_found"),
                                F.avg("compound").alias("mean"),
                                headline_list().alias("headlines")))
    joined = instruments.select("name").join(per, "name", "left")
    score = F.coalesce("mean", F.lit(0.0))
    return joined.select(
        "name", F.coalesce("articles_found", F.lit(0)).cast("long").alias("articles_found"),
        F.round(score, 4).alias("score"), band_label(score, band).alias("label"),
        F.round(F.abs(score), 4).alias("confidence"),
        F.coalesce("headlines", F.array().cast("array<string>")).alias("headlines"))


def sentiment_counts(stock: DataFrame) -> DataFrame:
    """Instruments per label; always the three labels, with 0 when none."""
    spark = stock.sparkSession
    labels = spark.createDataFrame([(lb,) for lb in LABELS], "label string")
    counts = stock.groupBy("label").agg(F.count(F.lit(1)).alias("stocks"))
    return labels.join(counts, "label", "left").select("label", F.coalesce("stocks", F.lit(0)).cast("long").alias("stocks"))


def market_mood(stock: DataFrame, band: float = BAND) -> DataFrame:
    """Mean of the rounded instrument scores, BULLISH above ``band``, BEARISH below ``-band``."""
    return stock.agg(F.avg("score").alias("mean_score")).select(
        "mean_score", band_label(F.col("mean_score"), band, ("BULLISH", "BEARISH", "NEUTRAL")).alias("mood"))


def sentiment_by_group(stock: DataFrame, instruments: DataFrame, band: float = BAND) -> DataFrame:
    """Mean rounded score and instrument count by market and by sector (NULL sectors left out)."""
    meta = instruments.select("name", "market", "sector")
    groups = F.explode(F.array(
        F.struct(F.lit("market").alias("dimension"), F.col("market").alias("value")),
        F.struct(F.lit("sector").alias("dimension"), F.col("sector").alias("value"))))
    rows = stock.select("name", "score").join(meta, "name", "inner").select("score", groups.alias("g"))
    agg = (rows.where(F.col("g.value").isNotNull())
           .groupBy(F.col("g.dimension").alias("dimension"), F.col("g.value").alias("value"))
           .agg(F.count(F.lit(1)).alias("stocks"), F.avg("score").alias("mean_score")))
    return agg.select("dimension", "value", "stocks", "mean_score", band_label(F.col("mean_score"), band).alias("band"))


def explode_headlines(stock: DataFrame) -> DataFrame:
    """One row per kept headline (1-based ``position``) with its instrument's label and score."""
    return stock.select("name", "label", "score", F.posexplode("headlines").alias("pos", "headline")).select(
        "name", (F.col("pos") + 1).cast("int").alias("position"), "headline", "label", "score")


def headline_feed(headlines: DataFrame, name: str | None = None, k: int = 20) -> DataFrame:
    """The first ``k`` headlines by instrument name then position, for one instrument or all."""
    rows = headlines if name is None else headlines.where(F.col("name") == name)
    top = rows.orderBy("name", "position").limit(k)
    w = Window.orderBy("name", "position")
    return top.select(F.row_number().over(w).cast("int").alias("feed_rank"), "name", "headline", "label")


# ---------------------------------------------------------------------------------------------
# Classifier scores and the ensemble


def classifier_compound(label: Column, score: Column, text: Column, min_chars: int = 10) -> Column:
    """``+score`` for a positive label, ``-score`` for a negative one, else 0 (label case ignored), at
    4 dp. Text that is NULL or shorter than ``min_chars`` once whitespace is stripped scores 0."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    short = text.isNull() | (F.length(stripped) < min_chars)
    lab = F.lower(label)
    signed = F.when(lab == "positive", score).when(lab == "negative", -score).otherwise(F.lit(0.0))
    return F.when(short | score.isNull(), F.lit(0.0)).otherwise(F.round(signed, 4))


def ensemble(stock_lexicon: DataFrame, stock_classifier: DataFrame, band: float = BAND,
             lexicon_weight: float = LEXICON_WEIGHT, classifier_weight: float = CLASSIFIER_WEIGHT) -> DataFrame:
    """``combined = 0.3 · lexicon + 0.7 · classifier`` per instrument, labelled at ``±band`` before the
    4 dp rounding; ``confidence = |combined|``."""
    j = stock_lexicon.join(stock_classifier, "name", "full")
    lex = F.coalesce("lexicon_compound", F.lit(0.0))
    clf = F.coalesce("classifier_compound", F.lit(0.0))
    combined = F.lit(lexicon_weight) * lex + F.lit(classifier_weight) * clf
    return j.select("name", F.round(lex, 4).alias("lexicon_compound"), F.round(clf, 4).alias("classifier_compound"),
                    F.round(combined, 4).alias("combined_score"), band_label(combined, band).alias("sentiment_label"),
                    F.round(F.abs(combined), 4).alias("confidence"))
