"""Three-class article classification (positive / negative / neutral) on the first 512 characters.

Two ways to bring a model:

- a Spark ML ``PipelineModel`` that maps a ``text`` column to ``probability`` (scored JVM-side);
  ``train_text_classifier`` fits one (TF-IDF + multinomial logistic regression), for instance on
  labels derived from the lexicon scores when no labelled corpus is at hand;
- any Python model, through ``classify_with``: a factory is called once per task and scores Arrow
  batches of texts in an iterator Pandas UDF (for ONNX or tokenizer-based models).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfold.functions.text import article_text
from marketfold.operators.sentiment import distinct_articles

MAX_CHARS = 512
# Class index -> label, the order the classifier is trained with.
CLASSES = ("negative", "neutral", "positive")


def model_input(articles: DataFrame) -> DataFrame:
    """Distinct articles with the text a model sees: the first 512 characters of the article text."""
    return distinct_articles(articles).select(
        "article_id", article_text().alias("full_text"),
        F.substring(article_text(), 1, MAX_CHARS).alias("text"))


def weak_labels(scores: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Class index per article from a lexicon compound: positive above ``threshold``, negative below
    ``-threshold``, else neutral."""
    c = F.col("compound")
    return scores.select("article_id", F.when(c > threshold, 2.0).when(c < -threshold, 0.0)
                         .otherwise(1.0).alias("label"))


def holdout(df: DataFrame, fraction_pct: int = 20, seed: int = 7) -> Column:
    """Deterministic hash split: True for about ``fraction_pct`` percent of article ids."""
    return F.pmod(F.xxhash64(F.lit(seed), "article_id"), F.lit(100)) < fraction_pct


def train_text_classifier(labelled: DataFrame, num_features: int = 1 << 16, reg: float = 0.01,
                          max_iter: int = 60) -> PipelineModel:
    """Fit TF-IDF + multinomial logistic regression on ``(text, label)`` rows (distributed training)."""
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\p{L}\p{Nd}]+", gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           regParam=reg, maxIter=max_iter),
    ])
    return pipeline.fit(labelled)


def classify(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """``(article_id, label, score)``: the most probable class and its probability."""
    scored = model.transform(inputs)
    probs = vector_to_array("probability")
    classes = F.array(*[F.lit(c) for c in CLASSES])
    return scored.select(
        "article_id", "full_text",
        F.element_at(classes, F.col("prediction").cast("int") + 1).alias("label"),
        F.array_max(probs).alias("score"))


def classify_with(inputs: DataFrame, factory: Callable[[], Callable[[list[str]], list[tuple[str, float]]]]) -> DataFrame:
    """Score ``text`` with a Python model built once per task by ``factory``.

    The model takes a list of texts and returns ``(label, score)`` per text. A model error on a batch
    gives (neutral, 0) for that batch's rows instead of failing the job.
    """
    schema = "label string, score double"

    @F.pandas_udf(schema)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = factory()
        for texts in batches:
            try:
                out = model(texts.fillna("").tolist())
                yield pd.DataFrame(out, columns=["label", "score"])
            except Exception:
                yield pd.DataFrame({"label": ["neutral"] * len(texts), "score": [0.0] * len(texts)})

    return inputs.select("article_id", "full_text", score("text").alias("r")).select(
        "article_id", "full_text", "r.label", "r.score")


def accuracy(model: PipelineModel, labelled: DataFrame) -> float:
    """Share of ``labelled`` rows whose predicted class equals ``label``."""
    pred = model.transform(labelled)
    return pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
