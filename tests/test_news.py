"""News matching and what prices did afterwards, on small invented articles."""

import datetime as dt

from marketfold.operators import sentiment as S

ARTICLE = "article_id long, query string, language string, relevance_rank int, fetched_at timestamp_ntz, published_at timestamp_ntz, title string, description string"
NAMES = "name string, search_alias string"


def article(i, query, day, title, language="en"):
    at = dt.datetime(2024, 1, day, 23, 30)
    return i, query, language, 1, at, at, title, None


def test_each_article_meets_the_next_return(spark):
    # The 6th and 7th have no prices; the last article comes after the last bar.
    articles = [article(1, "A", 4, "x"), article(2, "A", 5, "x"), article(3, "A", 6, "x"), article(4, "A", 9, "x"), article(1, "A", 8, "x"),
                article(5, "A", 4, "x", "de"), article(6, "B", 4, "x"), article(7, "A", 4, "x")]
    returns = spark.createDataFrame([("A", dt.date(2024, 1, d), r) for d, r in ((4, 9.0), (5, 0.1), (8, -0.2), (9, 0.4))], "name string, date date, daily_return double")
    scores = spark.createDataFrame([(i, 0.15 if i == 7 else 0.5) for i in range(1, 8)], "article_id long, compound double")
    instruments = spark.createDataFrame([("A", None), ("A Two", "A"), ("B", "B")], NAMES)
    found = S.price_reaction(spark.createDataFrame(articles, ARTICLE), instruments, scores, returns).collect()
    rows = {r.tone: (r.name, r.articles, round(r.mean_return, 9), round(r.share_up, 9)) for r in found}
    assert rows == {"positive": ("A", 3, -0.1, round(1 / 3, 9)), "neutral": ("A", 1, 0.1, 1.0)}


def test_a_shared_word_alone_is_no_match(spark):
    instruments = spark.createDataFrame([(f"Corp Number{i}", None) for i in range(50)] + [("Corp", None), ("Absent Corp", None), ("!", None)], NAMES)
    articles = [article(1, "q", 1, "The CORP said: number7, number8"), article(2, "q", 1, "number7 alone"), article(3, "q", 1, "corp")]
    found = S.match_articles(spark.createDataFrame(articles, ARTICLE), instruments)
    assert sorted(map(tuple, found.collect())) == [("Corp", 1), ("Corp", 3), ("Corp Number7", 1), ("Corp Number8", 1)]


def test_equal_rows_go_by_the_whole_text(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, "q", "en", 1, at, at, "A", "gain"), (1, "q", "en", 1, at, at, "A b", "loss")]  # "A b. loss" is smaller than "A. gain"
    assert S.distinct_articles(spark.createDataFrame(rows, ARTICLE)).first().title == "A b"
