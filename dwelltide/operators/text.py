"""Article text preparation: light profile (punctuation, case, split, stop words)
and full profile (plus Porter stems and noun lemmas).

Each distinct word is looked up, stemmed and lemmatized once. The articles' words
are then joined to their prepared forms, which works alike for dictionaries and
article stores of any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltide.functions.keys import dash_key
from dwelltide.functions.text import light_tokens, stem_tokens


class TextPrep:
    """Reusable text preparation bound to one stop-word list and lemma table."""

    def __init__(self, stopwords: DataFrame, lemmas: DataFrame | None = None):
        self.stopwords = stopwords.select(F.col("word").alias("token"))
        self.lemmas = None if lemmas is None else \
            lemmas.groupBy(F.col("token").alias("word")).agg(F.min("lemma").alias("lemma"))

    def prepared_words(self, tokens: DataFrame, full: bool) -> DataFrame:
        """``token, word``: the prepared form of each distinct token that is no stop word."""
        words = tokens.select("token").distinct().join(self.stopwords, "token", "left_anti")
        if not full:
            return words.withColumn("word", F.col("token"))
        words = words.withColumn("word", F.get(stem_tokens(F.array("token")), 0))
        if self.lemmas is None:
            return words
        return words.join(self.lemmas, "word", "left").select("token", F.coalesce("lemma", "word").alias("word"))

    def prepare(self, df: DataFrame, key: str, columns: Sequence[str], full: bool = True) -> DataFrame:
        """``key`` and ``tokens``: the prepared words of the text ``columns``, one column
        after the other. ``key`` must be unique; null texts have no words."""
        empty = F.array().cast("array<string>")
        raw = F.concat(*[F.coalesce(light_tokens(F.col(c)), empty) for c in columns])
        placed = df.select(key, F.posexplode(raw).alias("at", "token"))
        ordered = F.array_sort(F.collect_list(F.struct("at", "word")))
        found = placed.join(self.prepared_words(placed, full), "token").groupBy(key) \
            .agg(F.transform(ordered, lambda s: s["word"]).alias("tokens"))
        return df.select(key).join(found, key, "left").select(key, F.coalesce("tokens", empty).alias("tokens"))


# ------------------------------------------------------------------ articles

def first_group_country(articles: DataFrame) -> Column:
    return F.get(F.col("publishGroupList"), 0)["countryCode"]


def eligible(articles: DataFrame, language: str = "english", country: str = "IN") -> DataFrame:
    """English articles whose first publishing group is India (exact, case-sensitive)."""
    return articles.where((F.col("newsLanguage") == language)
                          & (first_group_country(articles) == country))


def newest_per_key(articles: DataFrame, cols=("_id", "title", "content")) -> DataFrame:
    """One article per key (``_id`` before the first dash): newest ``createdAt``
    (null oldest), ties to the larger ``_id``.

    A ``max`` over a struct is a partial aggregate, so a key with many ids is
    reduced map-side instead of sorted in one task.
    """
    ranked = F.struct(F.col("createdAt").isNotNull().alias("has_ts"), F.col("createdAt"),
                      *[F.col(c) for c in cols])
    best = (articles.groupBy(dash_key(F.col("_id")).alias("article_id"))
            .agg(F.max(ranked).alias("best")))
    return best.select("article_id", *[F.col("best")[c].alias(c) for c in cols])


def created_between(articles: DataFrame, begin, end) -> DataFrame:
    """Articles with begin < createdAt < end (strict)."""
    return articles.where((F.col("createdAt") > F.lit(begin)) & (F.col("createdAt") < F.lit(end)))


def article_features(texts: DataFrame, prep: TextPrep) -> DataFrame:
    """Fully prepared title tokens followed by body tokens, per article key."""
    return prep.prepare(texts, "article_id", ["title", "content"])
