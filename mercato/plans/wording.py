"""Free text made comparable: the words of reviews, and the spellings of city names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mercato.plans.model import Model

WORD = r"\p{L}[\p{L}\p{M}]*"
WHITE_SPACE = r"[\s\p{Z}\x1C-\x1F\x85]+"


def review_words(m: Model) -> DataFrame:
    """Each word of the reviews, in how many it occurs and how these are scored against all with words.

    Words are runs of letters in a title or message, in lower case. A review counts once per word. A
    word in every review stays cheap, as tasks add up their own reviews before the words are shuffled.
    """

    def words(text: str) -> Column:
        return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), 0), F.array().cast("array<string>"))

    found = F.array_distinct(F.transform(F.concat(words("review_comment_title"), words("review_comment_message")), F.lower))
    reviews = m.reviews_raw.select("review_score", found.alias("words")).where(F.size("words") > 0)
    overall = reviews.agg(F.avg("review_score").alias("overall"))
    per_word = reviews.select("review_score", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score")
    )
    return per_word.crossJoin(F.broadcast(overall)).select(  # one row
        "word", "reviews", "avg_review_score", (F.col("avg_review_score") - F.col("overall")).alias("score_difference")
    )


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Texts in canonical decomposition, without its combining marks."""

    def plain(text: str | None) -> str | None:
        return text and "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))

    return texts.map(plain)


def standard_cities(m: Model) -> DataFrame:
    """One standard name for all spellings of a city in a state, over buyers, sellers and coordinates.

    Case, accents and white space don't make another city. The spelling with the most rows gives the
    name, in lower case and with single spaces. Rows are counted per spelling first; only the
    different spellings are compared.
    """
    places = [(m.customers_raw, "customer"), (m.sources["sellers"], "seller"), (m.sources["geolocation"], "geolocation")]
    counts = None
    for table, prefix in places:
        named = table.groupBy(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("spelling")).count()
        counts = named if counts is None else counts.unionByName(named)
    spellings = counts.groupBy("state", "spelling").agg(F.sum("count").alias("rows"))
    single_spaces = F.regexp_replace(F.lower("spelling"), WHITE_SPACE, " ")
    tidy = spellings.withColumn("tidy", F.btrim(single_spaces)).withColumn("plain", without_accents("tidy"))
    tidy = tidy.withColumn("tidy_rows", F.sum("rows").over(Window.partitionBy("state", "plain", "tidy")))
    best = F.min(F.struct(-F.col("tidy_rows"), F.col("tidy"))).over(Window.partitionBy("state", "plain"))
    return tidy.select("state", "spelling", "rows", best["tidy"].alias("city"))


REVIEW_WORDS_SQL = r"""
WITH worded AS (
  SELECT review_score, list_distinct(regexp_extract_all(
    lower(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, '')), '\p{L}[\p{L}\p{M}]*')) AS words
  FROM order_reviews
), overall AS (SELECT avg(review_score) AS mean FROM worded WHERE len(words) > 0),
found AS (SELECT unnest(words) AS word, review_score FROM worded)
SELECT word, count(*) AS reviews, avg(review_score) AS avg_review_score,
       avg(review_score) - (SELECT mean FROM overall) AS score_difference
FROM found GROUP BY word
"""

STANDARD_CITIES_SQL = r"""
WITH places AS (
  SELECT customer_state AS state, customer_city AS spelling FROM order_customers
  UNION ALL SELECT seller_state, seller_city FROM sellers
  UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation
), spellings AS (
  SELECT state, spelling, count(*) AS rows, trim(regexp_replace(lower(spelling), '[\s\p{Z}]+', ' ', 'g')) AS tidy
  FROM places GROUP BY ALL
), forms AS (SELECT state, tidy, strip_accents(tidy) AS plain, sum(rows) AS n FROM spellings GROUP BY ALL),
best AS (SELECT state, plain, first(tidy ORDER BY n DESC, tidy) AS city FROM forms GROUP BY ALL)
SELECT s.state, spelling, rows, city
FROM spellings s JOIN best b ON s.state = b.state AND strip_accents(s.tidy) = b.plain
"""
