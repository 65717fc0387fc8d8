"""Word-list sentiment: lexicon building, post filtering, token scoring.

A post's score is the sum of the lexicon polarity of its tokens (repeats
count, misses add 0) and its polarity is the sign of the score. Scoring is a
join, not a driver-side map: tokens are exploded where their post lies, joined
to the lexicon (Spark broadcasts it when its measured size is small) and summed
per post before anything is shuffled, so texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wanderlens.functions.temporal import WEEKDAY_NAMES, epoch_local_date, weekday_name
from wanderlens.functions.text import tokenize

# Filter of the city-level sentiment reports: exact, case-sensitive values.
COUNTRY_CODE = "US"
PLACE_TYPE = "city"
LANG = "en"

_BLANK = r"(?U)^\s*$"


def build_lexicon(word_lists: DataFrame) -> DataFrame:
    """One row per distinct non-blank entry: polarity -1 if in the negative list, else 1.

    Entries are taken exactly as written (no trimming, case folding or comment
    handling); repeats collapse and the negative list wins a conflict.
    """
    lists = word_lists.where(F.col("list").isin("positive", "negative") & ~F.col("word").rlike(_BLANK))
    polarity = F.when(F.col("list") == "negative", F.lit(-1)).otherwise(F.lit(1))
    return lists.groupBy("word").agg(F.min(polarity).cast("int").alias("polarity"))


def lexicon_conflicts(word_lists: DataFrame) -> DataFrame:
    """Entries occurring at least twice across both lists, with per-list counts."""
    lists = word_lists.where(F.col("list").isin("positive", "negative") & ~F.col("word").rlike(_BLANK))
    counts = lists.groupBy("word").agg(
        F.count(F.when(F.col("list") == "positive", 1)).alias("n_positive"),
        F.count(F.when(F.col("list") == "negative", 1)).alias("n_negative"),
    )
    return counts.where(F.col("n_positive") + F.col("n_negative") >= 2).select(
        "word",
        "n_positive",
        "n_negative",
        F.when(F.col("n_negative") > 0, F.lit(-1)).otherwise(F.lit(1)).cast("int").alias("polarity"),
    )


def kept_posts(posts: DataFrame, country_code: str = COUNTRY_CODE, place_type: str = PLACE_TYPE, lang: str = LANG) -> DataFrame:
    """Posts placed in a city of the country and written in the language, compared exactly."""
    return posts.where(
        (F.col("country_code") == country_code) & (F.col("place_type") == place_type) & (F.col("lang") == lang)
    )


def unique_posts(posts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per post_id with ``columns`` and ``copies``, the number of rows sharing it.

    Rows sharing a post_id are identical copies, so any value stands for all.
    The output is hash-partitioned by post_id, which later per-post steps reuse.
    """
    cols = [c for c in columns if c != "post_id"]
    return posts.groupBy("post_id").agg(
        *[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")
    )


def score_posts(
    posts: DataFrame,
    lexicon: DataFrame,
    carry: Sequence[str] = (),
    with_matches: bool = False,
) -> DataFrame:
    """Per post_id: ``score``, ``polarity``, ``n_matches`` and ``copies``, plus ``carry`` columns.

    Rows that share a post_id are copies and give one row; ``copies`` is their
    number. With ``with_matches`` also ``positive_words`` and
    ``negative_words``: the matched tokens in text order with repeats.
    """
    carry = [c for c in carry if c not in ("post_id", "copies")]
    tokens = posts.select("post_id", *carry, F.posexplode_outer(tokenize("text")).alias("pos", "token"))
    lex = lexicon.select(F.col("word").alias("token"), "polarity")
    joined = tokens.join(lex, "token", "left")
    # Every row has one first token, or a null in its place.
    copies = F.count(F.when(F.coalesce("pos", F.lit(0)) == 0, 1))
    aggs = [
        copies.alias("copies"),
        (F.coalesce(F.sum("polarity"), F.lit(0)) / copies).cast("int").alias("score"),
        (F.count("polarity") / copies).cast("bigint").alias("n_matches"),
    ]
    if with_matches:
        item = F.struct("pos", "token")
        aggs.append(F.array_sort(F.collect_set(F.when(F.col("polarity") == 1, item))).alias("_pos"))
        aggs.append(F.array_sort(F.collect_set(F.when(F.col("polarity") == -1, item))).alias("_neg"))
    # Copies are equal in every column, so grouping by what is carried changes nothing and needs no sort.
    scored = joined.groupBy("post_id", *carry).agg(*aggs).withColumn("polarity", F.signum("score").cast("int"))
    if with_matches:
        scored = scored.withColumn("positive_words", F.transform("_pos", lambda x: x["token"])).withColumn(
            "negative_words", F.transform("_neg", lambda x: x["token"])
        ).drop("_pos", "_neg")
    return scored


def with_local_day(posts: DataFrame, shift_days: int = 0) -> DataFrame:
    """Add ``local_date`` and ``weekday`` (the weekday of local_date + shift_days)."""
    return posts.withColumn("local_date", epoch_local_date("utc_epoch_s", "tz_offset_min")).withColumn(
        "weekday", weekday_name("local_date", shift_days)
    )


def city_weekday_sentiment(posts: DataFrame, lexicon: DataFrame, shift_days: int = 0) -> DataFrame:
    """Sum of post polarities of kept posts by city and local weekday; every row counts, copies too."""
    kept = kept_posts(posts).where(F.col("tz_offset_min").isNotNull())
    scored = score_posts(kept, lexicon, carry=["city", "utc_epoch_s", "tz_offset_min"])
    dated = with_local_day(scored, shift_days)
    return dated.groupBy("city", "weekday").agg(
        F.sum(F.col("polarity") * F.col("copies")).cast("bigint").alias("polarity_sum")
    )


def next_weekdays() -> list[tuple[str, str]]:
    """Each weekday's name with that of the day after."""
    return list(zip(WEEKDAY_NAMES, WEEKDAY_NAMES[1:] + WEEKDAY_NAMES[:1]))


def sentiment_sort_key(city: Column | str = "city", weekday: Column | str = "weekday") -> Column:
    """The text 'city weekday' by which the totals are written (code point order)."""
    return F.concat_ws(" ", F.col(city) if isinstance(city, str) else city, F.col(weekday) if isinstance(weekday, str) else weekday)


def token_occurrences(posts: DataFrame) -> DataFrame:
    """One row per (post_id, token) occurrence of unique posts."""
    return posts.select("post_id", F.explode(tokenize("text")).alias("token"))
