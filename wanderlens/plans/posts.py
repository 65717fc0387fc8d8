"""Post and word-list reports. Each function takes (spark, folder) and returns a lazy DataFrame.

``folder`` holds the Parquet tables ``posts`` and ``word_lists``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wanderlens.functions.temporal import epoch_local_date, epoch_local_hour, weekday_name
from wanderlens.functions.text import hashtags, tokenize
from wanderlens.operators import sentiment
from wanderlens.operators.dedupe import dedupe_posts as _dedupe_posts
from wanderlens.operators.keywords import distinctive_tokens
from wanderlens.operators.ranking import top_k
from wanderlens.sources.tables import POST_COLUMNS, read_posts, read_word_lists


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """The lexicon built from the two word lists (negative list wins a conflict)."""
    return sentiment.build_lexicon(read_word_lists(spark, folder))


build_lexicon = lexicon


def lexicon_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word-list entries repeated within a list or present in both lists."""
    return sentiment.lexicon_conflicts(read_word_lists(spark, folder))


def us_city_english_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts placed in a US city and written in English (exact comparisons)."""
    return sentiment.kept_posts(read_posts(spark, folder))


def dedupe_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post id."""
    return _dedupe_posts(read_posts(spark, folder))


def post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's normalised word tokens, in text order."""
    unique = sentiment.unique_posts(read_posts(spark, folder), ["text"])
    return unique.select("post_id", tokenize("text").alias("tokens")).withColumn(
        "n_tokens", F.size("tokens").cast("int")
    )


def _scored(spark: SparkSession, folder: str, posts: DataFrame, carry: list[str], with_matches: bool = False) -> DataFrame:
    return sentiment.score_posts(posts, lexicon(spark, folder), carry=carry, with_matches=with_matches)


def post_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's lexicon score and its sign."""
    return _scored(spark, folder, read_posts(spark, folder), []).select("post_id", "score", "polarity")


def post_lexicon_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The positive and negative lexicon words found in each post, in text order."""
    scored = _scored(spark, folder, read_posts(spark, folder), [], with_matches=True)
    return scored.select("post_id", "positive_words", "negative_words")


def post_local_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's local calendar date and weekday from its epoch time and offset."""
    unique = sentiment.unique_posts(read_posts(spark, folder), ["utc_epoch_s", "tz_offset_min"])
    return sentiment.with_local_day(unique).select("post_id", "local_date", "weekday")


def user_weekdays(spark: SparkSession, folder: str) -> DataFrame:
    """Every post row's author handle and local weekday, no filter or de-duplication."""
    posts = read_posts(spark, folder)
    return posts.select(
        "post_id", "screen_name", weekday_name(epoch_local_date("utc_epoch_s", "tz_offset_min")).alias("weekday")
    )


def post_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept post row (repeats included) with city, local weekday and polarity."""
    kept = sentiment.kept_posts(read_posts(spark, folder))
    scored = _scored(spark, folder, kept, ["city", "utc_epoch_s", "tz_offset_min"])
    dated = sentiment.with_local_day(scored)
    # Repeat each distinct post once per stored copy instead of joining back to the rows.
    repeated = dated.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return repeated.select("post_id", "city", "weekday", "polarity")


def city_weekday_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of post polarities of US English city posts by city and local weekday."""
    return sentiment.city_weekday_sentiment(read_posts(spark, folder), lexicon(spark, folder))


def city_weekday_sentiment_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The same totals labelled with the weekday one day later (Sunday shown as Monday)."""
    return sentiment.city_weekday_sentiment(read_posts(spark, folder), lexicon(spark, folder), shift_days=1)


def city_sentiment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Positive, neutral and negative US English city posts per city."""
    scored = _scored(spark, folder, sentiment.kept_posts(read_posts(spark, folder)), ["city"])
    return scored.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("polarity") == 1, 1)).alias("n_positive"),
        F.count(F.when(F.col("polarity") == 0, 1)).alias("n_neutral"),
        F.count(F.when(F.col("polarity") == -1, 1)).alias("n_negative"),
        F.sum("polarity").cast("bigint").alias("polarity_sum"),
    )


def user_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Post counts and polarity totals per author handle."""
    scored = _scored(spark, folder, read_posts(spark, folder), ["screen_name"])
    return scored.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("polarity") == 1, 1)).alias("n_positive"),
        F.count(F.when(F.col("polarity") == -1, 1)).alias("n_negative"),
        F.sum("polarity").cast("bigint").alias("polarity_sum"),
    )


def _dated_kept_scores(spark: SparkSession, folder: str) -> DataFrame:
    kept = sentiment.kept_posts(read_posts(spark, folder)).where(F.col("tz_offset_min").isNotNull())
    return _scored(spark, folder, kept, ["city", "utc_epoch_s", "tz_offset_min"])


def hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean polarity of US English city posts by local hour of day."""
    scored = _dated_kept_scores(spark, folder)
    return (
        scored.groupBy(epoch_local_hour("utc_epoch_s", "tz_offset_min").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_posts"), F.sum("polarity").cast("bigint").alias("polarity_sum"))
        .withColumn("mean_polarity", F.col("polarity_sum") / F.col("n_posts"))
    )


def city_daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Daily post counts and polarity totals per city."""
    scored = _dated_kept_scores(spark, folder)
    return scored.groupBy("city", epoch_local_date("utc_epoch_s", "tz_offset_min").alias("local_date")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("polarity").cast("bigint").alias("polarity_sum")
    )


def _kept_tokens(spark: SparkSession, folder: str) -> DataFrame:
    unique = sentiment.unique_posts(sentiment.kept_posts(read_posts(spark, folder)), ["text"])
    return sentiment.token_occurrences(unique)


def lexicon_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and posts of each lexicon word in US English city posts."""
    tokens = _kept_tokens(spark, folder)
    lex = lexicon(spark, folder).withColumnRenamed("word", "token")
    return (
        tokens.join(lex, "token")
        .groupBy(F.col("token").alias("word"))
        .agg(
            F.any_value("polarity").alias("polarity"),
            F.count(F.lit(1)).alias("n_occurrences"),
            F.count_distinct("post_id").alias("n_posts"),
        )
    )


def top_unmatched_tokens(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The 100 most frequent tokens of US English city posts that the lexicon lacks."""
    tokens = _kept_tokens(spark, folder)
    lex = lexicon(spark, folder).select(F.col("word").alias("token"))
    counts = tokens.join(lex, "token", "left_anti").groupBy("token").agg(F.count(F.lit(1)).alias("n_occurrences"))
    return top_k(counts, [F.desc("n_occurrences"), F.asc("token")], k).select("rank", "token", "n_occurrences")


def city_distinctive_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that set the English posts of each US city apart from those of all others."""
    unique = sentiment.unique_posts(sentiment.kept_posts(read_posts(spark, folder)), ["city", "text"])
    words = distinctive_tokens(unique.select("city", tokenize("text").alias("tokens")), "city")
    return words.withColumnRenamed("n_texts", "n_posts")


def scored_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's text beside its lexicon score, polarity and number of matches."""
    posts = read_posts(spark, folder)
    return sentiment.unique_posts(posts, ["text"]).drop("copies").join(_scored(spark, folder, posts, []), "post_id")


def trending_hashtags(spark: SparkSession, folder: str, days: int = 7, best: int = 10) -> DataFrame:
    """Per local day, the hashtags whose number of authors grew most against the ``days`` days before.

    ``growth`` is ``days`` times the day's authors, less the authors summed over
    the days before; ties go to the lower hashtag.
    """
    day = epoch_local_date("utc_epoch_s", "tz_offset_min")
    used = read_posts(spark, folder).select(day.alias("local_date"), "screen_name", F.explode(hashtags("text")).alias("hashtag"))
    daily = used.where("local_date is not null").groupBy("local_date", "hashtag").agg(F.count_distinct("screen_name").alias("n_authors"))
    before = Window.partitionBy("hashtag").orderBy(F.unix_date("local_date")).rangeBetween(-days, -1)
    daily = daily.withColumn("n_before", F.coalesce(F.sum("n_authors").over(before), F.lit(0)))
    growing = daily.withColumn("growth", days * F.col("n_authors") - F.col("n_before")).where("growth > 0")
    rank = F.row_number().over(Window.partitionBy("local_date").orderBy(F.desc("growth"), "hashtag"))
    return growing.withColumn("rank", rank).where(F.col("rank") <= best).select("local_date", "rank", "hashtag", "n_authors", "n_before", "growth")


def learned_post_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Polarity predicted by a text model for posts the word lists cannot score.

    The model (hashed word counts, IDF, logistic regression) is trained on
    posts with a non-zero lexicon polarity, from the words that are not in
    the lexicon, and applied to the posts with no lexicon match.
    """
    from wanderlens.operators.learn import learned_polarity
    from wanderlens.session import shared_dir

    shared_dir(spark)
    predictions, _ = learned_polarity(scored_texts(spark, folder), lexicon(spark, folder))
    return predictions


__all__ = [
    _name
    for _name, _value in list(globals().items())
    if callable(_value) and getattr(_value, "__module__", None) == __name__ and not _name.startswith("_")
]
