"""Learned models: post polarity beyond the word lists, and next-city prediction.

Both train with Spark on the tables themselves and score held-out data, so
their quality can be measured, not assumed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wanderlens.functions.text import tokenize
from wanderlens.operators.ranking import top_k
from wanderlens.session import run_folder

REGULARISATION = (0.01, 0.1, 1.0)

# Emoticons, emoji and runs of '!' or '?': signals the word lists cannot see.
SYMBOL_PATTERN = r"[:;]-?[()DPp]|[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}]|!+|\?+"


def _features(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Words of each post that are not lexicon entries, plus its symbols, as one bag."""
    tokens = posts.select("post_id", F.explode(tokenize("text")).alias("token"))
    other = tokens.join(lexicon.select(F.col("word").alias("token")), "token", "left_anti")
    bags = other.groupBy("post_id").agg(F.collect_list("token").alias("_w"))
    symbols = F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(SYMBOL_PATTERN), 0)
    empty = F.array().cast("array<string>")
    return posts.join(bags, "post_id", "left").withColumn(
        "words", F.concat(F.coalesce("_w", empty), F.transform(symbols, lambda x: F.concat(F.lit("sym:"), x)))
    ).drop("_w")


def polarity_pipeline(num_features: int = 1 << 18, min_posts: int = 2) -> Pipeline:
    return Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=min_posts),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
        ]
    )


def fitted(pipeline: Pipeline, labelled: DataFrame, strength: float) -> PipelineModel:
    """The pipeline's model for a regularisation strength, saved and loaded again.

    A freshly trained model holds its training summary, which takes the whole
    session along into tasks and fails once the session observes metrics.
    """
    pipeline.getStages()[-1].setRegParam(strength)
    path = run_folder(labelled.sparkSession, "polarity-model")
    pipeline.fit(labelled).save(path)
    return PipelineModel.load(path)


def _accuracy(model: PipelineModel, labelled: DataFrame) -> float | None:
    return model.transform(labelled).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def learned_polarity(scored: DataFrame, lexicon: DataFrame, seed: int = 7) -> tuple[DataFrame, float]:
    """Train on posts the lexicon scores as positive or negative; predict the posts with no match.

    The regularisation strength is chosen on a validation split of the
    training posts, so a text without usable signal falls back to the prior.
    Accuracy is measured on a fifth of the posts; the model that predicts is
    then fitted on all of them. Words found in a single post are ignored.

    ``scored`` holds unique posts with ``post_id, text, score, polarity`` and
    ``n_matches``. Returns (predictions, held-out accuracy) where predictions
    are ``post_id, predicted_polarity, p_positive`` for posts without matches.
    """
    # Written once to the checkpoint folder: every optimiser pass reads the features.
    feats = _features(scored, lexicon).select("post_id", "polarity", "n_matches", "words").checkpoint()
    labelled = feats.where(F.col("polarity") != 0).withColumn("label", (F.col("polarity") > 0).cast("double"))
    train, test = labelled.randomSplit([0.8, 0.2], seed=seed)
    learn, choose = train.randomSplit([0.75, 0.25], seed=seed)
    pipeline = polarity_pipeline()
    best = max(REGULARISATION, key=lambda strength: _accuracy(fitted(pipeline, learn, strength), choose) or 0.0)
    acc = _accuracy(fitted(pipeline, train, best), test)
    model = fitted(pipeline, labelled, best)
    unmatched = feats.where(F.col("n_matches") == 0)
    out = model.transform(unmatched).select(
        "post_id",
        F.when(F.col("prediction") > 0.5, F.lit(1)).otherwise(F.lit(-1)).alias("predicted_polarity"),
        _positive_probability("probability").alias("p_positive"),
    )
    return out, (acc if acc is not None else float("nan"))


def _positive_probability(col: str):
    from pyspark.ml.functions import vector_to_array

    return F.element_at(vector_to_array(F.col(col)), 2)


def next_city_model(moves: DataFrame, smoothing: float = 2.0) -> DataFrame:
    """Interpolated first-order Markov model of the next city, per origin city.

    score(to | from) = (n(from, to) + a * p(to)) / (n(from) + a), where p is
    the overall share of moves into ``to`` and a is ``smoothing``: origins
    with many moves follow their own counts, rare ones fall back to overall
    popularity. The best destination of an origin is one it was seen moving
    to, or else the most popular destination other than itself, so the
    candidates are its observed destinations plus the two most popular
    destinations overall - an exact argmax, not a cap. Rank 1 is the
    prediction; ties go to the destination name.
    """
    keys = ["from_city", "from_country", "to_city", "to_country"]
    pairs = moves.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_moves"))
    dest = pairs.groupBy("to_city", "to_country").agg(F.sum("n_moves").alias("n_to"))
    total = dest.agg(F.sum("n_to").alias("n_all"))
    popular = top_k(dest, [F.desc("n_to"), F.asc("to_city"), F.asc("to_country")], 2).drop("rank")
    origins = pairs.groupBy("from_city", "from_country").agg(F.sum("n_moves").alias("n_from"))
    fallback = (
        origins.crossJoin(F.broadcast(popular.select("to_city", "to_country")))
        .where(~((F.col("to_city") == F.col("from_city")) & (F.col("to_country") == F.col("from_country"))))
        .select(*keys, F.lit(0).cast("bigint").alias("n_moves"))
    )
    cands = (
        pairs.unionByName(fallback)
        .groupBy(*keys)
        .agg(F.max("n_moves").alias("n_moves"))
        .join(origins, ["from_city", "from_country"])
        .join(dest, ["to_city", "to_country"])
        .crossJoin(total)
    )
    a = F.lit(float(smoothing))
    score = (F.col("n_moves") + a * F.col("n_to") / F.col("n_all")) / (F.col("n_from") + a)
    origin = Window.partitionBy("from_city", "from_country")
    return cands.select(
        *keys,
        "n_moves",
        score.alias("probability"),
        F.row_number().over(origin.orderBy(F.desc(score), F.asc("to_city"), F.asc("to_country"))).alias("rank"),
    )


def predict_next_city(model: DataFrame, moves: DataFrame) -> DataFrame:
    """Each move with the model's predicted destination (null for an unseen origin)."""
    top = model.where(F.col("rank") == 1).select(
        "from_city", "from_country", F.col("to_city").alias("pred_city"), F.col("to_country").alias("pred_country")
    )
    return moves.join(top, ["from_city", "from_country"], "left").withColumn(
        "correct",
        F.coalesce((F.col("pred_city") == F.col("to_city")) & (F.col("pred_country") == F.col("to_country")), F.lit(False)),
    )


SMOOTHING_GRID = (0.0, 2.0, 8.0, 32.0, 128.0, 1e9)


def accuracy(model: DataFrame, moves: DataFrame) -> float:
    acc = predict_next_city(model, moves).agg(F.avg(F.col("correct").cast("double")).alias("a")).first()["a"]
    return float(acc) if acc is not None else 0.0


def fit_next_city(moves: DataFrame, time_col: str = "_t", holdout: float = 0.2, grid=SMOOTHING_GRID) -> tuple[DataFrame, float]:
    """Choose the smoothing on the latest ``holdout`` share of ``moves`` by time, then fit on all of them.

    Returns (model, chosen smoothing).
    """
    cut = moves.approxQuantile(time_col, [1 - holdout], 0.001)
    fit = moves.where(F.col(time_col) <= cut[0]) if cut else moves
    check = moves.where(F.col(time_col) > cut[0]) if cut else moves.limit(0)
    best = max(grid, key=lambda a: (accuracy(next_city_model(fit, a), check), a))
    return next_city_model(moves, best), best
