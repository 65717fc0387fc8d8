"""Words that set one group of texts apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEST = 10


def distinctive_tokens(texts: DataFrame, group: str, best: int = BEST) -> DataFrame:
    """The ``best`` tokens per group by log-likelihood ratio: (group, rank, token, n_texts, score).

    ``texts`` has a row per text with its group and an array ``tokens``; repeats
    within a text count once. Each token and group gives four counts of texts:
    in the group or elsewhere, with the token or without. The score is twice
    the sum of observed counts times the logarithm of observed over expected.
    Only tokens commoner in the group than overall compete; ties go to the
    lower token.
    """
    held = texts.select(group, F.explode(F.array_distinct("tokens")).alias("token"))
    here = held.groupBy(group, "token").agg(F.count(F.lit(1)).alias("n_texts"))
    everywhere = here.groupBy("token").agg(F.sum("n_texts").alias("n_token"))
    sizes = texts.groupBy(group).agg(F.count(F.lit(1)).alias("n_group"))
    total = sizes.agg(F.sum("n_group").alias("n_all"))
    counts = here.join(everywhere, "token").join(sizes, group).crossJoin(total)  # the total is a single row
    counts = counts.where(F.col("n_texts") * F.col("n_all") > F.col("n_token") * F.col("n_group"))

    def part(observed: str, row: str, column: str) -> str:
        return f"if({observed} = 0, 0D, ({observed}) * ln(({observed}) * double(n_all) / (double({row}) * ({column}))))"

    without, elsewhere = "(n_all - n_token)", "(n_all - n_group)"
    score = " + ".join(
        [
            part("n_texts", "n_token", "n_group"),
            part("(n_token - n_texts)", "n_token", elsewhere),
            part("(n_group - n_texts)", without, "n_group"),
            part("(n_all - n_token - n_group + n_texts)", without, elsewhere),
        ]
    )
    scored = counts.withColumn("score", F.expr(f"2 * ({score})"))
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("score"), "token"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= best).select(group, "rank", "token", "n_texts", "score")
