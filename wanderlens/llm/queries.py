"""Jobs over a folder of text tables, each a function ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wanderlens.llm import language, licenses, mixing, packing, personal, quality, resampling, search, simhash, toxicity, whitening


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """CRC-32 of the document id as text, modulo ``divisor``: splits off documents for measuring a model."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans as text."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", personal.personal_spans_column("text").alias("spans"))
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.base and s.kind = '{k}')))").alias(f"n_{k}") for k in personal.BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.expr(written.format("filter(spans, s -> s.base)")), 256).alias("base_sha256"),
        F.expr(written.format("spans")).alias("spans"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings, by integer inner product, of every 50th one."""
    whole = F.expr(
        "case when not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
        " then transform(embedding, x -> floor(256 * double(x))) end"
    )
    vectors = table(spark, folder, "embeddings").select("vec_id", whole.alias("vector"))
    found = search.top_matches(vectors, vectors.where("vec_id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; the model never sees the held-out third."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_column(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and the sentences behind it; the model never sees the held-out fifth."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(id_remainder(5) == 0, F.lit(False))
    model = toxicity.fit(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_column(model, "text").alias("found"))
    predicted = F.when(F.col("found.score") >= 0.5, 1).otherwise(0)
    return found.select("doc_id", "held_out", "found.score", predicted.alias("predicted"), "found.sentences")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from rules alone."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", quality.quality_column(quality.fit(docs), "text").alias("score"))
    return found.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_groups(table(spark, folder, "documents"), words=4, radius=4)
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in an order that follows the sources' target weights throughout."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_positions(docs, "mix").select("doc_id", "source", "mix.position", "mix.block", "mix.before")


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark texts; the others have no rank."""
    found = resampling.importance_ranks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings, in 64ths, on their 32 main components with equal variance; with each vector's distance from the mean."""
    vectors = whitening.usable(table(spark, folder, "embeddings"), "embedding")
    vectors = vectors.select("vec_id", F.expr("transform(embedding, x -> floor(64 * double(x)) + 1000000)").alias("x"))
    model = whitening.fit(vectors, "x")
    sums = F.lit([int(s) for s in model.sums]).cast("array<bigint>")
    # n times the vector, less the sums, in exact integers; null beyond 64 bits.
    square = "aggregate(zip_with(x, sums, (a, s) -> try_subtract(try_multiply(n, a), s)), 0L, (t, y) -> try_add(t, try_multiply(y, y)))"
    known = vectors.withColumn("n", F.lit(model.n).cast("bigint")).withColumn("sums", sums)
    rows = whitening.whitened(known.select("vec_id", "x", "n", F.expr(square).alias("deviation")), model, "x", "whitened")
    share = F.lit(model.explained.tolist()).cast("array<double>")
    return rows.select("vec_id", "n", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.get(share, F.col("at")).alias("explained"),
        F.lit(model.error).alias("identity_error"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes, and where the short phrases for them stand."""
    found = licenses.license_labels(table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.col("places").alias("n_base"),
        F.col("first").alias("first_word"),
        F.col("last").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("likeness").alias("score"),
    )
