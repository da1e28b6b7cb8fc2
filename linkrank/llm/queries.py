"""Named jobs over a folder of corpus tables.

Each takes ``(spark, folder)`` and applies one operator, with the parameters
used in production, to a whole table. Tokenizer files come from the folder in
the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    contamination,
    language,
    line_dedup,
    packing,
    personal_data,
    perspectives,
    quality,
    repetition,
    simhash,
    token_index,
    toxicity,
    url_rules,
    whitening,
)
from linkrank.session import scratch_path

# Host, path and verdict of the URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def indexed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token index of all documents, then describe each document
    from the index files: its place, length and checksum."""
    path = scratch_path(spark, "token-index")
    token_index.write_token_index(read(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_index.document_digests(token_index.read_token_index(spark, path))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it
    belongs to."""
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle=4, bits=4)


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, retold from the side of each participant."""
    return perspectives.rotate_perspectives(read(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a test item, with the item."""
    return contamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether to keep it."""
    return quality.quality_rules(read(spark, folder, "documents"), read(spark, folder, "labels"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in each document."""
    return personal_data.find_personal_data(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three of four folds."""
    return language.identify_held_out(read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    docs = read(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048, with_ids=False)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from three of four folds."""
    return toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host STRING, path STRING, verdict STRING")
    return url_rules.judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in ``docs`` (doc_id, text): how many each document
    has, the one with the most periods, and checksums of all runs and of the
    text without their repeats."""
    found = repetition.collapse_runs(docs, shortest=24, times=3)
    more = "b.length * a.period - a.length * b.period"
    order = f"(a, b) -> CAST(signum(CASE WHEN {more} <> 0 THEN {more} WHEN a.start <> b.start THEN a.start - b.start ELSE a.period - b.period END) AS INT)"
    most = F.get(F.expr(f"array_sort(runs, {order})"), 0)
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def lines_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that at least 10 documents share: how
    many it had and lost, and a checksum of the rest."""
    found = line_dedup.drop_repeated_lines(read(spark, folder, "documents"), documents=10, letters=1)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(vectors: DataFrame) -> DataFrame:
    """The first 32 whitened coordinates of each integer vector in ``vectors``
    (vec_id, vector), with how the fit went and the vector's exact distance
    from the mean."""
    fitted = whitening.fit_whitening(vectors, components=32)
    if fitted is None:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id BIGINT, component INT, n BIGINT, deviation BIGINT, whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
        )
    found = whitening.whiten(vectors, fitted, "vec_id")
    return found.select(
        "vec_id", whitening.squared_deviation(F.col("vector"), fitted).alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fitted.explained.tolist()).cast("array<double>"), F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
