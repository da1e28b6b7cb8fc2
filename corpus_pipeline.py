"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. Its result
is written as Parquet and read again as the next stage's documents, so a stage
that fails is repeated alone. All but the last stage return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import contamination, packing, personal_data, quality, simhash
from linkrank.llm.components import saved
from linkrank.llm.queries import read, tokenizer_file

ROW = "_row"


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with a key of its own, as ids can be
    missing or repeated. It is written, so that all later reads see the same
    keys."""
    key = F.monotonically_increasing_id().alias(ROW)
    return saved(docs.select(key, F.struct("*").alias("doc")), "document-rows")


def _by_key(rows: DataFrame) -> DataFrame:
    """The texts of ``rows`` under their keys, as the operators take them."""
    return rows.select(F.col(ROW).alias("doc_id"), "doc.text")


def _without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents of ``rows`` but those with the given keys, which are
    written first: Spark then knows their size and sends them to the documents
    if they are few."""
    keys = saved(keys.select(F.col("doc_id").alias(ROW)).distinct(), "rejected-rows")
    return rows.join(keys, ROW, "left_anti").select("doc.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rows = _keyed(docs)
    found = quality.quality_rules(rows.select("doc.*"), read(spark, folder, "labels"), judged=_by_key(rows))
    return _without(rows, found.where(~F.col("kept")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest
    id, or any if none has one."""
    rows = _keyed(docs)
    found = simhash.near_duplicates(_by_key(rows), shingle=4, bits=4).select(F.col("doc_id").alias(ROW), "component_id")
    found = saved(found.join(rows.select(ROW, "doc.doc_id"), ROW), "copies")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = found.groupBy("component_id").agg(first.alias(ROW))
    return _without(rows, found.join(kept, ROW, "left_anti").select(F.col(ROW).alias("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of test items."""
    rows = _keyed(docs)
    return _without(rows, contamination.contaminated(_by_key(rows), read(spark, folder, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and secrets replaced in their texts."""
    found = personal_data.redact_personal_data(docs)
    return found.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else found


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
