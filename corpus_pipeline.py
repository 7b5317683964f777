"""A training corpus from raw documents: good ones, one of each kind, without personal data, mixed and tokenised.

Each stage takes ``(spark, docs, tables_dir)``; what it returns is written as Parquet and
read again as the next stage's documents. All but the last return the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm import byte_pairs, mixing, near_texts, personal_data, quality
from quaywise.llm.shared import saved


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str, least: float = 0.3) -> DataFrame:
    """Documents that the quality classifier, trained on all labels, does not reject.

    A NULL text is scored as an empty one. Rows repeated under one id go together; a row without an id stays.
    """
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    poor = quality.score_quality(docs, quality.fit_quality(docs, labels)).where(F.col("score") < least)
    return docs.join(saved(poor.select("doc_id"), "poor"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates.

    Of rows repeated under one id with the same text one stays. Texts without a word and rows without an id all stay.
    """
    linked = saved(near_texts.link_texts(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("n")), "duplicates")
    kept = docs.join(linked.where("doc_id != component_id"), "doc_id", "left_anti")
    repeated = linked.where("n > 1 and doc_id = component_id")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; each row is handled by itself, and a NULL text stays NULL."""
    found = personal_data.find_personal_data(docs.select("text", F.struct("*").alias("document")), keep=("document",))
    text = personal_data.redact(F.col("document.text"), F.col("spans"))
    redacted = found.select(F.col("document").withField("text", text).alias("document")).select("document.*")
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each row as often as the mix of sources takes it, at most twice; NULL is a source like any other."""
    return mixing.take_documents(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and checksums of each row's byte-pair ids, decoded again as proof; a NULL text has none."""
    return byte_pairs.token_digests(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), f"stage-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
