"""Helpers the corpus operators share: reading documents, saving intermediate tables, splits and samples."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.session import shared_work_dir

# A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


@contextmanager
def short_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Arrow batches of at most ``rows`` rows for the jobs run inside: whole texts are long rows, and an
    executor holds several batches at once, in the JVM and in its Python workers."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def saved(df: DataFrame, name: str, partitions: list[str] | None = None) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder and read back.

    Cuts the lineage: later steps, and stages rerun after an executor is lost, read
    the files instead of computing the rows again.
    """
    path = f"{shared_work_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    with short_batches(df.sparkSession):
        df.write.parquet(path, partitionBy=partitions)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of the documents that no model may learn from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, those with the smallest hash of ``key``: random, and the same in every run."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)
