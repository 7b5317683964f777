"""Every operator gives each row a defined result, whatever the rows hold, and takes an empty table."""

from __future__ import annotations

import os

import pytest
from odd_rows import odd_documents
from pyspark.sql import functions as F

from quaywise.llm import byte_pairs, language, mixing, near_texts, outliers, personal_data, quality, sharding, token_files


def token_round_trip(docs):
    import uuid

    from quaywise.session import shared_work_dir
    path = f"{shared_work_dir(docs.sparkSession)}/tests/{uuid.uuid4().hex}"
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    return token_files.read_tokens(docs.sparkSession, path)


OPERATORS = {
    "quality": lambda docs: quality.score_quality(docs, quality.fit_quality(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")))),
    "mixing": mixing.mix,
    "language": lambda docs: language.identify(docs, language.fit_languages(docs)),
    "byte pairs": byte_pairs.token_digests,
    "token files": token_round_trip,
    "outliers": outliers.judge,
    "personal data": personal_data.find_personal_data,
    "shards": lambda docs: sharding.into_shards(docs, 3),
    "near texts": near_texts.link_texts,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(spark, name):
    docs = odd_documents(spark)
    got = sorted((r[0] is not None, r[0]) for r in OPERATORS[name](docs).select("doc_id").collect())
    assert got == sorted((r[0] is not None, r[0]) for r in docs.select("doc_id").collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(spark, name):
    assert OPERATORS[name](odd_documents(spark, [])).collect() == []
