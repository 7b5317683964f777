"""The pipeline's stages over a small table, each on what the one before kept, and over odd and empty ones."""

from collections import Counter

import pytest
from odd_rows import odd_documents
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        done = corpus_pipeline.saved(stage(spark, docs, odd), "stage-test")
        counts.append(done.count())
        if name != "tokens":
            assert done.columns == docs.columns
        docs = done
    assert 1000 > counts[0] > counts[1] == counts[2] and counts[3] == counts[4] > counts[2]


@pytest.fixture(scope="module")
def clashing(spark):
    """Odd rows, some repeated, with columns named like those the stages work with."""
    names = ["spans", "strict", "candidates", "copies", "cell", "document", "component_id", "n", "_copy", "rank"]
    return corpus_pipeline.saved(odd_documents(spark).withColumns({name: F.lit("mine") for name in names}), "clashing")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_takes_odd_rows(spark, odd, clashing, name, stage):
    before, done = Counter(r.doc_id for r in clashing.collect()), stage(spark, clashing, odd)
    after = Counter(r.doc_id for r in done.collect())
    if name == "quality":
        assert after[None] == 1 and not after - before
    elif name == "near_duplicates":
        assert after == Counter([None, 0, 1, 2, 3, 4, 5, 6, 8, 9])
    elif name == "mixing":
        assert after[None] and all(n <= 2 * before[i] for i, n in after.items())
    else:
        assert after == before
    if name != "tokens":
        assert done.columns == clashing.columns and {r.copies for r in done.collect()} == {"mine"}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_every_stage_takes_an_empty_table(spark, odd, name, stage):
    assert stage(spark, odd_documents(spark, []), odd).collect() == []
