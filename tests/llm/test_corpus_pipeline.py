"""Each stage of the corpus pipeline on documents with nulls, repeated rows and columns named like results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from routewise.llm.storage import read_table


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    """The small documents, with copies, a passage of a benchmark item, and rows without id or text, made up for the test."""
    given = read_table(spark, small_dir, "documents").select("doc_id", "text")
    item = read_table(spark, small_dir, "benchmark").orderBy(F.desc(F.length("text"))).first().text
    plain = " ".join(f"word{k}" for k in range(300))  # made-up text
    rows = [(9001, plain), (9002, plain), (9002, plain), (9003, plain + " end"), (9004, f"{plain[:500]} {item}"), (9005, None), (9006, ""), (None, None), (None, "no id here")]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    return given.union(odd).withColumns({"score": F.lit("x"), "kept": F.lit(1), "class_id": F.lit("y")})


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_returns_some_of_its_documents_unchanged(spark, small_dir, docs, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    found = stage(spark, docs, small_dir)
    assert found.columns == docs.columns
    kept = found.collect()
    assert 0 < len(kept) < docs.count() and {*kept} <= {*docs.collect()}
    ids = [r.doc_id for r in kept]
    if name == "near duplicates":
        assert 9001 in ids and not {9002, 9003} & {*ids}
        assert ids.count(None) == 2
    if name == "benchmark decontamination":
        assert 9004 not in ids and ids.count(9002) == 2 and {9005, 9006, None} <= {*ids}
    assert stage(spark, docs.limit(0), small_dir).count() == 0
