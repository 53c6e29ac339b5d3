"""Every stage carries columns along, whatever their names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from varzea.llm.tables import read_table

NAMES = ("changed", "edited", "copies", "copy", "row_key", "row", "spans", "component_id", "score")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_other_columns(spark, tiny, name, stage):
    plain = read_table(spark, tiny, "documents").drop("n_chars")
    docs = plain.select("*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in NAMES])
    out = stage(spark, docs, tiny)
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in NAMES)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_accept_empty_tables_and_rows(spark, tiny, name, stage):
    docs = read_table(spark, tiny, "documents")
    assert stage(spark, docs.limit(0), tiny).collect() == []
    odd = spark.createDataFrame([(1, None, "x"), (None, "", None), (None, None, None), (1, None, "x")], "doc_id long, text string, source string")
    kept = {(r.doc_id, r.text, r.source) for r in stage(spark, odd, tiny).collect()}
    assert kept == (set() if name == "source mix" else {(1, None, "x"), (None, "", None), (None, None, None)})
