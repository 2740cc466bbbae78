"""The corpus pipeline from raw documents to tokens, on texts made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

from .conftest import ODD_TEXTS, prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of vocabularies")

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def store(spark, folder, texts: list, benchmark: list) -> str:
    rows = [(i, t, None, None, len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS).withColumns({c: F.lit("x") for c in ("words", "quality", "same", "component_id", "part")})
    docs.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(i, t) for i, t in enumerate(benchmark)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def with_stop_word(seed: int, n: int) -> str:
    return f"The {prose(seed, n)}"


def test_documents_become_tokens(spark, tmp_path):
    passage, item, copied = prose(71, 60), prose(72, 20), with_stop_word(73, 90)
    texts = [
        *ODD_TEXTS,
        copied,  # 8: stays, as the first of its group
        copied,
        copied.replace(" ", "  ") + " end",
        f"{with_stop_word(74, 100)} {passage}",  # 11: keeps the passage
        f"{passage} {with_stop_word(75, 100)}",  # 12: loses it
        f"{with_stop_word(76, 60)} {item} {prose(77, 30)}",  # holds an item of the benchmark
        "# $ % & | < > " * 10,
    ]
    data_dir = store(spark, tmp_path, texts, [item, None, ""])
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, data_dir).collect()}
    assert sorted(rows) == [8, 11, 12]
    decoded = {i: next(v for k, v in r.asDict().items() if k != "doc_id" and isinstance(v, (str, bytes)) and len(v) > 50) for i, r in rows.items()}
    plain = lambda v: v.decode() if isinstance(v, (bytes, bytearray)) else v
    assert plain(decoded[8]) == copied and plain(decoded[11]) == texts[11]
    assert plain(decoded[12]).split() == with_stop_word(75, 100).split()


def test_each_stage_takes_an_empty_table(spark, tmp_path):
    data_dir = store(spark, tmp_path, [None], [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where("doc_id < 0")
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, data_dir)
        assert found.count() == 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert found.columns == docs.columns, name
