"""Small document tables that the tests build."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ne ru ta vo xi ze pu da re".split()


def prose(seed: int, n: int) -> str:
    """Invented text of ``n`` words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def documents(spark, tmp_path_factory):
    """A function that stores texts as a table of documents, with extra columns whose names clash."""

    def build(texts: list[str | None], ids: list[int] | None = None, lang: list[str | None] | None = None):
        rows = [(i, t, x) for i, t, x in zip(ids or range(len(texts)), texts, lang or [None] * len(texts), strict=True)]
        df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        clash = ("words", "doc", "same", "hub", "hits", "starts", "n_words", "quality", "component", "_text", "learns", "chunk", "score")
        df = df.withColumns({name: F.lit(None).cast("string") for name in clash})
        path = str(tmp_path_factory.mktemp("documents") / "t.parquet")
        df.write.parquet(path)
        return spark.read.parquet(path)

    return build


ODD_TEXTS = [None, "", " \n\t ", "one", "É. 字 ok", "same same same same same same", "same same same same same same", "x" * 5000]
