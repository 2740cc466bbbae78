"""Keyword cleaning, character by character."""

from __future__ import annotations

import string

from adplan.functions.text import clean_keyword


def test_cleaning_keeps_only_letters_digits_and_quotes(spark):
    kept = {*string.ascii_letters, *string.digits, "'", '"'}
    # All of the first 600 code points but the tab, which ends the keyword, and some beyond.
    characters = [c for c in map(chr, [*range(600), 0x212A, 0xFFFD, 0x1F355, 0x10FFFF]) if c != "\t"]
    rows = spark.createDataFrame([(c, f"a{c}b") for c in characters], "c string, keyword string")
    found = {r.c: r.tactic for r in rows.select("c", clean_keyword("keyword").alias("tactic")).collect()}
    assert found == {c: f"a{c.lower() if c in kept else ' '}b" for c in characters}
