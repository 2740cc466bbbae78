"""Corrections of misspelled keywords."""

from __future__ import annotations

import random

from adplan.operators.spelling import nearest_spellings
from adplan.plans import spelling
from adplan.settings import output_dir, source_tag
from adplan.sources.versions import live_version


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_spellings_equal_comparing_all_pairs(spark):
    draw = random.Random(5)
    word = lambda n: "".join(draw.choice("ab c") for _ in range(n))
    # Invented keywords: short ones of few letters, and long ones that share both ends.
    known = {word(n) for n in range(2, 12) for _ in range(12)} | {"x" * 30 + word(9) + "y" * 30 for _ in range(20)} | {"", "z" * 500}
    asked = set()
    for text in sorted(known):
        for edits in range(4):
            letters = list(text)
            for _ in range(edits):
                at = draw.randrange(len(letters) + 1)
                letters[at : at + draw.randrange(2)] = draw.choice(["", "a", "q"])
            asked.add("".join(letters))
    asked -= known
    reach = {t: draw.randrange(3) for t in known}
    want = {}
    for a in asked:
        near = [(edit_distance(a, b), -reach[b], b) for b in known if abs(len(a) - len(b)) <= 2]
        near = [x for x in near if x[0] <= min(2, len(a) // 4)]
        if near:
            want[a] = min(near)
    got = nearest_spellings(spark.createDataFrame([(a,) for a in asked], "tactic string"), spark.createDataFrame(list(reach.items()), "tactic string, user_reach bigint"))
    assert {r["tactic"]: (r["distance"], -r["user_reach"], r["correction"]) for r in got.collect()} == want
    assert {d for d, _, _ in want.values()} == {1, 2} and any(len(a) > 60 for a in want)


def test_corrected_pairs_are_stored_once(spark, tmp_path):
    # Invented setups: "piza burger" is a misspelling that one line item uses beside the right keyword.
    setups = [("a", ["pizza burger", "piza burger"]), ("b", ["piza burger", "bgas"]), ("c", ["bags"])]
    rows = [(i, 1, "food", words) for i, words in setups]
    df = spark.createDataFrame(rows, "line_item_id string, advertiser_id bigint, camp_category string, keywords array<string>")
    df.selectExpr("*", "timestamp'2025-01-01' as setup_at").write.parquet(str(tmp_path / "kw_targeting.parquet"))
    reach = spark.createDataFrame([("pizza burger", 50), ("bags", 9)], "keywords string, user_reach bigint")
    reach.selectExpr("*", "timestamp'2025-01-01' as measured_at").write.parquet(str(tmp_path / "kw_reach.parquet"))
    got = [tuple(r) for r in spelling.correct_keywords(spark, str(tmp_path)).collect()]
    assert got == [("piza burger", "pizza burger", 1, 50, 2)]
    pairs = spark.read.parquet(live_version(spark, output_dir(spark, "corrected_interactions", source_tag(str(tmp_path)))))
    assert sorted((r["line_item_id"], r["tactic"]) for r in pairs.collect()) == [("a", "pizza burger"), ("b", "bgas"), ("b", "pizza burger"), ("c", "bags")]
