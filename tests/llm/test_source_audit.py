"""The source audit against a plain count over all terms."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from adplan.llm import source_audit

from .conftest import ODD_TEXTS, prose


def by_brute_force(rows: list[tuple]) -> set:
    uses, documents = {}, {}
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        uses.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(set(terms))
    found = set()
    differ = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in uses.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[x] for x in kept) + 2 * len(kept)) for t in kept}
        own, whole = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum(differ(p[t], own[s][t]) for t in kept), s.encode()) for s in sources if s != source]
            terms = [(-differ(p[t], whole[t]), t.encode()) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                found |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return found


def table(spark, rows: list[tuple]):
    df = spark.createDataFrame(rows, "text string, lang string, source string")
    return df.withColumns({c: F.lit("x") for c in ("n", "term", "part", "p", "total", "docs", "block")})


def test_equals_a_plain_count(spark, monkeypatch):
    texts = [prose(i % 9, 40 + i) + " Éa ÉA straße" * (i % 3) for i in range(120)] + ODD_TEXTS * 3
    rows = [(t, ("en", "fr", None)[i % 3], ("a", "b", "é", None, "B")[i % 5]) for i, t in enumerate(texts)]
    rows += [("rare words only", "xx", "a"), (None, "xx", "b"), ("alone", "yy", None)]
    want = by_brute_force(rows)
    assert set(map(tuple, source_audit.audit(table(spark, rows)).collect())) == want
    # More tasks, and sources in several blocks.
    monkeypatch.setattr(source_audit, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(source_audit, "SOURCE_BLOCK", 2)
    monkeypatch.setattr(source_audit, "FLUSH_TERMS", 30)
    got = source_audit.audit(table(spark, rows)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_empty_table(spark):
    assert source_audit.audit(table(spark, [("x", "en", "a")]).where("text = 'y'")).count() == 0
