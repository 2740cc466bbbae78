"""Quality rules, license scan, benchmark matches and URL verdicts on small tables."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adplan.llm import decontamination, licenses, quality, url_filter

from .conftest import ODD_TEXTS, prose


def repeated_words(text: str | None) -> int:
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_quality_metrics_equal_brute_force(documents):
    texts = ODD_TEXTS + [f"the {prose(1, 40)}", f"{prose(2, 12)}\n{prose(3, 9)}\n \n{prose(2, 12)}\n\n", f"a#b $5 {prose(4, 30)} <|>" + " the", " ".join(["w"] * 30)]
    docs = documents(texts)
    for r in quality.measure(docs).select("doc.doc_id", "quality.*").collect():
        text = texts[r.doc_id] or ""
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert r.n_words == len(words)
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == repeated_words(text)
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [len(ODD_TEXTS), len(ODD_TEXTS) + 2]


def test_good_texts_in_other_languages_stay(documents):
    russian = "Рано утром рыбаки вышли в море, чтобы вернуться до начала шторма. Волны были высокими, но лодки держались хорошо, и к вечеру все собрались на берегу."
    chinese = "清晨 渔民 出海 希望 在 风暴 到来 之前 返回 港口 海浪 很 高 但是 船只 稳定 傍晚 大家 聚集 在 岸边 一起 吃饭 聊天"
    polish = "Wczesnym rankiem rybacy wypłynęli w morze, żeby zdążyć przed burzą. Fale były wysokie, łodzie jednak trzymały się dobrze; wieczorem wszyscy świętowali wśród przyjaciół."
    docs = documents([russian, chinese, polish, prose(9, 40).replace(" ", "q ")])
    assert sorted(r.doc_id for r in quality.keep_good(docs).collect()) == [0, 1, 2]


def test_license_phrases_and_notices(documents):
    # Invented texts around real license phrases.
    notice = dict((label, text) for label, text in reversed(licenses.TEMPLATES))
    changed = notice["bsd"].replace("binary forms", "any binary forms").replace("permitted", "allowed")
    texts = [*ODD_TEXTS, "Under the MIT-License, or under the mit license.", "Apache License, Version 2.0", "CC BY-NC 4.0", f"{prose(1, 30)} {changed} {prose(2, 30)}", "under the mit", "licensed under the gnu general public license version 3"]
    found: dict = {}
    for r in licenses.find_licenses(documents(texts)).collect():
        found.setdefault(r.doc_id - len(ODD_TEXTS), []).append((r.label, r.exact, r.first_word))
    assert {k: sorted(v) for k, v in found.items()} == {
        0: [("mit", True, 0), ("mit", True, 5)],
        1: [("apache-2", True, 0)],
        2: [("cc-by-nc", True, 0)],
        3: [("bsd", False, 30)],
        5: [("gpl-3", False, 0)],
    }


def test_every_notice_is_named_despite_edits(documents):
    # Invented texts around the notices: each whole, and each long one with a word changed and one added.
    texts, expected = [], []
    for i, (label, notice) in enumerate(licenses.TEMPLATES):
        words = notice.split()
        texts.append(f"{prose(i, 20)} {notice} {prose(i + 50, 20)}")
        expected.append(label)
        if len(words) > 20:
            texts.append(f"{prose(i, 20)} {' '.join([*words[:6], 'indeed', *words[6:-5], 'changed', *words[-4:]])} {prose(i + 50, 20)}")
            expected.append(label)
    found = sorted((r.doc_id, r.label, r.first_word) for r in licenses.find_licenses(documents(texts)).where("not exact").collect())
    assert found == [(i, label, 20) for i, label in enumerate(expected)]


def test_license_report_equals_brute_force(spark, documents, tmp_path):
    # Invented texts; the Kelvin sign and the dotted capital I are no letters from A to Z.
    draw = random.Random(3)
    parts = ["under", "THE", "mit", "License", "apache", "license, version", "2", "cc", "by", "nc", "\u212a", "L\u0130CENSE", "字", "-", "\n"]
    phrases = ["Under the MIT license", "Apache License, Version 2", "CC-BY-NC"]
    texts = ODD_TEXTS + [" ".join(draw.choices(parts + phrases, k=draw.randint(1, 60))) for _ in range(80)]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = licenses.license_report(spark, str(tmp_path))
    assert report.columns == ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    rows = {r.doc_id: r for r in report.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(at, label) for label, phrase in licenses.PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        row = rows[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def plain_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        row, old = [i], row
        for j, t in enumerate(text, 1):
            row.append(min(old[j - 1] + (p != t), old[j] + 1, row[-1] + 1))
    return min(row)


def test_bit_parallel_distance_equals_table():
    draw = random.Random(5)
    for _ in range(300):
        pattern, text = draw.choices(range(4), k=draw.randint(1, 70)), draw.choices(range(4), k=draw.randint(0, 80))
        assert decontamination.edit_distance(pattern, text) == plain_distance(pattern, text)


def test_benchmark_items_are_found_despite_edits(spark, documents):
    item = prose(1, 40)
    words = item.split()
    eight = " ".join(w for i, w in enumerate(words) if i % 5 != 2)  # an eighth word gone from every fifth place
    nine = " ".join(eight.split()[:-1])
    texts = [*ODD_TEXTS, f"{prose(2, 30)} {item.upper()}, {prose(3, 9)}", f"{prose(4, 7)} {eight} {prose(5, 7)}", f"{prose(4, 7)} {nine} {prose(5, 7)}", prose(6, 300), " ".join(words[:20])]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "one"), (11, item)], "item_id long, text string")
    docs = documents(texts)
    n = len(ODD_TEXTS)
    found = {(r.doc_id - n, r.item_id, r.distance) for r in decontamination.find_items(docs, benchmark).collect()}
    assert found == {(0, 7, 0), (0, 11, 0), (1, 7, 8), (1, 11, 8), (ODD_TEXTS.index("one") - n, 10, 0)}
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {n, n + 1}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_short_items_and_scripts_without_spaces(spark, documents):
    # Invented questions; the last text changes one character of the second.
    short, unspaced = "What is two plus two?", "这条河流经过哪几座城市"
    docs = documents([f"so, what is two plus two? {short}", "what is two plus three", f"问题{unspaced}吗", "问题这条河流经过哪三座城市吗"])
    benchmark = spark.createDataFrame([(1, short), (2, unspaced)], "item_id long, text string")
    found = sorted(map(tuple, decontamination.find_items(docs, benchmark).collect()))
    assert [r[:3] for r in found] == [(0, 1, 0), (2, 2, 0), (3, 2, 1)]
    assert found[0][3] == 1
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {0, 1}


def test_names_split_into_likely_words():
    log_words = {"cheap": -5.0, "pills": -5.0, "che": -8.0, "ap": -8.0}
    assert url_filter.split_name("cheappillsq", log_words, -20.0) == ["cheap", "pills", "q"]


@pytest.mark.parametrize(
    ("url", "host", "path", "rule"),
    [
        ("https://WWW.Example.com/en/1?q=/x", "www.example.com", "/en/1", "www.example.com/en/"),
        ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/"),
        ("http://example.com#top", "example.com", "", None),
        ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/"),
        ("no address", "", "", None),
        (None, "", "", None),
        ("x://net/fr/", "net", "/fr/", "net/fr/"),
    ],
)
def test_address_rules(spark, url, host, path, rule):
    df = spark.createDataFrame([(url,)], "url string")
    parts = url_filter.address_parts(F.col("url"))
    row = df.select(parts[0].alias("host"), parts[1].alias("path")).select("*", url_filter.fitting_rule(F.col("host"), F.col("path")).alias("fit")).first()
    assert (row.host, row.path, row.fit and row.fit.rule) == (host, path, rule)


def test_words_of_blocked_hosts_block_others(spark):
    # Invented addresses; only some names hold a listed word.
    good = [f"http://{prose(i, 1)}.example.org/news/{i}" for i in range(60)]
    bad = [f"http://casinowin{i}.example.org/bonus/{i}" for i in range(30)] + ["http://luckywin.example.org/bonus/77"]
    rows = [(i, u, "<p>casino win lucky news</p>", None) for i, u in enumerate([*good, *bad, None, ""])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge(pages, url_filter.fit_addresses(pages)).collect()}
    assert [verdicts[i] for i in range(60)] == ["allow"] * 60
    assert [verdicts[i] for i in range(60, 91)] == ["block"] * 31
    assert verdicts[91] == verdicts[92] == "allow"
    assert url_filter.judge(pages.limit(0), url_filter.fit_addresses(pages.limit(0))).count() == 0


def test_rare_words_keep_their_odds_among_many_others(spark):
    # Invented addresses: 55,000 path words that stand twice each, and one host of listed words.
    good = spark.range(110_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://example.org/w"), F.floor(F.col("id") / 2)).alias("url"))
    bad = spark.createDataFrame([(-1, "http://casino-poker-viagra-porn-xxx-escort-warez-malware/")], "page_id long, url string")
    pages = good.unionByName(bad).withColumn("html", F.lit("<p>news</p>"))
    verdicts = url_filter.judge(pages, url_filter.fit_addresses(pages)).groupBy("verdict").agg(F.count("*"), F.min("page_id")).collect()
    assert sorted(map(tuple, verdicts)) == [("allow", 110_000, 0), ("block", 1, -1)]
