"""URL filter: host and path rules first, then a word model of the address.

Host names run words together. A unigram model splits them by the most likely
sequence of words (Viterbi), and multinomial naive Bayes scores the words of
host and path. Both count every word, however rare; the counts stay in tables
that are joined to the words of the addresses.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.llm.tables import read
from adplan.settings import checkpoint_dir

#: Verdicts for hosts with their subdomains, and path starts; the longest fitting rule wins.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Host words that mark unwanted sites; hosts with one of them teach the word model what to block.
BLOCKED_WORDS = "spam adult ads casino poker betting jackpot lottery pills viagra pharmacy payday porn xxx escort warez torrent malware phishing".split()
#: Letters of the longest words looked for in host names.
MAX_WORD = 24


class AddressModel(NamedTuple):
    """What splitting and scoring need."""

    log_words: DataFrame  #: ``part, log_word``: log frequency of every word in the pages' text
    log_unknown: float
    odds: DataFrame  #: ``word, odds``: log odds of blocking for every word of an address
    prior: float


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z lower-cased, and path; both empty without ``://``."""
    part = lambda i: F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null when none does."""
    cases = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        cases.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*cases)


def split_name(name: str, log_words: dict[str, float], log_unknown: float) -> list[str]:
    """The most likely words that make up a run of letters; unknown letters cost ``log_unknown`` each."""
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1] + log_unknown, end - 1)]
        options += [(best[start] + log_words[name[start:end]], start) for start in range(max(0, end - MAX_WORD), end) if name[start:end] in log_words]
        score, start = max(options)
        best.append(score)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


def word_frequencies(pages: DataFrame) -> tuple[DataFrame, float]:
    """Log frequencies of all words of all pages' text and of the marked words, and that of an unknown letter."""
    checkpoint_dir(pages.sparkSession)
    text = F.lower(F.regexp_replace("html", "(?s)<[^>]*>", " "))
    words = pages.select(F.explode(F.regexp_extract_all(text, F.lit("(\\p{L}+)"), 1)).alias("part")).where(F.length("part").between(2, MAX_WORD))
    marked = pages.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, BLOCKED_WORDS))).alias("part"), F.lit(0).alias("n"))
    counts = words.withColumn("n", F.lit(1)).unionByName(marked).groupBy("part").agg((F.sum("n") + 1).alias("n")).checkpoint()
    total, least = counts.agg(F.sum("n"), F.min("n")).first()
    return counts.select("part", (F.log("n") - math.log(total)).alias("log_word")), math.log(least / total) - 3


def host_words(hosts: DataFrame, log_words: DataFrame, log_unknown: float) -> DataFrame:
    """``host, word``: the words that make up the names in each of the distinct ``hosts``, marked as host words."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [split_name(name, dict(zip(parts, logs, strict=True)), log_unknown) for name, parts, logs in zip(batch["name"], batch["parts"], batch["logs"], strict=True)]
            yield pd.DataFrame({"name": batch["name"], "words": words})

    named = hosts.select("host", F.explode(F.regexp_extract_all("host", F.lit(r"[\p{L}\p{Nl}\p{No}]+"), F.lit(0))).alias("name"))
    starts = named.select("name").distinct().where(F.length("name") > 1).select("name", F.explode(F.sequence(F.lit(1), F.length("name") - 1)).alias("start"))
    longest = F.least(F.lit(MAX_WORD), F.length("name") - F.col("start") + 1)
    parts = starts.select("name", "start", F.explode(F.sequence(F.lit(2), longest)).alias("size")).select("name", F.substring("name", F.col("start"), F.col("size")).alias("part"))
    found = parts.join(log_words, "part").groupBy("name").agg(F.collect_list(F.struct("part", "log_word")).alias("found"))
    known = found.select("name", F.col("found.part").alias("parts"), F.col("found.log_word").alias("logs")).mapInPandas(split, "name string, words array<string>")
    letters = F.regexp_extract_all("name", F.lit("(?s)."), F.lit(0))
    return named.join(known, "name", "left").select("host", F.explode(F.coalesce("words", letters)).alias("word")).select("host", F.concat(F.lit("host:"), "word").alias("word"))


def path_words(path: Column) -> Column:
    """The words of a path, marked as such."""
    return F.transform(F.regexp_extract_all(F.lower(path), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.concat(F.lit("path:"), w))


def _addresses(pages: DataFrame) -> DataFrame:
    host, path = address_parts(pages["url"].cast("string"))
    return pages.select("page_id", host.alias("host"), path.alias("path"))


def fit_addresses(pages: DataFrame) -> AddressModel:
    """Learn word frequencies from the pages' text and word odds from their addresses, all of them."""
    log_words, log_unknown = word_frequencies(pages)
    addresses = _addresses(pages).select("host", "path")
    hosts = host_words(addresses.select("host").distinct(), log_words, log_unknown).checkpoint()
    blocked = hosts.where(F.col("word").isin([f"host:{w}" for w in BLOCKED_WORDS])).select("host", F.lit(True).alias("blocked")).distinct()
    mark = lambda rows: rows.join(blocked, "host", "left").withColumn("blocked", F.coalesce("blocked", F.lit(False)))
    of_hosts = mark(addresses.groupBy("host").agg(F.count("*").alias("n"))).join(hosts, "host").select("blocked", "word", "n")
    of_paths = mark(addresses).select("blocked", F.explode(F.concat(path_words(F.col("path")), F.array(F.lit("")))).alias("word"), F.lit(1).alias("n"))  # "" counts addresses
    sum_if = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    counts = of_hosts.unionByName(of_paths).groupBy("word").agg(sum_if(F.col("blocked")).alias("bad"), sum_if(~F.col("blocked")).alias("good")).checkpoint()
    totals = counts.groupBy((F.col("word") == "").alias("pages")).agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("n")).collect()
    addresses = next((t for t in totals if t["pages"]), {"bad": 0, "good": 0})
    tokens = next((t for t in totals if not t["pages"]), {"bad": 0, "good": 0, "n": 0})
    scale = math.log((tokens["good"] + tokens["n"] + 1) / (tokens["bad"] + tokens["n"] + 1))
    odds = counts.where("word != ''").select("word", (F.log((F.col("bad") + 1) / (F.col("good") + 1)) + scale).alias("odds"))
    return AddressModel(log_words, log_unknown, odds, math.log((addresses["bad"] + 1) / (addresses["good"] + 1)))


def judge(pages: DataFrame, model: AddressModel, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, log_odds`` for every page.

    The rule's verdict holds where one fits, else the word model's: block when
    the log odds are positive. An address without host has only the prior.
    """

    rows = _addresses(pages)
    of_hosts = host_words(rows.select("host").distinct(), model.log_words, model.log_unknown)
    of_paths = rows.select("path").distinct().select("path", F.explode(path_words(F.col("path"))).alias("word"))
    host_odds = of_hosts.join(model.odds, "word").groupBy("host").agg(F.sum("odds").alias("host_odds"))
    path_odds = of_paths.join(model.odds, "word").groupBy("path").agg(F.sum("odds").alias("path_odds"))
    log_odds = F.lit(model.prior) + F.coalesce("host_odds", F.lit(0.0)) + F.coalesce("path_odds", F.lit(0.0))
    scored = rows.join(host_odds, "host", "left").join(path_odds, "path", "left").withColumn("log_odds", log_odds)
    fit = scored.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("fit.verdict", F.when(F.col("log_odds") > 0, "block").otherwise("allow"))
    return fit.select("page_id", "host", "path", "fit.rule", verdict.alias("verdict"), "log_odds")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the address of every page."""
    pages = read(spark, data_dir, "pages")
    return judge(pages, fit_addresses(pages))
