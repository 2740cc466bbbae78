"""Quality rules: a table of thresholds compiled into one projection of native expressions."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adplan.llm.tables import read

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when a text holds it twice.
WINDOW = 8
#: Frequent function words of English, French, German, Spanish, Italian, Portuguese, Dutch and Indonesian.
STOP_WORDS = (
    "the of and to in is that for with this on are was by it be as at or an "
    "le la les des et en un une du que est pour dans qui sur au par pas "
    "der die das und zu den von mit ist nicht ein eine auf im dem sich "
    "el los las y del se por con una para es al lo como más "
    "il di che è non sono della o os um uma não com do da em "
    "het een van dat niet zijn op te yang dan dengan untuk ini itu"
).split()


class Rule(NamedTuple):
    """A text passes when ``low <= metric <= high`` or the metric is null; an open side is None."""

    metric: str
    low: float | None
    high: float | None


#: Least length, and most repeated words: a text that breaks one of these fails outright.
BASE_RULES = (Rule("n_words", 20, None), Rule("repeat_percent", None, 30))
#: Of a text's word bytes, the share beyond one a character from which it is in none of those languages.
#: French has about 4 in 100; Polish, Turkish and all other scripts have more than this.
OTHER_LANGUAGE = 0.05
#: Ratios that prose keeps in any language.
RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbol_ratio", None, 0.25),
    Rule("n_stop_words", 1, None),
    Rule("dup_line_ratio", None, 0.5),
)


def passes(rules: tuple[Rule, ...], metrics: dict[str, Column]) -> Column:
    """One boolean expression for a table of rules."""
    checks = [F.lit(True)]
    for rule in rules:
        if rule.low is not None:
            checks.append(F.coalesce(metrics[rule.metric] >= rule.low, F.lit(True)))
        if rule.high is not None:
            checks.append(F.coalesce(metrics[rule.metric] <= rule.high, F.lit(True)))
    return reduce(and_, checks)


def _count_bytes(text: Column, characters: str) -> Column:
    """How often the given ASCII characters occur."""
    return reduce(lambda a, b: a + b, [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters])


def measure(docs: DataFrame) -> DataFrame:
    """Append the struct ``quality`` with every metric and the verdicts ``base_failed`` and ``kept``.

    A null or empty text has no words and fails. All other columns, whatever
    their names, stay as they are; repeated rows are judged alike.
    """
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    rows = rows.withColumn("words", F.array_remove(F.split(text, WHITE_SPACE), ""))
    rows = rows.withColumn("lines", F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")))
    windows = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
    )
    rows = rows.withColumn("windows", F.when(F.size("words") >= WINDOW, windows).otherwise(F.array().cast("array<bigint>")))
    # Only texts that repeat a window need its places: sort the windows and keep equal neighbours.
    sorted_windows = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    rows = rows.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), sorted_windows))
    same = lambda x, i: (F.get("ordered", i - 1)["h"] == x["h"]) | (F.get("ordered", i + 1)["h"] == x["h"])
    rows = rows.withColumn("places", F.sort_array(F.transform(F.filter("ordered", lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"])))
    covered = F.transform("places", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - at, F.lit(WINDOW))))
    count = {
        "n_words": F.size("words").cast("long"),
        "word_chars": (F.char_length(text) - _count_bytes(text, " \t\n\x0b\x0c\r")).cast("long"),
        "n_symbols": _count_bytes(text, SYMBOLS).cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"),
        "n_lines": F.size("lines"),
        "extra_bytes": F.octet_length(text) - F.char_length(text),
        "n_stop_words": F.size(F.array_intersect(F.array(*map(F.lit, STOP_WORDS)), "words")),
    }
    rows = rows.select("doc", F.struct(*[c.alias(k) for k, c in count.items()]).alias("n"))
    n = {k: F.col(f"n.{k}") for k in count}
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    # Word lengths and stop words tell nothing about languages written otherwise.
    covered_language = n["extra_bytes"] <= OTHER_LANGUAGE * n["word_chars"]
    metrics = n | {
        "repeat_percent": ratio(100 * n["n_repeat_words"], n["n_words"]),
        "mean_word_chars": F.when(covered_language, ratio(n["word_chars"], n["n_words"])),
        "n_stop_words": F.when(covered_language, n["n_stop_words"]),
        "symbol_ratio": ratio(n["n_symbols"], n["n_words"]),
        "dup_line_ratio": ratio(n["n_dup_lines"], n["n_lines"]),
    }
    base = passes(BASE_RULES, metrics)
    # A row number, always true here, keeps the optimizer from moving a filter on the
    # verdict below these steps, which would repeat each step's expression at every use.
    here = F.monotonically_increasing_id() >= 0
    verdicts = [(~base).alias("base_failed"), (base & passes(RULES, metrics) & here).alias("kept")]
    return rows.select("doc", F.struct(*[c.alias(k) for k, c in metrics.items()], *verdicts).alias("quality"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns only."""
    return measure(docs).where("quality.kept").select("doc.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics and verdicts of every document."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "mean_word_chars", "symbol_ratio", "n_stop_words", "dup_line_ratio"]
    return measure(read(spark, data_dir, "documents").select("doc_id", "text")).select("doc.doc_id", *[f"quality.{c}" for c in columns])
