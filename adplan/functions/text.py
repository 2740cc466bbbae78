"""Keyword cleaning as native column expressions.

A raw keyword is cleaned into the *tactic* text used for training, reach and
exclusion. The steps, in order:

1. keep the text before the first tab, which drops a trailing match type such
   as ``"pizza\\tbroad"``;
2. blank every character whose code point is outside 33..125;
3. blank ASCII punctuation other than the apostrophe and the double quote;
4. lower-case and strip spaces at both ends.

Steps 2 and 3 together keep only ASCII letters, digits, apostrophes and double
quotes, so they run as one regular expression inside whole-stage codegen.
Inner runs of spaces are kept and the result may be empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes of the cleaning steps (Java regex syntax; each match is
# one code point, so an emoji becomes one space).
NON_PRINTABLE_ASCII = r"[^\x21-\x7D]"
# ASCII punctuation except ' and ": !#$%&()*+,-./:;<=>?@[\]^_`{|}~
PUNCTUATION = r"[\x21\x23-\x26\x28-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"
# Newline plus ASCII punctuation except ' and .: !"#$%&()*+,-/:;<=>?@[\]^_`{|}~
PUNCTUATION_KEEP_DOTS = r"[\x0A\x21-\x26\x28-\x2D\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"
# Steps 2 and 3 fused: everything but letters, digits, ' and ". Java matches these
# ranges some four times faster than the negated class of what is kept.
NOT_TACTIC_CHAR = r"[\x00-\x21\x23-\x26\x28-\x2F\x3A-\x40\x5B-\x60\x7B-\x{10FFFF}]"
# White space stripped by lower_trim.
EDGE_WHITESPACE = r"\A[ \t\n\r]+|[ \t\n\r]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_tab_field(c: Column | str) -> Column:
    """Text before the first tab; the whole string when it has none."""
    return F.substring_index(_col(c), "\t", 1)


def blank_non_ascii(c: Column | str) -> Column:
    """Each code point below 33 or above 125 becomes one space."""
    return F.regexp_replace(_col(c), NON_PRINTABLE_ASCII, " ")


def blank_punctuation(c: Column | str) -> Column:
    """Each ASCII punctuation mark other than ' and " becomes one space."""
    return F.regexp_replace(_col(c), PUNCTUATION, " ")


def blank_punctuation_keep_dots(c: Column | str) -> Column:
    """Like blank_punctuation, but keeps dots and also blanks " and newlines."""
    return F.regexp_replace(_col(c), PUNCTUATION_KEEP_DOTS, " ")


def lower_trim(c: Column | str) -> Column:
    """Lower-case each character by itself, then strip spaces, tabs, newlines and carriage returns at both ends.

    Sigma and dotted I are mapped first: ``lower`` makes the one depend on its
    place in the word and turns the other into two characters.
    """
    return F.regexp_replace(F.lower(F.translate(_col(c), "\u03a3\u0130", "\u03c3i")), EDGE_WHITESPACE, "")


def clean_keyword(c: Column | str) -> Column:
    """The tactic text of a raw keyword; null stays null."""
    kept = F.regexp_replace(first_tab_field(c), NOT_TACTIC_CHAR, " ")
    return F.trim(F.lower(kept))
