"""Text cleaners and word tests, written as native Spark column expressions.

Every function here maps a ``Column`` to a ``Column`` built from
``pyspark.sql.functions`` only, so it runs inside whole-stage codegen with no
Python on the executors.  The patterns are Java regular expressions.  The
cleaning rules treat as white space the 29 characters Python's
``str.isspace()`` accepts, while Java's ``\\s`` matches only 6, hence the
explicit white-space class below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts, as a Java character-class body:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
# Java looks up single characters below U+0100 in one table, but tries ranges and the
# characters above it one by one, which takes ten times as long on whole texts.
LATIN_WS = "\\t\\n\\x0b\\f\\r\\x1c\\x1d\\x1e\\x1f\\x20\\x{85}\\x{a0}"
WIDE_WS = "\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
WS = LATIN_WS + WIDE_WS

# Patterns start with one character or class, since an alternation is tried out at every character.

# Preparation cleaner (deletes what it matches), applied in this order to texts without WIDE_WS.
CORPUS_LINK = f"[hw](?:(?<=h)ttp|(?<=w)ww)[^{LATIN_WS}]+"
# Text after a '<' without its closing '>' is kept, and is not scanned again.
CORPUS_TAG = "<(?:[^>\\n]*+>|([^>\\n]*+))"
# '@' stays for now: it tells the address tokens.
CORPUS_NON_LETTER = f"[^a-z@{LATIN_WS}]+"
CORPUS_ADDRESS = f"(?<![^{LATIN_WS}])[^@{LATIN_WS}]*+@[^{LATIN_WS}]*+"
# White space other than one plain space.
SPACE_RUN = f"[{LATIN_WS}](?:(?<! )[{LATIN_WS}]*+|[{LATIN_WS}]++)"

# Scoring cleaner (replaces with a space or a marker), applied in this order.
SCORING_TAG = "<[^>]+>"
SCORING_LINK = f"[hw](?:(?<=h)ttps?://|(?<=w)ww\\.)[^{WS}]+"
SCORING_NON_LETTER = "[^a-z]+"
URL_MARKER = " url token "

# Stop words excluded from word counts and word pairs (the list lacks 'this' and
# 'that', so Spark's built-in English list is not a substitute).
STOP_WORDS = (
    "a an the and or but for on at to in is it of with without by from up down off "
    "over under etc i you we they them me him her our my your their his its am are "
    "was were be been being have has had do does did will would could should may "
    "might must shall can yes no so too"
).split()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_corpus_text(text: Column | str, null_text: str = "") -> Column:
    """Preparation cleaner: lower-case, then delete links, tags, address tokens
    and non-letters, leaving a-z words joined by single spaces.

    Null becomes ``null_text`` (empty by default) before cleaning.
    """
    t = F.lower(F.coalesce(_col(text).cast("string"), F.lit(null_text)))
    t = F.when(F.octet_length(t) == F.length(t), t).otherwise(F.regexp_replace(t, f"[\\x{{1680}}-\\x{{3000}}&&[{WIDE_WS}]]", " "))
    t = F.regexp_replace(t, CORPUS_LINK, "")
    t = F.regexp_replace(t, CORPUS_TAG, "$1")
    t = F.regexp_replace(t, CORPUS_NON_LETTER, "")
    t = F.regexp_replace(t, CORPUS_ADDRESS, "")
    return F.trim(F.regexp_replace(t, SPACE_RUN, " "))


def _marked_links(text: Column | str) -> Column:
    """The lower-case text with tags replaced by a space and links by their marker."""
    t = F.lower(_col(text))
    # No tag can close after the last '>', so the rest need not be searched.
    rest = F.substring_index(t, ">", -1)
    t = F.concat(F.regexp_replace(F.left(t, F.length(t) - F.length(rest)), SCORING_TAG, " "), rest)
    return F.regexp_replace(t, SCORING_LINK, URL_MARKER)


def clean_scoring_text(text: Column | str) -> Column:
    """Scoring cleaner: lower-case, replace tags by a space and links by the
    ``url token`` marker, keep only a-z words.  Address words survive.

    Null stays null.
    """
    return F.trim(F.regexp_replace(_marked_links(text), SCORING_NON_LETTER, " "))


def scoring_words(text: Column | str) -> Column:
    """The words of the scoring-cleaned text, split off without building that text; empty for null."""
    return F.array_remove(F.split(F.coalesce(_marked_links(text), F.lit("")), SCORING_NON_LETTER), "")


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only Python white space; null for null."""
    return ~_col(text).rlike(f"[^{WS}]")


def text_length(cleaned: Column | str) -> Column:
    """Characters of a cleaned text."""
    return F.length(_col(cleaned)).cast("long")


def word_count(cleaned: Column | str) -> Column:
    """Space-separated words of a cleaned text; 0 when it is empty."""
    c = _col(cleaned)
    return F.when(c == "", F.lit(0)).otherwise(F.size(F.split(c, " "))).cast("long")


def words(cleaned: Column | str) -> Column:
    """The words of a cleaned text as an array; empty for an empty text."""
    c = _col(cleaned)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def is_stop_word(word: Column | str) -> Column:
    return _col(word).isin(STOP_WORDS)


def is_content_word(word: Column | str) -> Column:
    """Longer than two characters and not a stop word."""
    w = _col(word)
    return (F.length(w) > 2) & ~w.isin(STOP_WORDS)
