"""Label normalisation as a native Spark expression.

Analysts spell classes many ways (``spam``, `` SPAM ``, ``1.0``, ``True``...).
Normalisation turns each raw value into an integer class:

1. a positive word gives 1;
2. a negative word gives 0;
3. a plain ASCII decimal number gives that number truncated toward zero
   (0 when it does not fit in 64 bits);
4. anything else, null included, gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurekit.functions.text import WS

# Words that mean phishing (class 1) and safe (class 0), compared after
# lower-casing and stripping white space.
POSITIVE_WORDS = ["spam", "phishing", "phish", "1", "yes", "true", "y", "positive", "1.0"]
NEGATIVE_WORDS = ["ham", "safe", "legitimate", "0", "no", "false", "n", "negative", "0.0"]

# An ASCII decimal number as Python's float() reads it: optional sign, digits
# with single underscores between digits, optional fraction, optional exponent.
NUMBER = (
    "^[+-]?(\\d+(_\\d+)*(\\.(\\d+(_\\d+)*)?)?|\\.\\d+(_\\d+)*)(e[+-]?\\d+(_\\d+)*)?$"
)

RULE_POSITIVE = "positive_word"
RULE_NEGATIVE = "negative_word"
RULE_NUMBER = "number"
RULE_FALLBACK = "fallback"

_STRIP = f"^[{WS}]+|[{WS}]+$"


def label_key(raw: Column | str) -> Column:
    """The raw label as compared by the rules: lower-cased, Python white space
    stripped from both ends.  Null for null."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.regexp_replace(F.lower(c.cast("string")), _STRIP, "")


def _number_value(key: Column) -> Column:
    # Decimals keep integers exact that a double would round.
    d = F.regexp_replace(key, "_", "").try_cast("decimal(38,18)")
    in_range = (d > F.lit("-9223372036854775809").cast("decimal(38,18)")) & (d < F.lit("9223372036854775808").cast("decimal(38,18)"))
    return F.when(in_range, d.cast("long")).otherwise(F.lit(0).cast("long"))


def label_rule(raw: Column | str) -> Column:
    """Which rule decides the class: positive_word, negative_word, number or fallback."""
    k = label_key(raw)
    return (
        F.when(k.isin(POSITIVE_WORDS), F.lit(RULE_POSITIVE))
        .when(k.isin(NEGATIVE_WORDS), F.lit(RULE_NEGATIVE))
        .when(k.rlike(NUMBER), F.lit(RULE_NUMBER))
        .otherwise(F.lit(RULE_FALLBACK))
    )


def normalize_label(raw: Column | str) -> Column:
    """Integer class of a raw label (long, never null)."""
    k = label_key(raw)
    return (
        F.when(k.isin(POSITIVE_WORDS), F.lit(1).cast("long"))
        .when(k.isin(NEGATIVE_WORDS), F.lit(0).cast("long"))
        .when(k.rlike(NUMBER), _number_value(k))
        .otherwise(F.lit(0).cast("long"))
    )
