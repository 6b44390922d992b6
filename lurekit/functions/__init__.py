"""Column functions: cleaners, word tests and label normalisation."""

from lurekit.functions.labels import (
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    label_key,
    label_rule,
    normalize_label,
)
from lurekit.functions.text import (
    STOP_WORDS,
    WS,
    clean_corpus_text,
    clean_scoring_text,
    is_blank,
    is_content_word,
    is_stop_word,
    scoring_words,
    text_length,
    word_count,
    words,
)

__all__ = [
    "NEGATIVE_WORDS",
    "POSITIVE_WORDS",
    "STOP_WORDS",
    "WS",
    "clean_corpus_text",
    "clean_scoring_text",
    "is_blank",
    "is_content_word",
    "is_stop_word",
    "label_key",
    "label_rule",
    "normalize_label",
    "scoring_words",
    "text_length",
    "word_count",
    "words",
]
