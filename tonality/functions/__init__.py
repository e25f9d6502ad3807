"""Column expressions: label parsing, text validity, tokenisers, stop words and n-grams."""

from tonality.functions.labels import (
    NA_MARKERS,
    is_blank,
    is_na_marker,
    label_floor,
    label_rescale,
    null_na_markers,
    parsed_sentiment,
    polarity,
    rejection_reason,
)
from tonality.functions.text import (
    bigrams,
    ngram_terms,
    remove_stop_words,
    tokenize_whitespace,
    tokenize_words,
)

__all__ = [
    "NA_MARKERS", "is_blank", "is_na_marker", "null_na_markers",
    "parsed_sentiment", "polarity", "rejection_reason", "bigrams", "ngram_terms",
    "remove_stop_words", "tokenize_whitespace", "tokenize_words",
]
