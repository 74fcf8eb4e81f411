"""Text expressions: whitespace normalization and the word tokenizer.

The tokenizer rule: lowercase with the full Unicode mapping, cut the text into
maximal runs of Unicode letters, Unicode numbers and underscore, and keep, in
order and with repeats, the runs made only of ASCII a-z. So ``well-known``
gives ``well`` and ``known``, ``king's`` gives ``king`` and ``s``, while
``r2d2``, ``snake_case``, ``x²`` and accented words give nothing. Regex word
boundaries are avoided on purpose: engines disagree on them next to combining
marks, superscripts and characters outside the Basic Multilingual Plane.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of Unicode letters, Unicode numbers and underscore.
WORD_RUN_PATTERN = r"[\p{L}\p{N}_]+"
# A run that is kept as a word.
ASCII_WORD_PATTERN = r"^[a-z]+$"
# Whitespace collapsed by normalization: U+0009..U+000D, U+001C..U+001F, U+0085
# and every Unicode space, line or paragraph separator (this includes U+00A0).
WHITESPACE_RUN_PATTERN = r"[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_runs(text: Column | str) -> Column:
    """All maximal letter/number/underscore runs of the lowercased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_RUN_PATTERN), 0)


def is_ascii_word(word: Column) -> Column:
    return word.rlike(ASCII_WORD_PATTERN)


def ascii_words(text: Column | str) -> Column:
    """Ordered words of the text, repeats kept; null text gives null."""
    return F.filter(word_runs(text), is_ascii_word)


def without_stop_words(words: Column, stop_words: list[str]) -> Column:
    """Drop stop words from a word array, keeping order and repeats."""
    if not stop_words:
        return words
    return F.filter(words, lambda w: ~w.isin(stop_words))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each whitespace run to one space, then lowercase; no trimming."""
    return F.lower(F.regexp_replace(_col(text), WHITESPACE_RUN_PATTERN, " "))
