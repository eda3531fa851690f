"""Document-level statistics that distinguish prose from spam, lists and noise in any language."""

from __future__ import annotations

import operator
import unicodedata
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from loanscape.llm.columns import make_row_udf
from loanscape.llm.stop_words import STOP_WORDS

_LOWER, _UPPER, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(6)
# Punctuation found in ordinary prose; any other punctuation counts as a symbol.
_PROSE_PUNCTUATION = ".,;:!?'\"()-–—‘’“”«»¿¡、。，！？"


class TextStatistics(NamedTuple):
    """Character, word and line statistics of a text; all are 0 if it has no words.

    The ``*_share`` fields are fractions of the non-whitespace characters, words or non-blank lines.
    """

    n_words: float
    mean_word_length: float
    words_per_line: float
    letter_share: float
    upper_case_share: float
    digit_share: float
    punctuation_share: float
    symbol_share: float
    stop_word_share: float
    distinct_word_share: float
    top_word_share: float
    doubled_word_share: float
    distinct_line_share: float


def compute_text_statistics(text: Column | str) -> Column:
    """Return a struct column of doubles with the fields of :class:`TextStatistics`."""
    fields = ", ".join(f"{name}: double" for name in TextStatistics._fields)
    return make_row_udf(text_statistics, f"struct<{fields}>")(text)


def text_statistics(text: str | None) -> TextStatistics:
    text = text or ""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    class_counts = np.bincount(
        _CLASSES.take(code_points, mode="clip"), minlength=_SYMBOL + 1
    ).tolist()
    n_visible = len(text) - class_counts[_SPACE]
    words = text.lower().split()
    word_counts = Counter(words)
    lines = [stripped for line in text.splitlines() if (stripped := line.strip())]
    return TextStatistics(
        n_words=float(len(words)),
        mean_word_length=_ratio(n_visible, len(words)),
        words_per_line=_ratio(len(words), len(lines)),
        letter_share=_ratio(class_counts[_LOWER] + class_counts[_UPPER], n_visible),
        upper_case_share=_ratio(class_counts[_UPPER], n_visible),
        digit_share=_ratio(class_counts[_DIGIT], n_visible),
        punctuation_share=_ratio(class_counts[_PUNCTUATION], n_visible),
        symbol_share=_ratio(class_counts[_SYMBOL], n_visible),
        stop_word_share=_ratio(
            sum(map(word_counts.get, STOP_WORDS.intersection(word_counts))), len(words)
        ),
        distinct_word_share=_ratio(len(word_counts), len(words)),
        top_word_share=_ratio(max(word_counts.values(), default=0), len(words)),
        doubled_word_share=_ratio(sum(map(operator.eq, words, words[1:])), len(words)),
        distinct_line_share=_ratio(len(set(lines)), len(lines)),
    )


def _ratio(part: int, whole: int) -> float:
    return part / whole if whole else 0.0


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


# Code points beyond the Basic Multilingual Plane (mostly emoji) clip to the last entry, a symbol.
_CLASSES = np.array(
    [_classify_character(chr(code_point)) for code_point in range(0x10000)], np.uint8
)
