"""Phrases whose words occur together far more often than apart, per language.

The frequent n-grams are read twice as a sorted stream. In prefix order each meets the counts of its
left parts and of its extensions to the right; in suffix order, with the words reversed, those of
its right parts and of its extensions to the left. No count is ever looked up in a hash table.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    nvl,
    pmod,
    row_number,
    split,
    xxhash64,
)

from loanscape.llm.count_streams import (
    StreamLayout,
    count_frequent_ngrams,
    join_prefixes,
)
from loanscape.runtime import Scratch, materialize

UNKNOWN_LANGUAGE = "und"

# The characters at which a text falls into pieces, and which no phrase crosses.
_PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_TRANSLATION = bytes.maketrans(
    f"{string.ascii_uppercase}\t{_PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(_PHRASE_DELIMITERS),
)
_SCORE_SCALE = 1_000_000
_RANKING_BATCH_SIZE = 50


@dataclass(frozen=True)
class PhraseRules:
    """Which phrases are candidates, and how many of them each language reports.

    A candidate has 2 to ``max_words`` words and occurs ``min_count`` times. It is dropped if a
    longer candidate around it accounts for ``nested_percent`` of these occurrences or more.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50
    top: int = 2000


def mine_collocations(
    docs: DataFrame,
    rules: PhraseRules = PhraseRules(),
    layout: StreamLayout = StreamLayout(),
) -> DataFrame:
    """The best phrases in the whole ``text`` of each ``lang``.

    Returns ``lang``, ``rank`` from 1, the ``phrase``, its count ``a``, the counts ``l`` and ``r``
    of its parts, the language's ``n`` words, and ``score``, the floor of a million times
    ``a * a / (l * r)``. Of the ways to cut a phrase in two, the first with the lowest score counts.
    Ties in score go to the more frequent phrase, then to the lesser in UTF-8 order.

    A-Z are lower-cased, punctuation and line ends part pieces, and spaces and tabs part words.
    Overlapping occurrences and repeated rows all count. A null text is empty, a null language is
    'und', other columns are ignored, and an empty table gives no rows. A task needs about twenty
    times the bytes of its longest text. No setting of the caller's session is changed.
    """
    # Spelled in hexadecimal, any language is a single word in a key.
    texts = docs.select(
        F.hex(nvl("lang", lit(UNKNOWN_LANGUAGE))).alias("group"), "text"
    )
    with Scratch(docs.sparkSession) as scratch:
        counts, totals = count_frequent_ngrams(
            texts, _TRANSLATION, rules.max_words, rules.min_count, layout, scratch
        )
        stream = counts.selectExpr(
            "*", "CAST(array() AS array<long>) AS parts", "0L AS extension"
        )
        for _order in ("prefix", "suffix"):
            stream = _reverse_ngram_keys(join_prefixes(stream, layout, scratch))
        best = _top_k_per_language(
            _score_candidates(stream, rules), counts.count(), rules.top
        )
        return materialize(
            best.join(totals.hint("merge"), "group").selectExpr(
                "string(unhex(group)) AS lang", *"rank phrase a l r n score".split()
            )
        )


def _reverse_ngram_keys(stream: DataFrame) -> DataFrame:
    """Turn each key's words round; also give its ``group`` and its ``words`` as they are now."""
    return (
        stream.withColumn("fields", split(col("key").cast("string"), " "))
        .withColumn("group", expr("fields[0]"))
        .withColumn("words", expr("reverse(slice(fields, 2, size(fields) - 2))"))
        .withColumn("key", expr("binary(concat_ws(' ', group, words, ''))"))
    )


def _score_candidates(stream: DataFrame, rules: PhraseRules) -> DataFrame:
    """The candidates that stand on their own, each with its weakest cut.

    ``parts`` holds the counts of the first 1, 2, ... words and then of the last 1, 2, ... words,
    so the two sides of a cut lie equally far from its two ends.
    """
    exact = "CAST({} AS DECIMAL(19, 0))".format
    a = exact("count")
    left = "element_at(parts, k)"
    right = "element_at(parts, -k)"
    score = f"({_SCORE_SCALE} * {a} * {a}) DIV ({exact(left)} * {exact(right)})"
    cut = f"named_struct('score', {score}, 'k', k, 'l', {left}, 'r', {right})"
    cuts = f"transform(sequence(1, size(words) - 1), k -> {cut})"
    is_nested = f"extension > 0 AND 100 * {exact('extension')} >= {rules.nested_percent:d} * {a}"
    return (
        stream.filter(f"size(parts) > 0 AND NOT ({is_nested})")
        .withColumn("cut", expr(f"array_min({cuts})"))
        .selectExpr("group", "array_join(words, ' ') AS phrase", "count AS a", "cut.*")
    )


def _top_k_per_language(phrases: DataFrame, n_at_most: int, top: int) -> DataFrame:
    """Rank in heats of bounded size, whose winners go on, so no task sorts a whole language."""

    def winners(rows: DataFrame, *heat: Column) -> DataFrame:
        ranking = Window.partitionBy("group", *heat).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = rows.withColumn("rank", row_number().over(ranking))
        return ranked.filter(col("rank") <= top).withColumn(
            "rank", col("rank").cast("long")
        )

    while (n_heats := math.ceil(n_at_most / (_RANKING_BATCH_SIZE * max(top, 1)))) > 1:
        phrases = winners(phrases, pmod(xxhash64("phrase"), lit(n_heats)))
        n_at_most = n_heats * top
    return winners(phrases)
