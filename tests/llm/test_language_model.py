"""Test DataFrame-based Stupid Backoff scoring against a recursive reference implementation."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import regex
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from loanscape.llm import language_model, ngram_tasks
from loanscape.llm.language_model import StupidBackoff, score_documents
from loanscape.llm.queries import language_model_scores
from tests.llm.support import SMALL_SCALE, make_documents_df, sample
from tests.support import get_sample_tables_dir, unordered


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def count_ngrams(texts: list[tuple[str, ...]], order: int) -> Counter:
    counts: Counter = Counter()
    for words in texts:
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(
                words[start : start + n] for start in range(len(words) - n + 1)
            )
    return counts


def brute_force_scores(
    rows: list[tuple], corpus: list[tuple] | None, model: StupidBackoff
) -> list:
    texts = [tokenize(text) for _, text in (rows if corpus is None else corpus)]
    counts = count_ngrams(texts, model.order)

    def score_ngram(ngram: tuple[str, ...], excluded_counts: Counter) -> float:
        ngram_count, context_count = (
            counts[key] - excluded_counts[key] for key in (ngram, ngram[:-1])
        )
        if ngram_count >= model.min_count:
            return ngram_count / context_count
        return (
            model.backoff * score_ngram(ngram[1:], excluded_counts)
            if len(ngram) > 1
            else 1 / max(context_count, 1)
        )

    def score_document(doc_id: int | None, words: tuple[str, ...]) -> tuple:
        excluded_counts = count_ngrams(
            [words] * texts.count(words) if corpus is None else [], model.order
        )
        ngrams = (
            words[max(end - model.order, 0) : end] for end in range(1, len(words) + 1)
        )
        log_score = sum(
            math.log(score_ngram(ngram, excluded_counts)) for ngram in ngrams
        )
        return (
            doc_id,
            len(words),
            log_score,
            math.exp(-log_score / len(words)) if words else None,
        )

    return [
        pytest.approx(score_document(doc_id, tokenize(text))) for doc_id, text in rows
    ]


def generate_random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = ["a", "A,", "b", "É", "é", "c\n", "d1", *(f"rare{n}" for n in range(40))]
    return " ".join(rng.choices(words, [30] * 7 + [1] * 40, k=n_words))


def test_words_are_letters_marks_and_digits_of_any_script():
    text = "It’s snake_case—«Ünï» हिन्दी x²\u00a0😀3.5\x1fend"
    hashes = [xxhash.xxh64_digest(word.encode()) for word in tokenize(text)]
    assert ngram_tasks.hash_words(text) == b"".join(hashes) and len(hashes) == 10


def test_sample_document_scores_match_brute_force(spark):
    rows = sorted((row["doc_id"], row["text"]) for row in sample("documents"))
    actual = unordered(language_model_scores(spark, get_sample_tables_dir(SMALL_SCALE)))
    assert actual == brute_force_scores(rows, None, StupidBackoff())


@pytest.mark.parametrize("order", [1, 4])
def test_edge_case_rows_with_frequent_and_rare_ngrams(spark, setting, order):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    model = StupidBackoff(
        order, min_count=2, hash_slices=2, bucket_ngrams=5000, chunk_words=5000
    )
    rows = [
        (None, "a b"),
        *((n, generate_random_text(n, n)) for n in range(40)),
        (39, generate_random_text(39, 39)),
    ]
    rows += [(40, None), (41, ""), (42, "?!"), (43, generate_random_text(43, 20_000))]
    docs = make_documents_df(spark, rows, "row", "words", "ngram", "gain")
    assert unordered(score_documents(docs, model=model)) == brute_force_scores(
        rows, None, model
    )


def test_blocks_per_task_stay_bounded_as_corpus_grows(spark, monkeypatch):
    original_answered = language_model._answered
    max_blocks = Counter()

    def spy_answered(blocks, n_buckets, n_relays, *args):
        task_counts = blocks.groupBy(
            "bucket", pmod(xxhash64("chunk"), lit(n_relays))
        ).count()
        max_blocks[n_texts] = max(
            max_blocks[n_texts], task_counts.agg(F.max("count")).first()[0]
        )
        return original_answered(blocks, n_buckets, n_relays, *args)

    monkeypatch.setattr(language_model, "_answered", spy_answered)
    model = StupidBackoff(hash_slices=1, bucket_ngrams=240, chunk_words=20, fan_out=4)
    for n_texts in (64, 256):
        rows = [(n, generate_random_text(n, 20)) for n in range(n_texts)]
        actual = score_documents(make_documents_df(spark, rows), model=model)
        assert unordered(actual) == brute_force_scores(rows, None, model)
    assert max_blocks[256] < 1.5 * max_blocks[64] < 48


def test_separate_training_corpus_and_empty_inputs(spark):
    model = StupidBackoff(min_count=1, hash_slices=1)
    corpus = [(1, "the cat sat on the mat"), (2, "the dog sat on the cat")]
    rows = [(1, "the cat sat on the dog"), (2, "dog the on sat cat unseen")]
    docs = make_documents_df(spark, rows)
    actual = unordered(score_documents(docs, make_documents_df(spark, corpus), model))
    assert (
        actual == brute_force_scores(rows, corpus, model)
        and actual[0][3] < actual[1][3]
    )
    assert unordered(score_documents(docs, docs.limit(0), model)) == brute_force_scores(
        rows, [], model
    )
    assert score_documents(docs.limit(0), model=model).count() == 0


def test_counts_ngram_seen_once_in_another_document(spark):
    docs = make_documents_df(spark, [(1, "a b c"), (2, "a b c a b d")])
    expected = pytest.approx(math.log(2 / 6 * 2 / 2 * 1 / 2))
    assert unordered(score_documents(docs))[0][2] == expected
    assert unordered(score_documents(docs, docs.filter("doc_id = 2")))[0][2] == expected


def test_counts_exclude_scored_document_and_its_duplicates(spark):
    rows = [*((n, "x y z") for n in range(6)), (6, "X, y, Z!"), (7, "q " * 9)]
    actual = unordered(score_documents(make_documents_df(spark, rows).repartition(3)))
    duplicate_score = math.log(0.4**3 / 9**3)
    repetitive_score = math.log(0.4**15 / 21**9)
    assert [row[2] for row in actual] == pytest.approx(
        [duplicate_score] * 7 + [repetitive_score]
    )
