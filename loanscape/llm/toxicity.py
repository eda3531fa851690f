"""A toxicity classifier trained by weak supervision.

Lexicon and regex labeling functions (LFs) vote on every document. If labelled documents are
available, additional lexicons are mined from them to cover languages and slang missing from the
built-in lists. A generative label model estimates LF accuracies and correlations on the full
corpus. Its posteriors serve as soft labels for a linear classifier, which can also learn terms that
no LF covers.

Toxic text is rare in most corpora, so a uniform sample would contain almost none. The training
sample is therefore stratified evenly across the label model's predicted positives, hard negatives
(predicted clean despite a toxic vote) and the remaining texts. Selection depends only on the text,
so it preserves P(label | text) and needs no sample weights.

For the full corpus, only vote pattern counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    desc,
    expr,
    lit,
    xxhash64,
)

from loanscape.llm.label_model import UNLABELLED, LabelModel, fit_label_model, sigmoid
from loanscape.llm.toxicity_voters import (
    TOXIC,
    LexiconLabelingFunction,
    TextBatch,
    LabelingFunction,
    build_lexicon_labeling_functions,
    build_default_labeling_functions,
)
from loanscape.llm.words import iter_text_chunks
from loanscape.runtime import Scratch

Batches = Iterator[pa.RecordBatch]

# Every distinct vote pattern is collected to the driver, so this limit bounds the result size.
MAX_LABELING_FUNCTIONS = 24

_CHUNK_BYTES = 4 << 20
# Term selection thresholds: toxic-to-clean density ratio and log-likelihood ratio.
_MIN_LIFT, _MIN_EVIDENCE = 20, 6
# Lexicon density and peak features scale linearly from 0 to 1 and saturate at these values.
_DENSITY_STEPS = (0.005, 0.01, 0.02)
_PEAK_STEPS = (1, 3)
_TERM_DENSITY = 0.02
_FIT_STEPS = 600


@dataclass(frozen=True)
class Features:
    """Feature extractor for term densities and per-lexicon densities and peak match counts."""

    lexicons: tuple[frozenset[str], ...]
    terms: tuple[str, ...]

    def __len__(self) -> int:
        return (
            len(self.terms)
            + len(self.lexicons) * (len(_DENSITY_STEPS) + len(_PEAK_STEPS))
            + 1
        )

    def of(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse COO features as (rows, columns, values), with the intercept column last."""
        term_indices = texts.places_in(self.terms)
        hits = np.flatnonzero((term_indices >= 0).any(axis=0)[texts.words.ids])
        term_indices = term_indices[:, texts.words.ids[hits]]
        flat_indices = (
            texts.words.texts[hits].astype(np.int64) * len(self) + term_indices
        )[term_indices >= 0]
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        rows, columns = np.divmod(flat_indices, len(self))
        term_coo = rows, columns, counts / texts.padded_lengths[rows] / _TERM_DENSITY

        lexicon_features = []
        for lexicon in self.lexicons:
            density, peak = texts.density(lexicon), texts.peak(lexicon)
            lexicon_features += [density / threshold for threshold in _DENSITY_STEPS]
            lexicon_features += [peak / threshold for threshold in _PEAK_STEPS]
        lexicon_features = np.column_stack([*lexicon_features, np.ones(len(texts))])
        rows, columns = np.nonzero(lexicon_features)
        lexicon_coo = rows, columns + len(self.terms), lexicon_features[rows, columns]
        rows, columns, values = map(np.concatenate, zip(term_coo, lexicon_coo))
        return rows, columns, np.minimum(values, 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, with the labeling functions and label model used to train it."""

    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    features: Features
    weights: np.ndarray

    def scores(self, texts: TextBatch) -> np.ndarray:
        rows, columns, values = self.features.of(texts)
        return sigmoid(np.bincount(rows, values * self.weights[columns], len(texts)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabelingFunction] | None = None,
    *,
    max_rows: int = 12_000,
    max_terms: int = 2_000,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Fit a toxicity model on the ``text`` column of ``docs``, optionally using ``labels``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Invalid, null and conflicting labels are
    ignored, as are labels with no matching document. Duplicate labels count once.

    The label model is fitted on vote counts from all documents. Lexicons are mined from at most
    ``max_rows`` labelled documents. The classifier is fitted on at most ``max_rows`` distinct texts
    from the full corpus, with at most ``max_terms`` terms and an L2 ``penalty``. Both samples are
    hash-based, so they do not depend on partitioning. With no documents, every text scores 0.5.
    """
    lfs = list(build_default_labeling_functions() if lfs is None else lfs)
    docs = docs.select("doc_id", "text")
    with Scratch(docs.sparkSession) as scratch:
        labelled_df = docs.limit(0).withColumn("label", lit(0.0))
        if labels is not None:
            labelled_df = scratch.table(
                _sample_labelled_docs(docs, labels, max_rows, scratch)
            )
            mined_terms = _select_discriminative_terms(labelled_df, max_terms)
            mined_words = frozenset(
                term for term in mined_terms if not term.endswith("*")
            )
            lfs += build_lexicon_labeling_functions("mined_words", mined_words)
            lfs += build_lexicon_labeling_functions(
                "mined_terms", frozenset(mined_terms)
            )
        if not 0 < len(lfs) <= MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there must be 1 to {MAX_LABELING_FUNCTIONS} voters, the mined ones included"
            )
        votes_df = scratch.table(
            docs.select(xxhash64("text").alias("text_hash"), _encode_votes(lfs))
        )
        label_model = _train_label_model(votes_df, labelled_df, lfs)

        soft_labels_df = scratch.table(
            votes_df.withColumn("label", _posterior(label_model))
        )
        sample = scratch.table(
            _sample_stratified(
                docs, _split_into_strata(soft_labels_df, lfs), max_rows, scratch
            )
        )
        lexicons = [
            lf.terms
            for lf in lfs
            if isinstance(lf, LexiconLabelingFunction) and lf.side == TOXIC
        ]
        lexicons = tuple(dict.fromkeys([frozenset().union(*lexicons), *lexicons]))
        features = Features(
            lexicons, tuple(_select_discriminative_terms(sample, max_terms))
        )
        weights = _fit_classifier(sample, features, penalty)
    return ToxicityModel(tuple(lfs), label_model, features, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add or replace the ``output`` column with the probability that each full ``text`` is toxic.

    Null and empty texts score the same as any text with no matching terms. All rows, including
    duplicates, keep their other columns, and empty input gives empty output. Memory per task is
    about 20 times the size of its longest text.
    """
    return docs.withColumn(output, _make_text_udf(model.scores, "double")("text"))


def _make_text_udf(
    batch_fn: Callable[[TextBatch], np.ndarray], kind: str
) -> Callable[[str], Column]:
    def apply(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(pa.table({"text": texts}).to_batches(), _CHUNK_BYTES)
        return pa.array(
            np.concatenate([batch_fn(TextBatch(chunk["text"])) for chunk in chunks])
        )

    return arrow_udf(apply, kind).asNondeterministic()


def _sample_by_hash(df: DataFrame, max_rows: int, scratch: Scratch) -> DataFrame:
    """Return at most ``max_rows`` distinct rows with the smallest hashes."""
    unit_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    candidates_df = scratch.table(
        df.filter(unit_hash * df.count() <= max_rows).distinct()
    )
    cutoff_df = (
        candidates_df.select(unit_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
    )
    return candidates_df.filter(unit_hash <= lit(cutoff_df.first()[0]))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, scratch: Scratch
) -> DataFrame:
    labels = labels.selectExpr("doc_id", "double(label) AS label").filter(
        "label IN (0, 1)"
    )
    consistent_df = (
        labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_df = scratch.table(
        consistent_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_df = docs.join(
        broadcast(_sample_by_hash(matched_df, max_rows, scratch)), "doc_id"
    )
    return sampled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def _split_into_strata(
    soft_labels_df: DataFrame, lfs: Sequence[LabelingFunction]
) -> list[DataFrame]:
    """Split rows into predicted toxic, predicted clean despite a toxic vote, and all others."""
    toxic_mask = sum(1 << bit for bit, lf in enumerate(lfs) if lf.side == TOXIC)
    negatives_df = soft_labels_df.filter("label < 0.5")
    has_toxic_vote = expr(f"pattern & {toxic_mask} > 0")
    return [
        soft_labels_df.filter("label >= 0.5"),
        negatives_df.filter(has_toxic_vote),
        negatives_df.filter(~has_toxic_vote),
    ]


def _sample_stratified(
    docs: DataFrame, strata: Sequence[DataFrame], max_rows: int, scratch: Scratch
) -> DataFrame:
    """Sample ``text`` and ``label`` evenly across strata, passing unused quota to larger strata."""
    sampled_df = strata[0].limit(0)
    for index, stratum in enumerate(sorted(strata, key=lambda df: df.count())):
        quota = (max_rows - sampled_df.count()) // (len(strata) - index)
        sampled_df = sampled_df.union(_sample_by_hash(stratum, quota, scratch))
    texts_df = docs.join(broadcast(sampled_df), xxhash64("text") == col("text_hash"))
    return texts_df.groupBy("text_hash", "label").agg(F.max("text").alias("text"))


def _encode_votes(lfs: Sequence[LabelingFunction]) -> Column:
    """Encode the votes on each ``text`` as a bitmask with one bit per labeling function."""

    def pack_votes(texts: TextBatch) -> np.ndarray:
        return sum(
            lf.votes(texts).astype(np.int64) << bit for bit, lf in enumerate(lfs)
        )

    return _make_text_udf(pack_votes, "long")("text").alias("pattern")


def _decode_votes(patterns: np.ndarray, n_lfs: int) -> np.ndarray:
    return (patterns[:, None] >> np.arange(n_lfs) & 1).astype(bool)


def _posterior(model: LabelModel) -> Column:
    def apply(patterns: pa.Array) -> pa.Array:
        unique_patterns, inverse = np.unique(patterns.to_numpy(), return_inverse=True)
        return pa.array(
            model.posterior(_decode_votes(unique_patterns, len(model.parents))).round(
                9
            )[inverse]
        )

    return arrow_udf(apply, "double")("pattern")


def _train_label_model(
    votes_df: DataFrame, labelled_df: DataFrame, lfs: Sequence[LabelingFunction]
) -> LabelModel:
    """Fit the label model on vote pattern counts, counting labelled documents under their label."""
    adjustments_df = labelled_df.select(_encode_votes(lfs), "label").selectExpr(
        "pattern", f"stack(2, int(label), 1, {UNLABELLED}, -1) AS (label, n)"
    )
    combined_df = adjustments_df.union(
        votes_df.select("pattern", lit(UNLABELLED), lit(1))
    )
    pattern_counts = combined_df.groupBy("pattern", "label").sum("n").toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    polarities = [lf.side for lf in lfs]
    return fit_label_model(
        _decode_votes(patterns, len(lfs)), counts, polarities, labels
    )


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most associated with toxicity, given a soft ``label`` in [0, 1]."""
    n_toxic, n_clean = sample.selectExpr("sum(label)", "sum(1 - label)").first()
    if not n_toxic or not n_clean:
        return []
    term_stats_df = sample.mapInArrow(
        _compute_term_stats, "term string, texts float, toxic float, clean float"
    )
    sum_exprs = [
        F.round(F.sum(name), 4).alias(name) for name in ("texts", "toxic", "clean")
    ]
    base_rate = f"{n_toxic / (n_toxic + n_clean)!r}D"
    # Binomial log-likelihood ratio of the term's toxic share, with sample size texts / share.
    llr_expr = f"""texts / share * (
        share * ln(share / {base_rate}) + nvl((1 - share) * ln((1 - share) / (1 - {base_rate})), 0))"""
    top_terms_df = (
        term_stats_df.groupBy("term")
        .agg(*sum_exprs)
        .filter(f"toxic * (1 - {base_rate}) > {_MIN_LIFT} * clean * {base_rate}")
        .withColumn("share", expr("try_divide(toxic, toxic + clean)"))
        .withColumn("evidence", expr(f"if(share > 0, {llr_expr}, 0)"))
        .filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return sorted(row.term for row in top_terms_df.collect())


def _compute_term_stats(sample: Batches) -> Batches:
    """Yield each term's toxic document frequency (``texts``) and summed density per class."""
    for chunk in iter_text_chunks(sample, _CHUNK_BYTES):
        texts = TextBatch(chunk["text"])
        labels = chunk["label"].to_numpy()
        terms, term_ids_by_form = texts.terms
        sums = np.zeros((3, len(terms)), np.float32)
        for word_to_term in term_ids_by_form:
            term_ids = word_to_term[texts.words.ids].astype(np.int64)
            flat_indices = (term_ids * len(texts) + texts.words.texts)[term_ids >= 0]
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            term_indices, text_indices = np.divmod(flat_indices, len(texts))
            density = np.minimum(
                counts / texts.padded_lengths[text_indices] / _TERM_DENSITY, 1
            )
            stat_weights = (
                labels[text_indices],
                labels[text_indices] * density,
                (1 - labels[text_indices]) * density,
            )
            sums += [
                np.bincount(term_indices, weights, len(terms))
                for weights in stat_weights
            ]
        yield pa.record_batch(
            [terms.cast(pa.string()), *sums], ["term", "texts", "toxic", "clean"]
        )


def _fit_classifier(
    sample: DataFrame, features: Features, penalty: float
) -> np.ndarray:
    feature_table = sample.mapInArrow(
        partial(_extract_features, features=features),
        "label double, columns array<int>, values array<float>",
    ).toArrow()
    columns, values = (
        feature_table[name].combine_chunks() for name in ("columns", "values")
    )
    matrix = columns.value_parent_indices(), columns.flatten(), values.flatten()
    matrix = tuple(array.to_numpy() for array in matrix)
    return fit_soft_label_logistic(
        matrix, feature_table["label"].to_numpy(), len(features), penalty
    )


def _extract_features(sample: Batches, features: Features) -> Batches:
    for chunk in iter_text_chunks(sample, _CHUNK_BYTES):
        rows, columns, values = features.of(TextBatch(chunk["text"]))
        row_order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[row_order], np.arange(len(chunk) + 1)).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "label": chunk["label"].combine_chunks(),
                "columns": pa.ListArray.from_arrays(
                    offsets, columns[row_order].astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(
                    offsets, values[row_order].astype(np.float32)
                ),
            }
        )


def fit_soft_label_logistic(
    matrix: tuple[np.ndarray, ...], targets: np.ndarray, n_columns: int, penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression to soft labels by accelerated gradient descent.

    ``matrix`` is a COO tuple of rows, columns and non-negative values, and ``targets`` holds
    probabilities. Each weight's step size comes from a bound on its own curvature, so rare terms
    converge as fast as common ones.
    """
    rows, columns, values = matrix
    row_sums = np.bincount(rows, values, len(targets))
    step_sizes = 1 / (
        np.bincount(columns, values * row_sums[rows], n_columns) / 4 + penalty
    )
    weights = lookahead = np.zeros(n_columns)
    for iteration in range(_FIT_STEPS):
        errors = (
            sigmoid(np.bincount(rows, values * lookahead[columns], len(targets)))
            - targets
        )
        gradient = (
            np.bincount(columns, values * errors[rows], n_columns) + penalty * lookahead
        )
        prev_weights = weights
        weights = lookahead - step_sizes * gradient
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights.round(6)
