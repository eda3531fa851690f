"""Detect the licence declared in a text by sparse TF-IDF cosine similarity to templates.

The text is split into sentences and lines, and each is tokenized once. Starting at every sentence,
a template is compared with the two sentence windows closest to its own length. Window vectors are
computed from prefix sums of term counts, so the cost is linear even for repetitive text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence, Set
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from loanscape.llm.license_templates import RIGHTS_RESERVED, UNKNOWN, Template
from loanscape.llm.stop_words import STOP_WORDS

_SENTENCE_END = re.compile(r"\n|[.!?] +(?=[A-Z])")
_WORD = re.compile(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)?")
_VERSION_NOISE = re.compile(r"\.0(?<=[0-9]\.0)(?![0-9])|v(?<=gplv)(?=[0-9])")
# Words that can be omitted from a licence name without changing which licence it identifies.
_OPTIONAL_IN_NAMES = frozenset(
    {"international", "license", "universal", "v", "version"}
)
# Generic phrases that declare a licence, regardless of which one.
_DECLARATION = re.compile(
    r"licen[sc]ed under|under (?:the terms of|an?|the) [^.]{0,80}?licen[sc]e\b"
    r"|proprietary and confidential|confidential and proprietary"
)
_SPDX_TAG = re.compile(r"spdx-license-identifier:[ \t]*([\w.+() -]+)")
_SPDX_SYNTAX = re.compile(r"-only\b|-or-later\b|\b(?:and|or)\b|[+()]|--+")
_SENTENCES_AT_ONCE = 256


class Match(NamedTuple):
    """A match on sentences ``[start, end)``; ``wording`` is the weighted template term overlap."""

    start: int
    end: int
    license: str
    similarity: float
    wording: float


def words_of(text: str) -> list[str]:
    """Tokenize into lowercase words and numbers, normalizing versions and dropping 'the'."""
    words = _WORD.findall(
        _VERSION_NOISE.sub(" ", text.lower().replace("licence", "license"))
    )
    return [word for word in words if word != "the"]


def tokenize_sentences(text: str) -> list[list[str]]:
    return list(filter(None, map(words_of, _SENTENCE_END.split(text))))


def extract_terms(words: Sequence[str]) -> list[str]:
    """Return the unigrams followed by the bigrams."""
    return [*words, *map(" ".join, pairwise(words))]


def get_required_terms(template: Template) -> set[str]:
    """Return the terms a match must contain to distinguish this licence from similar ones."""
    words = words_of(template.name or "")
    optional = _OPTIONAL_IN_NAMES - (
        {"license"} if template.text == template.name else set()
    )
    unigrams = {word for word in words if word not in optional}
    core_words = {
        word for word in words if word.isalpha() and word not in _OPTIONAL_IN_NAMES
    }
    return unigrams | {
        " ".join(pair) for pair in pairwise(words) if core_words.issuperset(pair)
    }


class LicenseMatcher:
    """Match texts against L2-normalized template vectors, with sublinear TF and IDF over licences.

    Each occurrence of an out-of-vocabulary term adds to a window's norm with a mid-range IDF.
    """

    def __init__(self, templates: Iterable[Template], min_similarity: float):
        templates = [template for template in templates if words_of(template.text)]
        self._min_similarity = min_similarity
        counts = [
            Counter(extract_terms(words_of(template.text))) for template in templates
        ]
        licenses_by_term = defaultdict(set)
        for template, term_counts in zip(templates, counts):
            for term in term_counts:
                licenses_by_term[term].add(template.license)
        licenses = {template.license for template in templates}
        self._spdx_ids = {license_id.lower() for license_id in licenses}

        idfs = [
            1 + math.log(len(licenses) / len(ids)) for ids in licenses_by_term.values()
        ]
        self._idf = np.array([1 + math.log(len(licenses) or 1) / 2, *idfs])
        self._term_ids = {
            term: term_id for term_id, term in enumerate(licenses_by_term, start=1)
        }
        self._vectors = list(map(self._vector, templates, counts))

    def stated_license(self, text: str | None, is_license_file: bool) -> tuple | None:
        """Return the declared licence and its similarity, which is None for an unknown licence."""
        lowered = (text or "").lower()
        tagged_ids = _SPDX_SYNTAX.sub(" ", " ".join(_SPDX_TAG.findall(lowered))).split()
        if not self._spdx_ids.issuperset(
            license_id.rstrip(".") for license_id in tagged_ids
        ):
            return UNKNOWN, None
        candidates = map(
            _select_best_license, _group_overlapping_matches(self.matches(text or ""))
        )
        grants_rights, similarity, license_id = max(
            candidates, default=(False, None, None)
        )
        if not grants_rights and (tagged_ids or _DECLARATION.search(lowered)):
            return UNKNOWN, None
        if license_id is None and is_license_file and lowered.strip():
            return UNKNOWN, None
        return license_id and (license_id, similarity)

    def matches(self, text: str) -> Iterator[Match]:
        """Yield windows that meet the similarity threshold and have a template's required terms."""
        vocabulary = set(words_of(text))
        vectors = [vector for vector in self._vectors if vector.may_match(vocabulary)]
        if not vectors:
            return
        sentences = tokenize_sentences(text)
        bounds = np.cumsum([0, *map(len, sentences)])
        max_words = max(vector.n_words for vector in vectors)
        for first in range(0, len(sentences), _SENTENCES_AT_ONCE):
            stop = min(first + _SENTENCES_AT_ONCE, len(sentences))
            batch = sentences[
                first : np.searchsorted(bounds, bounds[stop - 1] + max_words)
            ]
            yield from sorted(self._matches_in(batch, stop - first, first, vectors))

    def _matches_in(
        self,
        sentences: list[list[str]],
        n_starts: int,
        first: int,
        vectors: list[_TemplateVector],
    ) -> Iterator[Match]:
        bounds = np.cumsum([0, *map(len, sentences)])
        ids = [
            self._term_ids.get(term, 0)
            for term in extract_terms(list(chain(*sentences)))
        ]
        terms, columns = np.unique([0, *ids], return_inverse=True)
        sentence_ids = np.repeat(np.arange(len(sentences)), np.diff(bounds))

        def cumulative_counts(bigram_sentence_ids: np.ndarray) -> np.ndarray:
            cells = (np.append(sentence_ids, bigram_sentence_ids) + 1) * len(
                terms
            ) + columns[1:]
            counts = np.bincount(cells, minlength=len(bounds) * len(terms))
            return counts.reshape(len(bounds), -1).cumsum(axis=0)

        # A bigram counts towards a window only if both of its words are inside it.
        by_start = cumulative_counts(sentence_ids[:-1])
        by_end = cumulative_counts(sentence_ids[1:])
        by_length = defaultdict(list)
        term_to_col = dict(zip(terms.tolist(), range(len(terms))))
        for vector in vectors:
            if vector.may_match_terms(term_to_col.keys(), self._min_similarity):
                by_length[vector.n_words].append(vector)
        for n_words, same_length_vectors in by_length.items():
            starts, ends = _runs_near(n_words, bounds, n_starts)
            counts = by_end[ends] - by_start[starts]
            weights = (np.log(np.maximum(counts, 1)) + (counts > 0)) * self._idf[terms]
            weights[:, 0] = np.sqrt(counts[:, 0]) * self._idf[0]
            weights /= np.linalg.norm(weights, axis=1, keepdims=True)
            for vector in same_length_vectors:
                template = np.array(
                    [vector.weights.get(term, 0) for term in term_to_col]
                )
                cosines = (weights @ template).round(6)
                overlaps = ((counts > 0) @ template**2 * vector.norm).round(6)
                is_eligible = counts[
                    :, [term_to_col[term] for term in vector.naming]
                ].all(axis=1)
                # Ignore chance matches on one word of a longer template, such as the German "mit".
                is_eligible &= (counts * template > 0).sum(axis=1) >= min(
                    len(vector.weights), 2
                )
                for window in np.flatnonzero(
                    is_eligible & (cosines >= self._min_similarity)
                ):
                    span = first + starts[window], first + ends[window]
                    yield Match(
                        *span, vector.license, float(cosines[window]), overlaps[window]
                    )

    def _vector(self, template: Template, counts: Counter) -> _TemplateVector:
        ids = self._term_ids
        required_terms = get_required_terms(template) & counts.keys()
        weights = {
            term: (1 + math.log(n)) * self._idf[ids[term]] for term, n in counts.items()
        }
        norm = math.hypot(*weights.values())

        # Prefix filter: the most common terms need no anchor while they cannot reach the threshold.
        anchors, sum_squares = set(), 0.0
        for term in sorted(
            weights, key=lambda term: _rarity_key(_get_rarest_word(term))
        ):
            sum_squares += (weights[term] / norm) ** 2
            if math.sqrt(sum_squares) >= self._min_similarity - 1e-6:
                anchors.add(_get_rarest_word(term))
        return _TemplateVector(
            template.license,
            len(words_of(template.text)),
            norm,
            {ids[term]: float(weight / norm) for term, weight in weights.items()},
            frozenset(ids[term] for term in required_terms),
            frozenset(word for term in required_terms for word in term.split()),
            frozenset(anchors),
        )


class _TemplateVector(NamedTuple):
    """A template's TF-IDF vector. A match needs all ``naming_words`` and one of the ``anchors``."""

    license: str
    n_words: int
    norm: float
    weights: dict[int, float]
    naming: frozenset[int]
    naming_words: frozenset[str]
    anchors: frozenset[str]

    def may_match(self, words: set[str]) -> bool:
        return self.naming_words <= words and not self.anchors.isdisjoint(words)

    def may_match_terms(self, terms: Set[int], min_similarity: float) -> bool:
        upper_bound = math.hypot(
            *(self.weights[term] for term in self.weights.keys() & terms)
        )
        return self.naming <= terms and upper_bound >= min_similarity - 1e-6


def _rarity_key(word: str) -> tuple[bool, int]:
    return word not in STOP_WORDS, len(word)


def _get_rarest_word(term: str) -> str:
    return max(term.split(), key=_rarity_key)


def _runs_near(
    n_words: int, bounds: np.ndarray, n_starts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of the sentence windows closest to ``n_words`` long.

    Each start gets the shortest window that reaches ``n_words`` or the end of the text, plus the
    window one sentence shorter if it is non-empty.
    """
    starts = np.arange(n_starts)
    ends = np.minimum(
        np.searchsorted(bounds, bounds[starts] + n_words), len(bounds) - 1
    )
    has_shorter = ends > starts + 1
    return np.append(starts, starts[has_shorter]), np.append(
        ends, ends[has_shorter] - 1
    )


def _group_overlapping_matches(
    matches: Iterable[Match],
) -> Iterator[dict[str, tuple[float, float]]]:
    """Merge overlapping matches into headers of each licence's best term overlap and similarity."""
    header, header_end = {}, 0
    for match in matches:
        if header and match.start >= header_end:
            yield header
            header = {}
        overlap, similarity = header.get(match.license, (0, 0))
        header[match.license] = max(overlap, match.wording), max(
            similarity, match.similarity
        )
        header_end = max(header_end, match.end)
    if header:
        yield header


def _select_best_license(
    header: dict[str, tuple[float, float]],
) -> tuple[bool, float, str]:
    """Select the licence with the highest term overlap, so a full text outranks a subset of it."""
    best_license = max(
        header, key=lambda name: (name != RIGHTS_RESERVED, header[name], name)
    )
    return best_license != RIGHTS_RESERVED, header[best_license][1], best_license
