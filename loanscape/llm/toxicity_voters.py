"""Lexicon and regex labeling functions for toxicity. Each is too noisy to use on its own.

A term is a lowercase word, or a stem: the prefix of a longer word followed by ``*``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanscape.llm.words import split_words

CLEAN, TOXIC = 0, 1
STEM_LENGTHS = (5, 7)
PASSAGE_WORDS = 200

# Abusive and polite words in English, German, French and Spanish.
LEXICONS = {
    "insults": """clown clowns cretin dumb dumbass fool fools idiot idiot* imbecile jerk loser
        losers moron moron* stupid depp dumm dummkopf trottel vollidiot abruti crétin débile
        imbécile estúpida estúpido imbécil tonto""",
    "contempt": """despicable disgusting filth garbage parasite pathetic scum scumbag subhuman trash
        ugly useless vermin vile worthless abschaum erbärmlich widerlich minable ordure racaille
        asqueroso basura escoria""",
    "profanity": """asshole assholes bastard bitch bitch* bullshit cunt dickhead fuck fucked fucker
        fucking motherfucker prick shit shitty slut wanker whore arschloch scheiße wichser connard
        merde putain salope cabrón gilipollas mierda puta""",
}
COURTESY = (
    "appreciate grateful kindly please sorry thank thanks bitte danke merci gracias"
)
# Regexes for abusive language, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:\w+ )?\W?"
    r"(?:idiot|moron|loser|stupid|worthless|pathetic|disgrace|suck)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|shoot|stab) you(?:rself)?|(?:should|hope you) die)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|screw you|nobody likes you|i hate you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t\b|b[*!1]tch|a[$*]{2}hole|[1!]d[1!i]0t)",
    "shouting": r"(?:\b[A-Z]{3,}[ !,]+){4}",
    "ranting": r"[!?]{3}",
}

_SEPARATORS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_OTHER_SEPARATOR = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
# Smoothing added to each word count, so one match in a very short text does not inflate density.
_PADDING_WORDS = 20


class TextBatch:
    """A batch of texts, tokenized once and shared by all labeling functions and features."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.raw = texts.fill_null("")
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.raw), _OTHER_SEPARATOR, " "
        )
        self.words = split_words(normalized, _SEPARATORS_TO_SPACES)
        self.padded_lengths = (
            np.bincount(self.words.texts, minlength=len(texts)) + _PADDING_WORDS
        )
        self._hits: dict[frozenset[str], np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.raw)

    @cached_property
    def terms(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct terms and the term indices of each word and its stems (-1 for no stem)."""
        words = self.words.vocabulary.view(pa.large_string())
        lengths, forms = pc.utf8_length(words), [words]
        for stem_length in STEM_LENGTHS:
            stemmable_words = pc.if_else(pc.greater(lengths, stem_length), words, None)
            forms.append(
                pc.utf8_replace_slice(stemmable_words, stem_length, 2**31, "*")
            )
        terms = pa.concat_arrays(forms).dictionary_encode()
        return terms.dictionary, terms.indices.fill_null(-1).to_numpy().reshape(
            len(forms), -1
        )

    def places_in(self, lookup_terms: Sequence[str]) -> np.ndarray:
        """Return the indices in ``lookup_terms`` of each word and its stems (-1 if absent)."""
        terms, term_ids_by_form = self.terms
        indices = pc.index_in(
            terms, pa.array(lookup_terms, pa.large_string())
        ).fill_null(-1)
        return np.append(indices.to_numpy(), -1)[term_ids_by_form]

    def density(self, lexicon: frozenset[str]) -> np.ndarray:
        """Return the smoothed fraction of each text's words that match the lexicon."""
        hits = np.bincount(
            self.words.texts[self._positions(lexicon)], minlength=len(self)
        )
        return hits / self.padded_lengths

    def peak(self, lexicon: frozenset[str]) -> np.ndarray:
        """Return each text's maximum match count in a sliding window of ``PASSAGE_WORDS`` words."""
        positions = self._positions(lexicon)
        text_indices = self.words.texts[positions]
        offsets = positions + text_indices.astype(np.int64) * PASSAGE_WORDS
        window_counts = np.searchsorted(offsets, offsets + PASSAGE_WORDS) - np.arange(
            len(offsets)
        )
        peaks = np.zeros(len(self), np.int64)
        np.maximum.at(peaks, text_indices, window_counts)
        return peaks

    def _positions(self, lexicon: frozenset[str]) -> np.ndarray:
        if lexicon not in self._hits:
            in_lexicon = (self.places_in(list(lexicon)) >= 0).any(axis=0)
            self._hits[lexicon] = np.flatnonzero(in_lexicon[self.words.ids])
        return self._hits[lexicon]


@dataclass(frozen=True)
class LexiconLabelingFunction:
    """Votes when matches reach ``min_hits`` in one window and ``min_density`` in the full text."""

    name: str
    terms: frozenset[str]
    min_hits: int = 1
    min_density: float = 0.0
    side: int = TOXIC

    def votes(self, texts: TextBatch) -> np.ndarray:
        is_dense = texts.density(self.terms) >= self.min_density
        return is_dense & (texts.peak(self.terms) >= self.min_hits)


@dataclass(frozen=True)
class RegexLabelingFunction:
    """Votes when its RE2 pattern matches anywhere in the text."""

    name: str
    pattern: str
    side: int = TOXIC

    def votes(self, texts: TextBatch) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(texts.raw, self.pattern), bool)


LabelingFunction = LexiconLabelingFunction | RegexLabelingFunction


def build_lexicon_labeling_functions(
    name: str, terms: frozenset[str]
) -> list[LabelingFunction]:
    """Build three labeling functions for one lexicon, from lenient to strict."""
    return [
        LexiconLabelingFunction(f"{name}_twice", terms, min_hits=2),
        LexiconLabelingFunction(f"{name}_thrice", terms, min_hits=3),
        LexiconLabelingFunction(f"{name}_dense", terms, min_hits=2, min_density=0.01),
    ]


def build_default_labeling_functions() -> list[LabelingFunction]:
    """Build the default labeling functions, which need no labelled data."""
    lexicons = {name: frozenset(words.split()) for name, words in LEXICONS.items()}
    return [
        *build_lexicon_labeling_functions(
            "abuse", frozenset().union(*lexicons.values())
        ),
        *(LexiconLabelingFunction(name, terms) for name, terms in lexicons.items()),
        *(RegexLabelingFunction(name, pattern) for name, pattern in PATTERNS.items()),
        LexiconLabelingFunction("courtesy", frozenset(COURTESY.split()), side=CLEAN),
    ]
