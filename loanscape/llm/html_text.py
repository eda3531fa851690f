"""Main text extraction from web pages using two-pass, rule-based block classification.

The first pass labels each block by its length, stop-word density and link density. In the second,
undecided blocks inherit a label from their nearest labelled neighbours. The algorithm follows
Pomikálek, "Removing boilerplate and duplicate content from web corpora" (2011), and also uses
markup that identifies the article or boilerplate. Pages are independent, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame

from loanscape.llm.columns import make_row_udf
from loanscape.llm.html_blocks import (
    ARTICLE,
    CONTAINERS,
    CONTENT,
    FURNITURE,
    HEADINGS,
    MAIN,
    UNDECLARED,
    Block,
    parse_blocks,
)
from loanscape.llm.stop_words import STOP_WORDS

_SENTENCE_END = re.compile(r"[.!?。।][\"'”»)]?$")


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds for labelling blocks good (content) or bad (boilerplate).

    A block above ``max_link_density`` is bad. A block that reaches ``good_stop_word_density`` is
    good if it has at least ``long_length`` characters, or ``short_length`` inside a declared
    article. Outside an article, a long block below ``bad_stop_word_density`` is bad unless it ends
    like a sentence, which allows for languages without listed stop words. All other blocks are
    undecided.
    """

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200
    bad_stop_word_density: float = 0.05
    good_stop_word_density: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    html: str = "html",
    output: str = "text",
    rules: BlockRules = BlockRules(),
) -> DataFrame:
    """Add each page's main text as column ``output``, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A null, empty or textless page produces an empty string. All rows, including
    duplicates, and all other columns are preserved; empty input produces an empty result. Time and
    memory are linear in page length.
    """
    return pages.withColumn(
        output, make_row_udf(partial(main_text, rules=rules), "string")(html)
    )


def main_text(page: str | None, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    blocks = parse_blocks(page or "")
    for block in blocks:
        block.stop_word_density = _stop_word_density(block.text, rules.stop_words)
    is_good = [
        b.element.zone != FURNITURE and _classify_context_free(b, rules, False)
        for b in blocks
    ]
    has_other_prose = any(
        good and not b.element.is_suspect for b, good in zip(blocks, is_good)
    )

    def is_candidate(block: Block) -> bool:
        is_excluded = (
            block.element.is_suspect
            and has_other_prose
            and block.element.zone != ARTICLE
        )
        return block.element.zone != FURNITURE and not is_excluded

    blocks = list(_passing(is_candidate, blocks))
    zone, title = _find_main_zone(blocks, rules)
    blocks = list(
        _passing(lambda block: block.element.zone >= zone or block is title, blocks)
    )
    keep_mask = _classify_blocks(blocks, rules, declared=zone != UNDECLARED)
    return "\n".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _find_main_zone(blocks: list[Block], rules: BlockRules) -> tuple[int, Block | None]:
    """Return the most specific declared zone with text, and any title immediately before it.

    A zone without a title is skipped if the first prose after the page title lies outside it.
    Class names are weaker evidence than tags, so a zone they declare must itself contain prose.
    """
    is_prose = [_classify_context_free(block, rules, declared=True) for block in blocks]
    is_text = [b.element.tag not in HEADINGS and b.link_density < 1 for b in blocks]
    title_indices = [
        index for index, block in enumerate(blocks) if block.element.tag == "h1"
    ]
    after_title = range(title_indices[-1], len(blocks)) if title_indices else ()
    lead_index = next(
        (index for index in after_title if is_prose[index] and is_text[index]), None
    )
    for zone in (ARTICLE, MAIN, CONTENT):
        in_zone = {
            index for index, block in enumerate(blocks) if block.element.zone >= zone
        }
        has_text = any(
            is_text[index] and (is_prose[index] or zone != CONTENT) for index in in_zone
        )
        if has_text and in_zone.intersection(title_indices):
            return zone, None
        if has_text and (lead_index is None or lead_index in in_zone):
            return zone, (
                blocks[min(in_zone) - 1] if min(in_zone) - 1 in title_indices else None
            )
    return UNDECLARED, None


def _passing(
    predicate: Callable[[Block], bool], blocks: list[Block]
) -> Iterator[Block]:
    """Filter blocks, recomputing ``shared_depth`` relative to the previous retained block.

    Paragraphs on either side of a removed block, such as an ad, are then treated as adjacent.
    """
    shared_depth = math.inf
    for block in blocks:
        shared_depth = min(shared_depth, block.shared_depth)
        if predicate(block):
            yield replace(block, shared_depth=shared_depth)
            shared_depth = math.inf


def _classify_blocks(
    blocks: list[Block], rules: BlockRules, declared: bool
) -> list[bool]:
    """Return a mask of the blocks to keep.

    If the first pass finds no good block, the most likely candidate seeds the second pass.
    """
    labels = [_classify_context_free(block, rules, declared) for block in blocks]
    if True not in labels:
        after_title = list(
            accumulate((block.element.tag == "h1" for block in blocks), max)
        )
        candidates = [
            index
            for index, block in enumerate(blocks)
            if labels[index] is None
            and block.element.tag not in HEADINGS
            and (
                declared or after_title[index] or len(block.text) >= rules.short_length
            )
        ]
        if candidates:
            labels[
                max(candidates, key=lambda index: _fallback_priority(blocks[index]))
            ] = True
    return _classify_by_context(blocks, labels, declared)


def _fallback_priority(block: Block) -> tuple[bool, int]:
    return block.element.tag == "p", len(block.text)


def _classify_context_free(
    block: Block, rules: BlockRules, declared: bool
) -> bool | None:
    """Classify a block in isolation as good (``True``), bad (``False``) or undecided (``None``)."""
    is_sentence = bool(_SENTENCE_END.search(block.text[-2:]))
    if block.link_density > rules.max_link_density:
        may_be_content = (
            block.element.tag in HEADINGS or is_sentence and block.link_density < 1
        )
        return None if declared and may_be_content else False
    if len(block.text) < (rules.short_length if declared else rules.long_length):
        return None
    density = block.stop_word_density
    if density >= rules.good_stop_word_density:
        return True
    return (
        None
        if declared or is_sentence or density >= rules.bad_stop_word_density
        else False
    )


def _stop_word_density(text: str, stop_words: frozenset[str]) -> float:
    words = text.lower().split()
    return sum(word.strip(string.punctuation) in stop_words for word in words) / len(
        words
    )


def _classify_by_context(
    blocks: list[Block], labels: list[bool | None], declared: bool
) -> list[bool]:
    """Classify undecided blocks from their nearest labelled neighbours.

    The boundaries of a declared article count as good, and page boundaries as bad. If both
    neighbours agree, the block takes their label. Otherwise it is kept if it is inside a declared
    article, is a heading before the good neighbour, or is a paragraph in that neighbour's
    container. A subheading takes the label of the block that follows it.
    """
    depths = [block.shared_depth for block in blocks]
    preceding = list(_iter_nearest_labels(zip(blocks, labels, depths), declared))
    reversed_entries = reversed(list(zip(blocks, labels, [*depths[1:], 0])))
    following = list(_iter_nearest_labels(reversed_entries, declared))[::-1]

    keep_mask = [*labels, False]
    for index in reversed(range(len(blocks))):
        if labels[index] is not None:
            continue
        (prev_good, in_prev_container), (next_good, in_next_container) = (
            preceding[index],
            following[index],
        )
        tag = blocks[index].element.tag
        if tag in HEADINGS:
            keep_mask[index] = (
                (next_good or declared) if tag == "h1" else keep_mask[index + 1]
            )
        elif prev_good == next_good:
            keep_mask[index] = prev_good
        else:
            keep_mask[index] = (
                declared
                or tag not in CONTAINERS
                and (in_prev_container or in_next_container)
            )
    return keep_mask[:-1]


def _iter_nearest_labels(
    entries: Iterable[tuple[Block, bool | None, int]], boundary_label: bool
) -> Iterator[tuple[bool, bool]]:
    """For each block, yield whether the last labelled block is good and if they share a container.

    The second flag is true only if the labelled block is good and its container holds this block.
    """
    is_good = boundary_label
    container_depth = 0
    in_container = False
    for block, label, shared_depth in entries:
        in_container = in_container and shared_depth >= container_depth
        yield is_good, in_container
        if label is not None:
            is_good = in_container = label
            container_depth = block.element.depth - (block.element.tag in CONTAINERS)
