"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density. The second
resolves undecided blocks from their nearest good or bad neighbours. Markup that identifies the article or the
surrounding boilerplate is used when available.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.batches import as_list, apply_text_udf
from leadfunnel.llm.html_blocks import Block, Element, Zone, parse_blocks

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all an and are as at be been but by can for from had has have he her his i if in into is it its
    more not of on one or our she so than that the their there they this to was we were when which who will with
    would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit nach nicht
    sich sie sind und von war wie wird zu
    à au aux avec ce dans de du elle en est et il la le les mais ne nous par pas plus pour que qui se sont sur un une
    al como con del el las lo los más no para pero por su una y
    """.split())

_SHORT_CHARS = 70
_LONG_CHARS = 200
_LOW_STOP_WORD_DENSITY = 0.10
_HIGH_STOP_WORD_DENSITY = 0.18
_MAX_LINK_DENSITY = 0.5
_MAX_LINK_DENSITY_IN_ARTICLE = 0.7

# Headings that start a comment section, in the same four languages.
_COMMENTS_HEADING = re.compile(
    r"\W*\d*\W*((reader\S* )?comments|leave a (reply|comment)|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)


class _BlockLabel(Enum):
    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    UNDECIDED = auto()


def extract_main_text(
    pages: DataFrame, stop_words: frozenset[str] = STOP_WORDS
) -> DataFrame:
    """Extract the main text from `html`, returning `page_id`, `url`, `text` and `n_chars` for each input row.

    `text` contains the article's blocks in document order, one per line. It is empty if the HTML is null or has no
    article. Malformed markup is parsed on a best-effort basis. Rows are processed independently, without a shuffle,
    so IDs and URLs may be null or duplicated. Input columns other than `page_id`, `url` and `html` are ignored.
    """

    def extract_batch(html_pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, stop_words) for page in as_list(html_pages)],
            pa.string(),
        )

    texts = pages.select(
        "page_id",
        "url",
        apply_text_udf("html", "string", lambda: extract_batch).alias("text"),
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_text(page: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """Extract the main text of a single page."""
    blocks = list(_drop_boilerplate_and_comments(parse_blocks(page)))
    labelled = list(zip(blocks, _classify_blocks(blocks, stop_words)))
    prev_decided = list(_iter_previous_decided(labelled))
    next_decided = list(_iter_previous_decided(reversed(labelled)))[::-1]
    return "\n".join(
        block.text
        for (block, label), *neighbours in zip(labelled, prev_decided, next_decided)
        if _should_keep_block(block, label, neighbours)
    )


def _drop_boilerplate_and_comments(blocks: list[Block]) -> Iterator[Block]:
    """Yield the blocks that are neither boilerplate nor part of a comment section.

    A comment section runs from its heading to the next heading of the same or a higher level, or to the end of its
    container.
    """
    seen_content = False
    comments_heading = None
    container = None
    for idx, block in enumerate(blocks):
        if block.zone is Zone.FURNITURE:
            continue
        if (
            comments_heading
            and container.holds(block.element)
            and not (block.is_heading and block.element.tag <= comments_heading.tag)
        ):
            continue
        comments_heading = None
        is_short = len(block.text) < _SHORT_CHARS
        if (
            seen_content
            and is_short
            and block.is_heading
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            comments_heading = block.element
            container = _find_section_container(blocks, idx)
            continue
        seen_content |= not (is_short or block.link_chars or block.zone is Zone.OUTSIDE)
        yield block


def _find_section_container(blocks: list[Block], heading_idx: int) -> Element:
    """Return the element enclosing a heading's section, skipping headers and wrappers around only the heading."""
    neighbours = [
        blocks[idx].element
        for idx in (heading_idx - 1, heading_idx + 1)
        if 0 <= idx < len(blocks)
    ]
    container = blocks[heading_idx].element.container
    while container.container and container.tag != "section":
        if container.tag not in ("header", "hgroup") and any(
            map(container.holds, neighbours)
        ):
            break
        container = container.container
    return container


def _classify_blocks(
    blocks: list[Block], stop_words: frozenset[str]
) -> list[_BlockLabel]:
    """Classify all blocks, then adjust the labels so that GOOD blocks are reliable anchors for the second pass.

    On an unmarked page with grouped prose, isolated paragraphs are demoted to LIKELY because they may be notices or
    comments. If no block is GOOD, the longest LIKELY block is promoted, falling back to the title.
    """
    labels = [_classify_block(block, stop_words) for block in blocks]
    prose_indices = [
        idx
        for idx, label in enumerate(labels)
        if label in (_BlockLabel.GOOD, _BlockLabel.LIKELY)
    ]
    title_indices = [
        idx
        for idx, label in enumerate(labels)
        if label is _BlockLabel.UNDECIDED and blocks[idx].element.tag == "h1"
    ]
    container_counts = Counter(
        blocks[idx].element.container for idx in prose_indices + title_indices
    )
    grouped_indices = [
        idx
        for idx in prose_indices
        if container_counts[blocks[idx].element.container] > 1
    ]
    for idx in (
        set(prose_indices).difference(grouped_indices) if grouped_indices else ()
    ):
        if blocks[idx].zone is Zone.UNMARKED:
            labels[idx] = _BlockLabel.LIKELY
    if _BlockLabel.GOOD not in labels and (
        fallback_indices := grouped_indices or prose_indices or title_indices
    ):
        labels[max(fallback_indices, key=lambda idx: len(blocks[idx].text))] = (
            _BlockLabel.GOOD
        )
    return labels


def _classify_block(block: Block, stop_words: frozenset[str]) -> _BlockLabel:
    """Classify a block without considering its neighbours."""
    in_article = block.zone is Zone.ARTICLE
    length = len(block.text)
    if block.element.tag == "h1" and (in_article or not block.link_chars):
        return _BlockLabel.UNDECIDED
    if block.link_chars > length * (
        _MAX_LINK_DENSITY_IN_ARTICLE if in_article else _MAX_LINK_DENSITY
    ):
        return _BlockLabel.BAD
    if block.zone is Zone.OUTSIDE or (
        not in_article and "©" in block.text and length < _LONG_CHARS
    ):
        return _BlockLabel.BAD
    if length < _SHORT_CHARS:
        return _BlockLabel.UNDECIDED
    words = block.text.lower().split()
    density = sum(word.strip(string.punctuation) in stop_words for word in words) / len(
        words
    )
    if density < _LOW_STOP_WORD_DENSITY:
        return _BlockLabel.UNDECIDED
    return (
        _BlockLabel.GOOD
        if in_article or (length >= _LONG_CHARS and density >= _HIGH_STOP_WORD_DENSITY)
        else _BlockLabel.LIKELY
    )


def _iter_previous_decided(
    labelled: Iterable[tuple[Block, _BlockLabel]],
) -> Iterator[tuple[Block, _BlockLabel] | None]:
    """Yield each block's nearest preceding GOOD or BAD block. Labels don't propagate into an article from outside."""
    last_decided = None
    for block, label in labelled:
        if (
            last_decided
            and block.zone is Zone.ARTICLE
            and last_decided[0].zone is not Zone.ARTICLE
        ):
            last_decided = None
        yield last_decided
        if label in (_BlockLabel.GOOD, _BlockLabel.BAD):
            last_decided = block, label


def _should_keep_block(
    block: Block, label: _BlockLabel, neighbours: list[tuple[Block, _BlockLabel] | None]
) -> bool:
    """Decide whether to keep a block, using its neighbours unless it is already GOOD or BAD (second pass).

    An article block is kept unless both neighbours are BAD. Any other block is kept if both neighbours are GOOD, if
    it is a heading whose next neighbour is GOOD, or if it shares a container with a GOOD neighbour.
    """
    if label in (_BlockLabel.GOOD, _BlockLabel.BAD):
        return label is _BlockLabel.GOOD
    if block.zone is Zone.ARTICLE:
        return not all(
            neighbour and neighbour[1] is _BlockLabel.BAD for neighbour in neighbours
        )
    prev_good, next_good = (
        neighbour[0] if neighbour and neighbour[1] is _BlockLabel.GOOD else None
        for neighbour in neighbours
    )
    if next_good and (prev_good or block.is_heading):
        return True
    return any(
        good_block and good_block.element.container is block.element.container
        for good_block in (prev_good, next_good)
    )
