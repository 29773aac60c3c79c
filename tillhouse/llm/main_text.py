"""Main text extraction from web pages, using two-pass rule-based block classification.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The
first pass classifies each block independently by link density, length and stop-word density. In the
second, each undecided block inherits a label from the nearest classified blocks before and after it.
Both passes cover the whole page. An article or main element is a hint for ambiguous blocks inside it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.frames import pack_passthrough_columns
from tillhouse.llm.html_blocks import Block, split_into_blocks

# The most common function words in English, German, French and Spanish, two lines per language.
STOP_WORDS = frozenset(
    """a all an and are as at be been but by can for from had has have he her his i if in is it its
    not of on or our she so that the their they this to was we were which will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er für hat
    ich im ist mit nach nicht noch oder sich sie sind über um und von war wie wir wird zu zum
    au aux avec ce cette d dans de du elle en est et il ils je l la le les mais ne nous ont ou par
    pas plus pour qu que qui sa se ses son sont sur un une vous à été
    al como con del el es esta este fue ha las lo los muy más no o para pero por si sin sobre su
    sus también una y ya""".split()
)

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
UNCLEAR = "unclear"

_WORD_PATTERN = re.compile(r"\w+")


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters and densities are fractions."""

    stop_words: frozenset[str] = STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    prose_stop_words: float = 0.2
    min_stop_words: float = 0.05
    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.7

    def judge(self, block: Block) -> str:
        """Classify a block as `GOOD` or `BAD`, or as `LIKELY` (good) or `UNCLEAR` if it needs context."""
        in_article = block.place.article
        link_threshold = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        if block.is_furniture:
            return BAD
        if in_article and block.tag == "h1":
            return GOOD
        if block.link_density > link_threshold:
            return BAD
        if len(block.text) < self.short_length:
            return UNCLEAR
        words = _WORD_PATTERN.findall(block.text.lower())
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / max(
            len(words), 1
        )
        is_long = len(block.text) >= self.long_length
        if stop_word_density >= self.prose_stop_words:
            return GOOD if is_long else LIKELY
        if is_long and stop_word_density >= self.min_stop_words:
            return LIKELY
        return BAD if is_long and not (in_article or block.place.main) else UNCLEAR


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Replace the `html` column of `pages` with `text`, the main text of the whole page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. The remaining blocks are joined in document order with a single space. A page that is
    null, empty or has no main text yields an empty string, and malformed HTML is tolerated. Rows
    are processed independently.
    """

    @arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py() or "", thresholds) for page in markup],
            pa.string(),
        )

    passthrough = pack_passthrough_columns(pages, "html", "text")
    return pages.select(passthrough, extract("html").alias("text")).select(
        "row.*", "text"
    )


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the main text from a single HTML page."""
    # Drop boilerplate inside marked content (e.g. an advert) so it does not affect neighbouring labels.
    blocks = [
        b
        for b in split_into_blocks(html)
        if not (b.is_furniture and _get_content_marker(b))
    ]
    labels = [thresholds.judge(block) for block in blocks]
    for i in _select_fallback_blocks(blocks, labels, thresholds):
        labels[i] = GOOD

    shared_depths = [block.shared_depth for block in blocks]
    preceding = _find_nearest_classified(blocks, labels, shared_depths)
    following = reversed(
        list(
            _find_nearest_classified(
                blocks[::-1], labels[::-1], [0, *shared_depths[:0:-1]]
            )
        )
    )
    return " ".join(
        block.text
        for block, label, before, after in zip(blocks, labels, preceding, following)
        if _inherit_label(block, label, before, after) == GOOD
    )


class _Neighbour(NamedTuple):
    """A classified neighbour. `closeness` is (common ancestor depth, whether tag and depth match)."""

    label: str
    closeness: tuple[int, bool]


def _get_content_marker(block: Block) -> str | None:
    """Return the enclosing element ("article" or "main") that marks a block as content, if any."""
    return "article" if block.place.article else "main" if block.place.main else None


def _select_fallback_blocks(
    blocks: list[Block], labels: list[str], thresholds: BlockThresholds
) -> list[int]:
    """Return the index of the longest `LIKELY` block for each content marker with no `GOOD` block.

    These give their neighbours a label to inherit. Unmarked `LIKELY` blocks qualify only if their
    total length reaches `long_length` or the total length of the marked text.
    """
    lengths = [len(block.text) for block in blocks]
    groups = defaultdict(list)
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label != BAD:
            groups[_get_content_marker(block), label].append(i)
    marked_length = sum(
        lengths[i] for (marker, _), indices in groups.items() if marker for i in indices
    )
    return [
        max(indices, key=lengths.__getitem__)
        for (marker, label), indices in groups.items()
        if label == LIKELY
        and (marker, GOOD) not in groups
        and (
            marker
            or sum(lengths[i] for i in indices)
            >= min(thresholds.long_length, marked_length)
        )
    ]


def _find_nearest_classified(
    blocks: list[Block], labels: list[str], shared_depths: list[int]
) -> Iterator[_Neighbour]:
    """Yield the nearest preceding `GOOD` or `BAD` neighbour of each block.

    `shared_depths` holds the depth of each block's common ancestor with the previous block. The
    page boundary counts as `BAD`. For blocks inside marked content, its boundary counts as `GOOD`.
    """
    last_label = BAD
    last_tag_and_depth = None
    min_shared_depth = 0
    last_marker, crossed_boundary = None, False
    for block, label, shared_depth in zip(blocks, labels, shared_depths):
        marker = _get_content_marker(block)
        last_marker, crossed_boundary = (
            marker,
            crossed_boundary or marker != last_marker,
        )
        min_shared_depth = min(min_shared_depth, shared_depth)
        neighbour_label = GOOD if marker and crossed_boundary else last_label
        yield _Neighbour(
            neighbour_label,
            (min_shared_depth, last_tag_and_depth == (block.tag, block.depth)),
        )
        if label in (GOOD, BAD):
            last_label = label
            last_tag_and_depth = (block.tag, block.depth)
            min_shared_depth = block.depth
            crossed_boundary = False


def _inherit_label(
    block: Block, label: str, before: _Neighbour, after: _Neighbour
) -> str:
    if label in (GOOD, BAD):
        return label
    if before.label == after.label or block.is_heading:
        return after.label
    if _get_content_marker(block):
        return GOOD
    if before.closeness == after.closeness:
        return GOOD if label == LIKELY else BAD
    return max(before, after, key=lambda neighbour: neighbour.closeness).label
