"""Extract the main text of web pages with a two-pass block classifier (after Pomikálek, 2011).

The first pass classifies each block independently. Prose is long, with high stop-word density and
low link density; menus and tag lists are the opposite. Short blocks are ambiguous, so the second
pass classifies them from the nearest good or bad blocks, since main text and boilerplate both tend
to be contiguous. Blocks that the markup identifies as boilerplate are dropped regardless of their
text; both passes run on the rest. The detected article region serves as a hint: it favours
ambiguous blocks inside it and excludes teasers and single-paragraph containers next to it.
"""

import re
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from enum import Enum
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame

from parcelpledge.llm.execution import apply_text_udf
from parcelpledge.llm.html_blocks import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    split_page,
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it
    its not of on or our she so that the their there they this to was we were which will with you
    als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist mit
    nach nicht oder sich sie sind und von war wie wir wird zu zum zur
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que
    qui se son sont sur un une vous
    al como con del el este ha las lo los más no o para pero por su sus una y
    """.split())

SHORT_CHARS, LONG_CHARS = 70, 200
MIN_STOP_WORD_DENSITY = 0.2
MAX_LINK_DENSITY = 0.5

# Patterns for short notices and for comment section headings.
_NOTICE = re.compile(
    r"©|all rights reserved|\buses? cookies|^(advertisement|sponsored)\b", re.I
)
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|kommentare|commentaires|comentarios)\W*\d*\W*|leave a reply",
    re.I,
)
_SENTENCE_END = re.compile(r"""[.!?…]["'”“’»)]*(\s|$)|[。！？।؟]""")
_NOT_LATIN = re.compile(r"[^\x00-\u024f]")

Label = Enum("Label", ["BAD", "AMBIGUOUS", "NEAR_GOOD", "GOOD"])


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    text_col: str = "text",
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add or replace ``text_col`` with each page's article blocks, space-joined in page order.

    The result is empty if the page is null or has no main text. Malformed HTML is parsed on a
    best-effort basis. Each row is processed in full within its partition, without a shuffle.
    """
    stop_set = frozenset(stop_words)

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, stop_set) for html in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(text_col, apply_text_udf(extract, html_col, "string"))


def main_text(html: str, stop_words: Collection[str] = STOP_WORDS) -> str:
    """Extract the main text of a single page."""
    blocks, elements = split_page(html)
    is_candidate = _non_boilerplate_mask(blocks, elements)
    is_text = [
        keep and not _is_links_or_notice(block)
        for block, keep in zip(blocks, is_candidate)
    ]
    article = _find_article(blocks, elements, is_candidate, is_text)
    sections = _find_continuations(article, blocks, is_text)
    is_delimited = article.is_article or _has_multiple_paragraphs(article, blocks)
    in_article = _inside_mask(
        [article, *sections] if is_delimited else sections, blocks
    )
    is_prose = _prose_mask(in_article, [article, *sections], blocks, elements)
    content = [_find_headline(blocks, is_candidate) or article, article, *sections]
    is_aside = _inside_mask(
        _find_side_notes(content, blocks, elements, is_text), blocks
    )

    indices = list(compress(range(len(blocks)), is_candidate))
    labels = [
        Label.BAD if is_aside[i] else classify_block(blocks[i], stop_words, is_prose[i])
        for i in indices
    ]
    hints = ([mask[i] for i in indices] for mask in (in_article, is_prose))
    keep_mask = classify_by_context([blocks[i] for i in indices], labels, *hints)
    return " ".join(blocks[i].text for i in compress(indices, keep_mask))


def classify_block(
    block: Block, stop_words: Collection[str], in_article: bool
) -> Label:
    """Label one block by its link density, length and stop-word density (first pass)."""
    tag = block.element.tag
    is_article_prose = in_article and (
        tag == "h1" or tag == "p" and block.text[-1] in ".!?"
    )
    if _is_links_or_notice(block) and not is_article_prose:
        return Label.BAD
    if len(block.text) < SHORT_CHARS:
        return Label.AMBIGUOUS
    words = block.text.lower().split()
    n_stop_words = sum(word.strip(string.punctuation) in stop_words for word in words)
    if n_stop_words >= MIN_STOP_WORD_DENSITY * len(words):
        return Label.GOOD if len(block.text) >= LONG_CHARS else Label.NEAR_GOOD

    # Code, numbers and other languages also lack stop words, but are marked up as paragraphs.
    return Label.AMBIGUOUS if in_article or tag in PARAGRAPH_TAGS else Label.BAD


def classify_by_context(
    blocks: list[Block],
    labels: list[Label],
    in_article: list[bool],
    is_prose: list[bool],
) -> list[bool]:
    """Return a mask of blocks to keep, based on the nearest good or bad neighbours (second pass).

    All undecided blocks between two good blocks are kept. With a good block on one side only, a
    block is kept if it is near-good, lies between the good block and a near-good one, is the good
    block's heading, or shares its container. Page boundaries count as bad. If no block is good, the
    best candidate is promoted.

    Inside the article, prose and near-good blocks count as good, and one such neighbour is enough.
    Any other block between two bad blocks is dropped.
    """
    undecided = [
        i for i, label in enumerate(labels) if label not in (Label.GOOD, Label.BAD)
    ]
    if undecided and Label.GOOD not in labels:
        best_index = max(
            undecided, key=lambda i: (labels[i].value, len(blocks[i].text))
        )
        labels = [
            Label.GOOD if i == best_index else label for i, label in enumerate(labels)
        ]

    keep_mask = [label is Label.GOOD for label in labels]
    for scan_order in (range(len(blocks)), range(len(blocks))[::-1]):
        last_good = None
        is_adjacent = False
        follows_text = False
        pending = []
        for i in scan_order:
            block, label = blocks[i], labels[i]
            if label is Label.BAD:
                is_adjacent = False
                follows_text = False
                pending = []
                continue
            follows_text |= is_prose[i] or label is not Label.AMBIGUOUS
            pending.append(i)
            is_preceding_heading = (
                scan_order.step < 0 and block.element.tag in HEADING_TAGS
            )
            if is_adjacent and (label is not Label.AMBIGUOUS or is_preceding_heading):
                while pending:
                    keep_mask[pending.pop()] = True
            if label is Label.GOOD:
                last_good, is_adjacent, pending = block, True, []
            elif in_article[i]:
                keep_mask[i] |= follows_text
            elif last_good and _is_sibling_content(block.element, last_good.element):
                keep_mask[i] = True
    return keep_mask


def _is_links_or_notice(block: Block) -> bool:
    is_notice = len(block.text) < LONG_CHARS and _NOTICE.search(block.text)
    return block.link_density > MAX_LINK_DENSITY or bool(is_notice)


def _inside_mask(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Return a mask of the blocks contained in any of ``elements``."""
    depth_deltas = [0] * (len(blocks) + 1)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _is_sibling_content(element: Element, good_element: Element) -> bool:
    """Check whether ``element`` is a sibling of ``good_element`` or in a list or quote beside it.

    Directly under the root, only siblings that both have paragraph tags qualify.
    """
    parent = good_element.parent
    if (
        parent is None
        or good_element.tag == "td"
        or not parent.first <= element.first < parent.end
    ):
        return False
    if parent.parent is None:
        return (
            element.parent is parent
            and {element.tag, good_element.tag} <= PARAGRAPH_TAGS
        )
    in_list_or_quote = element.parent and element.parent.tag in (
        "ul",
        "ol",
        "dl",
        "blockquote",
    )
    return element.parent is parent or bool(in_list_or_quote)


def _has_multiple_paragraphs(element: Element, blocks: list[Block]) -> bool:
    """Check whether a non-root element has multiple paragraphs as direct children."""
    block_elements = (block.element for block in blocks[element.first : element.end])
    paragraphs = [el for el in block_elements if el.parent is element and el.tag == "p"]
    return element.parent is not None and len(paragraphs) > 1


def _non_boilerplate_mask(blocks: list[Block], elements: list[Element]) -> list[bool]:
    """Return a mask of the blocks outside boilerplate elements.

    A wrapper containing the headline and most of the text is not treated as boilerplate.
    """
    cum_chars = _cumulative_non_link_chars(blocks, [True] * len(blocks))
    headlines = [i for i, block in enumerate(blocks) if block.element.tag == "h1"]
    depth_deltas = [0] * (len(blocks) + 1)
    for element in (el for el in elements if el.is_furniture):
        next_headline = headlines[bisect_left(headlines, element.first) :][:1]
        has_headline = bool(next_headline) and next_headline[0] < element.end
        text_ratio = (cum_chars[element.end] - cum_chars[element.first]) / max(
            cum_chars[-1], 1
        )
        wraps_page = (
            has_headline
            and text_ratio > 0.5
            or element.tag == "form"
            and text_ratio > 0.9
        )
        if not (wraps_page and element.end - element.first > 1):
            depth_deltas[element.first] += 1
            depth_deltas[element.end] -= 1
            if has_headline and element.parent.is_article:
                depth_deltas[next_headline[0]] -= 1
                depth_deltas[next_headline[0] + 1] += 1
    for first, end in _find_comment_ranges(
        blocks, elements, headlines[0] if headlines else 0
    ):
        depth_deltas[first] += 1
        depth_deltas[end] -= 1
    return [depth == 0 for depth in accumulate(depth_deltas[:-1])]


def _find_comment_ranges(
    blocks: list[Block], elements: list[Element], after: int
) -> Iterator[tuple]:
    """Yield the block ranges of user comments that are not identified by a class name.

    Comments are detected as blocks following a comments heading, as nested articles, or as similar
    siblings that each start with a linked author name. The last two must begin past ``after``, the
    block index of the headline.
    """
    for i, block in enumerate(blocks):
        if block.element.tag in HEADING_TAGS - {"h1"} and _COMMENTS_HEADING.fullmatch(
            block.text[:40]
        ):
            yield i, block.element.parent.end

    def has_byline(element: Element) -> bool:
        first_block = blocks[element.first]
        is_name = first_block.link_density > 0 and len(first_block.text) < SHORT_CHARS
        is_text = (
            first_block.element.tag in HEADING_TAGS or first_block.text[-1] in ".!?"
        )
        is_container = element.tag in ("div", "li") and element.end - element.first > 1
        return is_container and is_name and not is_text

    candidates = [el for el in elements if after < el.first < el.end]
    byline_counts = Counter(el.kind for el in candidates if has_byline(el))
    for el in candidates:
        outer = el.outer_article if el.tag == "article" else None
        if (
            outer
            and outer.first + 1 < el.first
            or byline_counts[el.kind] > 1
            and has_byline(el)
        ):
            yield el.first, el.end


def _find_article(
    blocks: list[Block],
    elements: list[Element],
    is_candidate: list[bool],
    is_text: list[bool],
) -> Element:
    """Return the most likely article container, or the root if the markup is inconclusive.

    Prefer a declared article containing the headline, then one with most of the text. Fall back to
    the headline's nearest ancestor with multiple paragraphs or a third of the text. The root and
    ``<main>`` may include sidebars, so a descendant with most of their text takes precedence.
    """
    is_body = [
        keep and block.element.tag != "h1" for block, keep in zip(blocks, is_candidate)
    ]
    cum_chars = _cumulative_non_link_chars(blocks, is_body)

    def size(element: Element) -> int:
        return cum_chars[element.end] - cum_chars[element.first]

    ancestors, element = [], _find_headline(blocks, is_candidate) or elements[0]
    while element.parent:
        ancestors.append(element)
        element = element.parent
    articles = [el for el in reversed(elements) if el.is_article]
    matches = [
        *(el for el in ancestors if el.is_article and size(el)),
        *sorted(
            (el for el in articles if 2 * size(el) > cum_chars[-1]),
            key=size,
            reverse=True,
        ),
        *(el for el in ancestors[1:2] if _has_multiple_paragraphs(el, blocks)),
        *(el for el in ancestors if 3 * size(el) >= max(cum_chars[-1], 1)),
    ]
    container = matches[0] if matches else elements[0]
    if container.parent and container.tag != "main":
        return container
    nested = [
        el for el in elements if container.first <= el.first and el.end <= container.end
    ]
    offsets = _cumulative_non_link_chars(blocks, is_text)
    counts = Counter(
        el.kind for el in nested if size(el) and offsets[el.first] < offsets[el.end]
    )
    dominant = (
        el for el in nested if 2 * size(el) > size(container) and counts[el.kind] == 1
    )
    paragraph_counts = Counter(
        block.element.parent for block in blocks if block.element.tag == "p"
    )
    columns = (el for el in dominant if paragraph_counts[el] > 1)
    return next((el for el in columns if not ancestors or el in ancestors), container)


def _find_continuations(
    article: Element, blocks: list[Block], is_text: list[bool]
) -> list[Element]:
    """Return the elements that may continue the article.

    An element needs multiple paragraphs, or just one if it is a later sibling of the same kind.
    """
    paragraphs = defaultdict(set)
    for block in compress(blocks, is_text):
        if block.element.tag == "p" and (
            len(block.text) >= SHORT_CHARS or block.text[-1] in ".!?"
        ):
            paragraphs[block.element.parent].add(block.text)

    def is_continuation(element: Element) -> bool:
        is_same_kind = element.kind == article.kind and not element.is_article
        return is_same_kind and element.first > article.end

    candidates = (
        el for el, texts in paragraphs.items() if len(texts) > 1 or is_continuation(el)
    )
    return [el for el in candidates if el.parent]


def _prose_mask(
    in_article: list[bool],
    sections: list[Element],
    blocks: list[Block],
    elements: list[Element],
) -> list[bool]:
    """Return a mask of article blocks that count as prose without stop words or good neighbours.

    This covers paragraphs, lists, table cells and bare text, plus any block with sentence-ending
    punctuation or in a script where whitespace-delimited stop words don't apply.
    """
    in_paragraph = _inside_mask(
        [el for el in elements if el.tag in PARAGRAPH_TAGS], blocks
    )
    containers = set(sections)

    def is_prose(block: Block) -> bool:
        is_body_text = block.element in containers or block.element.tag in ("td", "th")
        return (
            is_body_text
            or bool(_SENTENCE_END.search(block.text))
            or _is_non_latin(block.text)
        )

    return [
        is_article_block and (is_paragraph_block or is_prose(block))
        for block, is_article_block, is_paragraph_block in zip(
            blocks, in_article, in_paragraph
        )
    ]


def _is_non_latin(text: str) -> bool:
    return len(text) >= SHORT_CHARS and 2 * len(_NOT_LATIN.findall(text)) > len(text)


def _find_side_notes(
    content: list[Element],
    blocks: list[Block],
    elements: list[Element],
    is_text: list[bool],
) -> list[Element]:
    """Return single-paragraph containers that are separate articles or adjacent to ``content``.

    The main content spans from the headline to the last section. It must hold most of the page's
    text, counting duplicate blocks once; otherwise the result is empty.
    """
    first = min(el.first for el in content)
    end = max(el.end for el in content)

    def get_unique_texts(start: int, stop: int) -> set[tuple[str, str]]:
        text_blocks = compress(blocks[start:stop], is_text[start:stop])
        return {
            (b.element.tag, b.text)
            for b in text_blocks
            if b.element.tag not in HEADING_TAGS
        }

    def count_chars(start: int, stop: int) -> int:
        return sum(len(text) for _, text in get_unique_texts(start, stop))

    if 2 * count_chars(first, end) <= count_chars(0, len(blocks)):
        return []

    # An element without text, such as a banner or an image, also breaks adjacency.
    gaps = {(el.parent, el.first) for el in elements if el.first == el.end}

    def is_aside(el: Element) -> bool:
        if el.first < end and first < el.end or el.tag in PARAGRAPH_TAGS:
            return False
        boundary = end if el.first >= end else first
        is_adjacent = (
            boundary in (el.first, el.end) and (el.parent, boundary) not in gaps
        )
        is_outermost = el.parent.first < end and first < el.parent.end
        return (
            is_adjacent and is_outermost or el.tag == "article" and not el.outer_article
        )

    asides = filter(is_aside, elements[1:])
    return [
        el
        for el in asides
        if [tag for tag, _ in get_unique_texts(el.first, el.end)] == ["p"]
    ]


def _find_headline(blocks: list[Block], is_candidate: list[bool]) -> Element | None:
    """Return the first non-boilerplate ``<h1>`` that is not the site title, or None.

    A site title has only a menu below it in its container, followed by another heading.
    """
    for i, block in enumerate(blocks):
        if is_candidate[i] and block.element.tag == "h1":
            end = block.element.parent.end
            densities = (blocks[j].link_density for j in range(i + 1, end))
            precedes_menu = i + 1 < end and all(
                density > MAX_LINK_DENSITY for density in densities
            )
            precedes_heading = (
                end < len(blocks) and blocks[end].element.tag in HEADING_TAGS
            )
            if block.element.outer_article or not (precedes_menu and precedes_heading):
                return block.element
    return None


def _cumulative_non_link_chars(blocks: list[Block], mask: list[bool]) -> list[int]:
    """Return the prefix sums of non-link characters, counting only blocks selected by ``mask``."""
    sizes = (round(len(block.text) * (1 - block.link_density)) for block in blocks)
    return [
        0,
        *accumulate(size * is_selected for size, is_selected in zip(sizes, mask)),
    ]
