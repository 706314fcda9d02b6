"""Split an HTML page into text blocks annotated with metadata from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by how they affect text. All other tags, including custom ones, are inline.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
PARAGRAPH_TAGS = HEADING_TAGS | _name_set(
    "p pre blockquote li dt dd figcaption caption"
)
_BLOCK_TAGS = PARAGRAPH_TAGS | _name_set(
    "address article aside body center details div dl fieldset figure footer form header hgroup hr "
    "main menu nav ol section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INVISIBLE_TAGS = _name_set(
    "audio button canvas datalist dialog iframe noscript object script select style svg template "
    "textarea title video"
)
# Open elements that each start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
}
_IMPLIED_END_TAGS |= {"th": ["td", "th"], "tr": ["td", "th", "tr"]}

# Boilerplate is detected by tag, by ARIA role, and by the first or last word of a class or id.
_BOILERPLATE_TAGS = _name_set("aside footer form header menu nav")
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _name_set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disclaimer footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget"
)
# A class with one of these prefixes describes the content, e.g. "has-sidebar" or "tag-social".
_QUALIFIERS = _name_set("category has is no tag with without")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the index range ``[first, end)`` of the blocks it contains."""

    tag: str
    parent: "Element | None"
    first: int
    end: int = 0
    classes: str = ""
    is_hidden: bool = False
    is_furniture: bool = False
    is_article: bool = False
    outer_article: "Element | None" = None

    @property
    def kind(self) -> tuple:
        """Grouping key shared by siblings rendered from the same template."""
        return self.parent, self.tag, self.classes


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its link density and containing element."""

    text: str
    link_density: float
    element: Element


def split_page(html: str) -> tuple[list[Block], list[Element]]:
    """Return a page's visible text blocks and its block-level elements, root element first.

    Unclosed and unmatched tags are tolerated. Character references are decoded and whitespace is
    collapsed.
    """
    # HTMLParser fails on unknown marked sections and on references with thousands of digits.
    html = re.sub(
        r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*", r"&#\1", html.replace("<![", "<! [")
    )
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._holder = Element("", None, 0)
        self.blocks, self.elements = [], [self._holder]
        self._open = [self._holder]
        self._depth = Counter({"": 1})
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_block()
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._holder.tag == implied_tag:
                    self.handle_endtag(implied_tag)
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            self._parts.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        article = (
            self._holder
            if self._holder.tag == "article"
            else self._holder.outer_article
        )
        element = Element(tag, self._holder, 0, outer_article=article)
        _annotate_element(element, dict(attrs))
        element.is_hidden |= self._open[-1].is_hidden
        self._open.append(element)
        self._depth[tag] += 1
        if tag in _BLOCK_TAGS or element.is_furniture or element.is_article:
            self._end_block()
            element.first, self._holder = len(self.blocks), element
            self.elements.append(element)

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        depth = self._depth[tag]
        while depth and self._depth[tag] == depth:
            element = self._open.pop()
            self._depth[element.tag] -= 1
            if element is self._holder:
                self._end_block()
                element.end, self._holder = len(self.blocks), element.parent

    def handle_data(self, data):
        if not self._open[-1].is_hidden:
            self._parts.append(data)
            if self._depth["a"]:
                self._linked += len(" ".join(data.split()))

    def close(self):
        """Finish parsing. A truncated tag or comment is dropped, as it is in browsers."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        self.handle_endtag("")

    def _end_block(self):
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(Block(text, self._linked / len(text), self._holder))
            self._parts, self._linked = [], 0


def _annotate_element(element: Element, attributes: dict) -> None:
    element.is_hidden = element.tag in _INVISIBLE_TAGS
    element.is_article = element.tag in ("article", "main")
    element.is_furniture = element.tag in _BOILERPLATE_TAGS
    if not attributes:
        return
    element.classes = attributes.get("class") or ""
    role, style = ((attributes.get(name) or "").lower() for name in ("role", "style"))
    element.is_hidden |= "hidden" in attributes or "display:none" in style.replace(
        " ", ""
    )
    element.is_article |= (
        role in ("article", "main") or attributes.get("itemprop") == "articleBody"
    )
    element.is_furniture |= role in _BOILERPLATE_ROLES

    # Skip inline elements in a paragraph, where a class like "comment" only styles the text.
    if element.tag in _BLOCK_TAGS or element.parent.tag not in PARAGRAPH_TAGS:
        element_id = None if element.tag in HEADING_TAGS else attributes.get("id")
        for name in f"{element.classes} {element_id or ''}".split():
            words = [
                word.lower()
                for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
            ]
            if words and words[0] not in _QUALIFIERS:
                element.is_furniture |= not _BOILERPLATE_WORDS.isdisjoint(
                    [words[0], words[-1]]
                )
