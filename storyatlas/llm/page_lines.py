"""Parse HTML into visible text lines using the standard library's event-based parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from storyatlas.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML tag categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "script style title template noscript iframe svg canvas object audio video select textarea button".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption summary".split()
)
PROSE_GROUP_TAGS = frozenset(
    "ul ol dl table thead tbody tfoot tr figure hgroup header details".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_CONTAINER_TAGS = frozenset(
    "html body main article section div center address fieldset".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS | PROSE_GROUP_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS | {"br", "hr"}
)
_BOX_TAGS = frozenset("div p ul ol a".split())
# Maps an element to the start tags that implicitly close it. Any block also closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Words in a class, id or role that almost always indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead banner footer contentinfo sidebar aside complementary
    cookie consent gdpr alertdialog dialog modal popup newsletter subscribe signup
    ad ads advert adverts advertisement sponsored promo comment comments respond disqus""".split()
)
# Ambiguous words that can indicate either boilerplate or the topic of an article section.
_BOILERPLATE_HINT_WORDS = frozenset(
    """search foot copyright disclaimer side rail widget related recommended trending notice cookies alert login
    advertising sponsor share social reply replies discussion""".split()
)
# Words that distinguish an article header from the page header.
_ARTICLE_WORDS = frozenset("article post entry story".split())
# Neutral words that only describe the shape, position or contents of a boilerplate element.
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    """box slot unit area bar block panel section container wrapper wrap inner list item items thread
    site page main global primary secondary top bottom left right inline user reader
    body content text title link links button buttons icons tools form articles posts stories""".split()
)
_KNOWN_WORDS = _BOILERPLATE_WORDS | _BOILERPLATE_HINT_WORDS | _LAYOUT_WORDS
# Text-to-tag ratio divisors for names that mix unknown words with, respectively, a trailing boilerplate word
# ("shoe-ad"), a boilerplate word elsewhere ("ad-hoc-networks"), or an ambiguous word ("side-effects").
_HEAD_DISCOUNT = 64
_PLAIN_DISCOUNT = 8
_DOUBTFUL_DISCOUNT = 2
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-sidebar", "tag-social" or "comments-open" describe an element's state or topic, not its role.
_MODIFIER = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_]|[-_](?:open|closed|enabled|disabled|free)$"
)
_MIN_WRAPPED_CHARACTERS = 200
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with a reference to its parent block. Line and character counts are final once it is closed.

    ``furniture`` marks boilerplate identified by the tag or by a full class, id or role name. A partial or ambiguous
    match sets a ``discount`` instead, and makes this element the ``suspect`` of its descendants.
    """

    tag: str
    style_class: str = ""
    parent: "Element | None" = None
    article: "Element | None" = None
    suspect: "Element | None" = None
    discount: int = 1
    unseen: bool = False
    link: bool = False
    furniture: bool = False
    holds_landmark: bool = False
    lines: int = 0
    characters: int = 0
    link_characters: int = 0


@dataclass(slots=True)
class Line:
    """A line of text in a ``block``, with the number of ``tags`` opened since the previous line."""

    text: str
    link_characters: int
    tags: int
    block: Element
    in_named_span: bool

    @property
    def is_furniture(self) -> bool:
        """Whether the line is boilerplate. Inline boilerplate must cover the whole line, so sentences stay intact."""
        return self.block.furniture or self.in_named_span

    @property
    def is_link(self) -> bool:
        return self.link_characters > 0.7 * len(self.text)

    @property
    def content(self) -> int:
        """The number of characters outside links and boilerplate."""
        return (
            0
            if self.is_furniture or self.is_link
            else len(self.text) - self.link_characters
        )

    @property
    def ratio(self) -> float:
        """The text-to-tag ratio, discounted for suspected boilerplate."""
        return (
            self.content
            / max(self.tags, 1)
            / (self.block.suspect.discount if self.block.suspect else 1)
        )


class _LineParser(HTMLParser):
    """Converts HTML parser events into text lines with tag counts."""

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self._open = [Element("")]
        self._open_tags: Counter[str] = Counter()
        self._block = self._open[0]
        self._blocks: list[Element] = []
        self._pieces: list[str] = []
        self._link_characters = self._tags = self._unseen = self._links = (
            self._named_spans
        ) = 0
        self._has_free_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ()) or (
                self._block.tag == "p" and tag != "br"
            ):
                self._close(self._block.tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        element = self._describe(tag, {name: value or "" for name, value in attrs})
        self._open.append(element)
        self._open_tags[tag] += 1
        self._unseen += element.unseen
        self._links += element.link
        if tag in _BLOCK_TAGS:
            self._block = element
            self._blocks.append(element)
        else:
            self._named_spans += element.furniture

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._has_free_text |= not (self._named_spans or data.isspace())
            if self._links:
                self._link_characters += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The standard parser raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing and propagate boilerplate flags to descendants, except from blocks that wrap the article."""
        # Drop unterminated markup, as browsers do. The standard parser would rescan it from every "<" it contains.
        if self.rawdata.startswith("<") and len(self.rawdata) > 1:
            self.rawdata = ""
        super().close()
        self._end_line()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        for block in self._blocks:
            block.furniture = block.parent.furniture or (
                block.furniture and not self._wraps_article(block)
            )
            block.suspect = (
                block
                if block.discount > 1 and not block.holds_landmark
                else block.parent.suspect
            )

    def _wraps_article(self, block: Element) -> bool:
        """Return whether the block wraps the main content, e.g. a page-wide form or an unclosed header."""
        page_characters = self._open[0].characters
        if block.lines < 2 or (
            block.tag in _BOILERPLATE_TAGS - {"form"}
            and block.characters < _MIN_WRAPPED_CHARACTERS
        ):
            return False
        if block.holds_landmark:
            return block.tag == "article" or 2 * block.characters > page_characters
        return (
            block.tag == "form"
            and block.characters == page_characters >= _MIN_WRAPPED_CHARACTERS
        )

    def _describe(self, tag: str, attributes: dict[str, str]) -> Element:
        element = Element(
            tag, attributes.get("class", ""), self._block, self._block.article
        )
        in_article = bool(
            element.article or self._open_tags["main"] or tag in HEADING_TAGS
        )
        element.furniture = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and in_article
        )
        if (
            attributes
            and tag not in ("html", "body", "main", "h1")
            and not self._open_tags["pre"]
        ):
            _classify_boilerplate(element, attributes, in_article)
        if tag == "article":
            element.article = element
        hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style", "")
        )
        element.link = tag == "a" and not (
            attributes.keys() & {"name", "id"} and "href" not in attributes
        )
        element.unseen = bool(tag in _IGNORED_TAGS or hidden)
        element.holds_landmark = (
            tag in ("h1", "main") or attributes.get("role") == "main"
        )
        return element

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._open[-1]
            if element is self._block:
                self._end_line()
                self._block = element.parent
                self._block.lines += element.lines
                self._block.characters += element.characters
                self._block.link_characters += element.link_characters
                self._block.holds_landmark |= element.holds_landmark
            else:
                self._named_spans -= element.furniture
            self._open.pop()
            self._open_tags[element.tag] -= 1
            self._unseen -= element.unseen
            self._links -= element.link
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        """Flush buffered text as a line. If there is no text, the tag count carries over to the next line."""
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text,
                    self._link_characters,
                    self._tags,
                    self._block,
                    not self._has_free_text,
                )
            )
            self._block.lines += 1
            self._block.characters += len(text) - self._link_characters
            self._block.link_characters += self._link_characters
            self._tags = 0
        self._pieces, self._link_characters, self._has_free_text = [], 0, False


def _classify_boilerplate(
    element: Element, attributes: dict[str, str], in_article: bool
) -> None:
    """Set ``furniture`` if a class, role or id clearly indicates boilerplate, or a ``discount`` for a weaker match.

    Ids often describe a topic, as do all names on sections, cells and spans, so ambiguous words there are only hints.
    """
    for attribute in (
        ("class", "role") if element.tag in HEADING_TAGS else ("class", "role", "id")
    ):
        for name in attributes.get(attribute, "").split():
            tokens = (
                []
                if _MODIFIER.search(name)
                else [word.lower() for word in _NAME_WORD.findall(name)]
            )
            words = set(tokens)
            if in_article or words & _ARTICLE_WORDS:
                words.discard("header")
                element.furniture &= element.tag != "header"
            has_keyword = bool(words & _BOILERPLATE_WORDS)
            has_hint = bool(words & _BOILERPLATE_HINT_WORDS)
            may_be_topic = attribute == "id" or element.tag not in _BOX_TAGS
            if words <= _KNOWN_WORDS and (
                has_keyword or (has_hint and not may_be_topic)
            ):
                element.furniture = True
            elif has_keyword:
                ends_with_keyword = tokens[-1] in words & _BOILERPLATE_WORDS
                element.discount = max(
                    element.discount,
                    _HEAD_DISCOUNT if ends_with_keyword else _PLAIN_DISCOUNT,
                )
            elif has_hint:
                element.discount = max(element.discount, _DOUBTFUL_DISCOUNT)


def parse_lines(html: str) -> list[Line]:
    """Return the visible text lines of a page. Malformed markup is parsed on a best-effort basis."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines
