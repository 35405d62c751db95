"""Parsing of a web page into visible text blocks, each with its containing element.

Malformed HTML is handled as browsers handle it wherever that affects the text: paragraphs, list items and cells are
closed implicitly, unmatched end tags are ignored, and scripts end only at their own end tag. Parsing is linear in the
page size.
"""

import re
from dataclasses import dataclass, field
from html import unescape
from typing import Self

# Element roles inferred from the markup. FURNITURE marks boilerplate, such as navigation and footers.
PLAIN, ARTICLE, FURNITURE = range(3)

RAW_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
}
NON_TEXT_TAGS = {
    "template",
    "svg",
    "canvas",
    "object",
    "audio",
    "video",
    "select",
    "datalist",
    "button",
}
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside", "form", "dialog"}
BLOCK_TAGS = {
    *HEADING_TAGS,
    *BOILERPLATE_TAGS,
    *"address article blockquote br caption center dd details div dl dt fieldset figcaption figure hgroup hr".split(),
    *"legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split(),
}
# Maps a start tag to the open elements it implicitly closes. Every block tag closes an open paragraph.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "p": {"p", *HEADING_TAGS},
}

# Keywords in a class, id or role attribute that identify ads, boilerplate and article content.
AD_KEYWORDS = {
    *"ad ads adsense advert adverts advertisement advertising sponsor sponsored promo".split()
}
BOILERPLATE_KEYWORDS = {
    *"nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pager pagination toolbar topbar skip".split(),
    *"header masthead banner footer foot contentinfo copyright legal disclaimer".split(),
    *"sidebar side aside rail widget complementary related recommended trending teaser tags".split(),
    *"notice cookie cookies consent gdpr alert alertdialog dialog popup modal paywall".split(),
    *AD_KEYWORDS,
    *"form search login signup subscribe newsletter share sharing social".split(),
    *"comment comments commentlist reply replies respond responses discussion".split(),
}
ARTICLE_KEYWORDS = {"article", "main", "content", "post", "entry", "story"}
# A name such as `has-sidebar` or `tag-social` describes the element's context or topic, not the element itself.
QUALIFIER_PATTERN = re.compile(r"(?<![A-Za-z])(?:has|with|no|tag|category)[-_]\S*")
# On these tags, the keyword `header` refers to a section or table header, not the page header.
HEADER_TAGS = {*HEADING_TAGS, "thead", "tr", "th"}
# Inline tags used to embed ads and icons within a block.
INSET_TAGS = {"a", "span", "ins", "i"}
# Visible headings and labels that introduce boilerplate.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""(?: (?:\d+\ )?(?:reader\ |user\ )?comments?(?:\ \(\d+\))? | \d+\ (?:repl(?:y|ies)|responses?)
          | (?:leave|add|post)\ a\ (?:comment|reply) | (?:related|more|recent|popular)\ (?:articles|posts|stories)
          | you\ (?:may|might)\ also\ like | share\ this(?:\ \w+)? ):?""",
    re.IGNORECASE | re.VERBOSE,
)
AD_LABEL_PATTERN = re.compile(
    r"(?:advertisement|sponsored(?: content| links)?):?", re.IGNORECASE
)

MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Element:
    """An HTML element and its inherited state. `box` is the nearest block-level ancestor, or itself if block-level."""

    tag: str
    parent: Self | None = None
    names: str = ""
    role: int = PLAIN
    depth: int = 0
    unseen: bool = False
    in_link: bool = False
    box: Self | None = None


@dataclass
class Block:
    """Text between two block boundaries, with the outermost element that directly contains part of it."""

    text: str
    link_share: float
    element: Element

    @property
    def unlinked_chars(self) -> float:
        return len(self.text) * (1 - self.link_share)


@dataclass
class Page:
    """A parsed page: its elements, parents before children, and its text blocks in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("body")])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace."""
    builder = _PageBuilder()
    position = int(html.startswith("\ufeff"))
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag not in RAW_TEXT_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page


def split_identifier(name: str) -> list[str]:
    """Split an identifier such as `main-menu`, `mainMenu` or `Main menu` into lowercase words."""
    return [word.lower() for word in IDENTIFIER_WORD_PATTERN.findall(name)]


def _create_child_element(parent: Element, tag: str, attributes: str) -> Element:
    """Create the element for a start tag. Its `names` field joins the class, id, role and itemprop attributes."""
    role = (
        FURNITURE
        if tag in BOILERPLATE_TAGS
        else ARTICLE if tag in ("article", "main") else PLAIN
    )
    element = Element(
        tag,
        parent,
        "",
        role,
        parent.depth + 1,
        parent.unseen or tag in NON_TEXT_TAGS,
        parent.in_link,
    )
    element.box = element if tag in BLOCK_TAGS else parent.box
    if attributes:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        element.names = " ".join(
            [
                attrs[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attrs
            ]
        )
        element.unseen |= (
            "hidden" in attrs
            or "style" in attrs
            and bool(HIDDEN_STYLE_PATTERN.search(attrs["style"]))
        )
        element.unseen |= tag in INSET_TAGS and attrs.get("aria-hidden") == "true"
        element.in_link |= tag == "a" and "href" in attrs
    if element.names:
        words = {*split_identifier(QUALIFIER_PATTERN.sub("", element.names))} - (
            {"header"} if tag in HEADER_TAGS else set()
        )
        element.unseen |= tag in INSET_TAGS and bool(words & AD_KEYWORDS)
        element.role = max(
            role,
            (
                FURNITURE
                if words & BOILERPLATE_KEYWORDS
                else ARTICLE if words & ARTICLE_KEYWORDS else PLAIN
            ),
        )
    return element


class _PageBuilder:
    """Builds a `Page` from tags and text nodes in document order."""

    def __init__(self) -> None:
        self.page = Page()
        self.current = self.page.elements[0]
        self.current.box = self.current
        self.n_open: dict[str, int] = {}
        self.texts: list[tuple[str, Element]] = []

    def add_text(self, text: str) -> None:
        if not self.current.unseen and (self.texts or not text.isspace()):
            self.texts.append((_unescape_html(text), self.current))

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or tag in NON_TEXT_TAGS
            and attributes.endswith("/")
        ):
            return
        while is_block and self.current.box.tag in IMPLICITLY_CLOSED_TAGS.get(
            tag, ("p",)
        ):
            self._close(self.current.box.tag)
        self.current = _create_child_element(self.current, tag, attributes)
        self.page.elements.append(self.current)
        self.n_open[tag] = self.n_open.get(tag, 0) + 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self.n_open.get(tag):
            self._close(tag)

    def end_block(self) -> None:
        if not self.texts:
            return
        n_chars, n_link_chars, container = 0, 0, None
        for text, element in self.texts:
            if length := len(text.strip()):
                n_chars = n_chars + length
                n_link_chars = n_link_chars + length * element.in_link
                container = (
                    element
                    if container is None or element.depth < container.depth
                    else container
                )
        if container:
            text = " ".join("".join([text for text, _ in self.texts]).split())
            self.page.blocks.append(Block(text, n_link_chars / n_chars, container))
        self.texts = []

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self.current = self.current.tag, self.current.parent
            self.n_open[closed_tag] -= 1


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Python rejects integers with thousands of digits. Such references are not valid code points anyway, so they are
    replaced with U+FFFD.
    """
    try:
        return unescape(text)
    except ValueError:
        return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text))
