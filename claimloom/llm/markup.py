"""Parse HTML into a well-formed tree of block-level elements and text nodes.

Inline tags are flattened into the surrounding text and missing end tags are inferred, so pages
that share a template produce the same tokens even if their article markup is malformed.
"""

import re
from collections import Counter
from html import unescape

# Maximum nesting depth. Deeper elements are attached at this depth, as in browsers.
MAX_DEPTH = 100

TEXT = "#text"

# Tags that do not interrupt a run of text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Tags that have no content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag closes a paragraph.
_IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies foot footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share side "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
        | (?P<unread>script|style|title|textarea|noscript|template|svg|iframe)(?=[\s>])
          {_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unread)\s*>|\Z)
        | (?P<closing>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
        | [!?][^<>]*+> )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+\b|\d{3,}")


class Node:
    """An HTML element with its children, or a text node. ``token`` is the key for tree alignment."""

    def __init__(
        self, tag: str, token: str, is_boilerplate: bool = False, text: str = ""
    ) -> None:
        self.tag = tag
        self.token = token
        self.is_furniture = is_boilerplate
        self.text = text
        self.link_chars = 0
        self.children: list[Node] = []


def _build_element(tag: str, attributes: str) -> Node:
    if not attributes:
        return Node(tag, tag, tag in _BOILERPLATE_TAGS)
    names = " ".join(
        value.strip("\"'") for value in _NAME_ATTRIBUTES.findall(attributes)
    )
    has_boilerplate_name = any(
        word.lower() in _BOILERPLATE_WORDS for word in _NAME_WORD.findall(names)
    )
    is_hidden = (
        _HIDDEN.search(attributes) or "hidden" in _QUOTED.sub("", attributes).split()
    )
    token = ".".join([tag, *sorted(_SERIAL_NUMBER.sub("", names).split())])
    return Node(
        tag, token, tag in _BOILERPLATE_TAGS or has_boilerplate_name or bool(is_hidden)
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Node("", "")]
        self.open_tags: Counter[str] = Counter()
        self.run: list[str] = []
        self.in_link, self.link_chars = False, 0

    def text(self, raw_text: str) -> None:
        self.run.append(unescape(raw_text))
        self.link_chars += len(raw_text) if self.in_link else 0

    def attach(self, node: Node) -> None:
        self.open[min(len(self.open), MAX_DEPTH) - 1].children.append(node)

    def end_run(self) -> None:
        if self.run:
            if text := " ".join("".join(self.run).split()):
                node = Node(TEXT, TEXT, text=text)
                node.link_chars = min(self.link_chars, len(text))
                self.attach(node)
            self.run, self.link_chars = [], 0

    def close_last(self) -> str:
        node = self.open.pop()
        self.open_tags[node.tag] -= 1
        # Distinguish containers with no class, id or role by the tag of their first child.
        if node.token in ("div", "td") and node.children:
            node.token += f">{node.children[0].tag}"
        return node.tag

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.run.append(" ")
            return
        self.in_link |= tag == "a" and "href" in attributes.lower()
        node = _build_element(tag, attributes)
        if tag in _INLINE_TAGS and (
            tag in _VOID_TAGS or not (node.is_furniture or self.open_tags[tag])
        ):
            return
        self.end_run()
        while tag not in _INLINE_TAGS and self.open[-1].tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.close_last()
        if tag not in _VOID_TAGS and not attributes.endswith("/"):
            self.attach(node)
            self.open.append(node)
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self.in_link &= tag in _INLINE_TAGS and tag != "a"
        if tag not in _INLINE_TAGS or self.open_tags[tag]:
            self.end_run()
        while self.open_tags[tag] and self.close_last() != tag:
            pass


def parse(html: str) -> Node:
    """Parse a page into a tree, skipping comments, scripts, styles and other non-rendered content."""
    builder, position = _TreeBuilder(), 0
    for token in _TOKEN.finditer(html):
        if token.start() > position:
            builder.text(html[position : token.start()])
        position = token.end()
        if token["closing"]:
            builder.end(token["tag"].lower())
        elif token["tag"]:
            builder.start(token["tag"].lower(), token["attributes"])
    builder.text(html[position:])
    builder.end_run()
    while len(builder.open) > 1:
        builder.close_last()
    return builder.open[0]
