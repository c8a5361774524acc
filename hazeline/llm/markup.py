"""Parse HTML, including malformed markup, into a container tree and a list of text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

_ATTRIBUTES = r"""(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
PARAGRAPH_TAGS = set(
    "blockquote caption dd dt figcaption h2 h3 h4 h5 h6 li p pre summary th".split()
)
BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_CONTAINER_TAGS = {
    *"address article body center details div dl fieldset figure form h1 main ol".split(),
    *"section table td tr ul".split(),
    *BOILERPLATE_TAGS,
}
_TEXT_TAGS = PARAGRAPH_TAGS | {"h1"}
_BLOCK_BOUNDARY_TAGS = PARAGRAPH_TAGS | _CONTAINER_TAGS | {"hr"}

# Open elements implicitly closed by each start tag. Other block tags only close a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Words in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies disqus footer gdpr
    header logo masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_STATE_NAME = re.compile(r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S*")
_SERIAL_NUMBER = re.compile("(?<=[-_])[0-9]+|[0-9]{3,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Container:
    """An HTML element that contains text blocks.

    ``role`` hashes the path from the root and is shared by siblings with the same tag and name.
    ``slot`` also includes each path element's position among those siblings. ``furniture`` flags
    boilerplate. Containers are stored in document order, so a container's descendants follow it
    up to and including index ``last``.
    """

    tag: str
    role: int
    slot: int
    parent: int
    furniture: bool
    last: int = 0


class Block(NamedTuple):
    """A text block with character references decoded and whitespace collapsed.

    ``prose_chars`` counts non-link characters. ``bare`` flags text that is not directly inside a
    paragraph or heading.
    """

    container: int
    text: str
    prose_chars: int
    bare: bool


class Page(NamedTuple):
    """A parsed page's containers and text blocks. The first container is the root."""

    containers: list[Container]
    blocks: list[Block]


class _OpenElement(NamedTuple):
    tag: str
    container: int
    block: int
    link: bool
    unread: bool


def hash_token(role: int, content: str) -> int:
    """Return a 63-bit hash of a tag or text, seeded with its parent container's role."""
    return xxhash.xxh3_64_intdigest(content.encode(errors="replace"), role) >> 1


def read_page(source: str) -> Page:
    """Parse a page in one pass, skipping text in comments, scripts, styles and hidden elements."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(source):
        if match.start() > position:
            parser.add_text(source[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(source[position:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        self.page = Page([Container("", 0, 1, 0, False)], [])
        self.stack = [_OpenElement("", 0, 0, False, False)]
        self.open_tags = Counter()
        self.siblings = Counter()
        self.pieces, self.link_chars = [], 0

    def add_text(self, text: str) -> None:
        if not self.stack[-1].unread:
            self.pieces.append(_unescape(text) if "&" in text else text)
            if self.stack[-1].link:
                self.link_chars += len(self.pieces[-1])

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_BOUNDARY_TAGS:
            self._end_block()
            while self.stack[self.stack[-1].block].tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._pop()
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        name, semantic_tag, is_boilerplate, is_hidden = _classify_element(
            tag, attributes
        )
        _, container, block, in_link, skip_text = self.stack[-1]
        if tag in _BLOCK_BOUNDARY_TAGS:
            block = len(self.stack)
            if name or is_boilerplate or tag in _CONTAINER_TAGS:
                container = self._add_container(
                    semantic_tag, name, container, is_boilerplate
                )
        elif is_boilerplate and not (self.open_tags["pre"] or self.open_tags["code"]):
            is_hidden = True
        skip_text = skip_text or is_hidden or tag in _IGNORED_TAGS
        self.stack.append(
            _OpenElement(tag, container, block, in_link or tag == "a", skip_text)
        )
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_BOUNDARY_TAGS:
            self._end_block()
        while self.open_tags[tag]:
            # A misnested inline end tag must not close blocks opened after its start tag.
            if (
                tag not in _BLOCK_BOUNDARY_TAGS
                and self.stack[-1].tag in _CONTAINER_TAGS
            ):
                return
            if self._pop() == tag:
                return

    def finish(self) -> Page:
        self._end_block()
        containers = self.page.containers
        for index in reversed(range(len(containers))):
            container = containers[index]
            parent = containers[containers[index].parent]
            container.last = max(container.last, index)
            parent.last = max(parent.last, container.last)
        return self.page

    def _add_container(
        self, tag: str, name: str, parent_index: int, is_boilerplate: bool
    ) -> int:
        parent = self.page.containers[parent_index]
        element = f"<{tag} {name}>"
        self.siblings[parent_index, element] += 1
        role = hash_token(parent.role, element)
        slot = hash_token(
            parent.slot, f"{element}{self.siblings[parent_index, element]}"
        )
        # Treat a nested article as a comment on the enclosing article.
        is_boilerplate = is_boilerplate or (
            tag == "article" and self.open_tags[tag] > 0
        )
        self.page.containers.append(
            Container(tag, role, slot, parent_index, is_boilerplate)
        )
        return len(self.page.containers) - 1

    def _pop(self) -> str:
        tag = self.stack[-1].tag
        if tag in _BLOCK_BOUNDARY_TAGS:
            self._end_block()
        self.open_tags[self.stack.pop().tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                prose_chars = max(len(text) - self.link_chars, 0)
                is_bare = self.stack[self.stack[-1].block].tag not in _TEXT_TAGS
                self.page.blocks.append(
                    Block(self.stack[-1].container, text, prose_chars, is_bare)
                )
            self.pieces, self.link_chars = [], 0


def _unescape(text: str) -> str:
    """Decode character references, truncating oversized numeric ones before conversion."""
    text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    return html.unescape(text)


def _classify_element(tag: str, attributes: str) -> tuple[str, str, bool, bool]:
    """Return an element's normalized name, semantic tag, boilerplate flag and hidden flag."""
    is_boilerplate = tag in BOILERPLATE_TAGS or tag == "form"
    if not attributes or tag in ("html", "body", "a", "h1", "h2", "h3"):
        return "", tag, is_boilerplate, False
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = {word.lower() for word in _NAME_WORD.findall(_STATE_NAME.sub("", names))}
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    name = _SERIAL_NUMBER.sub("0", "".join(names.split()[:1]))
    semantic_tag = attrs["role"] if attrs.get("role") in ("article", "main") else tag
    return (
        name,
        semantic_tag,
        is_boilerplate or not words.isdisjoint(_BOILERPLATE_WORDS),
        is_hidden,
    )
