"""Parse a web page into nested elements and text blocks, tolerating malformed HTML."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

import xxhash

# HTML tag groups: block-level, void (no end tag) and boilerplate (never contains the article).
CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    """address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup legend
    li menu ol p pre summary table th tr ul""".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer menu nav select svg video".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(("dd", "dt"), ("dd", "dt")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "li": ("li",),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role attribute that indicate boilerplate, and words that only describe layout.
_BOILERPLATE_WORD = re.compile(
    r"""(?:ad|advert(?:isement|ising)?|alert|banner|breadcrumb|comment(?:list)?|complementary
    |consent|contentinfo|cookie|dialog|footer|masthead|menu|modal|nav|navbar|navigation|newsletter
    |notice|pagination|popup|promo|related|replies|reply|share|sidebar|social|sponsor(?:ed)?
    |subscribe|widget)s?""",
    re.VERBOSE,
)
_LAYOUT_WORD = re.compile(
    r"""(?:area|article|author|bar|block|body|bottom|box|button|container|content|entry|form|icon
    |inline|inner|item|js|left|link|list|main|meta|page|panel|post|primary|reader|right|secondary
    |section|signup|site|slot|stories|text|thread|title|tool|top|unit|user|wrap|wrapper)s?""",
    re.VERBOSE,
)
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    |<(script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")


class BoilerplateHint(IntEnum):
    """Strength of a boilerplate signal: no match, a partial match (``market-share``) or a full name match."""

    NONE, WORD, NAME = range(3)


@dataclass(slots=True, eq=False)
class Element:
    """An element relevant to text extraction. ``role`` is a hash of its DOM path from the root."""

    tag: str
    parent: "Element | None"
    role: int
    depth: int
    named: bool = False
    is_chrome: bool = False
    hint: BoilerplateHint = BoilerplateHint.NONE


class TextBlock(NamedTuple):
    """Text between two block boundaries. ``token`` is a hash of the text and ``owner.role``."""

    text: str
    owner: Element
    token: int
    unlinked_chars: int


class Page:
    """A parsed page: ``elements`` and ``blocks`` in document order, and ``tokens`` for all tags and blocks.

    An element emits the token ``role`` for its start tag and ``~role`` for its end tag, whether
    explicit or implied.
    """

    def __init__(self, source: str):
        root = Element("", None, role=0, depth=0)
        self.elements = [root]
        self.blocks = []
        self.tokens = [root.role]
        self._open, self._open_tags = [root], Counter()
        self._parts = []
        self._linked_chars = 0
        self._in_link = False
        position = 0
        for match in _MARKUP.finditer(source):
            if match.start() > position:
                self._text(source[position : match.start()])
            position = match.end()
            if match[3]:
                self._tag(match[3].lower(), bool(match[2]), match[4])
        self._text(source[position:])
        while self._open:
            self._close()

    def _tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        if tag in ("br", "hr"):
            self._break()
        elif is_end_tag:
            while self._open_tags[tag] and self._close().tag != tag:
                pass
        elif tag in _BLOCK_TAGS:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._open[-1].tag in tags_to_close:
                self._close()
            self._break()
            self._push(self._element(tag, attributes))
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            # Track an inline element only if it hides its text, or its end tag could close one that does.
            if (
                attributes or tag in _BOILERPLATE_TAGS or self._open_tags[tag]
            ) and attributes[-1:] != "/":
                element = self._element(tag, attributes)
                if element.is_chrome or self._open_tags[tag]:
                    self._push(element)

    def _element(self, tag: str, attributes: str) -> Element:
        parent = self._open[-1]
        name = ""
        is_hidden = False
        hint = BoilerplateHint.NAME if tag == "form" else BoilerplateHint.NONE
        if attributes:
            pairs = _ATTRIBUTE.findall(attributes)
            parsed_attrs = {key.lower(): value.strip("\"'") for key, value in pairs}
            names = " ".join(
                parsed_attrs.get(key, "") for key in ("class", "id", "role")
            ).split()
            name = re.sub(r"\d+", "", names[0].lower()) if names else ""
            if tag not in HEADING_TAGS:
                # A section's id is usually derived from its heading, so it is a weaker signal.
                anchor = parsed_attrs.get("id") if tag == "section" else None
                hint = max(
                    [
                        hint,
                        *(
                            _get_boilerplate_hint(candidate, candidate == anchor)
                            for candidate in names
                        ),
                    ]
                )
            style = parsed_attrs.get("style", "").replace(" ", "").lower()
            is_hidden = "hidden" in parsed_attrs or "display:none" in style
        path_hash = _hash(f"<{tag}.{name}", parent.role)
        is_boilerplate = is_hidden or tag in _BOILERPLATE_TAGS
        return Element(
            tag, parent, path_hash, parent.depth + 1, bool(name), is_boilerplate, hint
        )

    def _push(self, element: Element) -> None:
        self.elements.append(element)
        self.tokens.append(element.role)
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _close(self) -> Element:
        if self._in_block():
            self._break()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self.tokens.append(~element.role)
        return element

    def _in_block(self) -> bool:
        return self._open[-1].tag in _BLOCK_TAGS or len(self._open) == 1

    def _text(self, text: str) -> None:
        if self._in_block():
            self._parts.append(html.unescape(text))
            self._linked_chars += self._in_link and len(self._parts[-1])

    def _break(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            owner = next(
                e for e in reversed(self._open) if e.tag in _BLOCK_TAGS or not e.parent
            )
            unlinked_chars = max(len(text) - self._linked_chars, 0)
            self.blocks.append(
                TextBlock(text, owner, _hash(text, owner.role), unlinked_chars)
            )
            self.tokens.append(self.blocks[-1].token)
        self._parts, self._linked_chars = [], 0


def _get_boilerplate_hint(name: str, is_anchor: bool) -> BoilerplateHint:
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)]
    unmatched_words = [word for word in words if not _BOILERPLATE_WORD.fullmatch(word)]
    if unmatched_words == words:
        return BoilerplateHint.NONE
    is_full_match = all(map(_LAYOUT_WORD.fullmatch, unmatched_words))
    return (
        BoilerplateHint.NAME
        if is_full_match and (not is_anchor or "comments" in words)
        else BoilerplateHint.WORD
    )


def _hash(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
