"""Parse possibly malformed HTML into block elements and the text runs between them."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import xxhash

# Block elements for page layout and for text structure. All others are treated as inline.
CONTAINERS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section"
    " table td tr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary th ul".split()
)

# Elements whose content is not rendered as text, and void elements, which have no content.
_SKIPPED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Tags, and words in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies search share"
    " sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# Open elements that each start tag implicitly closes, unless another block element is in between.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z) | [!?][^>]*>?
        | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*+) >?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"[-_]\d+\b")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """A block element.

    `kind` is a hash of its tag, its class, id and role names, and its container's `place`.
    `place` is a path hash that also distinguishes sibling containers of the same kind; paragraphs
    of the same kind share one `place`.
    """

    tag: str
    parent: int
    container: int
    kind: int
    place: int
    marked_as_furniture: bool = False
    in_article: bool = False
    hidden: bool = False


class TextRun(NamedTuple):
    """Text between two block tags, with its element's index and its non-link character count."""

    text: str
    element: int
    prose: int


class Page(NamedTuple):
    """A parsed page: its elements in document order, starting with a root, and its text runs."""

    elements: list[Element]
    runs: list[TextRun]


def hash_token(parent_hash: int, label: str) -> int:
    """Return a 63-bit hash of `label`, seeded with `parent_hash` (a `place` or `kind`)."""
    return xxhash.xxh3_64_intdigest(label.encode(), seed=parent_hash) >> 1


def parse_page(source: str) -> Page:
    """Parse a page in one pass, decoding character references and collapsing whitespace."""
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(source, position):
        parser.add_text(source[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in _SKIPPED_TAGS:
            if not attributes.endswith("/"):
                end_tag = re.compile(rf"</{tag}\b", re.IGNORECASE).search(
                    source, position
                )
                position = end_tag.start() if end_tag else len(source)
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(source[position:])
    parser.end_run()
    return parser.page


class _PageParser:
    def __init__(self):
        self.page = Page([Element("", 0, 0, 0, 0)], [])
        self._stack = [0]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        self._muted_tag, self._muted_depth = "", 0

    def add_text(self, raw: str) -> None:
        if raw and not self._muted_depth:
            text = (
                html.unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
            )
            self._pieces.append(text)
            self._linked += len(" ".join(text.split())) if self._in_link else 0

    def end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.page.runs.append(
                TextRun(text, self._stack[-1], max(0, len(text) - self._linked))
            )
        self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in CONTAINERS or tag in PARAGRAPHS:
            self.end_run()
            while self._top().tag == "p" or self._top().tag in _IMPLIED_END_TAGS.get(
                tag, HEADINGS
            ):
                self._pop()
            self._push(tag, *_classify_element(tag, attributes))
        elif tag in ("br", "hr"):
            self.end_run()
        elif self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and _classify_element(tag, attributes)[1]
        ):
            # Keep text inside <pre>: syntax highlighters use class names such as "comment".
            self._muted_tag, self._muted_depth = tag, int(not self._open_tags["pre"])

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            self.end_run()
            while self._pop() != tag:
                continue
        elif tag == "p":
            self.end_run()
        elif tag == "a":
            self._in_link = False
        elif self._muted_depth and tag == self._muted_tag:
            self._muted_depth -= 1

    def _top(self) -> Element:
        return self.page.elements[self._stack[-1]]

    def _push(self, tag: str, names: str, is_boilerplate: bool, hidden: bool) -> None:
        parent = self._top()
        index = len(self.page.elements)
        container = parent.container
        kind_hash = path_hash = hash_token(
            self.page.elements[container].place, f"<{tag} {names}"
        )
        if tag in CONTAINERS:
            self._siblings[kind_hash] += 1
            container = index
            path_hash = hash_token(kind_hash, f"<{self._siblings[kind_hash]}")
        in_article = parent.in_article or tag == "article"
        self.page.elements.append(
            Element(
                tag,
                self._stack[-1],
                container,
                kind_hash,
                path_hash,
                is_boilerplate,
                in_article,
                hidden,
            )
        )
        self._stack.append(index)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self.page.elements[self._stack.pop()].tag
        self._open_tags[tag] -= 1
        self._in_link, self._muted_depth = False, 0
        return tag


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """Return the class/id/role names without serial numbers, plus boilerplate and hidden flags."""
    if not attributes:
        return "", tag in _BOILERPLATE_TAGS, False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = _SERIAL_NUMBER.sub("", names).strip()
    # Ignore generated names such as "x3ad9", which carry no meaning.
    name_parts = [
        part
        for part in re.split(r"[\s_-]+", names)
        if part.rstrip("0123456789").isalpha()
    ]
    words = {word.lower() for part in name_parts for word in _NAME_WORD.findall(part)}
    hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "").lower())
    return (
        names,
        bool(hidden or tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS),
        bool(hidden),
    )
