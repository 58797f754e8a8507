"""Tokenize HTML into a sequence of tags and text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Elements that do not interrupt the text around them.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose text is never article content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object select svg "
    "template video".split()
)
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = (
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies share sharing side-bar sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Elements that are implicitly closed by the next start tag with the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th tr option".split())

# A headline often links to its own page, so inline markup inside it is not penalized.
_HEADLINE_TAG = "h1"

FURNITURE, LINK = "furniture", "a"
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
           | [!?][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CAMEL_CASE_BOUNDARY_RE = re.compile(r"(?<=[a-z])(?=[A-Z])")
# A layout class such as "has-sidebar" describes the whole page and does not indicate boilerplate.
_WORD_START = r"(?<![a-z0-9])(?<!has.)(?<!with.)(?<!no.)(?<!tag.)(?<!category.)"
_BOILERPLATE_NAME_RE = re.compile(
    rf"{_WORD_START}(?:{'|'.join(BOILERPLATE_KEYWORDS)})(?![a-z])"
)
_HEADER_NAME_RE = re.compile(
    rf"{_WORD_START}(?<!entry.)(?<!post.)(?<!article.)header(?![a-z])"
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class HtmlSegment:
    """A text block, or a single tag between blocks."""

    tokens: list[tuple[str, int]]
    """(feature, count) pairs, e.g. `<p>` for the tag itself and `p` for words directly inside it."""
    text: str
    regions: tuple[int, ...]
    """Indices of the enclosing `article` and `main` elements."""
    zone: str = UNMARKED
    """Position relative to the page's main content region, if the markup identifies one."""


class _Element(NamedTuple):
    """An open element and the state its children inherit."""

    name: str = ""
    block: str = "body"
    in_link: bool = False
    furniture: str = ""
    regions: tuple[int, ...] = ()


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse and lowercase attributes, converting camelCase such as `cookieBar` to `cookie-bar`."""
    return dict(
        _ATTRIBUTE_RE.findall(_CAMEL_CASE_BOUNDARY_RE.sub("-", raw_attributes).lower())
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_region: bool) -> bool:
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_region:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    if "hidden" in attributes or _HIDDEN_STYLE_RE.search(attributes.get("style", "")):
        return True
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    return bool(
        _BOILERPLATE_NAME_RE.search(names)
        or not in_region
        and _HEADER_NAME_RE.search(names)
    )


class _PageParser:
    """Parser that tracks the stack of open elements and collects the segments of one page."""

    def __init__(self) -> None:
        self.pieces: list[HtmlSegment] = []
        self.region_names: list[str] = []
        self._open = [_Element()]
        self._n_open: Counter[str] = Counter()
        self._tokens: list[tuple[str, int]] = []
        self._text: list[str] = []

    def end_block(self) -> None:
        if self._tokens:
            text = " ".join("".join(self._text).split())
            self.pieces.append(HtmlSegment(self._tokens, text, self._open[-1].regions))
        self._tokens, self._text = [], []

    def _emit(self, feature: str, is_inline: bool, regions: tuple[int, ...]) -> None:
        if not is_inline:
            self.end_block()
            self.pieces.append(HtmlSegment([(f"<{feature}>", 1)], "", regions))
        elif self._open[-1].block != _HEADLINE_TAG:
            self._tokens.append((f"<{feature}>", 1))

    def text(self, raw_text: str) -> None:
        element = self._open[-1]
        if not element.furniture:
            self._text.append(text := html.unescape(raw_text))
            if words := text.split():
                # Some writing systems have no spaces, so count at least one word per ten characters.
                word_count = max(len(words), len("".join(words)) // 10)
                self._tokens.append(
                    (LINK if element.in_link else element.block, word_count)
                )

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        is_inline = tag in INLINE_TAGS
        block = self._open[-1].block
        is_void = tag in VOID_TAGS or raw_attributes[-2:].strip("\"' ") == "/"
        ends_paragraph = block == "p" and not (
            is_inline or is_void or tag in ("button", "svg")
        )
        if ends_paragraph or block == tag and tag in _IMPLICITLY_CLOSED_TAGS:
            self.end_tag(block)

        parent = self._open[-1]
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        is_main = tag == "main" or attributes.get("role", "").strip("\"'") == "main"
        is_region = is_main or tag == "article"
        # Some pages wrap everything in a form, or in an element named after their layout.
        boilerplate_tag = (
            ""
            if is_main or is_region and parent.furniture == "form"
            else parent.furniture
        )
        if not boilerplate_tag:
            boilerplate_tag = (
                tag if _is_boilerplate(tag, attributes, bool(parent.regions)) else ""
            )
            self._emit(FURNITURE if boilerplate_tag else tag, is_inline, parent.regions)
        if is_void:
            return
        regions = parent.regions
        if is_region and not boilerplate_tag:
            regions = (*regions[:2], len(self.region_names))
            self.region_names.append(tag)
        in_link = (
            tag == LINK
            and parent.block != _HEADLINE_TAG
            or parent.in_link
            and is_inline
        )
        block = parent.block if is_inline else tag
        self._open.append(_Element(tag, block, in_link, boilerplate_tag, regions))
        self._n_open[tag] += 1

    def end_tag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        is_inline = tag in INLINE_TAGS
        if not is_inline:
            self.end_block()
        # Inline end tags never close a block; otherwise a misplaced one would end the article.
        while not is_inline or self._open[-1].name in INLINE_TAGS:
            closed = self._open.pop()
            self._n_open[closed.name] -= 1
            if closed.name == tag:
                if not closed.furniture:
                    self._emit(tag, is_inline, self._open[-1].regions)
                return


def _find_content_region(
    segments: list[HtmlSegment], region_names: list[str]
) -> int | None:
    """Return the index of the main content region, or None if no region qualifies.

    Candidates must contain a headline or at least a third of the page's text. Prefer `article`
    over `main`, then regions with a headline, then the one with the most text.
    """
    sizes, headline_regions = Counter(), set()
    for segment in segments:
        if segment.text:
            sizes.update(dict.fromkeys(segment.regions, len(segment.text)))
        elif segment.tokens[0][0] == f"<{_HEADLINE_TAG}>":
            headline_regions.update(segment.regions)
    total_size = sum(len(segment.text) for segment in segments)
    candidates = [
        region
        for region, size in sizes.items()
        if region in headline_regions or 3 * size >= total_size
    ]
    rank_keys = {
        i: (region_names[i] == "article", i in headline_regions, sizes[i])
        for i in candidates
    }
    return max(rank_keys, key=rank_keys.get, default=None)


def read_pieces(page: str) -> list[HtmlSegment]:
    """Parse `page` into tag and text segments, in document order.

    Comments, scripts and styles are dropped, and each boilerplate element is collapsed to a single
    tag. Text blocks have their character references decoded and their whitespace normalized.
    """
    parser, position = _PageParser(), 0
    for markup in _MARKUP_RE.finditer(page):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        position = markup.end()
        _, slash, tag, attributes = markup.groups()
        if slash:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.text(page[position:])
    parser.end_block()

    if (region := _find_content_region(parser.pieces, parser.region_names)) is not None:
        for segment in parser.pieces:
            segment.zone = INSIDE if region in segment.regions else OUTSIDE
    return parser.pieces
