"""Lenient parsing of HTML into a well-nested sequence of block elements and text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

OPEN, TEXT, CLOSE = 1, 0, -1

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(?P<raw>script|style|title|textarea)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""",
    re.IGNORECASE,
)
_HIDDEN_PATTERN = re.compile(
    r"""(?:^|["']\s|^\s)\s*hidden(?![\w-])|display\s*:\s*none""", re.IGNORECASE
)
_DIGITS_PATTERN = re.compile(r"\d+")

# Keywords in an element's class, id or role that mark it as boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|popup
      |nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|contentinfo|sidebar|complementary|widget
      |related|share|social|comments?|replies)(?![a-z])""",
    re.VERBOSE,
)
_BOILERPLATE_TAGS = frozenset(
    "head nav header footer aside menu dialog button select noscript template svg iframe".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small span strike
    strong sub sup time tt u var wbr img""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = frozenset("div table tr td".split())

# Maps each element to the start tags that implicitly close it. Any block element closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "head": {"body", "div", "main", "article", "p", "h1"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}


@dataclass(slots=True)
class Element:
    """A block element that spans the tokens from `start` to `end`. Its `role` is a hash of its DOM path."""

    name: str
    role: int
    start: int
    end: int = 0
    is_furniture: bool = False
    holds_heading: bool = False
    n_unnamed_children: int = 0


@dataclass
class Page:
    """A tokenised page. Text is weighted by length; tags and boilerplate such as menus and adverts have zero weight."""

    roles: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    weights: list[int] = field(default_factory=list)
    texts: dict[int, str] = field(default_factory=dict)
    elements: list[Element] = field(default_factory=list)

    def add(self, role: int, kind: int, weight: int = 0) -> int:
        """Append a token and return its index."""
        self.roles.append(role)
        self.kinds.append(kind)
        self.weights.append(weight)
        return len(self.roles) - 1


def read_page(source: str) -> Page:
    """Tokenise any text as HTML, ignoring unmatched end tags and closing open elements at the end of the input."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(source):
        if match.start() > position:
            parser.text(source[position : match.start()])
        position = match.end()
        if match["slash"]:
            parser.end_tag(match["name"].lower())
        elif match["name"]:
            parser.start_tag(match["name"].lower(), match["attributes"])
    parser.text(source[position:])
    parser.end_tag("")
    return parser.page


def _hash_role(label: str, parent_role: int) -> int:
    """Return an even 63-bit hash. The next odd number is reserved for the matching end tag."""
    return xxh3_64_intdigest(label.encode(), parent_role) >> 2 << 1


class _PageParser:
    def __init__(self):
        self.page = Page()
        self.open: list[Element] = []
        self.open_names: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link = self.has_plain_text = False
        self._push("", 0, False)

    def text(self, raw_text: str) -> None:
        self.pieces.append(html.unescape(raw_text))
        self.has_plain_text |= not (self.in_link or raw_text.isspace())

    def start_tag(self, name: str, attributes: str) -> None:
        if name in _VOID_TAGS or (name == "svg" and attributes.endswith("/")):
            self.pieces.append("" if name in _INLINE_TAGS else " ")
            return
        self.in_link |= name == "a"
        use_attributes = attributes and name not in ("html", "body")
        identifiers = (
            " ".join(
                map("".join, _NAMING_ATTRIBUTE_PATTERN.findall(attributes))
            ).lower()
            if use_attributes
            else ""
        )
        has_boilerplate_hint = bool(
            use_attributes
            and (
                _BOILERPLATE_PATTERN.search(identifiers)
                or _HIDDEN_PATTERN.search(attributes)
            )
        )
        if name in _INLINE_TAGS:
            if not (has_boilerplate_hint or self.open_names[name]):
                return
        else:
            while self.open[-1].name == "p" or name in _IMPLICITLY_CLOSED_BY.get(
                self.open[-1].name, ()
            ):
                self._pop()
        parent = self.open[-1]
        label = _DIGITS_PATTERN.sub("", identifiers).strip().partition(" ")[0]
        if not label and name in _LAYOUT_TAGS:
            parent.n_unnamed_children += 1
            label = str(parent.n_unnamed_children)
        self._push(
            name,
            _hash_role(f"<{name} {label}", parent.role),
            has_boilerplate_hint or name == "form" or name in _BOILERPLATE_TAGS,
        )

    def end_tag(self, name: str) -> None:
        self.in_link &= name != "a"
        if self.open_names[name]:
            while self._pop().name != name:
                pass
        elif name not in _INLINE_TAGS:
            self.pieces.append(" ")

    def _push(self, name: str, role: int, is_boilerplate: bool) -> None:
        self._end_block()
        element = Element(
            name,
            role,
            self.page.add(role, OPEN),
            is_furniture=is_boilerplate,
            holds_heading=name == "h1",
        )
        self.open.append(element)
        self.open_names[name] += 1
        self.page.elements.append(element)

    def _pop(self) -> Element:
        self._end_block()
        element = self.open.pop()
        weights = self.page.weights
        self.open_names[element.name] -= 1
        self.in_link = False
        element.end = self.page.add(element.role + 1, CLOSE)
        if self.open:
            self.open[-1].holds_heading |= element.holds_heading
        if element.is_furniture:
            # A form, or a class such as "with-sidebar", may wrap the whole article.
            is_wrapper = element.holds_heading and sum(weights[element.start :]) > 200
            if element.name in _BOILERPLATE_TAGS or not is_wrapper:
                weights[element.start :] = [0] * (len(weights) - element.start)
        return element

    def _end_block(self) -> None:
        if self.pieces and (block := " ".join("".join(self.pieces).split())):
            parent = self.open[-1]
            is_menu_entry = not self.has_plain_text and parent.name in (
                "li",
                "div",
                "td",
            )
            self.page.texts[
                self.page.add(
                    _hash_role(block, parent.role),
                    TEXT,
                    0 if is_menu_entry else len(block),
                )
            ] = block
        self.pieces, self.has_plain_text = [], False
