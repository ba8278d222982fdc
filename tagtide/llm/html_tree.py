"""A lenient HTML parser that infers omitted optional tags.

Implements the parts of the HTML standard's tree construction that affect text position or
visibility. Runs in linear time, even on deeply nested or malformed markup.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "colgroup", "tr"}
_SCOPES = CELLS | {"button", "caption", "object", "table", "template"}
_SPECIAL = BLOCKS | _TABLE_PARTS | _SCOPES

# Boundary elements for each scope kind. A tag cannot close elements outside its scope.
_SCOPE_BOUNDARIES = {
    "scope": _SCOPES,
    "table": {"table", "template"},
    "list": _SCOPES | LISTS,
    "special": _SPECIAL,
    "item": _SPECIAL - {"address", "div", "p"},
}
_SCOPE_KINDS_BY_TAG = {
    tag: [kind for kind in _SCOPE_BOUNDARIES if tag in _SCOPE_BOUNDARIES[kind]]
    for tag in _SPECIAL
}

# Maps a start tag to the elements it implicitly closes and the scope to search for them.
_IMPLIED_END_TAGS = {
    "a": (["a"], "special"),
    "button": (["button"], "scope"),
    "li": (["li"], "item"),
    "option": (["option"], "special"),
    "optgroup": (["option", "optgroup"], "special"),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], "item")),
    **dict.fromkeys(["rp", "rt"], (["rp", "rt"], "special")),
    **dict.fromkeys(HEADINGS, (HEADINGS, "special")),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) (?:>|\Z)
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+ (?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT_TAGS
}
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_INTEGER = re.compile(r"\s*+(-?[0-9]{1,9})")


class Element:
    """An HTML element with a tag, attributes and children (elements or decoded text nodes)."""

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []

    def integer(self, attribute: str, default: int) -> int:
        """Parse an attribute's leading integer, or return `default` if there is none."""
        match = _INTEGER.match(self.attributes.get(attribute, ""))
        return int(match[1]) if match else default


class Page(NamedTuple):
    """A parsed page: the element tree and its active `style` elements."""

    root: Element
    sheets: list[Element]


def parse(html: str) -> Page:
    """Parse a page or fragment into a tree, dropping comments and truncated tags."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.add(_decode_entities(html[position : match.start()]))
        position = match.end()
        closing_slash, tag, raw_attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif builder.start(tag, raw_attributes) and tag in _RAW_TEXT_TAGS:
            start = position
            position = _RAW_END[tag].search(html, position).start()
            content = html[start:position]
            builder.add(
                _decode_entities(content) if tag in ("textarea", "title") else content
            )
    builder.add(_decode_entities(html[position:]))
    return Page(builder.root, builder.sheets)


def _decode_entities(text: str) -> str:
    """Decode character references, truncating long numbers to avoid Python's int digit limit."""
    return unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    """Maintains the open element stack, indexed by tag and scope boundary for O(1) lookups."""

    def __init__(self) -> None:
        self.root = Element("html", {})
        self.sheets: list[Element] = []
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._barriers = {kind: [0] for kind in _SCOPE_BOUNDARIES}

    def add(self, child: Element | str) -> None:
        self._open[-1].children.append(child)

    def start(self, tag: str, raw_attributes: str) -> bool:
        """Apply implied end tags, insert the element and return whether it remains open."""
        if tag in ("html", "head", "body"):
            # These need no nodes, since head content is already hidden based on its own tags.
            return False
        if tag in _TABLE_PARTS and not self._enter_table(tag):
            return False
        if tag in BLOCKS:
            self._close(["p"], "scope")
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        attributes = {}
        for name, *values in _ATTRIBUTE.findall(raw_attributes):
            attributes.setdefault(name.lower(), "".join(values))
        is_foreign = (
            tag in ("svg", "math") or self._depths["svg"] or self._depths["math"]
        )
        if tag in _VOID_TAGS or is_foreign and raw_attributes.endswith("/"):
            self.add(Element(tag, attributes))
            return False
        self._push(Element(tag, attributes))
        if tag == "style" and not self._depths["template"]:
            self.sheets.append(self._open[-1])
        return True

    def end(self, tag: str) -> None:
        """Close an element and its descendants. Ignore unmatched end tags except `br` and `p`."""
        if tag in _TABLE_PARTS or tag in _SCOPE_BOUNDARIES["table"]:
            scope = "table"
        else:
            scope = "list" if tag == "li" else "scope" if tag in _SPECIAL else "special"
        if not self._close(HEADINGS if tag in HEADINGS else [tag], scope) and tag in (
            "br",
            "p",
        ):
            self.add(Element(tag, {}))

    def _enter_table(self, tag: str) -> bool:
        """Pop to the tag's parent, adding any implied `tbody`/`tr`. Return False outside tables."""
        table_depth = self._barriers["table"][-1]
        if not table_depth:
            return False
        parents = (
            ROW_GROUPS | {"tr"} if tag in CELLS else ROW_GROUPS if tag == "tr" else ()
        )
        depths = [depth for parent in parents for depth in self._depths[parent][-1:]]
        self._pop_to(max([table_depth, *depths]) + 1)
        if parents and len(self._open) == table_depth + 1:
            self._push(Element("tbody", {}))
        if tag in CELLS and self._open[-1].tag != "tr":
            self._push(Element("tr", {}))
        return True

    def _close(self, tags: Iterable[str], scope: str) -> bool:
        """Close each tag's innermost open element in `scope`. Return whether any was closed."""
        boundary_depth = self._barriers[scope][-1]
        initial_size = len(self._open)
        for tag in tags:
            if (depths := self._depths[tag]) and depths[-1] >= boundary_depth:
                self._pop_to(depths[-1])
        return len(self._open) < initial_size

    def _push(self, element: Element) -> None:
        self.add(element)
        self._depths[element.tag].append(len(self._open))
        for kind in _SCOPE_KINDS_BY_TAG.get(element.tag, ()):
            self._barriers[kind].append(len(self._open))
        self._open.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            for kind in _SCOPE_KINDS_BY_TAG.get(tag, ()):
                self._barriers[kind].pop()
