"""Resolve the CSS declarations that control whether and how an element's text is rendered.

Supported selectors are a tag, a class, an id, or a tag with one class or id. Other rules depend on
DOM context or media conditions. If such a rule could make an element visible, style sheet rules
that hide it are ignored, so potentially visible text is never dropped.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from tagtide.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BRACE = re.compile(r"([{}])")
_DECLARATION = re.compile(
    r"""(?:^|;) \s*+ (display|visibility|white-space|list-style) (?:-type)? \s*+ :
        \s*+ (?:(?:inside|outside|url\([^;)]*+\))\s*+)*+ ([a-z-]++) [^;!]*+ (!\s*+important)?""",
    re.VERBOSE,
)
_PLAIN_SELECTOR = re.compile(r"([a-zA-Z][\w-]*+|)([.#][\w-]++|)")
_CONDITION = re.compile(r"\[[^\[\]]*+\]|\([^()]*+\)|:[\w-]*+")
_COMBINATOR = re.compile(r"[\s>+~]")
_NAME = re.compile(r"[.#]?[\w-]+")

# Values that hide text, keyed by property.
_HIDDEN_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}

# Specificity weight by selector prefix; a tag adds 1.
_SPECIFICITY = {"": 0, ".": 10, "#": 100}
_INLINE_SPECIFICITY = 1000


class _Declaration(NamedTuple):
    """A CSS declaration that sorts by cascade precedence, lowest first."""

    important: bool
    specificity: int
    order: tuple[int, int]
    name: str
    value: str

    @property
    def hides(self) -> bool:
        return self.value in _HIDDEN_VALUES.get(self.name, ())


class StyleSheet:
    """The rules of a page's `style` elements, indexed by selector."""

    def __init__(self, sheets: Iterable[Element]):
        self._winners: dict[str, dict[str, _Declaration]] = defaultdict(dict)
        self._maybe_shown: set[str] = set()
        rules = (rule for sheet in sheets for rule in _parse_rules(sheet))
        for rule_index, (selectors, body, is_conditional) in enumerate(rules):
            if cascaded := _cascade(_parse_declarations(body, 0, rule_index)):
                for selector in selectors.split(","):
                    self._add(selector.strip(), list(cascaded.values()), is_conditional)

    def _add(
        self, selector: str, declarations: list[_Declaration], is_conditional: bool
    ) -> None:
        if not is_conditional and (
            selector_match := _PLAIN_SELECTOR.fullmatch(selector)
        ):
            tag, name = selector_match.groups()
            key = tag.lower() + name
            specificity = bool(tag) + _SPECIFICITY[name[:1]]
            with_specificity = [
                decl._replace(specificity=specificity) for decl in declarations
            ]
            self._winners[key] = _cascade(
                [*self._winners[key].values(), *with_specificity]
            )
        elif any(
            decl.name in _HIDDEN_VALUES and not decl.hides for decl in declarations
        ):
            subject = _COMBINATOR.split(_CONDITION.sub("", selector))[-1]
            self._maybe_shown.update(_NAME.findall(subject.lower()) or ["*"])

    def declared(self, element: Element) -> dict[str, str]:
        """Return the cascaded value of each property set by a matching rule or an inline style."""
        tag, attributes = element.tag, element.attributes
        if not self._winners and "style" not in attributes:
            return {}
        names = [f".{name}" for name in attributes.get("class", "").split()]
        names += [f"#{name}" for name in attributes.get("id", "").split()]
        selectors = [tag, *names, *(tag + name for name in names)]
        declarations = [
            decl for key in selectors for decl in self._winners.get(key, {}).values()
        ]
        if not self._maybe_shown.isdisjoint(["*", tag, *map(str.lower, names)]):
            declarations = [decl for decl in declarations if not decl.hides]
        declarations += _parse_declarations(
            attributes.get("style", ""), _INLINE_SPECIFICITY, 0
        )
        return {name: decl.value for name, decl in _cascade(declarations).items()}


def _parse_rules(sheet: Element) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, body and whether it is conditional (nested or media-specific)."""
    source = _COMMENT.sub("", "".join(sheet.children))
    has_media_condition = sheet.attributes.get("media", "").strip().lower() not in (
        "",
        "all",
        "screen",
    )
    parts, selector_stack = _BRACE.split(source), []
    for text, brace in zip(parts[::2], parts[1::2], strict=False):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            selectors = selector_stack.pop()
            yield selectors, text, has_media_condition or bool(selector_stack)


def _parse_declarations(
    body: str, specificity: int, rule_index: int
) -> list[_Declaration]:
    return [
        _Declaration(bool(important), specificity, (rule_index, index), name, value)
        for index, (name, value, important) in enumerate(
            _DECLARATION.findall(body.lower())
        )
    ]


def _cascade(declarations: list[_Declaration]) -> dict[str, _Declaration]:
    return {declaration.name: declaration for declaration in sorted(declarations)}
