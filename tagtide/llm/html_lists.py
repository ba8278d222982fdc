"""HTML list item markers: bullets, numbers, letters and Roman numerals."""

from string import ascii_uppercase

from tagtide.llm.html_tree import Element

# Maps the HTML `type` attribute to its CSS `list-style-type`.
_LIST_STYLE_TYPES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
_ROMAN_VALUES = (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1)
_ROMAN_SYMBOLS = "M CM D CD C XC L XL X IX V IV I".split()


class ListCounter:
    """Tracks a list's numbering and marker style while its items are rendered."""

    def __init__(self, element: Element, list_style: str | None = None):
        ordered_style = _LIST_STYLE_TYPES.get(
            element.attributes.get("type", ""), "decimal"
        )
        self._style = list_style or (ordered_style if element.tag == "ol" else "disc")
        self._step = -1 if "reversed" in element.attributes else 1
        item_count = sum(
            getattr(child, "tag", "") == "li" for child in element.children
        )
        self._next = element.integer("start", 1 if self._step > 0 else item_count)

    def marker(self, item: Element, list_style: str | None = None) -> str:
        """Advance the counter and return the item's marker."""
        number = item.integer("value", self._next)
        self._next = number + self._step
        style = list_style or self._style
        if style == "none":
            return ""
        if style in ("disc", "circle", "square"):
            return "- "
        label = str(number)
        if style.endswith(("-alpha", "-latin")) and number > 0:
            label = _format_alphabetic(number)
        elif style.endswith("-roman") and 0 < number < 4000:
            label = _roman(number)
        return f"{label.lower() if style.startswith('lower') else label}. "


def _format_alphabetic(number: int) -> str:
    label = ""
    while number:
        number, letter_index = divmod(number - 1, len(ascii_uppercase))
        label = ascii_uppercase[letter_index] + label
    return label


def _roman(number: int) -> str:
    numeral = ""
    for value, symbol in zip(_ROMAN_VALUES, _ROMAN_SYMBOLS, strict=True):
        count, number = divmod(number, value)
        numeral += symbol * count
    return numeral
