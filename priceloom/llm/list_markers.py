"""Format list item markers as bullets, numbers, letters or Roman numerals."""

from string import ascii_lowercase

# List styles by HTML ``type`` attribute value. ``LIST_STYLES`` holds all supported styles.
TYPE_ATTRIBUTES = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
_BULLETS = ("disc", "circle", "square")
LIST_STYLES = {
    "none",
    *_BULLETS,
    *TYPE_ATTRIBUTES.values(),
    "lower-latin",
    "upper-latin",
}

# Roman numerals and their values, in descending order.
_ROMAN_NUMERALS = "m cm d cd c xc l xl x ix v iv i".split()
_ROMAN_VALUES = (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1)


def format_list_marker(style: str, number: int) -> str:
    """Return an item's marker with a trailing space. Out-of-range numbers fall back to decimal."""
    if style == "none":
        return ""
    if style in _BULLETS:
        return "- "
    case, _, numbering = style.partition("-")
    if numbering == "roman" and 0 < number < 4000:
        label = _to_roman(number)
    elif numbering in ("alpha", "latin") and number > 0:
        label = _to_alpha(number)
    else:
        label = str(number)
    return f"{label.upper() if case == 'upper' else label}. "


def _to_roman(number: int) -> str:
    result = ""
    for numeral, value in zip(_ROMAN_NUMERALS, _ROMAN_VALUES):
        count, number = divmod(number, value)
        result += numeral * count
    return result


def _to_alpha(number: int) -> str:
    quotient, remainder = divmod(number - 1, len(ascii_lowercase))
    return (_to_alpha(quotient) if quotient else "") + ascii_lowercase[remainder]
