"""Cleaning and matching free text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

_WILDCARDS = {"%": ".*", "_": "."}


def to_sql_literal(text: str) -> str:
    """Any text as a SQL literal. Unusual text is spelled in hexadecimal, so nothing can escape."""
    if re.fullmatch(r"[\w~ ,.%-]*", text, re.ASCII):
        return f"'{text}'"
    return f"string(X'{text.encode(errors='replace').hex()}')"


def strip(text: str) -> str:
    """A SQL expression without surrounding white space of any kind; `trim` removes only blanks."""
    return f"btrim({text}, {to_sql_literal(WHITE_SPACE)})"


def normalize_keyword(text: str) -> str:
    """A SQL expression stripped and lower-cased, ready to be compared with a known word."""
    return f"lower({strip(text)})"


def contains_any(text: Column, tokens: Iterable[str]) -> Column:
    """Whether the text contains one of the tokens, ignoring ASCII case only.

    In a token, `_` stands for any one character and `%` for any run of characters.
    """
    patterns = (
        "".join(
            _WILDCARDS.get(char, rf"\x{{{ord(char):x}}}") for char in token.strip("%")
        )
        for token in tokens
    )
    return text.rlike("(?is)" + "|".join(patterns))
