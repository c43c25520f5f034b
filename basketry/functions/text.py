"""The review tokeniser as native column expressions.

A token is obtained by deleting exactly the ten characters ``( ) , . ! ? : ; [ ]``
(nothing put in their place), lower-casing with full Unicode rules, and
splitting on the single space U+0020.  Pieces that are empty or consist only
of whitespace are dropped; the others are kept untrimmed, so a tab or newline
may sit inside a token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from review text before splitting.
DELETED_PUNCTUATION = "(),.!?:;[]"

# A token is kept when it holds a character outside this whitespace class:
# the characters Python's str.isspace() accepts, that is ASCII tab to
# carriage return, the separators U+001C to U+001F, space, U+0085, U+00A0,
# U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
NON_WHITESPACE = (
    "[^\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)


def keep_token(token: Column) -> Column:
    """True for a piece that is not empty and not all whitespace."""
    return token.rlike(NON_WHITESPACE)


def tokens_of(text: Column | str) -> Column:
    """array<string> of the kept tokens of ``text`` in text order (null text: null)."""
    c = F.col(text) if isinstance(text, str) else text
    cleaned = F.lower(F.translate(c, DELETED_PUNCTUATION, ""))
    pieces = F.split(cleaned, " ", -1)
    return F.filter(pieces, keep_token)
