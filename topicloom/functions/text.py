"""Tokenize text into lower-case words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

ASCII_LETTER = "[A-Za-z]"
ANY_LETTER = r"\p{L}"


def words(text: str, min_length: int = 1, letter: str = ASCII_LETTER) -> Column:
    """Extract lower-case tokens of at least ``min_length`` consecutive letters, in text order.

    Tokens are matched before lower-casing because some non-ASCII characters, such as the
    Kelvin sign, have ASCII letters in their lower-case forms.
    """
    return expr(
        f"transform(regexp_extract_all({text}, r'{letter}{{{min_length},}}', 0), run -> lower(run))"
    )
