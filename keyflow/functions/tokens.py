"""Tokenizing text lines into words, as JVM-side array expressions.

The delimiter rule: a line splits at every tab, pipe, apostrophe and space
(U+0020). Leading and inner empty tokens are kept and trailing empty tokens are
dropped, which is how ``String.split`` behaves on the JVM. Hence an empty line
is one empty token, a line made only of delimiters has no token, and a null
line has none. Nothing else is touched: no case folding, no Unicode
normalisation, carriage returns and no-break spaces stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four delimiter characters: tab, pipe, apostrophe, space.
DELIMITERS = "\t|' "
DELIMITER_PATTERN = "[\t|' ]"


def tokenize(line: str | Column) -> Column:
    """``array<string>`` of the line's tokens under the delimiter rule."""
    v = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(v, F.lit(DELIMITERS))
    empty = F.array().cast("array<string>")
    return (
        F.when(v.isNull(), empty)
        .when(v == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), empty)
        .otherwise(F.split(trimmed, DELIMITER_PATTERN, -1))
    )


def split_lines(text: str | Column) -> Column:
    """``array<string>`` of the lines of a text.

    Lines end at a newline; a final newline adds no empty line; an empty text
    is one empty line; a null text has no lines. Carriage returns stay.
    """
    t = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(t, "\n\\z", "")
    return F.when(t.isNull(), F.array().cast("array<string>")).otherwise(F.split(stripped, "\n", -1))
