"""Column expressions for cutting text into lines, tokens and fields.

Everything here is a plain Catalyst expression, so it runs inside whole-stage
code generation on the executors.  The splitting rules are those of a
line-oriented batch job:

* a line ends at LF, CRLF or a lone CR; a final break adds no empty line;
* a token list keeps leading and inner empty tokens but drops trailing ones,
  and an empty line yields exactly one empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace, space first: space, TAB, LF, VT, FF and CR.  The no-break
# space and other Unicode spaces are deliberately not in it.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def col_of(c: str | Column) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def split_lines(text: str | Column) -> Column:
    """Array of the lines of a text value.

    An empty text has no lines; ``"\\n"`` is one empty line; a final line
    break does not open a new line.  NULL stays NULL (and explodes to nothing).
    CRLF and lone CR are first turned into LF with plain string replacement,
    so the split itself is a single-character split without a regex engine.
    """
    text = col_of(text)
    unified = F.translate(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\r", "\n")
    body = F.when(unified.endswith("\n"), unified.substr(F.lit(1), F.length(unified) - 1)).otherwise(unified)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n"))


def whitespace_tokens(text: str | Column) -> Column:
    """Tokens separated by runs of ASCII whitespace."""
    return F.filter(spaced_pieces(text), lambda x, i: (i == 0) | (x != ""))


def spaced_pieces(text: str | Column) -> Column:
    """Pieces of a line cut at every single whitespace character.

    Trailing whitespace is trimmed first and every whitespace character is
    mapped to a space, so the cut is a plain one-character split.  Keeping
    the first piece and the non-empty others gives the whitespace tokens
    (runs of separators collapse, a leading run still yields one empty
    token); :func:`lineworks.operators.aggregates.tokenize` does that filter
    on exploded rows, inside generated code.
    """
    text = col_of(text)
    body = F.rtrim(text, F.lit(WHITESPACE_CHARS))
    spaced = F.translate(body, WHITESPACE_CHARS[1:], " " * (len(WHITESPACE_CHARS) - 1))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(spaced, " "))
    )


def comma_tokens(text: str | Column) -> Column:
    """Tokens separated by single commas; quotes carry no meaning."""
    text = col_of(text)
    body = F.rtrim(text, F.lit(","))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, ","))
    )


TOKENIZERS = {"whitespace": whitespace_tokens, "comma": comma_tokens}


def tokens(text: str | Column, how: str) -> Column:
    """Token array of a line for ``how`` = ``"whitespace"`` or ``"comma"``."""
    try:
        return TOKENIZERS[how](text)
    except KeyError:
        raise ValueError(f"unknown tokenizer {how!r}; use one of {sorted(TOKENIZERS)}") from None


def first_code_point(text: str | Column) -> Column:
    """First Unicode code point of a string, '' for an empty one."""
    return F.substring(col_of(text), 1, 1)


def text_before(text: str | Column, sep: str) -> Column:
    """Text before the first ``sep``, or the whole text when there is none."""
    return F.substring_index(col_of(text), sep, 1)


def text_after(text: str | Column, sep: str) -> Column:
    """Text after the first ``sep`` (further separators kept), '' if none."""
    text = col_of(text)
    pos = F.instr(text, sep)
    rest = text.substr(pos + F.lit(len(sep)), F.lit(2147483647))
    return F.when(pos > 0, rest).otherwise(F.lit(""))
