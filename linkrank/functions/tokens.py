"""Whitespace tokenisation and line classification for edge-list text.

An edge-list line is split on runs of whitespace, where whitespace is the set
that Python's ``str.split()`` uses.  Java's ``\\s`` knows only six of these
characters, so the set is spelled out.  Tokenising maps every separator to a
space with ``translate``, trims, and splits on runs of spaces with a limit of
three pieces: ``[first, second, rest]``.  All of it is Spark's own string
functions, run in whole-stage codegen on the JVM.

The token array is meant to be computed once per line (in its own
projection); the helpers below read from that column so that the optimizer
does not copy the string work into every use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token separators, as code points: tab, line feed, vertical tab, form feed,
# carriage return (09-0D); file, group, record and unit separators and space
# (1C-20); next line (85); no-break space (A0); ogham space mark (1680); en quad
# to hair space (2000-200A); line separator (2028); paragraph separator (2029);
# narrow no-break space (202F); medium mathematical space (205F); ideographic
# space (3000).
WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0E))
    + list(range(0x1C, 0x21))
    + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# The same set as a regular-expression character class (for SQL engines).
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
TOKEN_PATTERN = "[^" + WHITESPACE_CLASS + "]+"

# A line whose first token is exactly this is a comment.
COMMENT_TOKEN = "#"

# Line classes, in the order reports list them.
BLANK = "blank"
COMMENT = "comment"
ONE_TOKEN = "one_token"
EDGE = "edge"
LINE_KINDS = (BLANK, COMMENT, ONE_TOKEN, EDGE)


def leading_tokens(value: Column | str) -> Column:
    """``[first, second, rest]`` of a line; ``['']`` for a blank line.

    Only the first two tokens matter to edge parsing, so the split stops
    after them and long trailing text is never cut into pieces.
    """
    col = F.col(value) if isinstance(value, str) else value
    spaced = F.translate(col, WHITESPACE, " " * len(WHITESPACE))
    return F.split(F.trim(spaced), " +", 3)


def is_edge_line(tok: Column) -> Column:
    """Two or more tokens and a first token other than exactly ``#``."""
    return (F.size(tok) >= 2) & (F.get(tok, 0) != COMMENT_TOKEN)


def line_kind(tok: Column) -> Column:
    """Classify a line from its :func:`leading_tokens` array."""
    first = F.get(tok, 0)
    return (
        F.when(first == "", F.lit(BLANK))
        .when(first == COMMENT_TOKEN, F.lit(COMMENT))
        .when(F.size(tok) < 2, F.lit(ONE_TOKEN))
        .otherwise(F.lit(EDGE))
    )
