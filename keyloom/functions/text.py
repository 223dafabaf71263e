"""Case mapping and tokenizing, all as JVM-side column expressions.

Spark's ``lower``/``upper`` apply full Unicode case mapping without a
locale (``ß`` upper-cases to ``SS``, ligatures expand) and do not
normalize, so NFC and NFD spellings stay different tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split at every character that is not a Unicode letter, mark, decimal
# digit or underscore: the word tokenizer.
WORD_SPLIT = r"[^\p{L}\p{M}\p{Nd}_]+"
# Split at every character other than ASCII letters, digits and underscore:
# the ASCII non-word split, so accented letters break words.
ASCII_SPLIT = r"[^A-Za-z0-9_]+"
# The literal three-character text backslash, W, plus, quoted so the regex
# engine matches it as text.  After lower-casing it can never occur.
LITERAL_SPLIT = r"\Q\W+\E"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c) -> Column:
    return F.lower(_col(c))


def upper_text(c) -> Column:
    return F.upper(_col(c))


def tokens(c, pattern: str = WORD_SPLIT, keep_empty: bool = False) -> Column:
    """Array of tokens of the lower-cased text split at ``pattern``.

    Empty tokens are dropped unless ``keep_empty``; a null text gives null.
    """
    parts = F.split(F.lower(_col(c)), pattern)
    if keep_empty:
        return parts
    return F.filter(parts, lambda t: t != F.lit(""))
