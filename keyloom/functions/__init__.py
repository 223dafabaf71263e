"""Column-level helpers: text case and tokenizing, ids, epoch milliseconds."""

from keyloom.functions.text import (
    ASCII_SPLIT,
    LITERAL_SPLIT,
    WORD_SPLIT,
    lower_text,
    tokens,
    upper_text,
)
from keyloom.functions.times import from_millis, to_millis, utc_date_text, utc_hour

__all__ = [
    "ASCII_SPLIT", "LITERAL_SPLIT", "WORD_SPLIT", "lower_text", "tokens", "upper_text",
    "from_millis", "to_millis", "utc_date_text", "utc_hour",
]
