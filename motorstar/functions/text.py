"""Text tidying: strip Unicode whitespace, null words, upper-casing, key normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (29 of them: ASCII blanks,
# the four information separators, NEL, no-break space, the Unicode space
# separators, line and paragraph separators, ideographic space).  Spark's
# trim() only removes U+0020, so btrim() gets this set explicitly.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Exact words that text cleanup turns into null (case-sensitive).
CLEAN_NULL_WORDS = ("nan", "None", "")

# Words that key normalization turns into null, tested after upper-casing.
KEY_NULL_WORDS = ("NAN", "NONE", "")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c, null_words=CLEAN_NULL_WORDS) -> Column:
    """Strip whitespace, then make any of ``null_words`` (exact match) null."""
    stripped = strip_ws(c)
    return F.when(~stripped.isin(*null_words), stripped)


def upper_strip(c) -> Column:
    """Upper-case (full Unicode mapping) and strip; null stays null."""
    return strip_ws(F.upper(_col(c)))


def normalize_key(c, null_words=KEY_NULL_WORDS) -> Column:
    """Join-key form: text, upper case, stripped, null words and empty text null."""
    key = strip_ws(F.upper(_col(c).cast("string")))
    return F.when(~key.isin(*null_words), key)
