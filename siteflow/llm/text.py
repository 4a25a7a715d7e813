"""Text expressions shared by the operators: ASCII case folding, white space and word counts."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII characters that separate words and pad lines.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z in lower case and every other character as it is.

    Plain ASCII strings take Spark's fast `lower`; the rest are translated letter by letter, because
    `lower` would also fold accented capitals.
    """
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def strip_white_space(text: Column) -> Column:
    """`text` without ASCII white space at either end."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space (bigint, 0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
