"""Text cleaning expressions for identifiers, flags and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions.columns import as_col

# Spellings accepted for a yes/no flag, compared after trimming and lower-casing.
TRUE_TOKENS = ["true", "1", "yes"]
FALSE_TOKENS = ["false", "0", "no"]


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only drops spaces)."""
    return F.regexp_replace(as_col(c), r"^\s+|\s+$", "")


def is_blank(c) -> Column:
    """True when the text is NULL or only white space."""
    return as_col(c).isNull() | (strip_ws(c) == "")


def remove_all_dot_zero(c) -> Column:
    """Remove every ``.0`` in the text, as exports of numeric accounts leave them."""
    return F.replace(as_col(c), F.lit(".0"), F.lit(""))


def remove_trailing_dot_zero(c) -> Column:
    """Remove one ``.0`` at the very end of the text."""
    return F.regexp_replace(as_col(c), r"\.0$", "")


def is_all_digits(c) -> Column:
    """True when the text is one or more ASCII digits."""
    return as_col(c).rlike(r"^[0-9]+$")


def zero_pad(c, width: int) -> Column:
    """Left-pad all-digit text shorter than ``width`` with zeros; leave other text unchanged.

    ``lpad`` also truncates longer values, so it is applied only to shorter ones.
    """
    x = as_col(c)
    return F.when(is_all_digits(x) & (F.length(x) < width), F.lpad(x, width, "0")).otherwise(x)


def strip_leading_zeros(c) -> Column:
    """Drop leading zeros; a value made only of zeros becomes ``0``."""
    stripped = F.regexp_replace(as_col(c), r"^0+", "")
    return F.when(as_col(c).isNull(), F.lit(None).cast("string")).when(stripped == "", F.lit("0")).otherwise(stripped)


def drop_leading_zeros(c) -> Column:
    """Drop leading zeros, leaving empty text when nothing else is left."""
    return F.regexp_replace(as_col(c), r"^0+", "")


def parse_flag(c) -> Column:
    """Three-valued flag: true/1/yes or false/0/no in any case and padding, else NULL.

    A plain boolean cast would also accept ``y``, ``t`` and the like.
    """
    token = F.lower(strip_ws(c))
    return F.when(token.isin(TRUE_TOKENS), F.lit(True)).when(token.isin(FALSE_TOKENS), F.lit(False)).otherwise(
        F.lit(None).cast("boolean")
    )


def hyphenate_serial(c) -> Column:
    """Device serials use ``-`` as separator; some sources send ``_``."""
    return F.translate(as_col(c), "_", "-")
