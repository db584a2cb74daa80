"""Normalization and matching of manually entered labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_label(label: Column) -> Column:
    """Lowercase the label and trim surrounding whitespace. Accents are preserved."""
    return F.lower(F.btrim(label.cast("string"), F.lit(WHITESPACE_CHARS)))


def matches_label(label: Column, target: str) -> Column:
    """Check whether ``label`` equals ``target`` after normalization. Null never matches."""
    lower_label = F.lower(label.cast("string"))
    normalized_target = normalize_label(F.lit(target))
    # Trimming is slow, and the first two checks short-circuit it for nearly every row.
    return lower_label.contains(normalized_target) & (
        (lower_label == normalized_target)
        | (normalize_label(label) == normalized_target)
    )
