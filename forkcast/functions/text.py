"""String expressions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = "\t\n\v\f\r "
# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    f"{ASCII_WHITE_SPACE}\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. ``trim`` would leave tabs and non-breaking spaces."""
    # Fast path: nearly all values start and end with visible ASCII, and this check is 10x cheaper than btrim.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_stripped = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_stripped, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def has_surrounding_whitespace(text: Column) -> Column:
    return strip(text) != text


def normalize_name(name: Column) -> Column:
    """Uppercase a user-entered name for lookup, using full Unicode case mapping. Whitespace is not stripped."""
    return F.upper(name)


def match_form(name: Column) -> Column:
    """Normalize a name for matching that ignores case and surrounding whitespace."""
    return normalize_name(strip(name))


def pattern_flag(text: Column, pattern: str) -> Column:
    """Return 1 if the regex matches anywhere in the text, otherwise 0 (including for null)."""
    return F.when(text.rlike(pattern), 1).otherwise(0)


def equals_flag(text: Column, value: str) -> Column:
    """Return 1 if the text equals ``value``, otherwise 0 (including for null)."""
    return F.when(text == value, 1).otherwise(0)


def map_values(value: Column, mapping: Mapping) -> Column:
    """Replace values according to ``mapping``. Unmapped values become null."""
    return reduce(
        lambda acc, key: F.when(value == key, mapping[key]).otherwise(acc),
        mapping,
        F.lit(None),
    )


def array_mode(values: Column) -> Column:
    """Return the most frequent non-null element of a short array, breaking ties by the smallest value."""
    non_null_values = F.array_compact(values)

    def to_sort_key(value: Column) -> Column:
        return F.struct(
            F.size(F.array_remove(non_null_values, value)).alias("others"),
            value.alias("value"),
        )

    return F.array_min(F.transform(F.array_distinct(non_null_values), to_sort_key))[
        "value"
    ]
