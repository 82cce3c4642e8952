"""String functions for names, titles, delimited lists and numeric readings with flag characters."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

from gristline.functions.literals import ColumnOrName, as_column

PLAIN_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
YEAR_PATTERN = r"\(([0-9]{4})\)"
# The lookbehind keeps matching linear-time: a match can only start at the first character of a whitespace run.
_TRAILING_SPACE_PATTERN = r"(?<!\s)\s++\z"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only spaces."""
    return regexp_replace(text, rf"(?U)\A\s+|{_TRAILING_SPACE_PATTERN}", "")


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Concatenate first and last names with a space. Returns null if either is null."""
    return concat(first, lit(" "), last)


def strip_flags(text: ColumnOrName, flags: str = "") -> Column:
    """Remove the `flags` characters from a reading, then trim surrounding spaces."""
    return trim(translate(text, flags, "") if flags else text)


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Check for digits with an optional sign and decimal point. Unlike a cast, this rejects 'NaN' and '1e3'."""
    return as_column(text).rlike(PLAIN_DECIMAL_PATTERN)


def extract_title_year(title: ColumnOrName) -> Column:
    """Extract the first four-digit year in parentheses, or null if there is none."""
    return regexp_extract(title, YEAR_PATTERN, 1).try_cast("int")


def strip_title_year(title: ColumnOrName) -> Column:
    """Remove parenthesised years from a title, then strip leading and trailing whitespace."""
    return strip(regexp_replace(title, YEAR_PATTERN, ""))


def split_list(text: ColumnOrName, sep: str = "|") -> Column:
    """Split a string on a literal separator, keeping empty elements."""
    return split(text, re.escape(sep))


def word_count(text: ColumnOrName) -> Column:
    """Count tokens delimited by single spaces. Empty tokens count, so an empty string returns 1."""
    return octet_length(text) - octet_length(replace(text, lit(" "), lit(""))) + 1


def fill_from_column(
    column: ColumnOrName, placeholder: str, fallback: ColumnOrName
) -> Column:
    """Replace `placeholder` values with the value of the `fallback` column."""
    value = as_column(column)
    return when(value == placeholder, as_column(fallback)).otherwise(value)


def recode(column: ColumnOrName, mapping: Mapping, default=None) -> Column:
    """Replace values according to `mapping`. Unmapped values become `default`, which may be a column."""
    value = as_column(column)
    recoded = lit(default)
    for old, new in mapping.items():
        recoded = when(value.eqNullSafe(old), lit(new)).otherwise(recoded)
    return recoded
