"""Helpers for cleaning, parsing and formatting text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatlens.functions.columns import ColumnLike, as_column, first_match

MISSING_VALUE_MARKERS = ("", "NA")
LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def snake_case(header: str) -> str:
    """Trim and lowercase a column header, replacing spaces and hyphens with underscores."""
    return re.sub("[ -]", "_", header.strip(" ").lower())


def remove_first(text: ColumnLike, pattern: str) -> Column:
    """Remove only the first regex match, unlike ``regexp_replace``, which replaces all matches."""
    return F.regexp_replace(text, rf"\A((?s:.*?))(?:{pattern})", "$1")


def squish(text: ColumnLike) -> Column:
    """Collapse consecutive ASCII whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def leading_letters(text: ColumnLike) -> Column:
    """Extract the leading letters, e.g. ``Asian`` from ``Asian/Asian British``."""
    return F.regexp_extract(text, r"\A\p{L}*", 0)


def null_if_missing(text: ColumnLike) -> Column:
    """Trim a CSV value, returning null if it is empty or ``NA``."""
    value = F.trim(text)
    return F.when(~value.isin(*MISSING_VALUE_MARKERS), value)


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Other formats return null."""
    value = as_column(text)
    with_offset = first_match(
        [
            (value.rlike(rf"\A{LOCAL_TIME_PATTERN}(Z|[+-]\d\d:\d\d)\z"), value),
            (value.rlike(rf"\A{LOCAL_TIME_PATTERN}\z"), F.concat(value, F.lit("Z"))),
        ]
    )
    return with_offset.try_cast("timestamp")


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a plain decimal number. Exponents, ``NaN``, decimal commas, etc. return null."""
    value = as_column(text)
    return F.when(value.rlike(r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"), value).try_cast(
        "double"
    )


def parse_count(text: ColumnLike) -> Column:
    """Parse a count of up to nine digits, truncating any fraction. Footnoted values return null."""
    return F.regexp_extract(text, r"\A *([+-]?\d{1,9})(\.\d+)? *\z", 1).try_cast(
        "bigint"
    )


def ordinal(number: ColumnLike) -> Column:
    """Format a positive integer as an English ordinal: ``1st``, ``12th``, ``23rd``."""
    value = as_column(number)
    is_teen = (value % 100).between(11, 13)
    cases = [
        (value % 10 == digit, suffix)
        for digit, suffix in enumerate(("st", "nd", "rd"), 1)
    ]
    return F.concat(value.cast("string"), first_match([(is_teen, "th"), *cases], "th"))


def format_word_list(words: ColumnLike) -> Column:
    """Join an array of words into an English list: ``a``, ``a and b``, ``a, b and c``."""
    count = F.size(words)
    prefix = F.array_join(F.slice(words, 1, count - 1), ", ")
    return F.when(
        count > 1, F.concat_ws(" and ", prefix, F.element_at(words, -1))
    ).otherwise(F.array_join(words, ""))
