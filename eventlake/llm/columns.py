"""Column expressions for text and token arrays. All run in time linear in the text length."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

ColumnOrName = Column | str

# Matches a token delimited by ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a word in lowercased text, delimited by non-alphanumeric ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string and replace null with an empty string."""
    return coalesce(column(text).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def tokenize(text: Column, pattern: str) -> Column:
    """Extract all matches of ``pattern``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression used directly inside a higher-order function is re-evaluated for every element.
    """
    return transform(array(value), lambda x: body(x))[0]


def window_starts(items: Column, width: Column | int) -> Column:
    """Return the 0-based start index of every sliding window of ``width`` array elements."""
    last_start = size(items) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def window_at(items: Column, start: Column, width: int) -> list[Column]:
    """Return ``width`` elements from ``start``, null-padded. ``slice`` would copy the whole array."""
    return [get(items, start + offset if offset else start) for offset in range(width)]
