"""Shared column expressions for strings and arrays."""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    date_from_unix_date,
    decode,
    encode,
    floor,
    from_json,
    get,
    grouping,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    trim,
    unix_seconds,
    when,
)

ColumnOrName = Column | str

# Characters with the Unicode White_Space property. By default, SQL's trim removes only ASCII spaces.
WHITE_SPACE = "".join(
    map(
        chr,
        [
            *range(9, 14),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
# Report labels for missing values and rolled-up dimensions.
NONE_LABEL = "(none)"
ALL_LABEL = "(all)"


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for reuse in `body`, even inside lambdas, where Spark does no subexpression elimination."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def string_array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return trim(text, lit(WHITE_SPACE))


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return when(column(text) != "", column(text))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def decode_latin1(content: ColumnOrName) -> Column:
    """Decode one character per byte, so that regular expressions can process arbitrary bytes losslessly."""
    return decode(content, "ISO-8859-1")


def encode_latin1(text: ColumnOrName) -> Column:
    return encode(text, "ISO-8859-1")


def content_hash(content: ColumnOrName) -> Column:
    """Return the lowercase SHA-256 hex digest that identifies a file."""
    return sha2(content, 256)


def format_utc_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as YYYY-MM in UTC, regardless of the session time zone."""
    utc_date = date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
    return substring(utc_date.cast("string"), 1, 7)


def coalesce_none_label(text: ColumnOrName) -> Column:
    return coalesce(text, lit(NONE_LABEL))


def coalesce_empty_array(items: ColumnOrName) -> Column:
    return coalesce(items, array())


def coalesce_false(condition: ColumnOrName) -> Column:
    return coalesce(condition, lit(False))


def coalesce_zero(number: ColumnOrName) -> Column:
    return coalesce(number, lit(0))


def label_rollup_total(dimension: str) -> Column:
    """Return the dimension's value, or `(all)` for rollup or cube rows that aggregate over it."""
    return when(grouping(dimension) == 1, ALL_LABEL).otherwise(col(dimension))


def find_first(items: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching the predicate, or null if there is none."""
    return get(F.filter(items, predicate), 0)


def index_of(items: ColumnOrName, item: Column | str) -> Column:
    """Return the zero-based index of an item's first occurrence, or -1 if absent (for which `get` returns null)."""
    return array_position(items, item).cast("int") - 1


def has_duplicates(items: ColumnOrName) -> Column:
    return size(array_distinct(items)) < size(items)


def collect_sorted_set(value: ColumnOrName) -> Column:
    """Aggregate distinct non-null values into an array in ascending order."""
    return sort_array(collect_set(value))


def collect_sorted_list(value: ColumnOrName) -> Column:
    """Aggregate non-null values into an array in ascending order, keeping duplicates."""
    return sort_array(collect_list(value))


def concat_bytes_ordered(content: ColumnOrName, sort_key: ColumnOrName) -> Column:
    """Aggregate binary values by concatenating them in `sort_key` order."""
    parts = collect_sorted_list(
        struct(
            column(sort_key).alias("order"),
            column(content).cast("string").alias("part"),
        )
    )
    return concat_ws("", parts["part"]).cast("binary")
