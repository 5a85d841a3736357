"""Column expressions for the MAF format: tab-separated records, `#` comments and optional quoting.

Spark's CSV reader is unsuitable here. It applies one schema to all files, renames duplicate columns,
and hides ragged rows and invalid bytes, which upload validation needs to detect.
"""

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    contains,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    startswith,
    substr,
    transform,
    when,
)

from variantlake.functions.text import (
    ColumnOrName,
    decode_latin1,
    column,
    encode_latin1,
    let,
)

TUMOR_BARCODE = "Tumor_Sample_Barcode"
NORMAL_BARCODE = "Matched_Norm_Sample_Barcode"

# The default required columns; a site can override them in its settings.
REQUIRED_COLUMNS = (
    "Hugo_Symbol",
    "NCBI_Build",
    "Chromosome",
    "Start_Position",
    "End_Position",
    "Variant_Classification",
    "Variant_Type",
    "Reference_Allele",
    "Tumor_Seq_Allele1",
    "Tumor_Seq_Allele2",
    "Tumor_Sample_Barcode",
)
CORE_COLUMNS = (*REQUIRED_COLUMNS, NORMAL_BARCODE)
LAKE_COLUMNS = (
    *CORE_COLUMNS,
    "HGVSp_Short",
    "ref_context",
    "t_ref_count",
    "t_alt_count",
)
NUMERIC_COLUMNS = ("Start_Position", "End_Position", "t_ref_count", "t_alt_count")

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Possessive quantifiers let a field of any length match in linear time and constant stack space.
# A field counts as quoted only if it starts with a quote and has a matching closing quote.
_QUOTED_PATTERN = r'"(?:[^"]+|"")*+"'
_FIELD_PATTERN = rf"\t((?:{_QUOTED_PATTERN})?[^\t]*)"


def _record_pattern(allow_comments: bool) -> str:
    return rf'(?:\A|(?<=\n)){"(?!#)" * allow_comments}(?:[^\r\n"]+|(?<![^\t\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'


def _line_pattern(allow_comments: bool) -> str:
    """Build a regex that matches through the first unquoted line ending, regardless of the bytes that follow."""
    field_pattern = rf'(?:{_QUOTED_PATTERN}|(?!"))[^\t\n]*+'
    return rf'(?:[^"\n]*+\n|{r"#[^\n]*+\n|(?!#)" * allow_comments}{field_pattern}(?:\t{field_pattern})*+\n)'


def _whole_lines_pattern(allow_comments: bool) -> str:
    return f"{_line_pattern(allow_comments)}*+"


def ends_in_quotes(chunk: ColumnOrName, starts_inside: bool) -> Column:
    """Check whether a binary chunk of lines ends inside a quoted field, given whether it starts inside one."""
    text = concat(lit('"' * starts_inside), decode_latin1(chunk))
    has_unclosed_quote = ~text.rlike(rf"\A{_whole_lines_pattern(True)}\z")
    return when(contains(chunk, lit(b'"')), has_unclosed_quote).otherwise(starts_inside)


def count_remaining_record_bytes(chunk: ColumnOrName) -> Column:
    """Count the bytes that complete the record in a chunk starting inside a quoted field; null if it extends past the chunk."""
    remainder = regexp_extract(
        concat(lit('"'), decode_latin1(chunk)), rf"\A{_line_pattern(True)}", 0
    )
    return when(
        contains(chunk, lit(b'"')),
        let(length(remainder), lambda size: when(size > 0, size - 1)),
    )


def split_into_records(
    content: ColumnOrName, is_utf8: ColumnOrName, allow_comments: bool = True
) -> Column:
    """Split a file's bytes into records, header first, dropping comments, empty lines and line endings.

    `is_utf8` indicates whether the content is valid UTF-8. If not, each record keeps its original bytes
    so `is_valid_utf8` can identify the invalid ones. If `allow_comments` is false, `#` is treated as data.
    """
    pattern = lit(_record_pattern(allow_comments))
    has_bom = startswith(content, lit(BYTE_ORDER_MARK))
    data = when(has_bom, substr(content, lit(len(BYTE_ORDER_MARK) + 1))).otherwise(
        column(content)
    )
    text = data.cast("string")
    raw_records = transform(
        regexp_extract_all(decode_latin1(data), pattern, 0),
        lambda record: encode_latin1(record).cast("string"),
    )
    # Without quotes each record is one line, and splitting is several times faster than the regex.
    lines = F.filter(
        F.split(replace(text, lit("\r\n"), lit("\n")), "\n"),
        lambda line: (line != "") & ~(lit(allow_comments) & startswith(line, lit("#"))),
    )
    return (
        when(~column(is_utf8), raw_records)
        .when(contains(text, lit('"')), regexp_extract_all(text, pattern, 0))
        .otherwise(lines)
    )


class FileSplit(NamedTuple):
    """A line-aligned split of a file. Prepending `lead_in` makes it a standalone file."""

    content: bytes | None
    piece_no: int = 0
    is_last_piece: bool = True
    rows_before: int = 0
    lead_in: bytes | None = None


def iter_file_splits(
    chunks: Iterable[bytes], split_bytes: int, allow_comments: bool = True
) -> Iterator[FileSplit]:
    """Split a byte stream at record boundaries, buffering about one split at a time. The first split has the header."""
    record_regex = re.compile(_record_pattern(allow_comments).encode())
    whole_lines_regex = re.compile(_whole_lines_pattern(allow_comments).encode())
    buffer = bytearray()
    flush_threshold = split_bytes
    split = FileSplit(None)
    for block in (
        chunk[offset : offset + split_bytes]
        for chunk in chunks
        for offset in range(0, len(chunk), split_bytes)
    ):
        if len(buffer) >= flush_threshold:
            is_first = split.piece_no == 0
            bom_length = (
                len(BYTE_ORDER_MARK)
                if is_first and buffer.startswith(BYTE_ORDER_MARK)
                else 0
            )
            content = bytes(buffer[: whole_lines_regex.match(buffer, bom_length).end()])
            records = record_regex.findall(content[bom_length:])
            if records if is_first else content:
                yield split._replace(content=content, is_last_piece=False)
                header_prefix = split.lead_in or BYTE_ORDER_MARK + records[0] + b"\r\n"
                split = FileSplit(
                    None,
                    split.piece_no + 1,
                    True,
                    split.rows_before + len(records) - is_first,
                    header_prefix,
                )
                del buffer[: len(content)]
            # Double the threshold so that finding the end of a very long record takes linear time.
            flush_threshold = max(split_bytes, 2 * len(buffer))
        buffer += block
    yield split._replace(content=bytes(buffer))


def fields_of(record: ColumnOrName) -> Column:
    """Split a record into fields and unquote them."""
    unquoted = transform(
        regexp_extract_all(concat(lit("\t"), record), lit(_FIELD_PATTERN), 1),
        _unquote_field,
    )
    return when(contains(record, lit('"')), unquoted).otherwise(F.split(record, "\t"))


def _unquote_field(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(
        field.rlike(rf"\A{_QUOTED_PATTERN}\z"), replace(inner, lit('""'), lit('"'))
    ).otherwise(field)


def format_record(fields: ColumnOrName) -> Column:
    """Serialize fields as a record with no line ending, quoting only those that contain a tab, quote or line break."""

    def serialize(values: Column) -> Column:
        # Check the whole row once so that nearly all rows can skip the per-field checks.
        needs_quoting = let(concat_ws("", values), _needs_quotes)
        return concat_ws(
            "\t", when(needs_quoting, transform(values, _quote_field)).otherwise(values)
        )

    return let(fields, serialize)


def _needs_quotes(text: Column) -> Column:
    return reduce(or_, (contains(text, lit(char)) for char in '\t"\r\n'))


def _quote_field(field: Column) -> Column:
    quote = lit('"')
    escaped = concat(quote, replace(field, quote, lit('""')), quote)
    return when(_needs_quotes(field), escaped).otherwise(field)


def number_of(field: ColumnOrName) -> Column:
    """Parse an integer with an optional minus sign and up to 18 digits; return null for values such as `NA` or `1.5`."""
    digits = regexp_extract(field, r"(?U)\A\s*+(-?[0-9]{1,18})\s*+\z", 1)
    return nullif(digits, lit("")).cast("bigint")
