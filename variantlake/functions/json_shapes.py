"""Strict JSON parsing against a fixed schema.

A schema (`shape`) is a Spark struct type in which `nullable=False` marks a required field. Fields not
in the schema are dropped, so it also acts as an allowlist of the fields passed downstream.
"""

import secrets
from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    forall,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substr,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from variantlake.functions.text import ColumnOrName, let, coalesce_empty_array

TEXT = StringType()
NUMBER = DoubleType()
INTEGER = LongType()
BOOLEAN = BooleanType()

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": str(2**31 - 1),
}
_SENTINEL = f"m{secrets.token_hex(8)}"
# Matches a bracket and everything up to the next bracket outside a string literal.
_BRACKET_SEGMENT_PATTERN = r'[\[\]{}](?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+'
# Much deeper than any schema, but within Spark's 1,000-level limit for keeping nested JSON as a string.
_MAX_NESTING_DEPTH = 500


class Required(NamedTuple):
    shape: DataType


def record(**fields: DataType | Required) -> StructType:
    """Build the schema of a JSON object, with fields in argument order."""
    schema = StructType()
    for name, field in fields.items():
        required = isinstance(field, Required)
        schema.add(name, field.shape if required else field, nullable=not required)
    return schema


def list_of(element_type: DataType) -> ArrayType:
    return ArrayType(element_type)


def map_of(value: DataType) -> MapType:
    return MapType(TEXT, value)


def parse_strict(text: ColumnOrName, shape: DataType) -> Column:
    """Parse a string, returning null unless it is exactly one JSON value matching the schema.

    On its own, `from_json` returns partial results for truncated input and ignores trailing content.
    To detect both, the input is wrapped as the first of two members of an object. The wrapper and its
    second member use a random sentinel key, so the input cannot close or extend the wrapper undetected.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":{{"value":'), text, lit(f',"{_SENTINEL}":null}}}}')
    )
    # Fields not in the schema are skipped at any depth. VARIANT parsing is recursive, so it keeps the depth limit.
    options = (
        _STRICT_JSON_OPTIONS
        if isinstance(shape, VariantType)
        else _STRICT_JSON_OPTIONS | {"maxNestingDepth": str(2**31 - 1)}
    )
    parsed = from_json(
        wrapped,
        record(**{_SENTINEL: map_of(shape)}, corrupt=TEXT).toNullable(),
        options,
    )

    def unwrap_value(wrapper: Column) -> Column:
        has_expected_keys = map_keys(wrapper[_SENTINEL]) == lit(["value", _SENTINEL])
        return when(
            has_expected_keys & isnull(wrapper["corrupt"]), wrapper[_SENTINEL]["value"]
        )

    return let(parsed, unwrap_value)


def parse_outer(text: ColumnOrName, shape: StructType | ArrayType) -> Column:
    """Like `parse_strict`, for an object or array of objects whose schema keeps nested documents as strings to parse later.

    Spark can skip arbitrarily deep JSON but cannot keep it as a string. Valid input that it rejects is
    parsed again after replacing containers nested too deeply for any schema to reference with null.
    """
    validation_schema = record(**{_SENTINEL: TEXT})
    is_valid_json = isnotnull(
        parse_strict(
            text,
            (
                list_of(validation_schema)
                if isinstance(shape, ArrayType)
                else validation_schema
            ),
        )
    )
    truncated = let(
        regexp_extract_all(text, lit(_BRACKET_SEGMENT_PATTERN), 0), _truncate_nesting
    )
    return coalesce(
        parse_strict(text, shape), when(is_valid_json, parse_strict(truncated, shape))
    )


def _truncate_nesting(pieces: Column) -> Column:
    """Reassemble valid JSON from segments that each start with a bracket, nulling containers beyond the depth limit."""

    def make_state(position: Column, depth: Column, boundaries: Column) -> Column:
        return struct(
            position.alias("at"), depth.alias("depth"), boundaries.alias("cuts")
        )

    def update_state(state: Column, segment: Column) -> Column:
        depth = state["depth"] + when(
            segment.startswith("[") | segment.startswith("{"), 1
        ).otherwise(-1)
        crosses_limit = least(depth, state["depth"]) == _MAX_NESTING_DEPTH
        boundaries = when(
            crosses_limit, array_append(state["cuts"], state["at"])
        ).otherwise(state["cuts"])
        return make_state(state["at"] + 1, depth, boundaries)

    def join_retained_segments(boundaries: Column) -> Column:
        def extract_fragment(index: Column) -> Column:
            segments = F.slice(
                pieces,
                get(boundaries, index),
                get(boundaries, index + 1) - get(boundaries, index),
            )
            return substr(array_join(segments, ""), lit(2))

        fragments = transform(
            sequence(lit(0), size(boundaries) - 2, lit(2)), extract_fragment
        )
        return concat(left(get(pieces, 0), lit(1)), array_join(fragments, "null"))

    initial_state = make_state(lit(1), lit(0), array(lit(1)))
    return let(
        aggregate(
            pieces,
            initial_state,
            update_state,
            lambda state: array_append(state["cuts"], state["at"]),
        ),
        join_retained_segments,
    )


def is_complete(value: Column, shape: DataType) -> Column:
    """Check that a parsed value is non-null and has every required field whose parent is present."""
    return reduce(and_, _iter_required_checks(value, shape), isnotnull(value))


def _iter_required_checks(value: Column, shape: DataType) -> Iterator[Column]:
    if isinstance(shape, ArrayType) and _has_required_fields(shape):
        yield forall(value, lambda element: is_complete(element, shape.elementType))
    elif isinstance(shape, StructType):
        for field in shape:
            if not field.nullable:
                yield is_complete(value[field.name], field.dataType)
            elif _has_required_fields(field.dataType):
                child = value[field.name]
                yield isnull(child) | is_complete(child, field.dataType)


def _has_required_fields(shape: DataType) -> bool:
    if isinstance(shape, ArrayType):
        return _has_required_fields(shape.elementType)
    return isinstance(shape, StructType) and any(
        not field.nullable or _has_required_fields(field.dataType) for field in shape
    )


def get_leaf_paths(shape: DataType, prefix: tuple[str, ...] = ()) -> list[str]:
    """Return the dotted paths of a schema's leaf fields."""
    if isinstance(shape, ArrayType):
        return get_leaf_paths(shape.elementType, prefix)
    if isinstance(shape, StructType):
        return [
            path
            for field in shape
            for path in get_leaf_paths(field.dataType, (*prefix, field.name))
        ]
    return [".".join(prefix)]


def extract_values_by_suffix(
    value: Column,
    shape: DataType,
    suffixes: tuple[str, ...],
    prefix: tuple[str, ...] = (),
) -> Column:
    """Return an array of the non-null values whose dotted path ends with any of `suffixes`, in schema and array order."""
    if not any(path.endswith(suffixes) for path in get_leaf_paths(shape, prefix)):
        return array()
    if isinstance(shape, ArrayType):
        nested_values = transform(
            value,
            lambda element: extract_values_by_suffix(
                element, shape.elementType, suffixes, prefix
            ),
        )
        return coalesce_empty_array(flatten(nested_values))
    if isinstance(shape, StructType):
        return concat(
            *(
                extract_values_by_suffix(
                    value[field.name], field.dataType, suffixes, (*prefix, field.name)
                )
                for field in shape
            )
        )
    return array_compact(array(value))


def flatten_json(text: ColumnOrName) -> Column:
    """Return the dotted `path` and VARIANT `value` of every string, number and boolean in a JSON document.

    Containers are expanded breadth-first. Input that cannot be parsed as a VARIANT yields an empty array.
    This includes documents nested beyond 1,000 levels, which `json_leaves.with_leaves` does support.
    """

    def make_node(path: Column, value: Column) -> Column:
        members, elements = (
            try_variant_get(value, "$", target_type)
            for target_type in ("map<string, variant>", "array<variant>")
        )
        return struct(
            path.alias("path"),
            value.alias("value"),
            members.alias("members"),
            elements.alias("elements"),
        )

    def get_children(parent: Column) -> Column:
        def make_member_node(member: Column) -> Column:
            return make_node(
                concat_ws(".", parent["path"], member["key"]), member["value"]
            )

        elements = transform(
            parent["elements"], lambda element: make_node(parent["path"], element)
        )
        return coalesce(
            transform(map_entries(parent["members"]), make_member_node), elements
        )

    def is_container(node: Column) -> Column:
        return isnotnull(node["members"]) | isnotnull(node["elements"])

    def is_non_null_scalar(node: Column) -> Column:
        return (
            ~is_container(node)
            & isnotnull(node["value"])
            & ~is_variant_null(node["value"])
        )

    def classify_nodes(nodes: Column, leaves: Column) -> Column:
        all_leaves = concat(leaves, F.filter(nodes, is_non_null_scalar))
        return struct(
            F.filter(nodes, is_container).alias("closed"), all_leaves.alias("found")
        )

    def expand_level(state: Column, _: Column) -> Column:
        next_state = let(
            flatten(transform(state["closed"], get_children)),
            lambda nodes: classify_nodes(nodes, state["found"]),
        )
        return when(size(state["closed"]) > 0, next_state).otherwise(state)

    def make_leaf(node: Column) -> Column:
        return struct(
            concat_ws("", node["path"]).alias("path"), node["value"].alias("value")
        )

    # The number of opening brackets is an upper bound on the nesting depth.
    levels = sequence(lit(0), regexp_count(text, lit(r"[\[{]")))
    root = let(
        parse_strict(text, VariantType()),
        lambda value: array(make_node(lit(None).cast("string"), value)),
    )
    initial_state = let(root, lambda nodes: classify_nodes(nodes, array()))
    return coalesce_empty_array(
        transform(aggregate(levels, initial_state, expand_level)["found"], make_leaf)
    )
