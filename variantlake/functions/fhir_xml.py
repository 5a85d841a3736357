"""Convert FHIR XML to FHIR JSON so that both formats can be read with the same schemas.

`from_xml` would require every element to be declared up front, but a site's store keeps complete
resources of any type.
"""

import json
import math
from collections.abc import Iterator
from contextlib import suppress
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from variantlake.functions.fhir import BUNDLE_SCHEMA, SHAPES
from variantlake.functions.json_shapes import NUMBER


def _iter_container_fields(schema: StructType) -> Iterator[tuple[str, DataType]]:
    """Recursively yield the name and data type of every struct and array-of-struct field in a schema."""
    for field in schema:
        inner_type = (
            field.dataType.elementType
            if isinstance(field.dataType, ArrayType)
            else field.dataType
        )
        if isinstance(inner_type, StructType):
            yield field.name, field.dataType
            yield from _iter_container_fields(inner_type)


# XML doesn't indicate whether a single element is a list, an empty element is an object, or a value is
# numeric. For exchange fields, this information comes from the schemas.
_CONTAINER_SCHEMAS = {
    name: data_type
    for schema in (BUNDLE_SCHEMA, *SHAPES.values())
    for name, data_type in _iter_container_fields(schema)
}
# Repeating FHIR elements that are not in the exchange schemas.
_OTHER_LIST_FIELDS = """
    name given address line telecom note category profile bodySite performer interpretation referenceRange
    reasonCode parent""".split()
_LIST_FIELDS = frozenset(
    [
        *_OTHER_LIST_FIELDS,
        *(
            name
            for name, schema in _CONTAINER_SCHEMAS.items()
            if isinstance(schema, ArrayType)
        ),
    ]
)
_OBJECT_FIELDS = _LIST_FIELDS | _CONTAINER_SCHEMAS.keys()
_QUANTITY_FIELDS = frozenset(
    name
    for name in _OBJECT_FIELDS - _LIST_FIELDS
    if any(field.dataType == NUMBER for field in _CONTAINER_SCHEMAS[name])
)

_ENTRY_FIELDS = {
    "resource_type": pa.string(),
    "resource": pa.struct({"id": pa.string(), "json": pa.string()}),
    "request": pa.struct({"method": pa.string(), "url": pa.string()}),
}
_PARSED_BUNDLE_TYPE = pa.struct(
    {"type": pa.string(), "entries": pa.list_(pa.struct(_ENTRY_FIELDS))}
)
_JSON_DUMP_OPTIONS = {"ensure_ascii": False, "separators": (",", ":")}


def _get_local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _parse_number(text: str) -> float | str:
    try:
        return float(text) if math.isfinite(float(text)) else text
    except ValueError:
        return text


def _convert_element(
    element: ElementTree.Element, fields_by_element: dict[ElementTree.Element, dict]
) -> object:
    """Return an element's primitive value or a dict of its children; None if it is empty and not an object field."""
    name = _get_local_name(element)
    if "value" in element.attrib:
        return element.attrib["value"]
    if name == "resource" and len(element):
        return {
            "resourceType": _get_local_name(element[0]),
            **fields_by_element[element[0]],
        }
    fields = fields_by_element[element]
    if name in _QUANTITY_FIELDS and isinstance(fields.get("value"), str):
        fields["value"] = _parse_number(fields["value"])
    # Within a coding, `code` is a primitive rather than a CodeableConcept.
    if name == "coding" and fields.get("code") == {}:
        del fields["code"]
    return fields if fields or name in _OBJECT_FIELDS else None


def _convert_children(root: ElementTree.Element) -> dict:
    """Convert an element's children to a dict keyed by name, iterating bottom-up to avoid the recursion limit."""
    fields_by_element = {}
    for element in reversed(list(root.iter())):
        values_by_name = {
            name: [value] for name, value in element.attrib.items() if name == "url"
        }
        for child in element:
            if (content := _convert_element(child, fields_by_element)) is not None:
                values_by_name.setdefault(_get_local_name(child), []).append(content)
        fields_by_element[element] = {
            name: values if name in _LIST_FIELDS or len(values) > 1 else values[0]
            for name, values in values_by_name.items()
        }
    return fields_by_element[root]


def _to_compact_json(document: dict) -> str:
    """Serialise a document as compact JSON.

    Falls back to an explicit stack if the nesting is too deep for the standard encoder. JSON
    punctuation is pushed as bytes to distinguish it from strings.
    """
    with suppress(RecursionError):
        return json.dumps(document, **_JSON_DUMP_OPTIONS)
    parts, stack = [], [document]
    while stack:
        item = stack.pop()
        if isinstance(item, dict):
            tokens = [
                part
                for name, value in item.items()
                for part in (b",", name, b":", value)
            ]
            stack += reversed([b"{", *tokens[1:], b"}"])
        elif isinstance(item, list):
            stack += reversed(
                [b"[", *[part for value in item for part in (b",", value)][1:], b"]"]
            )
        else:
            parts.append(
                item.decode()
                if isinstance(item, bytes)
                else json.dumps(item, **_JSON_DUMP_OPTIONS)
            )
    return "".join(parts)


def _get_typed_field(parent: object, name: str, expected_type: type = str) -> object:
    """Return `parent[name]` if it exists and has the expected type, otherwise None."""
    return (
        parent[name]
        if isinstance(parent, dict) and isinstance(parent.get(name), expected_type)
        else None
    )


def _parse_bundle(text: str) -> dict | None:
    def parse_entry(entry: object) -> dict:
        resource = _get_typed_field(entry, "resource", dict)
        request = _get_typed_field(entry, "request", dict)
        return {
            "resource_type": _get_typed_field(resource, "resourceType"),
            "resource": {
                "id": _get_typed_field(resource, "id"),
                "json": _to_compact_json(resource),
            },
            "request": {
                name: _get_typed_field(request, name) for name in ("method", "url")
            },
        }

    try:
        bundle = _convert_children(ElementTree.fromstring(text))
    except ElementTree.ParseError:
        return None
    return {
        "type": _get_typed_field(bundle, "type"),
        "entries": list(map(parse_entry, bundle.get("entry", []))),
    }


@arrow_udf(from_arrow_type(_PARSED_BUNDLE_TYPE))
def read_xml_bundle(documents: pa.Array) -> pa.Array:
    """Parse each XML bundle into its type and entries (request and resource JSON); return null for invalid XML."""
    return pa.array(
        [_parse_bundle(text or "") for text in documents.to_pylist()],
        _PARSED_BUNDLE_TYPE,
    )
