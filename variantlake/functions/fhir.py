"""FHIR exchange schemas, which define the fields a site may export, and expressions to read and rewrite them.

Parsing a resource with its schema de-identifies it. No schema includes names, birth dates,
addresses or notes, so they are dropped before any other processing. For this reason, schemas are
never inferred from the data.
"""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    flatten,
    forall,
    from_json,
    get,
    get_json_object,
    isnotnull,
    lit,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    startswith,
    struct,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from variantlake.functions.json_shapes import (
    INTEGER,
    NUMBER,
    TEXT,
    Required,
    is_complete,
    list_of,
    parse_strict,
    record,
)
from variantlake.functions.text import (
    ColumnOrName,
    ascii_lower,
    column,
    has_duplicates,
    let,
    non_empty,
    coalesce_empty_array,
    coalesce_false,
    trimmed,
)

# Exchange schemas for the four resource types, and their shared element types.
IDENTIFIER = record(system=TEXT, value=Required(TEXT))
REFERENCE = record(reference=TEXT)
CONCEPT = record(coding=list_of(record(system=TEXT, code=TEXT)))
QUANTITY = record(value=NUMBER, unit=TEXT)
EXTENSION = record(url=Required(TEXT), valueReference=REFERENCE, valueAge=QUANTITY)
_BASE_RESOURCE_FIELDS = {"resourceType": Required(TEXT), "id": Required(TEXT)}
SHAPES = {
    "Patient": record(
        **_BASE_RESOURCE_FIELDS, identifier=Required(list_of(IDENTIFIER)), gender=TEXT
    ),
    "Condition": record(
        **_BASE_RESOURCE_FIELDS,
        onsetAge=record(value=NUMBER),
        extension=list_of(EXTENSION),
        code=CONCEPT,
        subject=REFERENCE,
    ),
    "Observation": record(
        **_BASE_RESOURCE_FIELDS,
        code=CONCEPT,
        valueCodeableConcept=CONCEPT,
        subject=REFERENCE,
        focus=list_of(REFERENCE),
        component=list_of(
            record(code=CONCEPT, valueCodeableConcept=CONCEPT, valueQuantity=QUANTITY)
        ),
    ),
    "Specimen": record(
        **_BASE_RESOURCE_FIELDS,
        type=CONCEPT,
        extension=list_of(EXTENSION),
        identifier=list_of(IDENTIFIER),
        subject=REFERENCE,
    ),
}
EXCHANGE_TYPES = tuple(SHAPES)
DEPENDENT_TYPES = ("Condition", "Observation", "Specimen")

# An entry's resource is initially kept as a JSON string because its schema depends on its type.
BUNDLE_SCHEMA = record(
    resourceType=Required(TEXT),
    id=TEXT,
    type=TEXT,
    total=INTEGER,
    entry=list_of(
        record(
            fullUrl=TEXT,
            resource=Required(TEXT),
            search=record(mode=TEXT),
            request=record(method=Required(TEXT), url=Required(TEXT)),
        )
    ),
    link=list_of(record(relation=Required(TEXT), url=Required(TEXT))),
)

# Canonical study diagnosis labels, as used by the portal.
DIAGNOSES = (
    "AML",
    "DSRCT",
    "EPN",
    "EWS",
    "HGG",
    "MB",
    "NBL",
    "NHL",
    "Osteo",
    "Other",
    "Rhabdoid",
    "STS",
)


def first_code(concept: Column) -> Column:
    return get(concept["coding"], 0)["code"]


class _AttributeExtractor(NamedTuple):
    fields: tuple[str, ...]
    read: Callable[[Column], Column]


# Maps each resource attribute to its candidate source fields and the function that extracts it.
_ATTRIBUTE_EXTRACTORS = {
    "id": _AttributeExtractor(("id",), lambda field: field),
    "gender": _AttributeExtractor(("gender",), lambda field: field),
    "identifiers": _AttributeExtractor(
        ("identifier",), lambda field: array_compact(field["value"])
    ),
    "subject": _AttributeExtractor(("subject",), lambda field: field["reference"]),
    "focus": _AttributeExtractor(
        ("focus",), lambda field: array_compact(field["reference"])
    ),
    "extension": _AttributeExtractor(
        ("extension",),
        lambda field: array_compact(field["valueReference"]["reference"]),
    ),
    "code": _AttributeExtractor(("code", "type"), first_code),
    "value": _AttributeExtractor(("valueCodeableConcept",), first_code),
    "onset_age": _AttributeExtractor(("onsetAge",), lambda field: field["value"]),
    "components": _AttributeExtractor(("component",), lambda field: field),
}
_WHOLE_RESOURCE_EXTRACTORS = {
    "well_formed": is_complete,
    "exchange_json": lambda resource, _: to_json(resource),
}


def extract_resource_attributes(
    resource_json: ColumnOrName,
    resource_type: ColumnOrName,
    facts: Sequence[str],
    types: Sequence[str] = EXCHANGE_TYPES,
) -> Column:
    """Return a struct of the attributes named in `facts`, or null if the resource type is not in `types`.

    Supports the keys of `_ATTRIBUTE_EXTRACTORS`, plus `well_formed` and `exchange_json`. An attribute is
    null if the resource type has no such field. The JSON is parsed once, with the schema pruned to the
    fields needed.
    """
    by_type = [
        when(
            column(resource_type) == name,
            _extract_with_schema(resource_json, SHAPES[name], facts),
        )
        for name in types
    ]
    return coalesce(*by_type)


@cache
def stored_facts(
    facts: tuple[str, ...], types: tuple[str, ...] = EXCHANGE_TYPES
) -> Column:
    """Apply `extract_resource_attributes` to resource store rows. Cached because the expression is large."""
    return extract_resource_attributes("resource_json", "resource_type", facts, types)


def _extract_with_schema(
    resource_json: ColumnOrName, schema: StructType, facts: Sequence[str]
) -> Column:
    source_fields = {
        attr: field
        for attr in facts
        if attr in _ATTRIBUTE_EXTRACTORS
        for field in _ATTRIBUTE_EXTRACTORS[attr].fields
        if field in schema.names
    }
    if not _WHOLE_RESOURCE_EXTRACTORS.keys() & facts:
        schema = StructType(
            [field for field in schema if field.name in ("id", *source_fields.values())]
        )

    def extract(resource: Column, attr: str) -> Column:
        if attr in _WHOLE_RESOURCE_EXTRACTORS:
            return _WHOLE_RESOURCE_EXTRACTORS[attr](resource, schema)
        return (
            _ATTRIBUTE_EXTRACTORS[attr].read(resource[source_fields[attr]])
            if attr in source_fields
            else lit(None)
        )

    return let(
        parse_strict(resource_json, schema),
        lambda parsed: struct(*(extract(parsed, attr).alias(attr) for attr in facts)),
    )


def parse_bundle_resources(bundle: Column, facts: Sequence[str] = ()) -> Column:
    """Parse the resources in a bundle struct; return null if the bundle or any of its resources is malformed.

    The result has `type`, `total`, `link` and `entries`. Each entry has `full_url`, `search_mode`,
    `request`, `resource_type` and `resource`. The `resource` field holds the ID and the requested
    attributes, and is null for non-exchange types.
    """

    def parse_entry(entry: Column) -> Column:
        return let(
            get_json_object(entry["resource"], "$.resourceType"),
            lambda resource_type: struct(
                entry["fullUrl"].alias("full_url"),
                entry["search"]["mode"].alias("search_mode"),
                entry["request"].alias("request"),
                resource_type.alias("resource_type"),
                extract_resource_attributes(
                    entry["resource"], resource_type, ("id", "well_formed", *facts)
                ).alias("resource"),
            ),
        )

    def is_well_formed(entry: Column) -> Column:
        return coalesce(
            entry["resource"]["well_formed"], isnotnull(entry["resource_type"])
        )

    return let(
        coalesce_empty_array(transform(bundle["entry"], parse_entry)),
        lambda entries: when(
            is_complete(bundle, BUNDLE_SCHEMA) & forall(entries, is_well_formed),
            struct(
                *(bundle[name].alias(name) for name in ("type", "total", "link")),
                entries.alias("entries"),
            ),
        ),
    )


def filter_exchange_entries(entries: Column) -> Column:
    """Filter parsed bundle entries to the four exchange resource types."""
    return F.filter(entries, lambda entry: isnotnull(entry["resource"]))


def patient_identifiers(entries: Column) -> Column:
    """Return the distinct Patient identifier values from entries parsed with the `identifiers` attribute."""
    patients = F.filter(entries, lambda entry: entry["resource_type"] == "Patient")
    return array_distinct(flatten(patients["resource"]["identifiers"]))


def is_transaction(bundle_type: Column, entries: Column) -> Column:
    """Check that a bundle is a transaction that PUTs each entry to its own resource URL, with no duplicates."""

    def is_put_to_resource_url(entry: Column) -> Column:
        resource_url = build_resource_url(
            entry["resource_type"], entry["resource"]["id"]
        )
        return (entry["request"]["method"] == "PUT") & (
            entry["request"]["url"] == resource_url
        )

    urls = entries["request"]["url"]
    return coalesce_false(
        (bundle_type == "transaction")
        & forall(entries, is_put_to_resource_url)
        & ~has_duplicates(urls)
    )


def build_resource_url(
    resource_type: ColumnOrName, resource_id: ColumnOrName
) -> Column:
    return concat(resource_type, lit("/"), resource_id)


def build_patient_url(patient_id: ColumnOrName) -> Column:
    return concat(lit("Patient/"), patient_id)


def extract_referenced_id(reference: ColumnOrName, resource_type: str) -> Column:
    """Extract the ID from a relative reference to `resource_type`; return null for any other reference."""
    prefix = f"{resource_type}/"
    return when(
        startswith(reference, lit(prefix)), substr(reference, lit(len(prefix) + 1))
    )


def replace_identifier(
    patient_json: ColumnOrName, old: ColumnOrName, new: ColumnOrName
) -> Column:
    """In a Patient's exchange JSON, replace each identifier value that equals `old`."""
    return _replace_member(
        patient_json, lambda value: struct(value.alias("value")), old, new
    )


def replace_subject(
    exchange_json: ColumnOrName, old: ColumnOrName, new: ColumnOrName
) -> Column:
    """In exchange JSON, replace the subject's reference if it equals `old`."""
    return _replace_member(
        exchange_json,
        lambda url: struct(struct(url.alias("reference")).alias("subject")),
        old,
        new,
    )


def replace_references(
    exchange_json: ColumnOrName, old: ColumnOrName, new: ColumnOrName
) -> Column:
    """In exchange JSON, replace each subject, focus and extension reference that equals `old`."""
    return _replace_member(
        exchange_json, lambda url: struct(url.alias("reference")), old, new
    )


def _replace_member(
    exchange_json: ColumnOrName,
    build_member: Callable[[Column], Column],
    old: ColumnOrName,
    new: ColumnOrName,
) -> Column:
    """Replace a whole `"name":value` pair without parsing the JSON.

    String replacement is safe because exchange JSON has a canonical serialisation, and a pair can't
    match inside a string value, where its quotes would be escaped.
    """

    def to_member_json(value: ColumnOrName) -> Column:
        return regexp_replace(to_json(build_member(column(value))), r"\A\{|\}\z", "")

    return replace(exchange_json, to_member_json(old), to_member_json(new))


def extract_string_values(exchange_json: ColumnOrName) -> Column:
    """Extract and unescape all string values in exchange JSON."""
    literals = regexp_extract_all(
        exchange_json, lit(r'"\w++":("(?:[^"\\]++|\\.)*+")'), 1
    )
    return from_json(
        concat(lit("["), array_join(literals, ","), lit("]")), "array<string>"
    )


def build_put_entry(
    resource_json: ColumnOrName, url: ColumnOrName, full_url: ColumnOrName | None = None
) -> Column:
    """Build the JSON for a transaction entry that PUTs a resource."""
    fields = [
        struct(lit("PUT").alias("method"), column(url).alias("url")).alias("request")
    ]
    if full_url is not None:
        fields.append(column(full_url).alias("fullUrl"))
    json_suffix = substr(to_json(struct(*fields)), lit(2))
    return concat(lit('{"resource":'), resource_json, lit(","), json_suffix)


def normalize_diagnosis(code: ColumnOrName) -> Column:
    """Trim a Condition code and map it case-insensitively to its canonical study diagnosis label.

    Unmatched codes are returned trimmed, and blank codes become null.
    """
    canonical_labels = map_from_arrays(
        lit([name.lower() for name in DIAGNOSES]), lit(list(DIAGNOSES))
    )
    label = non_empty(trimmed(code))
    return coalesce(try_element_at(canonical_labels, ascii_lower(label)), label)
