"""Simple, unoptimized reference parsers for MAF, FHIR JSON, zstd and base64."""

import base64
import hashlib
import json
import re

import regex
import zstandard

TUMOR = "Tumor_Sample_Barcode"
NORMAL = "Matched_Norm_Sample_Barcode"
REQUIRED = (
    "Hugo_Symbol,NCBI_Build,Chromosome,Start_Position,End_Position,Variant_Classification,Variant_Type,"
    "Reference_Allele,Tumor_Seq_Allele1,Tumor_Seq_Allele2,Tumor_Sample_Barcode"
)
_OUTER_SPACE = regex.compile(r"\A\p{White_Space}+|\p{White_Space}+\Z")


def trim(text):
    return _OUTER_SPACE.sub("", text)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def patient_of(barcode):
    return barcode.partition("_")[0]


def to_ascii_lowercase(text):
    return text.encode().lower().decode()


def is_utf8(data):
    return data.decode(errors="ignore").encode() == data


def split_records(data):
    """Split a MAF file into records, each a list of byte fields, using a sequential scan."""
    data = data.removeprefix(b"\xef\xbb\xbf")
    records, pos = [], 0
    while pos < len(data):
        if data.startswith((b"#", b"\n", b"\r\n"), pos):
            pos = data.find(b"\n", pos) + 1 or len(data)
            continue
        fields, separator = [], b"\t"
        while separator == b"\t":
            field = b""
            if data.startswith(b'"', pos):
                while data.startswith(b'"', pos):
                    end = data.index(b'"', pos + 1)
                    field, pos = field + data[pos:end], end + 1
                field = field[1:]
            end = pos
            while end < len(data) and not data.startswith((b"\t", b"\n", b"\r\n"), end):
                end += 1
            fields.append(field + data[pos:end])
            separator = data[end : end + 1]
            pos = end + (2 if separator == b"\r" else 1)
        records.append(fields)
    return records


class Maf:
    def __init__(self, data):
        records = split_records(data) or [[]]
        self.data = data
        self.header_is_text, *self.row_is_text = (
            all(map(is_utf8, record)) for record in records
        )
        self.header, *self.rows = (
            [field.decode(errors="replace") for field in record] for record in records
        )
        self.names = [trim(name) for name in self.header]
        self.has_barcodes = TUMOR in self.header and NORMAL in self.header
        self.is_ragged = any(len(row) != len(self.header) for row in self.rows)

    def barcodes(self):
        return [
            trim(row[self.header.index(name)])
            for row in self.rows
            for name in (TUMOR, NORMAL)
        ]

    def samples(self):
        return set(self.barcodes()) - {""}

    def column(self, name):
        """Return a column's values by lowercase name, or None for every row if the column is missing."""
        names = [to_ascii_lowercase(name) for name in self.names]
        return [row[names.index(name)] if name in names else None for row in self.rows]

    def rewritten(self, get_pseudonym):
        """Return the serialized header and rows with pseudonymized barcodes."""

        def pseudonymize_field(name, value):
            if name not in (TUMOR, NORMAL) or not trim(value):
                return value
            patient_id, _, suffix = trim(value).partition("_")
            return f"{get_pseudonym(patient_id)}_{suffix}"

        def quote_field(value):
            return (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set('\t"\r\n')
                else value
            )

        rows = [list(map(pseudonymize_field, self.header, row)) for row in self.rows]
        return ["\t".join(map(quote_field, record)) for record in [self.header, *rows]]


def decompress_zstd(data):
    decompressed = b""
    while True:
        decompressor = zstandard.ZstdDecompressor().decompressobj()
        try:
            decompressed += decompressor.decompress(data)
        except zstandard.ZstdError:
            return None
        if not decompressor.eof or not decompressor.unused_data:
            return decompressed if decompressor.eof else None
        data = decompressor.unused_data


def parse_valid_maf(data):
    if data is None or not is_utf8(data):
        return None
    maf = Maf(data)
    return (
        maf
        if maf.has_barcodes
        and len(set(maf.names)) == len(maf.names)
        and not maf.is_ragged
        else None
    )


def decode_strict_base64(text):
    char_class = "[A-Za-z0-9+/]"
    match = re.fullmatch(
        f"(?:{char_class}{{4}})*(?:{char_class}{{2}}==|{char_class}{{3}}=)?", text
    )
    return base64.b64decode(text) if match else None


# Schema notation: a dict is an object whose required field names end in "*", and a list holds its element schema.
_REFERENCE = {"reference": str}
_CONCEPT = {"coding": [{"system": str, "code": str}]}
_QUANTITY = {"value": float, "unit": str}
_IDENTIFIERS = [{"system": str, "value*": str}]
_EXTENSIONS = [{"url*": str, "valueReference": _REFERENCE, "valueAge": _QUANTITY}]
_BASE_RESOURCE_FIELDS = {"resourceType*": str, "id*": str}
RESOURCE_SCHEMAS = {
    "Patient": _BASE_RESOURCE_FIELDS | {"identifier*": _IDENTIFIERS, "gender": str},
    "Condition": _BASE_RESOURCE_FIELDS
    | {
        "onsetAge": {"value": float},
        "extension": _EXTENSIONS,
        "code": _CONCEPT,
        "subject": _REFERENCE,
    },
    "Observation": _BASE_RESOURCE_FIELDS
    | {
        "code": _CONCEPT,
        "valueCodeableConcept": _CONCEPT,
        "subject": _REFERENCE,
        "focus": [_REFERENCE],
    }
    | {
        "component": [
            {
                "code": _CONCEPT,
                "valueCodeableConcept": _CONCEPT,
                "valueQuantity": _QUANTITY,
            }
        ]
    },
    "Specimen": _BASE_RESOURCE_FIELDS
    | {
        "type": _CONCEPT,
        "extension": _EXTENSIONS,
        "identifier": _IDENTIFIERS,
        "subject": _REFERENCE,
    },
}
DEPENDENT_TYPES = ("Condition", "Observation", "Specimen")
SIDECAR_SCHEMA = dict.fromkeys(
    [
        "maf_id*",
        "origin_maf_id*",
        "partner_id*",
        "checked_fhir*",
        "patient_sample_suffix*",
        "patient_to_sample*",
    ]
)
_BUNDLE_SCHEMA = {
    "resourceType*": str,
    "entry": [
        {"resource*": {"resourceType*": str}, "request": {"method*": str, "url*": str}}
    ],
    "link": [{"relation*": str, "url*": str}],
}


def load(text, expected_type=dict):
    """Parse JSON text, returning None if it is invalid or the value is not of the expected type."""
    try:
        value = json.loads(text.decode() if isinstance(text, bytes) else text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def get_path(value, *path):
    for key in path:
        if not value:
            return None
        value = value[key] if isinstance(key, int) else value.get(key)
    return value


def get_list_values(value, name, *path):
    """Return the non-null values at `path` within each element of a list field."""
    items = [get_path(element, *path) for element in get_path(value, name) or []]
    return [item for item in items if item is not None]


def matches_schema(value, schema):
    if isinstance(schema, list):
        return all(matches_schema(element, schema[0]) for element in value)
    if not isinstance(schema, dict):
        return True
    return isinstance(value, dict) and all(
        (
            not name.endswith("*")
            if value.get(name.rstrip("*")) is None
            else matches_schema(value[name.rstrip("*")], subschema)
        )
        for name, subschema in schema.items()
    )


def cut(value, schema):
    """Return a copy of `value` projected onto the schema's fields, in schema order."""
    if isinstance(schema, list):
        return [cut(element, schema[0]) for element in value]
    if not isinstance(schema, dict):
        return schema(value)
    fields = {name.rstrip("*"): subschema for name, subschema in schema.items()}
    return {
        name: cut(value[name], subschema)
        for name, subschema in fields.items()
        if value.get(name) is not None
    }


def exchange_json(resource, local_id=None, pseudonym=None):
    projected = cut(resource, RESOURCE_SCHEMAS[resource["resourceType"]])
    if projected["resourceType"] == "Patient":
        for identifier in projected["identifier"]:
            if identifier["value"] == local_id:
                identifier["value"] = pseudonym
    return json.dumps(projected, ensure_ascii=False, separators=(",", ":"))


def leaves(value, path=()):
    if isinstance(value, dict):
        for name, child in value.items():
            yield from leaves(child, (*path, name))
    elif isinstance(value, list):
        for child in value:
            yield from leaves(child, path)
    elif value is not None:
        yield ".".join(path), value


def is_valid_bundle(bundle):
    return matches_schema(bundle, _BUNDLE_SCHEMA) and all(
        matches_schema(resource, RESOURCE_SCHEMAS.get(resource["resourceType"]))
        for resource in get_list_values(bundle, "entry", "resource")
    )


def is_unique_put_transaction(bundle, entries):
    requests = [
        (get_path(entry, "request", "method"), get_path(entry, "request", "url"))
        for entry in entries
    ]
    expected = [
        ("PUT", "{resourceType}/{id}".format(**entry["resource"])) for entry in entries
    ]
    return (
        bundle.get("type") == "transaction"
        and requests == expected
        and len(set(expected)) == len(expected)
    )


def get_exchange_entries(bundle):
    return [
        entry
        for entry in get_list_values(bundle, "entry")
        if entry["resource"]["resourceType"] in RESOURCE_SCHEMAS
    ]


def is_transaction(bundle):
    return is_unique_put_transaction(bundle, get_exchange_entries(bundle))


def group_by_key(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups
