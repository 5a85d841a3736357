"""Reference implementations of the jobs that run at the partner sites."""

import hmac
import json
import re
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace
from xml.etree import ElementTree

from tests.brute_force.formats import (
    DEPENDENT_TYPES,
    NORMAL,
    REQUIRED,
    RESOURCE_SCHEMAS,
    TUMOR,
    Maf,
    cut,
    get_path,
    get_list_values,
    exchange_json,
    matches_schema,
    group_by_key,
    is_valid_bundle,
    leaves,
    load,
    patient_of,
    sha,
    split_records,
    trim,
)


def get_site_setting(tables, partner_id, name, default):
    values = [
        getattr(site, name)
        for site in tables.partner_sites
        if site.partner_id == partner_id
    ]
    return values[0] if values and values[0] is not None else default


def first_id(reply, id_type):
    ids = [
        item["id_string"]
        for item in reply.id_list
        if item and item["id_type"] == id_type
    ]
    return next((value for value in ids if value is not None), None)


@cache
def pseudonyms(tables):
    latest = {}
    for reply in sorted(
        tables.linkage_replies, key=lambda reply: (reply.replied_at, reply.reply_id)
    ):
        local_id = first_id(reply, "localid")
        crypto_id = first_id(reply, "cryptoid")
        if local_id is not None and crypto_id is not None:
            latest[reply.partner_id, local_id] = crypto_id
    return latest


@cache
def patients(tables):
    """Return the Patients of all sites, each with `bundle` set to the Patient and its dependent resources."""
    resources = [
        SimpleNamespace(**vars(row), doc=load(row.resource_json))
        for row in tables.site_resources
    ]
    for resource in resources:
        resource.url = f"{resource.resource_type}/{resource.resource_id}"
        resource.is_sound = matches_schema(
            resource.doc, RESOURCE_SCHEMAS.get(resource.resource_type)
        )
    dependents = group_by_key(
        (
            resource
            for resource in resources
            if resource.resource_type in DEPENDENT_TYPES
        ),
        lambda resource: (
            resource.partner_id,
            get_path(resource.doc, "subject", "reference"),
        ),
    )
    patient_resources = [
        resource for resource in resources if resource.resource_type == "Patient"
    ]
    for patient in patient_resources:
        patient.values = get_list_values(patient.doc, "identifier", "value")
        patient.bundle = [
            patient,
            *dependents.get((patient.partner_id, patient.url), []),
        ]
    return patient_resources


@cache
def charts(tables):
    resources_by_identifier = defaultdict(list)
    for patient in patients(tables):
        for value in set(patient.values):
            resources_by_identifier[patient.partner_id, value] += patient.bundle
    return dict(resources_by_identifier)


def get_export_status(tables, keys):
    if any(key not in pseudonyms(tables) for key in keys):
        return "PseudoError"
    if any(key not in charts(tables) for key in keys):
        return "FhirPatientNotFound"
    if any(not resource.is_sound for key in keys for resource in charts(tables)[key]):
        return "FhirParseError"
    return "Created"


def verdict(maf, required_columns):
    if not maf.header_is_text:
        return "MafEmptyHeader"
    for index, name in enumerate(maf.names):
        if not name or name in maf.names[:index]:
            return "MafDuplicateHeader" if name else "MafEmptyHeader"
    if not set(required_columns) <= set(maf.names):
        return "MafMissingColumn"
    if not maf.has_barcodes:
        return "MafEmptyHeader"
    if maf.is_ragged or not all(maf.row_is_text):
        return "CsvError"
    return (
        "Ok" if all("_" in sample for sample in maf.samples()) else "MafInvalidSampleId"
    )


@cache
def uploads(tables):
    parsed_uploads = [
        SimpleNamespace(**vars(row), maf=Maf(row.body)) for row in tables.maf_uploads
    ]
    for upload in parsed_uploads:
        upload.required = get_site_setting(
            tables, upload.partner_id, "required_columns", REQUIRED
        ).split(",")
        upload.code = upload.status = verdict(upload.maf, upload.required)
        if upload.code != "Ok":
            continue
        upload.status = get_export_status(
            tables, {(upload.partner_id, patient_of(s)) for s in upload.maf.samples()}
        )
        if upload.status != "PseudoError":
            site = upload.partner_id
            upload.records = upload.maf.rewritten(
                lambda local_id, site=site: pseudonyms(tables)[site, local_id]
            )
        if upload.status == "Created" and "" in upload.maf.barcodes():
            upload.status = "SampleIdEmpty"
        if upload.status == "Created":
            upload.sent = Maf(
                "".join(f"{record}\n" for record in upload.records).encode()
            )
            upload.maf_id = sha(upload.sent.data)
    return parsed_uploads


def valid(tables):
    return [upload for upload in uploads(tables) if upload.code == "Ok"]


def get_created_uploads(tables):
    return [upload for upload in uploads(tables) if upload.status == "Created"]


def maf_file_verdict(tables):
    for u in uploads(tables):
        invalid_ids = (
            [b for b in u.maf.barcodes() if b and "_" not in b]
            if u.code == "MafInvalidSampleId"
            else []
        )
        yield u.upload_id, u.partner_id, u.code, invalid_ids, (
            len(u.maf.rows) if u.code == "Ok" else None
        )


def maf_upload_ingest(tables):
    for u in uploads(tables):
        details = [None] * 4
        if u.status == "Created":
            samples = u.sent.samples()
            details = (
                u.maf_id,
                len(u.sent.rows),
                len(samples),
                len(set(map(patient_of, samples))),
            )
        yield u.upload_id, u.partner_id, u.status, sha(u.body), *details


def upload_outbox(tables):
    for u in get_created_uploads(tables):
        transport = (
            "socket"
            if get_site_setting(tables, u.partner_id, "enable_sockets", False)
            else "task"
        )
        patient_ids = sorted(
            {
                pseudonyms(tables)[u.partner_id, patient_of(sample)]
                for sample in u.maf.samples()
            }
        )
        ids = f"{u.maf_id}.maf.zstd", u.maf_id, sha(u.body)
        yield u.upload_id, u.partner_id, transport, *ids, True, True, patient_ids, sorted(
            u.sent.samples()
        ), u.maf_id


def site_to_lake_round_trip(tables):
    for (partner_id, maf_id), duplicates in group_by_key(
        get_created_uploads(tables), lambda u: (u.partner_id, u.maf_id)
    ).items():
        earliest = min(duplicates, key=lambda u: (u.uploaded_at, u.upload_id))
        barcodes = [
            trim(barcode).partition("_")
            for barcode in earliest.maf.column(TUMOR.lower())
        ]
        tumor_ids = [
            f"{pseudonyms(tables)[partner_id, local_id]}_{suffix}"
            for local_id, _, suffix in barcodes
        ]
        key = f"{partner_id}/{maf_id}.maf.zstd"
        yield partner_id, maf_id, key, len(duplicates), earliest.upload_id, len(
            tumor_ids
        ), sorted(set(tumor_ids))


def maf_rewrite_keep_blank(tables):
    for u in valid(tables):
        if u.status != "PseudoError":
            yield from (
                (u.upload_id, row_no, record) for row_no, record in enumerate(u.records)
            )


def maf_scan(tables):
    for u in valid(tables):
        columns = [
            u.maf.column(name.lower()) for name in [*REQUIRED.split(","), NORMAL]
        ]
        yield from (
            (u.upload_id, row_no, *row) for row_no, row in enumerate(zip(*columns), 1)
        )


def maf_header_report(tables):
    for u in uploads(tables):
        names = u.maf.names
        report = (
            len(names),
            names.count(""),
            sorted({name for name in names if name and names.count(name) > 1}),
            sorted(set(u.required) - set(names)),
            sorted({TUMOR, NORMAL} - set(u.maf.header)),
        )
        yield u.upload_id, u.maf.header_is_text, *(
            report if u.maf.header_is_text else [None] * 5
        )


def maf_row_errors(tables):
    for u in uploads(tables):
        if not (u.maf.header_is_text and u.maf.has_barcodes):
            continue
        for row_no, (row, is_valid_utf8) in enumerate(
            zip(u.maf.rows, u.maf.row_is_text), 1
        ):
            if not is_valid_utf8:
                yield u.upload_id, row_no, "bad_utf8", len(row), None
            elif len(row) != len(u.maf.header):
                error = (
                    "too_few_fields"
                    if len(row) < len(u.maf.header)
                    else "too_many_fields"
                )
                yield u.upload_id, row_no, error, len(row), None
            else:
                for role, name in (("tumor", TUMOR), ("normal", NORMAL)):
                    barcode = trim(row[u.maf.header.index(name)])
                    if "_" not in barcode:
                        error = f"invalid_{role}" if barcode else f"blank_{role}"
                        yield u.upload_id, row_no, error, len(row), barcode or None


def maf_column_profile(tables):
    columns = [
        (u, index, name)
        for u in valid(tables)
        for index, name in enumerate(u.maf.names)
    ]
    for (partner_id, name), group in group_by_key(
        columns, lambda column: (column[0].partner_id, column[2])
    ).items():
        values = [row[index] for u, index, _ in group for row in u.maf.rows]
        non_blank = [value for value in map(trim, values) if value]
        counts = (
            len(group),
            len(values),
            len(values) - len(non_blank),
            len(set(non_blank)),
        )
        yield partner_id, name, name in group[0][0].required, *counts, max(
            map(len, values), default=None
        )


def maf_leak_scan(tables):
    for u in valid(tables):
        for local_id in set(map(patient_of, u.maf.samples())) - {""}:
            for index, name in enumerate(u.maf.header):
                matches = [
                    row_no
                    for row_no, row in enumerate(u.maf.rows, 1)
                    if local_id in row[index]
                ]
                if matches and name not in (TUMOR, NORMAL):
                    yield u.upload_id, trim(name), local_id, len(matches), matches[0]


def upload_clinical_completeness(tables):
    for u in valid(tables):
        for local_id, samples in group_by_key(u.maf.samples(), patient_of).items():
            counts = Counter(
                resource.resource_type
                for resource in charts(tables).get((u.partner_id, local_id), [])
            )
            yield u.upload_id, local_id, len(samples), bool(counts), *(
                counts[resource_type] for resource_type in RESOURCE_SCHEMAS
            )


def partner_quality_scorecard(tables):
    groups = defaultdict(list)
    for u in uploads(tables):
        for key in (
            (u.partner_id, f"{u.uploaded_at:%Y-%m}"),
            (u.partner_id, "(all)"),
            ("(all)", "(all)"),
        ):
            groups[key].append(u)
    for key, group in groups.items():
        codes = Counter(u.code for u in group)
        header_errors = (
            codes["MafEmptyHeader"]
            + codes["MafDuplicateHeader"]
            + codes["MafMissingColumn"]
        )
        status_counts = (
            codes["Ok"],
            header_errors,
            codes["CsvError"],
            codes["MafInvalidSampleId"],
        )
        row_count = sum(len(u.maf.rows) for u in group if u.code == "Ok")
        yield *key, len(group), len(
            {u.body for u in group}
        ), *status_counts, row_count, codes["Ok"] / len(group)


def sample_pseudonym_map(tables):
    upload_counts = Counter(
        (u.partner_id, sample) for u in valid(tables) for sample in u.maf.samples()
    )
    for (partner_id, sample), count in upload_counts.items():
        local_id, suffix = sample.split("_", 1)
        pseudonym = pseudonyms(tables).get((partner_id, local_id))
        pseudonymized_sample = None if pseudonym is None else f"{pseudonym}_{suffix}"
        yield partner_id, sample, local_id, suffix, pseudonym, pseudonymized_sample, count


def keyed_pseudonyms(tables):
    for partner_id, local_id in charts(tables):
        if (
            secret := get_site_setting(tables, partner_id, "test_key", None)
        ) is not None:
            yield partner_id, local_id, hmac.new(
                secret.encode(), local_id.encode(), "sha256"
            ).hexdigest()


def upload_receipts(tables):
    for u in get_created_uploads(tables):
        for local_id in set(map(patient_of, u.maf.samples())):
            yield u.upload_id, u.partner_id, local_id, pseudonyms(tables)[
                u.partner_id, local_id
            ], sha(u.body), u.maf_id


def patient_raw_chart(tables):
    for request in tables.export_requests:
        chart = charts(tables).get((request.partner_id, request.local_id), [])
        modes = ["match" if r.resource_type == "Patient" else "include" for r in chart]
        for r, mode in zip(chart, modes):
            details = (
                r.resource_type,
                r.resource_id,
                mode,
                modes.count("match"),
                r.resource_json,
            )
            yield request.request_id, request.partner_id, *details


def patient_export_by_logical_id(tables):
    patients_by_id = {
        (patient.partner_id, patient.resource_id): patient
        for patient in patients(tables)
    }
    for request in tables.export_requests:
        patient, details = (
            patients_by_id.get((request.partner_id, request.local_id)),
            [None] * 3,
        )
        if patient is None:
            status = "FhirPatientNotFound"
        elif not all(resource.is_sound for resource in patient.bundle):
            status = "FhirParseError"
        else:
            export_id = (
                request.local_id
                if request.local_id in patient.values
                else next(iter(patient.values), None)
            )
            pseudonym = pseudonyms(tables).get((request.partner_id, export_id))
            status = "PseudoError" if pseudonym is None else "Created"
        if status == "Created":
            details = (
                pseudonym,
                sorted(r.url for r in patient.bundle),
                exchange_json(patient.doc, export_id, pseudonym),
            )
        yield request.request_id, request.partner_id, status, *details


def _parse_xml_element(element, schema):
    """Parse an XML element, keeping only the fields in the schema."""
    if not isinstance(schema, dict):
        value = element.get("value")
        return value if value is None or schema is str else float(value)
    parsed = {}
    for name, subschema in (
        (name.rstrip("*"), subschema) for name, subschema in schema.items()
    ):
        if children := element.findall(name):
            is_list = isinstance(subschema, list)
            values = [
                _parse_xml_element(child, subschema[0] if is_list else subschema)
                for child in children
            ]
            parsed[name] = values if is_list else values[0]
    return parsed


class _FhirStores:
    def __init__(self, resources):
        self.site_resources = list(resources)


def clinical_sync(tables):
    store = {
        (r.partner_id, r.resource_type, r.resource_id): r for r in tables.site_resources
    }
    synced_digests = {}
    files = sorted(
        tables.pushed_bundles, key=lambda file: (file.pushed_at, file.file_id)
    )
    for run, batch in {
        "initial": [],
        **group_by_key(files, lambda file: f"{file.pushed_at:%Y-%m}"),
    }.items():
        for file in batch:
            for (resource_type, logical_id), element in _parse_pushed_resources(
                file.bundle_xml
            ).items():
                text = json.dumps(
                    {
                        "resourceType": resource_type,
                        **_parse_xml_element(
                            element, RESOURCE_SCHEMAS.get(resource_type, {})
                        ),
                    }
                )
                store[file.partner_id, resource_type, logical_id] = SimpleNamespace(
                    partner_id=file.partner_id,
                    resource_type=resource_type,
                    resource_id=logical_id,
                    resource_json=text,
                )
        for key, chart in charts(_FhirStores(store.values())).items():
            if key in pseudonyms(tables) and all(
                resource.is_sound for resource in chart
            ):
                pseudonym, sorted_chart = pseudonyms(tables)[key], sorted(
                    chart, key=lambda resource: resource.url
                )
                digest = sha(
                    "".join(
                        f"{exchange_json(r.doc, key[1], pseudonym)}\n"
                        for r in sorted_chart
                    ).encode()
                )
                if synced_digests.get(key) != digest:
                    yield run, *key, (
                        "changed" if key in synced_digests else "new"
                    ), pseudonym, len(chart), digest
                synced_digests[key] = digest


def patient_export_all(tables):
    for key, chart in charts(tables).items():
        if get_export_status(tables, [key]) == "Created":
            pseudonym = pseudonyms(tables)[key]
            yield from (
                (*key, r.url, pseudonym, exchange_json(r.doc, key[1], pseudonym))
                for r in chart
            )


def patient_export_by_id(tables):
    for request in tables.export_requests:
        key = request.partner_id, request.local_id
        status = get_export_status(tables, [key])
        details = [None] * 3
        if status == "Created":
            pseudonym, chart = pseudonyms(tables)[key], charts(tables)[key]
            identifiers = {
                value
                for r in chart
                if r.resource_type == "Patient"
                for value in r.values
            }
            exported_ids = {
                pseudonym if value == request.local_id else value
                for value in identifiers
            }
            details = pseudonym, sorted(r.url for r in chart), sorted(exported_ids)
        yield request.request_id, request.partner_id, status, *details


def pseudonymize_bundle_strict(tables, patient):
    """Return a Patient's bundle resources with the Patient's identifiers, logical ID and references pseudonymized."""
    new_id = pseudonyms(tables)[patient.partner_id, patient.values[0]]
    resources = [
        cut(resource.doc, RESOURCE_SCHEMAS[resource.resource_type])
        for resource in patient.bundle
    ]
    resources[0]["id"] = new_id
    for identifier in resources[0]["identifier"]:
        identifier["value"] = pseudonyms(tables)[
            patient.partner_id, identifier["value"]
        ]
    for resource in resources:
        for ref in [
            resource.get("subject"),
            *get_list_values(resource, "focus"),
            *get_list_values(resource, "extension", "valueReference"),
        ]:
            if get_path(ref, "reference") == patient.url:
                ref["reference"] = f"Patient/{new_id}"
    return resources


def patient_export_strict(tables):
    for patient in patients(tables):
        new_id, leaks = None, []
        if not all(resource.is_sound for resource in patient.bundle):
            status = "FhirParseError"
        elif not patient.values or any(
            (patient.partner_id, v) not in pseudonyms(tables) for v in patient.values
        ):
            status = "PseudoError"
        else:
            resources = pseudonymize_bundle_strict(tables, patient)
            for resource in resources:
                texts = [
                    value for _, value in leaves(resource) if isinstance(value, str)
                ]
                if any(
                    value and value in text
                    for value in patient.values
                    for text in texts
                ):
                    leaks.append("{resourceType}/{id}".format(**resource))
            status = "Leak" if leaks else "Created"
            new_id = resources[0]["id"]
        yield patient.partner_id, patient.resource_id, status, new_id, len(
            patient.bundle
        ), sorted(leaks)


def _get_xml_value(element, path):
    node = element.find(path)
    return None if node is None else node.get("value")


def _parse_pushed_resources(bundle_xml):
    """Return an XML transaction's resource elements keyed by (type, id), or an empty dict if it is invalid."""
    try:
        bundle = ElementTree.fromstring(bundle_xml)
    except ElementTree.ParseError:
        return {}
    resources = {}
    for entry in bundle.findall("entry"):
        resource = entry.find("resource/*")
        if resource is None or _get_xml_value(resource, "id") is None:
            return {}
        key = resource.tag, _get_xml_value(resource, "id")
        request = _get_xml_value(entry, "request/method"), _get_xml_value(
            entry, "request/url"
        )
        if key in resources or request != ("PUT", "/".join(key)):
            return {}
        resources[key] = resource
    return resources if _get_xml_value(bundle, "type") == "transaction" else {}


def site_store_load(tables):
    store, write_counts = {}, Counter()
    for row in tables.site_resources:
        doc = load(row.resource_json)
        fields = (
            get_path(doc, "gender"),
            get_path(doc, "subject", "reference"),
            get_list_values(doc, "identifier", "value"),
        )
        store[row.partner_id, row.resource_type, row.resource_id] = None, *fields
    for file in sorted(
        tables.pushed_bundles, key=lambda file: (file.pushed_at, file.file_id)
    ):
        for key, resource in _parse_pushed_resources(file.bundle_xml).items():
            identifiers = [
                node.get("value")
                for node in resource.findall("identifier/value[@value]")
            ]
            fields = (
                _get_xml_value(resource, "gender"),
                _get_xml_value(resource, "subject/reference"),
                identifiers,
            )
            store[file.partner_id, *key] = file.file_id, *fields
            write_counts[file.partner_id, *key] += 1
    return [(*key, write_counts[key], *version) for key, version in store.items()]


def fhir_whitelist(tables):
    for row in tables.site_resources:
        doc = load(row.resource_json)
        key = (row.partner_id, row.resource_type, row.resource_id)
        if row.resource_type not in RESOURCE_SCHEMAS:
            yield *key, "unknown_type", None
        elif matches_schema(doc, RESOURCE_SCHEMAS[row.resource_type]):
            yield *key, "kept", exchange_json(doc)
        else:
            yield *key, "malformed", None


def fhir_field_census(tables):
    resource_counts = Counter()
    value_counts = Counter()
    for row in tables.site_resources:
        keys = [
            (row.partner_id, row.resource_type, path)
            for path, _ in leaves(load(row.resource_json))
        ]
        value_counts.update(keys)
        resource_counts.update(set(keys))
    for key in value_counts:
        exported_paths = {
            path.replace("*", "") for path, _ in leaves(RESOURCE_SCHEMAS.get(key[1]))
        }
        yield *key, resource_counts[key], value_counts[key], key[2] in exported_paths


@cache
def pages(tables):
    parsed_pages = [
        SimpleNamespace(**vars(row), bundle=load(row.bundle_json))
        for row in tables.search_pages
    ]
    for page in parsed_pages:
        page.is_sound = is_valid_bundle(page.bundle)
        page.pseudonym = pseudonyms(tables).get((page.partner_id, page.local_id))
        entries = get_list_values(page.bundle, "entry") if page.is_sound else []
        page.entries = [
            (entry_no, e, e["resource"], e["resource"]["resourceType"])
            for entry_no, e in enumerate(entries, 1)
        ]
        page.patients = [
            entry
            for _, entry, _, resource_type in page.entries
            if resource_type == "Patient"
        ]
    return parsed_pages


def fhir_bundle_entries(tables):
    for page in pages(tables):
        for entry_no, entry, resource, resource_type in page.entries:
            key = (
                (resource_type, resource["id"])
                if resource_type in RESOURCE_SCHEMAS
                else ("Unknown", "unknown")
            )
            subject = get_path(resource, "subject", "reference")
            concept_field = "type" if resource_type == "Specimen" else "code"
            details = (
                (subject, get_path(resource, concept_field, "coding", 0, "code"))
                if resource_type in DEPENDENT_TYPES
                else (None, None)
            )
            yield page.page_id, entry_no, *key, entry.get("fullUrl"), get_path(
                entry, "search", "mode"
            ), *details


def fhir_bundle_summary(tables):
    for page in pages(tables):
        patients_with_url = [
            entry for entry in page.patients if entry.get("fullUrl") is not None
        ]
        conditions = {
            "list": [
                resource
                for _, _, resource, resource_type in page.entries
                if resource_type == "Condition"
            ]
        }
        summary = (
            get_path(page.bundle, "total"),
            len(page.entries),
            sum(
                resource_type not in RESOURCE_SCHEMAS
                for *_, resource_type in page.entries
            ),
            get_path(page.patients, 0, "resource", "id"),
            get_path(patients_with_url, 0, "resource", "id"),
            get_path(patients_with_url, 0, "fullUrl"),
            get_list_values(conditions, "list", "subject", "reference"),
        )
        yield page.page_id, page.is_sound, *(summary if page.is_sound else [None] * 7)


def bundle_pseudonymise(tables):
    for page in pages(tables):
        for entry_no, entry, resource, resource_type in page.entries:
            if (
                page.pseudonym is not None
                and page.patients
                and resource_type in RESOURCE_SCHEMAS
            ):
                n_replaced = (
                    get_list_values(resource, "identifier", "value").count(
                        page.local_id
                    )
                    if resource_type == "Patient"
                    else 0
                )
                text = exchange_json(resource, page.local_id, page.pseudonym)
                yield page.page_id, entry_no, entry.get(
                    "fullUrl"
                ), "PUT", f"{resource_type}/{resource['id']}", text, n_replaced


def bundle_reference_rewrite(tables):
    for page in pages(tables):
        for entry_no, _, resource, resource_type in page.entries:
            if page.pseudonym is not None and resource_type in DEPENDENT_TYPES:
                is_rewritten = (
                    get_path(resource, "subject", "reference")
                    == f"Patient/{page.local_id}"
                )
                result = (
                    resource | {"subject": {"reference": f"Patient/{page.pseudonym}"}}
                    if is_rewritten
                    else resource
                )
                subject = get_path(result, "subject", "reference")
                yield page.page_id, entry_no, resource_type, result[
                    "id"
                ], subject, is_rewritten, exchange_json(result)


def _get_violated_rules(entry, resource, local_id):
    resource_type = resource["resourceType"]
    url = f"Patient/{local_id}"
    rules = {
        "full_url": entry.get("fullUrl") is not None and local_id in entry["fullUrl"],
        "patient_identifier": resource_type == "Patient"
        and local_id in get_list_values(resource, "identifier", "value"),
        "resource_id": resource_type in DEPENDENT_TYPES and resource["id"] == local_id,
        "subject": resource_type in DEPENDENT_TYPES
        and get_path(resource, "subject", "reference") == url,
        "condition_extension": resource_type == "Condition"
        and url
        in get_list_values(resource, "extension", "valueReference", "reference"),
        "observation_focus": resource_type == "Observation"
        and url in get_list_values(resource, "focus", "reference"),
        "specimen_identifier": resource_type == "Specimen"
        and local_id in get_list_values(resource, "identifier", "value"),
    }
    return [rule for rule, is_violated in rules.items() if is_violated]


def bundle_leak_report(tables):
    for page in pages(tables):
        for entry_no, entry, resource, resource_type in (
            page.entries if page.local_id is not None else []
        ):
            for rule in _get_violated_rules(entry, resource, page.local_id):
                yield page.page_id, entry_no, rule, (
                    resource_type if resource_type in RESOURCE_SCHEMAS else "Unknown"
                )


def bundle_leak_gate(tables):
    for page in pages(tables):
        if page.local_id is None:
            continue
        errors = {
            "PseudoError": page.pseudonym is None,
            "FhirParseError": not page.is_sound,
            "FhirPatientNotFound": not page.patients,
            "FhirCheckError": not any(
                _get_violated_rules(entry, r, page.local_id)
                for _, entry, r, _ in page.entries
            ),
        }
        if error := next((name for name, failed in errors.items() if failed), None):
            yield page.page_id, error, None, None, False
            continue
        violations = []
        for _, entry, resource, resource_type in page.entries:
            pseudonymized = (
                load(exchange_json(resource, page.local_id, page.pseudonym))
                if resource_type in RESOURCE_SCHEMAS
                else resource
            )
            violations += _get_violated_rules(entry, pseudonymized, page.local_id)
        yield page.page_id, "Blocked" if violations else "Released", sorted(
            set(violations)
        ), len(violations), not violations


def _paginate_listings(tables):
    """Yield each listing's search ID, pagination status, visited pages, captured page count and failing URL, if any."""
    listing_pages = sorted(
        (page for page in pages(tables) if page.local_id is None),
        key=lambda page: page.page_id,
    )
    for search_id, group in group_by_key(
        listing_pages, lambda page: page.search_id
    ).items():
        latest, visited = {page.page_url: page for page in group}, {}
        url = next(
            (
                page.page_url
                for page in group
                if page.first_page and latest[page.page_url] is page
            ),
            None,
        )
        status = "no_start" if url is None else "complete"
        while url is not None:
            if url in visited or url not in latest or not latest[url].is_sound:
                status = (
                    "cycle"
                    if url in visited
                    else "bad_page" if url in latest else "missing_page"
                )
                break
            visited[url] = latest[url]
            url = next(
                (
                    link["url"]
                    for link in get_list_values(visited[url].bundle, "link")
                    if link["relation"] == "next"
                ),
                None,
            )
        yield search_id, status, list(visited.values()), len(latest), url


def fhir_page_chain(tables):
    return [
        (search_id, status, len(visited), n_captured, url)
        for search_id, status, visited, n_captured, url in _paginate_listings(tables)
    ]


def paged_identifiers(tables):
    for search_id, status, visited, _, _ in _paginate_listings(tables):
        pages_by_id = defaultdict(set)
        for page_no, page in enumerate(visited if status == "complete" else [], 1):
            for entry in page.patients:
                for value in get_list_values(entry["resource"], "identifier", "value"):
                    pages_by_id[value].add(page_no)
        yield from (
            (search_id, value, min(page_nos), len(page_nos))
            for value, page_nos in pages_by_id.items()
        )


def site_store_columnar(tables):
    for row in (
        row for row in tables.site_resources if row.resource_type in RESOURCE_SCHEMAS
    ):
        doc = load(row.resource_json)
        schema = RESOURCE_SCHEMAS[row.resource_type]
        projected = cut(doc or {}, schema)
        leaf_fields = list(leaves(projected))
        suffixes = "identifier.value", "coding.code", "reference"
        texts = [
            [value for path, value in leaf_fields if path.endswith(suffix)]
            for suffix in suffixes
        ]
        numbers = [value for _, value in leaf_fields if isinstance(value, float)]
        yield row.partner_id, row.resource_type, row.resource_id, matches_schema(
            doc, schema
        ), projected.get("gender"), *texts, numbers


def outgoing_leak_sweep(tables):
    ids = {
        (patient.partner_id, value)
        for patient in patients(tables)
        for value in patient.values
    }
    ids |= {
        (reply.partner_id, first_id(reply, "localid") or "")
        for reply in tables.linkage_replies
    }
    ids_by_site = group_by_key((key for key in ids if trim(key[1])), lambda key: key[0])
    values = [
        (site, "Fhir", local_id, url, value)
        for site, local_id, url, _, text in patient_export_all(tables)
        for _, value in leaves(load(text))
        if isinstance(value, str)
    ]
    for u in get_created_uploads(tables):
        # Prepend a dummy field so that a row starting with "#" is not parsed as a comment.
        rows = (
            split_records(f"x\t{record}".encode())[0][1:] for record in u.records[1:]
        )
        source = u.partner_id, "Maf", str(u.upload_id)
        values += [
            (*source, name, field.decode())
            for row in rows
            for name, field in zip(u.maf.names, row)
        ]
    find_leaks = cache(
        lambda site, value: [
            local_id for _, local_id in ids_by_site.get(site, []) if local_id in value
        ]
    )
    counts = Counter(
        (*location, local_id)
        for *location, value in values
        for local_id in find_leaks(location[0], value)
    )
    return [(*finding, count) for finding, count in counts.items()]


def split_into_chunks(body):
    chunks = [b""]
    for line in re.findall(rb"[^\n]*\n|[^\n]+", body):
        chunks[-1] += line
        chunks += [b""] * sha(line).startswith("0")
    return [chunk for chunk in chunks if chunk]


def upload_chunk_changes(tables):
    seen = defaultdict(set)
    for u in sorted(tables.maf_uploads, key=lambda u: (u.uploaded_at, u.upload_id)):
        chunks = split_into_chunks(u.body)
        new_sizes = {
            chunk_no: len(chunk)
            for chunk_no, chunk in enumerate(chunks, 1)
            if chunk not in seen[u.partner_id]
        }
        seen[u.partner_id].update(chunks)
        yield u.upload_id, len(chunks), sha("".join(map(sha, chunks)).encode()), list(
            new_sizes
        ), sum(new_sizes.values())
