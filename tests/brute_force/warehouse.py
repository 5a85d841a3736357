"""Brute-force reference implementations of the central warehouse jobs. Deliveries are processed sequentially."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from operator import attrgetter
from types import SimpleNamespace

import regex

from tests.brute_force.formats import (
    DEPENDENT_TYPES,
    NORMAL,
    REQUIRED,
    RESOURCE_SCHEMAS,
    SIDECAR_SCHEMA,
    TUMOR,
    to_ascii_lowercase,
    get_path,
    get_list_values,
    exchange_json,
    get_exchange_entries,
    matches_schema,
    group_by_key,
    is_valid_bundle,
    is_transaction,
    leaves,
    load,
    patient_of,
    parse_valid_maf,
    sha,
    decode_strict_base64,
    trim,
    decompress_zstd,
)
from tests.brute_force.site import first_id, pseudonyms


def _is_valid_item(item):
    if get_path(item, "kind") == "Fhir":
        return is_valid_bundle(item.get("bundle"))
    return get_path(item, "kind") == "Maf" and matches_schema(item, {"meta*": SIDECAR_SCHEMA, "bytes_b64*": str})


@cache
def deliveries(tables, name="broker_tasks"):
    tasks = [SimpleNamespace(**vars(row), items=load(row.body, list)) for row in getattr(tables, name)]
    for task in tasks:
        task.is_expired = task.received_at - task.sent_at > timedelta(seconds=task.ttl_seconds)
        task.is_malformed = task.items is None or not all(map(_is_valid_item, task.items))
    return sorted(tasks, key=lambda task: (task.received_at, task.delivery_id))


def iter_active_items(tables, kind, name="broker_tasks"):
    for task in deliveries(tables, name):
        if not task.is_expired and not task.is_malformed:
            yield from ((task, item_no, item) for item_no, item in enumerate(task.items, 1) if item["kind"] == kind)


def get_item_key(item):
    name = item.get("suggested_name")
    return item["meta"]["partner_id"] + "/" + (item["meta"]["maf_id"] + ".maf" if name is None else name)


@cache
def transfers(tables):
    records = [SimpleNamespace(**vars(row), letter=load(row.envelope)) for row in tables.socket_transfers]
    for transfer in records:
        name, transfer.meta = get_path(transfer.letter, "suggested_name"), get_path(transfer.letter, "meta")
        rejection_checks = {
            "bad_envelope": transfer.letter is None,
            "missing_name": name is None,
            "bad_name": regex.search(r"[^\p{Alphabetic}\p{N}_./-]", name or ""),
            "missing_meta": transfer.meta is None,
            "bad_meta": not matches_schema(transfer.meta, SIDECAR_SCHEMA),
        }
        transfer.refusal = next((reason for reason, applies in rejection_checks.items() if applies), None)
        transfer.key = None if transfer.refusal else f"{transfer.meta['partner_id']}/{name}"
    return sorted(records, key=lambda transfer: (transfer.received_at, transfer.transfer_id))


class RawZone(dict):
    """In-memory raw zone mapping each object key to (source, source ID, timestamp, content hash)."""

    def __init__(self, tables):
        super().__init__({o.object_key: ("existing", None, o.stored_at, sha(o.content)) for o in tables.raw_objects})

    def put(self, key, meta, content, *provenance):
        if key in self:
            return "object_exists"
        self[key] = *provenance, sha(content)
        if f"meta/{meta['maf_id']}.json" in self:
            return "sidecar_exists"
        self[f"meta/{meta['maf_id']}.json"] = *provenance, None
        return "stored"


def task_receive_stream(tables):
    zone = RawZone(tables)
    for task in deliveries(tables):
        if task.is_expired or task.is_malformed:
            yield task.delivery_id, 0, task.task_id, None, None, "expired" if task.is_expired else "malformed", False
            continue
        for item_no, item in enumerate(task.items, 1):
            if item["kind"] == "Fhir":
                key, outcome = None, "stored" if is_transaction(item["bundle"]) else "rejected"
            else:
                key, content = get_item_key(item), decode_strict_base64(item["bytes_b64"])
                outcome = "bad_base64" if content is None else zone.put(key, item["meta"], content)
            yield task.delivery_id, item_no, task.task_id, item["kind"], key, outcome, outcome == "stored"


def socket_receive_stream(tables):
    zone = RawZone(tables)
    for t in transfers(tables):
        outcome = t.refusal or zone.put(t.key, t.meta, t.payload)
        yield t.transfer_id, outcome, t.key, sha(t.payload) if outcome in ("stored", "sidecar_exists") else None


def _get_put_events(tables):
    events = [((t.received_at, 1, t.transfer_id, 1), t.key, t.meta, t.payload) for t in transfers(tables) if t.key]
    for task, item_no, item in iter_active_items(tables, "Maf"):
        if (content := decode_strict_base64(item["bytes_b64"])) is not None:
            events.append(((task.received_at, 0, task.delivery_id, item_no), get_item_key(item), item["meta"], content))
    return sorted(events, key=lambda event: event[0])


def raw_zone_probe(tables):
    stored = {row.object_key: (row.stored_at, len(row.content)) for row in tables.raw_objects}
    put_counts = Counter(k for _, key, meta, _ in _get_put_events(tables) for k in {key, f"meta/{meta['maf_id']}.json"})
    return [(key, count, key in stored, *stored.get(key, (None, None))) for key, count in put_counts.items()]


def raw_zone_both_lanes(tables):
    zone = RawZone(tables)
    for (received_at, transport, source_id, _), *put_args in _get_put_events(tables):
        zone.put(*put_args, ("task", "socket")[transport], source_id, received_at)
    return [(key, *metadata) for key, metadata in zone.items()]


def task_outcomes(tables):
    results_by_delivery = group_by_key(task_receive_stream(tables), lambda row: row[0])
    for task_id, attempts in group_by_key(deliveries(tables), lambda task: task.task_id).items():
        selected = next((task for task in attempts if not task.is_expired and not task.is_malformed), attempts[0])
        status = "Expired" if selected.is_expired else "Malformed" if selected.is_malformed else "Succeeded"
        acks = [row[-1] for row in results_by_delivery.get(selected.delivery_id, [])] if status == "Succeeded" else []
        outcome = status, acks, acks.count(False), status == "Succeeded" and all(acks)
        yield task_id, selected.delivery_id, selected.sender, len(attempts), *outcome


def task_decode(tables):
    for task in deliveries(tables):
        if task.is_malformed:
            yield task.delivery_id, 0, None, "malformed", None, None, None, None
            continue
        for item_no, item in enumerate(task.items, 1):
            if item["kind"] == "Fhir":
                yield task.delivery_id, item_no, "Fhir", "ok", len(get_list_values(item["bundle"], "entry")), None, None, None
                continue
            meta, payload = item["meta"], decode_strict_base64(item["bytes_b64"])
            status, size = "bad_base64", None
            if payload is not None:
                content, size = decompress_zstd(payload) if payload.startswith(b"\x28\xb5\x2f\xfd") else payload, len(payload)
                status = "bad_zstd" if content is None else "ok" if sha(content) == meta["maf_id"] else "hash_mismatch"
            yield task.delivery_id, item_no, "Maf", status, None, meta["partner_id"], meta["maf_id"], size


def central_fhir_upsert(tables):
    store = {(row.resource_type, row.resource_id): (0, None, row.resource_json) for row in tables.central_resources}
    for task, _, item in iter_active_items(tables, "Fhir"):
        for entry in get_exchange_entries(item["bundle"]) if is_transaction(item["bundle"]) else []:
            key = entry["resource"]["resourceType"], entry["resource"]["id"]
            store[key] = store.get(key, [0])[0] + 1, task.delivery_id, exchange_json(entry["resource"])
    return [(*key, *version) for key, version in store.items()]


def _get_resource_versions(tables):
    """Return each resource's versions from the broker and backfill task tables, in arrival order."""
    writes = defaultdict(list)
    items = [*iter_active_items(tables, "Fhir"), *iter_active_items(tables, "Fhir", "backfill_tasks")]
    for task, _, item in sorted(items, key=lambda task_item: task_item[0].received_at):
        for entry in get_exchange_entries(item["bundle"]) if is_transaction(item["bundle"]) else []:
            writes[entry["resource"]["resourceType"], entry["resource"]["id"]].append((entry["resource"], task))
    return writes


def central_write_conflicts(tables):
    stored = {(row.resource_type, row.resource_id): load(row.resource_json) for row in tables.central_resources}
    for key, versions in _get_resource_versions(tables).items():
        identities = {
            frozenset(get_list_values(doc, "identifier", "value") if key[0] == "Patient" else [get_path(doc, "subject", "reference")])
            for doc in (stored.get(key), *(doc for doc, _ in versions))
        }
        counts = sum(bool(identity - {None}) for identity in identities), len({task.sender for _, task in versions})
        if max(counts) > 1:
            yield *key, *counts, len(versions), max(task.received_at for _, task in versions)


def central_resource_history(tables):
    originals = {(row.resource_type, row.resource_id): row.resource_json for row in tables.central_resources}
    writes = _get_resource_versions(tables)
    for key in originals.keys() | writes.keys():
        versions, current_json = [], None
        if key in originals:
            versions.append([originals[key], None, None, None, None, 0])
            doc = load(originals[key])
            current_json = exchange_json(doc) if key[0] in RESOURCE_SCHEMAS and matches_schema(doc, RESOURCE_SCHEMAS[key[0]]) else None
        for doc, task in writes[key]:
            if exchange_json(doc) == current_json:
                versions[-1][5] += 1
                continue
            if versions:
                versions[-1][4] = task.received_at
            current_json = exchange_json(doc)
            versions.append([current_json, task.sender, task.task_id, task.received_at, None, 0])
        yield from ((*key, version_no, *version) for version_no, version in enumerate(versions, 1))


def central_leak_audit(tables):
    partners_by_local_id = defaultdict(set)
    for reply in tables.linkage_replies:
        if local_id := first_id(reply, "localid"):
            partners_by_local_id[local_id].add(reply.partner_id)
    for row in tables.central_resources:
        texts = [(path, value) for path, value in leaves(load(row.resource_json, object)) if isinstance(value, str)]
        for path, token in {(path, token) for path, text in texts for token in re.split("[/_]", text)}:
            if token in partners_by_local_id:
                yield row.resource_type, row.resource_id, path, token, sorted(partners_by_local_id[token])


def duplicate_delivery_stream(tables):
    events = [(item["meta"], task.received_at, True) for task, _, item in iter_active_items(tables, "Maf")]
    events += [(t.meta, t.received_at, False) for t in transfers(tables) if matches_schema(t.meta, SIDECAR_SCHEMA)]
    zone = RawZone(tables)
    for maf_id, maf_events in group_by_key(events, lambda event: event[0]["maf_id"]).items():
        metas, timestamps, via_task = zip(*maf_events)
        is_stored = f"meta/{maf_id}.json" in zone
        counts = len(maf_events), sum(via_task), len({meta["partner_id"] for meta in metas})
        yield maf_id, *counts, min(timestamps), max(timestamps), is_stored, len(maf_events) - (not is_stored)


def clinical_arrival_stream(tables):
    arrivals = defaultdict(list)
    for task, _, item in iter_active_items(tables, "Fhir"):
        resources = get_list_values(item["bundle"], "entry", "resource") if is_transaction(item["bundle"]) else []
        patients = [resource for resource in resources if resource["resourceType"] == "Patient"]
        for identifier in {value for patient in patients for value in get_list_values(patient, "identifier", "value")}:
            arrivals[identifier].append(task.received_at)
    for task, item_no, item in iter_active_items(tables, "Maf"):
        for patient, samples in item["meta"]["patient_to_sample"].items():
            in_window = [ts for ts in arrivals[patient] if abs(ts - task.received_at) <= timedelta(hours=1)]
            status = "missing" if not in_window else "late" if min(in_window) > task.received_at else "on_time"
            if samples is not None:
                yield task.delivery_id, item_no, patient, item["meta"]["maf_id"], len(in_window), min(in_window, default=None), status


def gene_counts_stream(tables):
    variants_by_gene = defaultdict(list)
    for data in {decompress_zstd(transfer.payload) for transfer in tables.socket_transfers}:
        maf = parse_valid_maf(data)
        for row in maf.rows if maf and "Hugo_Symbol" in maf.names else []:
            variants_by_gene[row[maf.names.index("Hugo_Symbol")]].append((data, trim(row[maf.header.index(TUMOR)])))
    for gene, variants in variants_by_gene.items():
        samples = {sample for _, sample in variants} - {""}
        if gene not in ("", "Unknown"):
            yield gene, len(variants), len({file for file, _ in variants}), len(samples), len(set(map(patient_of, samples)))


def _parse_maf_objects(objects):
    for object_key, content in objects:
        if match := re.fullmatch(r"([^/]+)/([^/]+)\.maf(|\.zst|\.zstd)", object_key):
            yield object_key, match[1], match[2], parse_valid_maf(decompress_zstd(content) if match[3] else content)


@cache
def maf_objects(tables):
    return list(_parse_maf_objects(sorted((row.object_key, row.content) for row in tables.raw_objects)))


def get_stored_mafs(tables):
    return {(partner_id, maf_id): maf for _, partner_id, maf_id, maf in reversed(maf_objects(tables)) if maf}


def load_sidecars(tables):
    """Map the maf_id in each sidecar's object key to the parsed sidecar, or to None if it is malformed."""
    candidates = [(re.fullmatch(r"meta/([^/]+)\.json", row.object_key), load(row.content)) for row in tables.raw_objects]
    return {match[1]: sidecar if matches_schema(sidecar, SIDECAR_SCHEMA) else None for match, sidecar in candidates if match}


def sidecar_pairing_stream(tables):
    sidecars, timestamps = load_sidecars(tables), {row.object_key: row.stored_at for row in tables.raw_objects}
    unmatched_ids = set(sidecars)
    for key, _, maf_id, _ in maf_objects(tables):
        lag = timestamps[f"meta/{maf_id}.json"] - timestamps[key] if maf_id in sidecars else timedelta.max
        if abs(lag) <= timedelta(hours=1):
            unmatched_ids.discard(maf_id)
            yield key, maf_id, "paired", lag // timedelta(microseconds=1), get_path(sidecars[maf_id], "partner_id")
        else:
            yield key, maf_id, "no_sidecar", None, None
    yield from ((f"meta/{maf_id}.json", maf_id, "no_file", None, get_path(sidecars[maf_id], "partner_id")) for maf_id in unmatched_ids)


def resend_alert_stream(tables):
    sessions_by_subject = defaultdict(list)
    for task in deliveries(tables):
        subjects = set()
        for item in [] if task.is_malformed else task.items:
            if item["kind"] == "Maf":
                subjects.add(("Maf", "{partner_id}/{maf_id}".format(**item["meta"])))
                continue
            patients = [doc for doc in get_list_values(item["bundle"], "entry", "resource") if doc["resourceType"] == "Patient"]
            subjects |= {("Fhir", value) for patient in patients for value in get_list_values(patient, "identifier", "value")}
        for sessions in (sessions_by_subject[subject] for subject in subjects):
            if not sessions or task.received_at - sessions[-1][-1].received_at > timedelta(hours=1):
                sessions.append([])
            sessions[-1].append(task)
    for subject, session in ((subject, session) for subject, sessions in sessions_by_subject.items() for session in sessions):
        if all(task.is_expired for task in session):
            task_ids_and_senders = sorted({task.task_id for task in session}), sorted({task.sender for task in session})
            yield *subject, session[0].received_at, session[-1].received_at, len(session), *task_ids_and_senders


def raw_zone_audit(tables):
    sidecars, loaded_keys = load_sidecars(tables), {(row.partner_id, row.maf_id) for row in tables.variant_calls}

    def get_sidecar_status(**expected):
        if expected["maf_id"] not in sidecars:
            return "missing"
        if (sidecar := sidecars[expected["maf_id"]]) is None:
            return "malformed"
        return "ok" if all(sidecar[name] == value for name, value in expected.items()) else "mismatch"

    for key, partner_id, maf_id, maf in maf_objects(tables):
        status = "unreadable" if not maf else "ok" if sha(maf.data) == maf_id else "hash_mismatch"
        yield key, maf_id, status, get_sidecar_status(maf_id=maf_id, partner_id=partner_id), (partner_id, maf_id) in loaded_keys
    for maf_id in sidecars.keys() - {maf_id for _, _, maf_id, _ in maf_objects(tables)}:
        in_lake = any(maf_id == loaded_id for _, loaded_id in loaded_keys)
        yield f"meta/{maf_id}.json", maf_id, "missing", get_sidecar_status(maf_id=maf_id), in_lake


def sidecar_sample_index(tables):
    for maf_id, sidecar in load_sidecars(tables).items():
        for patient in get_path(sidecar, "patient_to_sample") or {}:
            for sample in set(get_list_values(sidecar["patient_to_sample"], patient)):
                status = "invalid" if "_" not in sample else "ok" if patient_of(sample) == patient else "wrong_patient"
                metadata = (sidecar[name] for name in ("partner_id", "origin_maf_id", "checked_fhir"))
                yield maf_id, patient, sample, *metadata, status


def sidecar_reconciliation(tables):
    sidecars = load_sidecars(tables)
    for (partner_id, maf_id), maf in get_stored_mafs(tables).items():
        if sidecar := sidecars.get(maf_id):
            samples_by_patient, actual = sidecar["patient_to_sample"], maf.samples()
            declared = {sample for patient in samples_by_patient for sample in get_list_values(samples_by_patient, patient)}
            differences = sorted(actual - declared), sorted(declared - actual)
            yield partner_id, maf_id, len(actual), len(declared), *differences, actual == declared


def _cast_column(maf, name):
    values = [value or None for value in maf.column(name)]
    if not name.endswith(("_position", "_count")):
        return values
    return [int(trim(value)) if value and re.fullmatch("-?[0-9]{1,18}", trim(value)) else None for value in values]


def lake_variants_replay(tables):
    column_names = f"{REQUIRED},{NORMAL},hgvsp_short,ref_context,t_ref_count,t_alt_count".lower().split(",")
    for key, maf in get_stored_mafs(tables).items():
        rows = zip(*(_cast_column(maf, name) for name in column_names))
        yield from ((*key, row_no, *row) for row_no, row in enumerate(rows, 1))


def maf_to_parquet_wide(tables):
    mafs = get_stored_mafs(tables)
    column_names = {to_ascii_lowercase(name) for maf in mafs.values() for name in maf.names} - {""}
    for key, maf in mafs.items():
        for name in column_names if maf.rows else []:
            values = [value for value in maf.column(name) if value]
            yield *key, name, len(maf.rows), len(values), len(set(values)), max(values, default=None)


def lake_incremental_load(tables):
    loaded_by_file = group_by_key(tables.variant_calls, lambda row: (row.partner_id, row.maf_id))
    for key, rows in loaded_by_file.items():
        samples = Counter(row.tumor_sample_barcode for row in rows)
        num_with_position = sum(row.start_position is not None for row in rows)
        yield *key, False, max(row.ingest_id for row in rows), len(rows), len(samples), num_with_position
    ingest_id = max((row.ingest_id for row in tables.variant_calls), default=0) + 1
    for key, maf in get_stored_mafs(tables).items():
        if key not in loaded_by_file and maf.rows:
            samples = set(_cast_column(maf, TUMOR.lower())) - {None}
            num_with_position = sum(value is not None for value in _cast_column(maf, "start_position"))
            yield *key, True, ingest_id, len(maf.rows), len(samples), num_with_position


def _build_patient_profiles(resources):
    """Yield (identifier, (resource count, gender, diagnosis)) per patient identifier from (type, ID, JSON) rows."""
    docs = [(resource_type, resource_id, load(text)) for resource_type, resource_id, text in sorted(resources)]
    dependents = group_by_key((row for row in docs if row[0] in DEPENDENT_TYPES), lambda row: get_path(row[2], "subject", "reference"))
    canonical_labels, resources_by_identifier = "AML DSRCT EPN EWS HGG MB NBL NHL Osteo Other Rhabdoid STS".split(), defaultdict(list)
    for patient in (row for row in docs if row[0] == "Patient"):
        for identifier in set(get_list_values(patient[2], "identifier", "value")):
            resources_by_identifier[identifier] += patient, *dependents.get(f"Patient/{patient[1]}", [])
    for identifier, patient_resources in resources_by_identifier.items():
        diagnoses = []
        for resource_type, resource_id, doc in patient_resources:
            if resource_type == "Condition" and (code := trim(get_path(doc, "code", "coding", 0, "code") or "")):
                label = next((name for name in canonical_labels if name.lower() == to_ascii_lowercase(code)), code)
                age = get_path(doc, "onsetAge", "value")
                diagnoses.append((age is None, age or 0, resource_id, label))
        yield identifier, (len(patient_resources), get_path(patient_resources[0][2], "gender"), min(diagnoses)[-1] if diagnoses else None)


def warehouse_lake_stream(tables):
    zone = dict(sorted((row.object_key, row.content) for row in tables.raw_objects))
    for _, key, _, content in _get_put_events(tables):
        zone.setdefault(key, content)
    get_barcodes = attrgetter(TUMOR.lower(), NORMAL.lower())
    loaded_by_file = group_by_key(tables.variant_calls, attrgetter("partner_id", "maf_id"))
    barcodes_by_file = {file_key: list(map(get_barcodes, rows)) for file_key, rows in loaded_by_file.items()}
    for _, *file_key, maf in _parse_maf_objects(zone.items()):
        if maf and tuple(file_key) not in barcodes_by_file:
            barcodes_by_file[tuple(file_key)] = list(zip(*(_cast_column(maf, name.lower()) for name in (TUMOR, NORMAL))))
    sample_refs = [(barcode, file_key, not role) for file_key, rows in barcodes_by_file.items() for row in rows for role, barcode in enumerate(row)]
    profiles = dict(_build_patient_profiles((*row[:2], row[-1]) for row in central_fhir_upsert(tables)))
    for patient, refs in group_by_key((ref for ref in sample_refs if ref[0] is not None), lambda ref: patient_of(ref[0])).items():
        samples, file_keys, tumor_flags = zip(*refs)
        yield patient, len(set(samples)), len(set(file_keys)), sum(tumor_flags), *profiles.get(patient, (0, None, None))


def pseudonym_moves(tables):
    """Map each crypto ID that needs migrating to its new pseudonym and its site."""
    owners_by_crypto_id = defaultdict(set)
    for reply in tables.linkage_replies:
        if None not in (ids := (first_id(reply, "cryptoid"), first_id(reply, "localid"))):
            owners_by_crypto_id[ids[0]].add((reply.partner_id, ids[1]))
    unambiguous = {old_id: owners.pop() for old_id, owners in owners_by_crypto_id.items() if len(owners) == 1}
    return {old_id: (pseudonyms(tables)[owner], owner[0]) for old_id, owner in unambiguous.items() if pseudonyms(tables)[owner] != old_id}


def warehouse_pseudonym_migration(tables):
    rows_by_patient, resource_ids_by_patient = defaultdict(list), defaultdict(set)
    for row in tables.variant_calls:
        for patient, barcodes in group_by_key([row.tumor_sample_barcode, row.matched_norm_sample_barcode], patient_of).items():
            rows_by_patient[patient].append(barcodes)
    for row in tables.central_resources:
        for identifier in get_list_values(load(row.resource_json), "identifier", "value") if row.resource_type == "Patient" else []:
            resource_ids_by_patient[identifier].add(row.resource_id)
    ids_in_use = rows_by_patient.keys() | resource_ids_by_patient.keys()
    for old_id, (new_id, site) in pseudonym_moves(tables).items():
        if old_id in ids_in_use:
            samples = sorted({new_id + barcode[len(old_id) :] for row in rows_by_patient[old_id] for barcode in row})
            yield old_id, new_id, site, len(rows_by_patient[old_id]), samples, sorted(resource_ids_by_patient[old_id]), new_id in ids_in_use


def portal_package_export(tables):
    for key, maf in get_stored_mafs(tables).items():
        samples = [sample for sample in maf.samples() if "_" in sample and not set(sample) & set("\t\r\n")]
        files = {
            "data_clinical_patient.txt": (
                ["#Patient Identifier\tDiagnosis", "#STRING\tSTRING", "#1\t1", "PATIENT_ID\tDIAGNOSIS"],
                {f"{patient_of(sample)}\tOther" for sample in samples},
            ),
            "data_clinical_sample.txt": (
                ["#Sample Identifier\tPatient Identifier", "#STRING\tSTRING", "#1\t1", "SAMPLE_ID\tPATIENT_ID"],
                {f"{sample}\t{patient_of(sample)}" for sample in samples},
            ),
        }
        for name, (header, lines) in files.items():
            yield from ((*key, name, line_no, line) for line_no, line in enumerate(header, 1))
            yield from ((*key, name, 0, line) for line in lines)


def portal_meta_files(tables):
    clinical_template = "genetic_alteration_type: CLINICAL\ndatatype: {}_ATTRIBUTES\ndata_filename: data_clinical_{}.txt\n"
    for partner_id, maf_id in get_stored_mafs(tables):
        files = {
            "meta_study.txt": "type_of_cancer: mixed\nname: Cohort study\ndescription: Cohort data set\n"
            "add_global_case_list: true\n",
            "meta_clinical_patient.txt": clinical_template.format("PATIENT", "patient"),
            "meta_clinical_sample.txt": clinical_template.format("SAMPLE", "sample"),
            "meta_mutation.txt": "genetic_alteration_type: MUTATION_EXTENDED\ndatatype: MAF\n"
            f"data_filename: {maf_id}.maf\nstable_id: mutations\nprofile_name: Mutations\n"
            "profile_description: WGS mutations\nshow_profile_in_analysis_tab: true\nswissprot_identifier: name\n",
        }
        for name, text in files.items():
            yield partner_id, maf_id, name, f"cancer_study_identifier: cohort\n{text}"
