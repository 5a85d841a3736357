"""Test data builders for files, resources and messages. All generated data is synthetic."""

import base64
import json
from datetime import UTC, datetime, timedelta

import zstandard

from tests.brute_force.formats import NORMAL, TUMOR, sha

MAF_HEADER = f"Hugo_Symbol\t{TUMOR}\t{NORMAL}"


def at(seconds=0, **kwargs):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds, **kwargs)


def maf(*rows, header=MAF_HEADER, end="\n"):
    """Build the bytes of a MAF file from a header and rows, replacing each `|` with a tab."""
    return (
        "".join(f"{line}{end}" for line in (header, *rows)).replace("|", "\t").encode()
    )


def zstd(data):
    return zstandard.compress(data)


def site(
    partner_id,
    sockets=None,
    required="Hugo_Symbol",
    level=None,
    secret="made-up secret",
):
    return partner_id, f"ingest.{partner_id}.broker", sockets, required, level, secret


def make_linkage_reply(reply_id, partner_id, local_id, crypto_id, seconds=0):
    ids = [
        {"id_type": "localid", "id_string": local_id},
        {"id_type": "cryptoid", "id_string": crypto_id},
    ]
    return reply_id, partner_id, at(seconds), ids


def patient(logical_id, *identifier_values, **fields):
    identifiers = [{"system": "local", "value": value} for value in identifier_values]
    return {
        "resourceType": "Patient",
        "id": logical_id,
        "identifier": identifiers,
        **fields,
    }


def make_dependent_resource(resource_type, logical_id, patient_id, **fields):
    return {
        "resourceType": resource_type,
        "id": logical_id,
        "subject": {"reference": f"Patient/{patient_id}"},
        **fields,
    }


def make_concept(*codes):
    return {"coding": [{"system": "codes", "code": code} for code in codes]}


def make_extensions(*references):
    return [
        {"url": "link", "valueReference": {"reference": reference}}
        for reference in references
    ]


def stored(resource, seconds=0):
    """Convert a resource to a FHIR store row, without the site column."""
    return resource["resourceType"], resource["id"], at(seconds), json.dumps(resource)


def bundle(*entries, **fields):
    """Build a FHIR Bundle from entries, wrapping each bare resource in its own entry."""
    bundle_entries = [
        {"resource": entry} if "resourceType" in entry else entry for entry in entries
    ]
    return {"resourceType": "Bundle", "entry": bundle_entries, **fields}


def put(resource, url=None, method="PUT"):
    return {
        "resource": resource,
        "request": {
            "method": method,
            "url": url or "{resourceType}/{id}".format(**resource),
        },
    }


def make_fhir_item(*resources):
    return {"kind": "Fhir", "bundle": bundle(*map(put, resources), type="transaction")}


def sidecar(maf_id, partner_id="a", samples=None, **fields):
    return {
        "maf_id": maf_id,
        "origin_maf_id": "origin",
        "partner_id": partner_id,
        "checked_fhir": True,
        "patient_sample_suffix": False,
        "patient_to_sample": samples or {},
        **fields,
    }


def make_maf_item(data, name=None, maf_id=None, partner_id="a", samples=None, **fields):
    meta = sidecar(maf_id or sha(data), partner_id, samples)
    return {
        "kind": "Maf",
        "meta": meta,
        "suggested_name": name,
        "bytes_b64": base64.b64encode(data).decode(),
        **fields,
    }


def task(delivery_id, body, seconds=0, delay=1, task_id=None, sender="ingest.a.broker"):
    serialized_body = body if isinstance(body, str) else json.dumps(body)
    return (
        delivery_id,
        task_id or f"task-{delivery_id}",
        sender,
        at(seconds - delay),
        at(seconds),
        60,
        serialized_body,
    )


def make_transfer(
    transfer_id, envelope, payload=b"", seconds=0, sender="ingest.b.broker"
):
    serialized_envelope = (
        json.dumps(envelope) if isinstance(envelope, dict) else envelope
    )
    return transfer_id, sender, at(seconds), serialized_envelope, payload


def make_variant_call(sample, position, **columns):
    """Build a variants table row that defaults to a C>T missense mutation; `columns` overrides the defaults."""
    return {
        "maf_id": "file-1",
        "partner_id": "a",
        "ingest_id": 1,
        "received_at": datetime(2024, 1, 1, tzinfo=UTC),
        "loaded_at": datetime(2024, 1, 8, tzinfo=UTC),
        "tumor_sample_barcode": sample,
        "matched_norm_sample_barcode": sample.partition("_")[0] + "_N",
        "ncbi_build": "GRCh38",
        "hugo_symbol": "GENE1",
        "chromosome": "1",
        "start_position": position,
        "end_position": position,
        "variant_classification": "Missense_Mutation",
        "variant_type": "SNP",
        "reference_allele": "C",
        "tumor_seq_allele1": "C",
        "tumor_seq_allele2": "T",
        "ref_context": "ACG",
        "t_ref_count": 30,
        "t_alt_count": 10,
        **columns,
    }
