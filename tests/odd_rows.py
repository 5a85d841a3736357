"""Small input tables that cover edge cases.

All names, IDs and secrets here are synthetic test data, and all file corruption is intentional.
"""

import json
from datetime import UTC, datetime

from tests.brute_force.formats import NORMAL, REQUIRED, TUMOR, sha
from tests.builders import (
    MAF_HEADER,
    at,
    bundle,
    make_variant_call,
    make_concept,
    make_dependent_resource,
    make_extensions,
    make_fhir_item,
    maf,
    make_maf_item,
    patient,
    put,
    make_linkage_reply,
    sidecar,
    site,
    stored,
    task,
    make_transfer,
    zstd,
)

SPECIAL_CHARS_ID = 'Q"\\ü😀'


def partner_sites():
    return [
        site("a", level=19),
        site(
            "b",
            sockets=True,
            required=f"Hugo_Symbol,{TUMOR},Hugo_Symbol",
            secret="long made-up sécret " * 5,
        ),
        site("c", sockets=False, required=None, secret=""),
        ("d", "ingest.a.broker", None, "", -5, "x" * 64),
    ]


def maf_uploads():
    valid_maf = maf("G1|P1_T|P1_N", "G2|P1_T_2|P2_N", "G1|P1_T|P1_N")
    full_header = f"{REQUIRED},{NORMAL}".replace(",", "|")
    bulk_rows = [f"G|C{n}_T|C{n}_N|see C{n * 7 % 150} and C{n}" for n in range(100)]
    site_a_files = [
        valid_maf,
        valid_maf,
        '#only the "comment 😀 differs\n'.encode() + valid_maf,
        b"\xef\xbb\xbf#\xff\xfe in another encoding\r\n\r\n"
        + maf("Gä|P1_T|P1_N", "#between", "", end="\r\n"),
        b"\xef\xbb\xbf" + valid_maf.rstrip(b"\n"),
        b"",
        b"#nothing but a comment",
        maf(),
        maf(
            '"a|b"|"P1_T"|P1_N',
            '"line\n\n#no comment\r\nend"|P1_T|"P1_""N"',
            '😀"x|P1_T"|P1_N',
            '""|P1_T|P1_N',
        ),
        maf(f'"{"long " * 20_000}"""|P1_T|P1_N', " \x85|P1_T |P1_N"),
        maf("G| P1_T\xa0| P1_N ", 'G|"P1_a|b"|P1_'),
        maf("G|P1_T|", "G| |P2_N"),
        maf("G|_T|_N"),
        maf("G|P1_T|P9_N"),
        maf("G|P1_T|NOCHART_N", "G|BROKEN_T|"),
        maf("G|BROKEN_T|"),
        maf("G|TWIN1_T|TWIN2_T", "G|TWIN2_N|UNDER_N"),
        maf(f"G|{SPECIAL_CHARS_ID}_T|{SPECIAL_CHARS_ID}_N"),
        maf("G| bad |worse", "G|P1_T|P1_N", "G|bad|"),
        maf("G|P1_T", "G|P1_T|P1_N|extra", " ", "G|bad|P1_N"),
        maf("G|P1_T|P1_N") + b"G\xc3\tbad\tP1_N\n\xe2\x82\t\n",
        b"Hugo_Symbol\t\xff\n",
        maf(header=f"{MAF_HEADER}||Hugo_Symbol"),
        maf("G|x|y|G|", header=f"{MAF_HEADER}| Hugo_Symbol|"),
        maf("G|P1_T|P1_N|x", header=f"{MAF_HEADER}|{TUMOR}"),
        maf(header=f"hugo_symbol|{TUMOR}|{NORMAL}"),
        maf(header=f"Hugo_Symbol|{TUMOR} |{NORMAL}"),
        maf(header=f"Hugo_Symbol|{TUMOR}"),
        maf(
            "P2_N|left|right| 7 |P2_T|",
            header=f'{NORMAL}|HUGO_SYMBOL| Hugo_Symbol|start_position|"{TUMOR}"|"a|b"',
        ),
        maf(
            "P1P1 P2|P1_T|P1_N|p1",
            "x|P2_T|P2_N|of P1",
            "P1P1 P2|P1_T|P1_N|😀 ",
            header=f"{MAF_HEADER}| Note ",
        ),
        maf(*bulk_rows, header=f"{MAF_HEADER}|Note"),
        maf(MAF_HEADER),
    ]
    other_site_files = [
        ("b", valid_maf),
        ("b", maf()),
        ("c", valid_maf),
        ("d", valid_maf),
        ("unlisted", valid_maf),
    ]
    other_site_files += [
        ("unlisted", maf("G|38|1|5|5|Silent|SNP|C|C|T|P1_T|P1_N", header=full_header))
    ]
    files = [*(("a", body) for body in site_a_files), *other_site_files]
    return [
        (upload_id, partner_id, at(-(upload_id % 3) / 1e6), body)
        for upload_id, (partner_id, body) in enumerate(files, 1)
    ]


def linkage_replies():
    pseudonyms = {
        "P2": "p2",
        "ALIAS": "alias",
        "": "nameless",
        "NOCHART": "nochart",
        "BROKEN": "broken",
        "TWIN1": "twin",
        "TWIN2": "twin",
        "UNDER": "under_score",
        SPECIAL_CHARS_ID: 'q"\tq',
        "SELF": "self",
        "ECHO": "ECHO",
        "HALF": "half",
        "SWAP1": "SWAP2",
        "SWAP2": "swapped",
        **{f"C{n}": f"c{n}" for n in range(100)},
    }
    rows = [
        make_linkage_reply(100 + index, "a", *pair)
        for index, pair in enumerate(pseudonyms.items())
    ]
    mixed_identifiers = [
        {"id_type": "pid", "id_string": "x"},
        None,
        {"id_type": "cryptoid", "id_string": None},
        {"id_type": "cryptoid", "id_string": "p1"},
        {"id_type": None, "id_string": "y"},
        {"id_type": "localid", "id_string": "P1"},
        {"id_type": "cryptoid", "id_string": "second"},
    ]
    return rows + [
        make_linkage_reply(1, "a", "P1", "p1-old", 5),
        (2, "a", at(5), mixed_identifiers),
        make_linkage_reply(3, "a", "P1", "p1-older", 1),
        make_linkage_reply(4, "a", "P1", None, 9),
        make_linkage_reply(5, "a", None, "orphan"),
        (6, "a", at(), []),
        make_linkage_reply(7, "b", "P1", "p1"),
        make_linkage_reply(8, "b", "P2", "p2"),
        make_linkage_reply(9, "b", "P2", "p2", 3),
        make_linkage_reply(10, "unlisted", "P1", "u1"),
        make_linkage_reply(11, "c", "LONELY", None),
    ]


def _make_patient_chart():
    """Build a Patient and dependent resources with every exchange field, plus fields that must not be exported."""
    component = {
        "code": make_concept("mass"),
        "valueQuantity": {"value": 7, "unit": "g", "system": "units"},
    }
    age_extensions = [
        {
            "url": "age",
            "valueAge": {"unit": "a", "value": 0.25},
            "valueString": "private",
        }
    ]
    return [
        patient(
            "r1",
            "P1",
            "ALIAS",
            "P1",
            gender="female",
            name=[{"family": "Made-up", "given": ["A", "B"]}],
            code=5,
        ),
        make_dependent_resource(
            "Condition",
            "c1",
            "r1",
            onsetAge={"value": 3},
            code=make_concept("AML"),
            extension=make_extensions("Patient/r1"),
        ),
        make_dependent_resource(
            "Condition",
            "c2",
            "r1",
            onsetAge={},
            code={"text": "private"},
            extension=age_extensions,
            note=[[1, True]],
        ),
        make_dependent_resource(
            "Observation",
            "o1",
            "r1",
            focus=[{"reference": "Patient/r1"}, {}],
            component=[component, {}],
        ),
        make_dependent_resource(
            "Observation",
            "o2",
            "r1",
            identifier=[{}],
            valueCodeableConcept=make_concept('tab\t"/é'),
            focus=[],
        ),
        make_dependent_resource(
            "Specimen",
            "s1",
            "r1",
            type=make_concept(),
            identifier=[{"value": "tube"}],
            extension=None,
        ),
        make_dependent_resource(
            "Encounter",
            "e1",
            "r1",
            type=[make_concept("visit")],
            identifier=[{"value": "P2"}],
            gender="odd",
        ),
    ]


def site_resources():
    resources = [
        *_make_patient_chart(),
        patient("r2", "P2"),
        patient("r3", "P2", " ", "LINK"),
        patient("R4", "LINK", "FAR"),
        patient("r5", "FAR", " "),
        make_dependent_resource("Specimen", "s2", "r2", identifier=[{"value": "P2_T"}]),
        make_dependent_resource("Condition", "c3", "r3"),
        patient("r6", "BROKEN"),
        make_dependent_resource(
            "Condition", "c4", "r6", extension=[{"valueAge": {"value": 1}}]
        ),
        patient("r7", ""),
        patient("r8", "TWIN1"),
        patient("r9", "TWIN2"),
        patient("r10", "UNDER"),
        patient('r"11', SPECIAL_CHARS_ID),
        make_dependent_resource(
            "Observation",
            "o3",
            'r"11',
            code=make_concept('"reference":"Patient/r\\"11"'),
        ),
        patient("SELF", "SELF"),
        make_dependent_resource("Condition", "c5", "SELF"),
        patient("r12"),
        patient("r13", identifier=None),
        patient("r14", "HALF", None),
        patient("r15", "SWAP1", "SWAP2"),
        patient("LINK", "UNMAPPED"),
        patient("r16", "ECHO"),
        make_dependent_resource("Condition", "c6", "nobody"),
        make_dependent_resource(
            "Condition",
            "c7",
            "r1",
            subject={"reference": "https://a.example/Patient/r1"},
        ),
        make_dependent_resource("Observation", "o4", "r1", subject=None),
        *(patient(f"crowd{n}", f"C{n}") for n in range(100)),
    ]
    rows = [
        ("a", *stored(resource, index % 5)) for index, resource in enumerate(resources)
    ]
    rows += [
        (partner_id, *stored(patient("r1", "P1", "P2")))
        for partner_id in ("b", "c", "d", "unlisted")
    ]
    malformed = [
        json.dumps(patient("x", "P1"))[:-1],
        json.dumps(patient("x", "P1")) + " x",
        "",
        "[]",
        "null",
        "{}",
    ]
    rows += [
        ("a", "Patient", f"damaged{index}", at(), text)
        for index, text in enumerate(malformed)
    ]
    return [
        *rows,
        (
            "a",
            "Condition",
            "no-id",
            at(),
            '{"resourceType":"Condition","subject":{"reference":"Patient/r12"}}',
        ),
    ]


def export_requests():
    local_ids = [
        "P1",
        "P1",
        "ALIAS",
        "P2",
        "p2",
        "P2 ",
        "r2",
        "SELF",
        "LINK",
        "NOCHART",
        "BROKEN",
        "HALF",
        "",
        SPECIAL_CHARS_ID,
        "SWAP1",
    ]
    requests = [
        *(("a", local_id) for local_id in local_ids),
        ("b", "P1"),
        ("b", "ALIAS"),
        ("nowhere", "P1"),
    ]
    return [
        (request_id, partner_id, at(), local_id)
        for request_id, (partner_id, local_id) in enumerate(requests, 1)
    ]


def pushed_bundles():
    def make_entry(resource_type, logical_id, fields="", url=None, method="PUT"):
        resource = f'<resource><{resource_type}><id value="{logical_id}"/>{fields}</{resource_type}></resource>'
        request = f'<request><method value="{method}"/><url value="{url or f"{resource_type}/{logical_id}"}"/></request>'
        return f"<entry>{resource}{request}</entry>"

    def make_bundle_xml(*entries, bundle_type="transaction"):
        return f'<Bundle>\n  <type value="{bundle_type}"/><!-- a comment -->{"".join(entries)}</Bundle>'

    identifiers = (
        '<identifier><value value=" 007 &amp;&#10;&quot;ü"/></identifier><identifier/>'
    )
    new_patient_entry = make_entry(
        "Patient", "fresh", '<identifier><value value=""/></identifier><gender/>'
    )
    files = [
        (5, make_bundle_xml(make_entry("Patient", "r1", '<gender value="male"/>'))),
        (
            5,
            '<?xml version="1.0" encoding="UTF-8"?>'
            + make_bundle_xml(
                make_entry("Patient", "r1", identifiers), new_patient_entry
            ),
        ),
        (
            1,
            make_bundle_xml(
                make_entry("Patient", "r1"),
                make_entry(
                    "Device", "d", '<subject><reference value="Patient/r1"/></subject>'
                ),
            ),
        ),
        (9, make_bundle_xml(make_entry("Patient", "r2"))[:-1]),
        (9, make_bundle_xml(make_entry("Patient", "r2")) + "junk"),
        (9, make_bundle_xml(make_entry("Patient", "r2"), bundle_type="collection")),
        (9, make_bundle_xml(make_entry("Patient", "r2"), make_entry("Patient", "r2"))),
        (
            9,
            make_bundle_xml(
                make_entry("Patient", "r2"),
                make_entry("Encounter", "e", url="Encounter/other"),
            ),
        ),
        (9, make_bundle_xml(make_entry("Patient", "r2", method="POST"))),
        (9, make_bundle_xml(make_entry("Patient", "r2"), "<entry/>")),
        (9, make_bundle_xml()),
        (9, ""),
    ]
    rows = [
        (file_id, "a", at(seconds), text)
        for file_id, (seconds, text) in enumerate(files, 1)
    ]
    return [
        *rows,
        (
            50,
            "b",
            at(),
            make_bundle_xml(
                make_entry("Condition", "c", '<onsetAge><value value="4"/></onsetAge>')
            ),
        ),
    ]


def search_pages():
    identifying_entries = [
        {
            "fullUrl": "https://a.example/xSELFx",
            "resource": {"resourceType": "Encounter"},
            "search": {"mode": "include"},
        },
        patient("SELF", "SELF"),
        {
            "fullUrl": "https://a.example/Patient/2",
            "resource": patient("2"),
            "search": {},
        },
        make_dependent_resource(
            "Condition",
            "SELF",
            "SELF",
            extension=make_extensions("Patient/SELF", "Patient/SELF"),
        ),
        make_dependent_resource("Condition", "c", "SELF", subject={}),
        make_dependent_resource(
            "Observation", "o", "SELFISH", focus=[{"reference": "Patient/SELF"}]
        ),
        make_dependent_resource(
            "Specimen",
            "s",
            "SELF",
            identifier=[{"value": "SELF"}],
            extension=make_extensions("Patient/SELF"),
        ),
    ]
    valid_json = json.dumps(bundle(patient("r2", "P2")))
    responses = [
        (
            "P1",
            json.dumps(
                bundle(
                    *_make_patient_chart(),
                    _make_patient_chart()[0],
                    id="dropped",
                    total=2**40,
                ),
                indent=2,
            ),
        ),
        ("SELF", bundle(*identifying_entries)),
        ("P2", bundle(patient("other", "P3"))),
        ("P2", bundle(make_dependent_resource("Condition", "c", "P2"))),
        ("P2", {"resourceType": "Bundle", "total": 0}),
        ("P9", bundle(patient("r", "P9"))),
        ("ECHO", bundle(patient("r", "ECHO"))),
        ("", bundle({"fullUrl": "", "resource": patient("r7", "")})),
        (
            SPECIAL_CHARS_ID,
            bundle(
                patient("r", SPECIAL_CHARS_ID),
                make_dependent_resource("Condition", "c", SPECIAL_CHARS_ID),
            ),
        ),
        *(
            ("P2", text)
            for text in (
                valid_json[:-1],
                valid_json + "}",
                valid_json.replace('"', "'"),
                f"[{valid_json}]",
                "<html>",
                "",
                "null",
            )
        ),
        ("P2", bundle(patient("r2", "P2"), resourceType=None)),
        ("P2", bundle(patient("r2", "P2"), {"fullUrl": "no resource"})),
        ("P2", bundle(patient("r2", "P2"), {"resource": {"id": "no type"}})),
        ("P2", bundle(patient("r2", "P2", None))),
        ("P2", bundle({"resource": patient("r2", "P2"), "request": {"method": "PUT"}})),
        ("P2", bundle(patient("r2", "P2"), link=[{"relation": "self"}])),
    ]
    pages = [
        (1000 + index, local_id, True, "page", response)
        for index, (local_id, response) in enumerate(responses)
    ]

    def make_page(search_id, url, next_url=None, is_first=False, identifiers=("X",)):
        links = [{"relation": "self", "url": url}]
        links += [
            {"relation": "next", "url": target}
            for target in (next_url, "ignored")
            if next_url
        ]
        resources = [
            patient("p", *identifiers),
            patient("q", *identifiers),
            make_dependent_resource("Specimen", "s", "p", identifier=[{"value": "S"}]),
        ]
        return search_id, None, is_first, url, bundle(*resources, link=links)

    pages += [
        make_page(
            1, f"u{n}", f"u{n + 1}" if n < 40 else None, n == 1, ["X", f"V{n // 2}"]
        )
        for n in range(40, -1, -1)
    ]
    pages += [
        make_page(2, "u1", "u2", True),
        make_page(2, "u2", "u3"),
        make_page(2, "u3", "u2"),
    ]
    pages += [make_page(3, "u1", "u1", True)]
    pages += [make_page(4, "u1", "u2", True), make_page(4, "u3")]
    pages += [
        make_page(5, "u1", "u2", True),
        make_page(5, "u2"),
        (5, None, False, "u2", "cut off"),
    ]
    pages += [
        (6, None, True, "u1", "cut off"),
        make_page(6, "u9", "u1", True, ["Y"]),
        make_page(6, "u1", None, True),
    ]
    pages += [make_page(7, "u1", None, True), make_page(7, "u1")]
    pages += [(8, None, True, "u1", "{}")]
    return [
        (
            page_id,
            search_id,
            "a",
            local_id,
            is_first,
            url,
            at(-page_id),
            body if isinstance(body, str) else json.dumps(body),
        )
        for page_id, (search_id, local_id, is_first, url, body) in enumerate(pages, 1)
    ]


STORED_MAF = maf("G1|x1_T|x1_N", "G2| x1_T2 |x2_N", "G1|x1_T|x1_N")


def broker_tasks():
    maf_bytes, hour = maf("G1|y1_T|y1_N"), 3600
    patient_samples = {
        "y1": ["y1_T"],
        "y2": [],
        "y3": ["y3_T"],
        "y4": ["y4_T"],
        "absent": None,
    }
    entry_without_request = {
        "resource": {"resourceType": "Encounter", "type": [make_concept("visit")]}
    }
    transactions = [
        bundle(put(patient("t1", "y1")), entry_without_request, type="transaction"),
        {"resourceType": "Bundle", "type": "transaction"},
        bundle(put(patient("t2", "y2")), type="batch"),
        bundle(put(patient("t2", "y2")), put(patient("t2", "y2")), type="transaction"),
        bundle(put(patient("t2", "y2"), url="Patient/other"), type="transaction"),
        bundle(put(patient("t2", "y2"), method="POST"), type="transaction"),
        bundle(put(patient("t3")), patient("t2", "y2"), type="transaction"),
    ]
    invalid_base64 = ["QQ", "QQ=", "Q===", "QQ==\n", "Q Q=", "QQ==QQ==", "-_-_", "===="]
    malformed = [
        json.dumps([make_maf_item(maf_bytes)])[:-1],
        json.dumps([make_maf_item(maf_bytes)]) + "]",
        json.dumps(make_maf_item(maf_bytes)),
        "",
        "null",
        [None],
        [make_maf_item(maf_bytes), {"kind": "Other"}],
        [make_maf_item(maf_bytes, bytes_b64=None)],
        [make_maf_item(maf_bytes, meta=sidecar("m", checked_fhir=None))],
        [{"kind": "Fhir"}],
        [make_fhir_item(patient("t4", None))],
    ]
    # A sender can target the sidecar directory, so a file's object key can collide with a real sidecar's.
    chained_collisions = [
        make_maf_item(b"0", "k0", "k1"),
        *(make_maf_item(b"1", f"k{n}.json", f"k{n + 1}", "meta") for n in range(1, 5)),
    ]
    sidecar_collisions = [
        make_maf_item(b"2", "own.json", "own", "meta"),
        make_maf_item(b"3", "e.json", "f", "meta"),
        make_maf_item(b"4", "e", "e"),
    ]
    return [
        task(
            2,
            [
                make_maf_item(
                    zstd(maf_bytes),
                    "f.maf.zstd",
                    sha(maf_bytes),
                    samples=patient_samples,
                ),
                make_maf_item(maf_bytes, "f.maf.zstd"),
            ],
            10,
        ),
        task(
            1,
            [
                make_maf_item(maf_bytes, samples=patient_samples),
                make_maf_item(maf_bytes, "f.maf.zstd", partner_id="b"),
            ],
            10,
            delay=60,
        ),
        task(
            3, [make_maf_item(maf_bytes, "late")], 5, delay=60.000001, task_id="twice"
        ),
        task(4, [make_maf_item(b"", "late", "empty")], 6, delay=-5, task_id="twice"),
        task(5, [make_maf_item(b"", "late", "empty")], 7, task_id="twice"),
        task(
            6,
            [
                make_maf_item(STORED_MAF, f"{sha(STORED_MAF)}.maf.zstd"),
                make_maf_item(STORED_MAF, "../up"),
                make_maf_item(b"", ""),
            ],
        ),
        task(
            7,
            [
                make_maf_item(zstd(maf_bytes)[:-3], "cut", "m1"),
                make_maf_item(zstd(maf_bytes) + b"x", "junk", "m2"),
                make_maf_item(maf_bytes, "x", "m3"),
            ],
        ),
        task(
            8,
            [
                make_maf_item(maf_bytes, "b64", bytes_b64=text)
                for text in invalid_base64
            ],
        ),
        task(
            9,
            [
                {"kind": "Fhir", "bundle": transaction, "meta": {}}
                for transaction in transactions
            ],
            10 - hour,
        ),
        task(
            10,
            [
                make_fhir_item(*_make_patient_chart()),
                make_fhir_item(patient("r1", "y3", "y3"), patient("t1", "y3")),
            ],
            10 + hour,
        ),
        task(
            11,
            [make_fhir_item(patient("t1", "y1", "y4", gender="male"))],
            10.000001 + hour,
        ),
        task(
            12,
            [
                make_fhir_item(patient("k1", "y1")),
                make_fhir_item(patient("k1", "y1", gender="other")),
            ],
            10,
        ),
        task(
            19,
            [
                make_fhir_item(
                    make_dependent_resource("Condition", "c1", "r1", subject=None)
                )
            ],
            40,
            sender="ingest.b.broker",
        ),
        task(13, [make_fhir_item(patient("never", "y2"))], 10, delay=2 * 86_400),
        task(14, "broken", 10, delay=100, sender="ingest..broker"),
        task(15, [], 3 * hour, sender="solo"),
        task(16, chained_collisions, 20),
        task(17, sidecar_collisions, 21),
        task(
            18,
            [make_maf_item(maf_bytes, "last", "m4", samples={"y4": []})],
            2 * hour,
            sender="a.b.c.d",
        ),
        *(
            task(30 + index, body, 30, sender="a.b.")
            for index, body in enumerate(malformed)
        ),
    ]


def socket_transfers():
    maf_bytes = maf(
        "G1|z1_T|z1_N",
        "G1| z1_T |z1_N",
        " G1|z1_T2|z1_N",
        "Unknown|z2_T|z2_N",
        "|z2_T|z2_N",
        "G2||z3_N",
    )
    other_maf_bytes = maf("G1|z1_T2|z1_N", "G1|z4|z4_N", header=f" {MAF_HEADER}")
    filenames = [
        "f.maf.zstd",
        "ü½٣/../x.maf",
        "/etc/passwd",
        "",
        "a b",
        "a\n",
        "x;y",
        None,
    ]
    metadata_cases = [
        {"suggested_name": name, "meta": sidecar(f"n{index}")}
        for index, name in enumerate(filenames)
    ]
    metadata_cases += [
        {"suggested_name": "again", "meta": sidecar("n1", "b")},
        {"suggested_name": "again", "meta": sidecar("n9", "b")},
    ]
    metadata_cases += [
        {"suggested_name": "old", "meta": sidecar(sha(STORED_MAF))},
        {"suggested_name": "x"},
        {},
    ]
    metadata_cases += [
        {"suggested_name": "x", "meta": sidecar("n", patient_to_sample=None)},
        {"suggested_name": "x", "meta": {}},
    ]
    metadata_cases += [
        None,
        "",
        "[]",
        "null",
        '{"suggested_name":"x"',
        json.dumps(metadata_cases[0]) + " x",
    ]
    payloads = [
        zstd(maf_bytes),
        zstd(maf_bytes[:40]) + zstd(maf_bytes[40:]),
        zstd(other_maf_bytes),
        zstd(other_maf_bytes)[:-1],
        other_maf_bytes,
        b"",
        zstd(maf("G3|z1_T")),
        zstd(maf("G3|z1_T|z1_N", header=f"hugo_symbol|{TUMOR}|{NORMAL}")),
        zstd(b"#\xff\n" + maf("G3|z1_T|z1_N")),
    ]
    return [
        make_transfer(
            index,
            metadata,
            payloads[index % len(payloads)],
            10 - index % 2,
            ".a.b" if index > 15 else "ingest.b.broker",
        )
        for index, metadata in enumerate(metadata_cases)
    ]


def raw_objects():
    stored_maf_id = sha(STORED_MAF)
    numeric_cases = ["5", " -7\xa0", "NA", "1.5", "+3", "", "9" * 18, "9" * 19, "٣"]
    edge_case_header = (
        f"{MAF_HEADER}|START_POSITION|start_position||maf_id|a.b `c`|Ä|ä|K|%41"
    )
    objects = {
        f"a/{stored_maf_id}.maf.zstd": zstd(STORED_MAF),
        f"b/{stored_maf_id}.maf": STORED_MAF,
        f"meta/{stored_maf_id}.json": sidecar(
            stored_maf_id,
            samples={"x1": ["x1_T", "x1_N", "x1_T2", "x1_T"], "x2": ["x2_N", None]},
        ),
        "a/twin.maf": maf("ragged"),
        "a/twin.maf.zst": zstd(maf("second|w_T|w_N")),
        "a/twin.maf.zstd": zstd(maf("third|w_T|w_N", "third|w_T|w_N")),
        "meta/twin.json": sidecar(
            "other", samples={"w": ["w_T", "v_T", "bare"], "none": [], "absent": None}
        ),
        "a/numbers.maf": maf(
            *(f"|n_T||{n}|1|x|own|d|U|l|k|%" for n in numeric_cases),
            header=edge_case_header,
        ),
        "meta/numbers.json": b'{"maf_id": "numbers"',
        "a/barcodes.maf.zst": zstd(
            maf('G|"t|ab_T"|bare', 'G|"br\neak_T"| ', 'G|q"_T| u v_N', "G||_N")
        ),
        "meta/barcodes.json": sidecar("barcodes", origin_maf_id=None),
        "a/no-rows.maf": maf(header=f"{MAF_HEADER}|Only_Here"),
        "meta/no-rows.json": sidecar("no-rows"),
        "../escape.maf": maf("G|e_T|e_N"),
        "a/file-1.maf": maf("G|loaded_T|loaded_N"),
        "c/file-1.maf": maf("G|loaded_T|loaded_N"),
        "a/cut.maf.zstd": zstd(STORED_MAF)[:-2],
        "a/plain.maf.zst": STORED_MAF,
        "a/packed.maf": zstd(STORED_MAF),
        "a/empty.maf": b"",
        "a/empty.maf.zst": b"",
        "a/latin.maf": b"#\xe4\n" + STORED_MAF,
        "a/twice.maf": maf(header=f"{MAF_HEADER}|Hugo_Symbol "),
        "a/half.maf": maf(header=f"Hugo_Symbol|{TUMOR}"),
        "meta/file-2.json": sidecar("file-2"),
        "meta/lone.json": json.dumps(sidecar("löne"), ensure_ascii=False).encode(
            "latin-1"
        ),
        "meta/deeper/x.json": sidecar("x"),
        "a/deeper/x.maf": STORED_MAF,
        "a/x.MAF": STORED_MAF,
    }
    nonstandard_keys = [
        "top",
        "top/below",
        ".hidden",
        "a/.json",
        "a/..tsv",
        "a/_x.txt",
        "a/dot.",
        "a/v1.txt/notes",
        "a//b/",
        "a/ü %2F:*",
    ]
    objects |= {
        key: key.encode()
        for key in [*nonstandard_keys, "a/" + "n" * 300, "%escaped/x", ""]
    }
    return [
        (
            key,
            at(-86_400),
            json.dumps(content).encode() if isinstance(content, dict) else content,
        )
        for key, content in objects.items()
    ]


def central_resources():
    def make_condition(logical_id, patient_id, code, age=None):
        return make_dependent_resource(
            "Condition",
            logical_id,
            patient_id,
            code=make_concept(code, "NHL"),
            onsetAge={"value": age},
        )

    def make_specimen(logical_id, *parents):
        return make_dependent_resource(
            "Specimen", logical_id, "k1", extension=make_extensions(*parents)
        )

    resources = [
        *_make_patient_chart(),
        patient("k1", "p1", "p1"),
        patient("k2", "p1", "p2", gender="male"),
        patient(
            "k3",
            "p3",
            gender="female",
            note={"deep": [[{"text": "a/P2_P2/LONELY"}]], "P1": 5},
        ),
        patient("k4", "p4", gender="other"),
        patient("k5", "twin"),
        make_condition("d1", "k1", " aml ", 5),
        make_condition("D2", "k2", "osteo", 5.0),
        make_condition("d3", "k1", " ", 1),
        make_condition("a4", "k1", "EWS"),
        make_condition("d5", "k3", "free\ttext\r\nhere"),
        make_condition("d6", "k3", None, 2),
        make_condition("d7", "k4", "ſTS", -1),
        make_condition("d8", "gone", "MB"),
        make_dependent_resource(
            "Observation",
            "o9",
            "k1",
            focus=[
                {"reference": url} for url in ("x", "x", "Condition/d1", "Encounter/e1")
            ],
        ),
        make_specimen("g0"),
        *(
            make_specimen(
                f"g{n}", "Patient/k1", f"Specimen/g{n - 1}", "Specimen/ignored"
            )
            for n in range(1, 70)
        ),
        make_specimen("self", "Specimen/self"),
        *(make_specimen(f"loop{n}", f"Specimen/loop{(n + 1) % 3}") for n in range(3)),
        make_specimen("into-loop", "Specimen/loop0"),
        make_specimen("orphan", "Specimen/"),
        *(make_specimen(f"lost{n}", f"Specimen/lost{n + 1}") for n in range(9)),
        make_specimen("absolute", "https://a.example/Specimen/g0"),
    ]
    malformed = [
        (
            resource_type,
            "damaged",
            at(),
            '{"id":"P1","subject":{"reference":"Patient/k1"}',
        )
        for resource_type in ("Condition", "Observation", "Specimen")
    ]
    return [
        *map(stored, resources),
        *malformed,
        ("Patient", "listed", at(), '[{"id":"P1"},"x/P2"]'),
    ]


def variant_calls():
    def utc_date(month, day=1):
        return datetime(2024, month, day, tzinfo=UTC)

    def make_ingest_metadata(
        maf_id, ingest_id, received_at, loaded_at=None, partner_id="a"
    ):
        return {
            "maf_id": maf_id,
            "ingest_id": ingest_id,
            "received_at": received_at,
            "loaded_at": loaded_at or received_at,
            "partner_id": partner_id,
        }

    rows = [
        make_variant_call("p1_T", position, t_alt_count=position % 7)
        for position in (1, 1001, 2001, 2002, 2999, 3999, 5000)
    ]
    rows += [
        make_variant_call("p1_T", 1),
        make_variant_call("p1_T", 1),
        make_variant_call("p1_T", 1, chromosome="chr1", tumor_seq_allele2="A"),
    ]
    rows += [
        make_variant_call("p1_T", position, chromosome="chrchr2")
        for position in (-1500, -999, 0, 999, 1000, 1001, -2501)
    ]
    rows += [
        make_variant_call("p1_T", position, chromosome="X")
        for position in (-(2**63), 2**63 - 1, 2**53 + 1)
    ]
    rows += [
        make_variant_call("p1_T2", 1, chromosome="chr1"),
        make_variant_call("p1_T2", 1, ncbi_build="GRCh37"),
        make_variant_call("p1_T3", None),
        make_variant_call("p1_T4", None),
    ]
    rows += [
        make_variant_call("p2_T", 1, **{column: None})
        for column in list(make_variant_call("", 1))[7:]
    ]
    rows += [
        make_variant_call(
            "p2_T",
            2,
            reference_allele="G",
            tumor_seq_allele2="A",
            ref_context="CGT",
            hgvsp_short="p.A1B",
        ),
        make_variant_call(
            "p2_T",
            2,
            reference_allele="G",
            tumor_seq_allele2="A",
            ref_context="AGT",
            t_ref_count=0,
            t_alt_count=0,
        ),
        make_variant_call(
            "p2_T", 3, reference_allele="c", ref_context="acg", t_ref_count=-1
        ),
        make_variant_call(
            "p2_T", 4, tumor_seq_allele2="C", end_position=3, hugo_symbol="Unknown"
        ),
        make_variant_call(
            "p2_T", 5, tumor_seq_allele2="T\n", ref_context="ACG\n", hugo_symbol="#odd"
        ),
        make_variant_call(
            "p2_T",
            6,
            variant_type="INS",
            hugo_symbol='a\t"b"',
            matched_norm_sample_barcode="p5_N",
        ),
        make_variant_call(
            "p2_T",
            7,
            variant_type="DEL",
            tumor_seq_allele2="-",
            variant_classification="(none)",
            ref_context="AAG",
        ),
        make_variant_call(
            "p2_T",
            8,
            reference_allele="-",
            matched_norm_sample_barcode="p2_T",
            hugo_symbol="",
        ),
        make_variant_call(
            "bare", 1, matched_norm_sample_barcode="t\tab_N", partner_id="b"
        ),
        make_variant_call(" padded_T ", 1, partner_id="b", hugo_symbol="AAA"),
        make_variant_call("_T", 1, variant_classification="Silent"),
        make_variant_call("p1-old_T", 9),
        make_variant_call("twin_T", 9),
        make_variant_call("twin_T", 9, partner_id=""),
    ]
    # One sample in four files, covering a late-arriving older file, a tie, and a file split across two loads.
    rows += [
        make_variant_call(
            "p3_T", position, **make_ingest_metadata("file-2", 2, utc_date(3))
        )
        for position in (1, 2)
    ]
    rows += [
        make_variant_call(
            "p3_T",
            position,
            **make_ingest_metadata("file-3", 3, utc_date(7), partner_id=partner_id),
        )
        for position in (2, 3)
        for partner_id in "ab"
    ]
    rows += [
        make_variant_call(
            "p3_T",
            None,
            **make_ingest_metadata("file-0", 5, utc_date(6, 30), utc_date(8)),
        )
    ]
    rows += [
        make_variant_call("p3_T", 4, **make_ingest_metadata("file-2", 9, utc_date(9))),
        make_variant_call("p3_T", 4, **make_ingest_metadata("file-1", 9, utc_date(9))),
    ]
    rows += [
        make_variant_call(
            "p4_T", 1, **make_ingest_metadata("file-3", 3, utc_date(8), utc_date(7))
        ),
        make_variant_call(
            "p4_T", 1, **make_ingest_metadata("file-4", 9, utc_date(2), utc_date(9))
        ),
    ]
    # Variant sets at and just below the similarity threshold, plus duplicates within and across patients.
    variant_sets = {
        "s1_T": range(17),
        "s2_T": range(3, 20),
        "s3_T": range(4, 21),
        "s1_T2": range(17),
        "s4_T": range(17),
    }
    variant_sets |= {
        "s0_T": range(3, 20),
        "s5_T": range(9),
        "s6_T": range(9),
        "s7_T": range(50, 60),
        "s7_T2": range(50, 60),
    }
    rows += [
        make_variant_call(sample, 10**6 + 5000 * n, hugo_symbol=f"G{n}")
        for sample, variants in variant_sets.items()
        for n in variants
    ]
    rows += [
        make_variant_call(
            "many_T", 10**7 + 5000 * n, hugo_symbol=f"M{n}", t_alt_count=n
        )
        for n in range(60)
    ]
    return rows


def build_all_tables():
    builders = [
        partner_sites,
        maf_uploads,
        site_resources,
        pushed_bundles,
        search_pages,
        linkage_replies,
        export_requests,
        broker_tasks,
        socket_transfers,
        raw_objects,
        central_resources,
        variant_calls,
    ]
    return {builder.__name__: builder() for builder in builders}
