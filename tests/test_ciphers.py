"""Tests for reversible and service-compatible pseudonyms. All keys are synthetic or published test vectors."""

import base64
import json
import re

import pytest
from pyspark.sql.functions import col

from tests.brute_force import site
from tests.builders import patient, make_linkage_reply, stored
from tests.support import assert_same_rows, collect_tuples, write_tables
from variantlake.functions.crypto import siv_encrypt, with_siv_key
from variantlake.operators.charts import get_site_identifiers
from variantlake.operators.pseudonyms import encrypt, keyed, recover_local_ids
from variantlake.plans import pseudonyms
from variantlake.sources.tables import read_tables

KEY_ID = 0x0A0B0C0D


def tink_encrypt(spark, key, message):
    """Encrypt a message with AES-SIV using the Tink library bundled with Spark."""
    return bytes(
        spark._jvm.com.google.crypto.tink.subtle.AesSiv(key).encryptDeterministically(
            message, b""
        )
    )


def sealed(spark, key, messages, associated_data=b""):
    df = spark.createDataFrame(
        [(key, message) for message in messages], "key binary, message binary"
    )
    df = with_siv_key(df, col("key"), associated_data)
    return [bytes(row[0]) for row in df.select(siv_encrypt("message")).collect()]


def test_siv_matches_rfc_5297_test_vector(spark):
    key = bytes.fromhex(
        "fffefdfcfbfaf9f8f7f6f5f4f3f2f1f0f0f1f2f3f4f5f6f7f8f9fafbfcfdfeff"
    )
    associated_data = bytes.fromhex("101112131415161718191a1b1c1d1e1f2021222324252627")
    (result,) = sealed(
        spark, key, [bytes.fromhex("112233445566778899aabbccddee")], associated_data
    )
    assert (
        result.hex() == "85632d07c6e8f37f950acd320a2ecc9340c02b9690c4dc04daef7f6afe5c"
    )


@pytest.mark.parametrize(
    "key", [bytes(range(64)), bytes(range(255, 191, -1))], ids=["rising", "falling"]
)
def test_siv_matches_tink_across_message_lengths(spark, key):
    messages = [bytes(range(200, 200 - length, -1)) for length in range(70)]
    assert sealed(spark, key, messages) == [
        tink_encrypt(spark, key, message) for message in messages
    ]


def test_reversible_pseudonyms_round_trip(spark, tables):
    rows = pseudonyms.reversible_pseudonyms(spark, tables.folder).collect()
    ids = [
        key
        for key in site.charts(tables)
        if site.get_site_setting(tables, key[0], "test_key", None) is not None
    ]
    assert_same_rows([(row.partner_id, row.recovered_id) for row in rows], ids)
    assert all(
        row.recovered_id == row.local_id
        and re.fullmatch("[0-9a-f]{32,}", row.pseudonym)
        for row in rows
    )
    assert len({row.pseudonym for row in rows}) == len(rows)
    assert_same_rows(
        pseudonyms.reversible_pseudonyms(spark, tables.folder).collect(), rows
    )


def test_recovery_rejects_tampered_pseudonym_and_wrong_key(spark):
    secrets_df = spark.createDataFrame(
        [("a", "one"), ("b", "two")], "partner_id string, secret string"
    )
    ids_df = spark.createDataFrame(
        [("a", "Patient 7")], "partner_id string, local_id string"
    )
    valid = encrypt(ids_df, secrets_df).first().pseudonym
    tampered = [
        valid[:i] + ("1" if digit == "0" else "0") + valid[i + 1 :]
        for i, digit in enumerate(valid)
    ]
    cases = [
        ("a", text)
        for text in [
            valid,
            *tampered,
            valid[:-2],
            valid[:30],
            valid + "00",
            valid + "0",
            "",
            "xyz",
        ]
    ]
    cases += [("b", valid), ("unknown", valid)]
    result_df = recover_local_ids(
        spark.createDataFrame(cases, "partner_id string, pseudonym string"), secrets_df
    )
    assert collect_tuples(result_df.where("recovered_id IS NOT NULL")) == [
        ("a", valid, "Patient 7")
    ]
    assert result_df.count() == len(cases)


@pytest.mark.parametrize("derive", [keyed, encrypt])
def test_query_plan_does_not_expose_secrets(spark, sample, capsys, derive):
    sites_df, resources_df = read_tables(
        spark, sample.folder, "partner_sites", "site_resources"
    )
    result_df = derive(
        get_site_identifiers(resources_df),
        sites_df.withColumnRenamed("test_key", "secret"),
    )
    result_df.explain(extended=True)
    output = capsys.readouterr().out.lower() + repr(result_df.collect())
    for row in sample.partner_sites:
        assert row.test_key not in output and row.test_key.encode().hex() not in output


@pytest.mark.parametrize(
    ("encoding", "spell"),
    [
        ("base64url", lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")),
        ("hex", bytes.hex),
    ],
)
def test_computing_new_pseudonyms_requires_verified_key(
    spark, tmp_path, encoding, spell
):
    key = bytes(range(64))

    def get_service_pseudonym(local_id):
        return spell(
            b"\x01" + KEY_ID.to_bytes(4) + tink_encrypt(spark, key, local_id.encode())
        )

    def make_keyset_entry(key_id, key_material):
        value = base64.b64encode(b"\x12\x40" + key_material).decode()
        key_data = {
            "typeUrl": "type.googleapis.com/google.crypto.tink.AesSivKey",
            "value": value,
        }
        return {
            "keyId": key_id,
            "outputPrefixType": "TINK",
            "status": "ENABLED",
            "keyData": key_data,
        }

    def make_keyset(key_material):
        entries = [
            make_keyset_entry(1, bytes(64)),
            make_keyset_entry(KEY_ID, key_material),
        ]
        return json.dumps({"primaryKeyId": KEY_ID, "key": entries}, indent=2)

    keysets = {
        "right": make_keyset(key),
        "wrong": make_keyset(key[::-1]),
        "new": make_keyset(key),
    }
    keysets |= {
        "disabled": make_keyset(key).replace("ENABLED", "DISABLED"),
        "cut": make_keyset(key)[:-1],
    }
    tables = write_tables(
        tmp_path,
        site_resources=[
            (name, *stored(patient("r", "seen", "ünseen")))
            for name in (*keysets, "keyless")
        ],
        service_keysets=[
            (name, keyset_json, encoding) for name, keyset_json in keysets.items()
        ],
        service_replies=[
            make_linkage_reply(n, name, "seen", get_service_pseudonym("seen"))
            for n, name in enumerate(["right", "wrong"])
        ],
    )
    result_df = pseudonyms.service_compatible_pseudonyms(spark, tables.folder)
    assert_same_rows(
        collect_tuples(result_df.where("local_id = 'ünseen' OR source = 'issued'")),
        [
            ("right", "seen", get_service_pseudonym("seen"), "issued", "verified"),
            (
                "right",
                "ünseen",
                get_service_pseudonym("ünseen"),
                "computed",
                "verified",
            ),
            ("wrong", "seen", get_service_pseudonym("seen"), "issued", "mismatch"),
            ("wrong", "ünseen", None, "pending", "mismatch"),
            ("new", "ünseen", None, "pending", "unchecked"),
            *(
                (name, "ünseen", None, "pending", "no_key")
                for name in ("keyless", "disabled", "cut")
            ),
        ],
    )


def test_most_sample_pseudonyms_are_computed_and_match_tink(spark, sample):
    rows = pseudonyms.service_compatible_pseudonyms(spark, sample.folder).collect()
    computed = [row for row in rows if row.source == "computed"]
    assert len(computed) > len(rows) / 2
    settings = {row.partner_id: row for row in sample.service_keysets}
    for row in computed:
        keyset = json.loads(settings[row.partner_id].keyset_json)
        key = next(
            key for key in keyset["key"] if key["keyId"] == keyset["primaryKeyId"]
        )
        ciphertext = (
            b""
            if key["outputPrefixType"] == "RAW"
            else b"\x01" + key["keyId"].to_bytes(4)
        )
        ciphertext += tink_encrypt(
            spark, base64.b64decode(key["keyData"]["value"])[2:], row.local_id.encode()
        )
        encodings = {
            "hex": ciphertext.hex(),
            "base64": base64.b64encode(ciphertext).decode(),
        }
        url_safe = base64.urlsafe_b64encode(ciphertext).decode().rstrip("=")
        assert row.pseudonym == encodings.get(
            settings[row.partner_id].spelling, url_safe
        )
