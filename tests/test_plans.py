"""Check the query plan properties that job performance depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.brute_force import site
from tests.support import assert_same_rows, collect_tuples
from variantlake.operators import receiving
from variantlake.operators.messages import parse_transfers
from variantlake.operators.shipping import Shipment
from variantlake.plans import (
    central_store,
    cohort,
    lake,
    raw_zone,
    search_pages,
    site_store,
    transfer,
    uploads,
)
from variantlake.sources.scratch import stage
from variantlake.sources.tables import read_tables


@pytest.fixture
def plan_of(spark, odd, capsys):
    def explain(job):
        job(spark, odd.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        uploads.maf_scan,
        uploads.maf_header_report,
        search_pages.fhir_bundle_summary,
        search_pages.bundle_leak_report,
        raw_zone.raw_zone_listing,
    ],
)
def test_document_scans_use_no_shuffle_or_python_udf(plan_of, job):
    plan_nodes = nodes(plan_of(job))
    assert "Scan" in plan_nodes and not {
        "Exchange",
        "MapInArrow",
        "ArrowEvalPython",
        "BatchEvalPython",
    } & set(plan_nodes)


@pytest.mark.parametrize(
    "job", [site_store.fhir_field_census, central_store.central_leak_audit]
)
def test_nested_json_traversal_uses_no_python_udf(plan_of, job):
    assert not {"MapInArrow", "ArrowEvalPython", "BatchEvalPython"} & set(
        nodes(plan_of(job))
    )


def test_downstream_filters_do_not_duplicate_parse_expressions(plan_of):
    assert plan_of(search_pages.bundle_leak_report).count("get_json_object(") == 1
    assert len(re.findall(r"split\(replace\(", plan_of(uploads.maf_scan))) == 1


def test_patient_everything_uses_single_aggregation_and_no_join(plan_of):
    plan_nodes = nodes(plan_of(site_store.patient_everything))
    assert plan_nodes.count("Scan") == plan_nodes.count("Exchange") == 1 and not any(
        "Join" in name for name in plan_nodes
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (site_store.patient_identifier_counts, "EqualTo(resource_type,Patient)"),
        (lake.lake_as_of, "LessThanOrEqual(loaded_at"),
        (raw_zone.sidecar_reconciliation, "StringStartsWith(object_key,meta/)"),
        (cohort.substitution_spectrum, "In(reference_allele"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, pushed):
    assert pushed in "".join(re.findall(r"PushedFilters: .*", plan_of(job)))


def test_sender_check_prunes_payload_columns(plan_of):
    read_schemas = "".join(
        re.findall(r"ReadSchema: .*", plan_of(transfer.sender_check))
    )
    assert "sender" in read_schemas and not re.search(
        "body|payload|test_key", read_schemas
    )


def test_rewrite_without_broadcast_shuffles_pseudonyms_but_not_file_content(
    spark, odd, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = read_tables(
        session,
        odd.folder,
        "maf_uploads",
        "partner_sites",
        "linkage_replies",
        "site_resources",
    )
    Shipment.check(*tables).files().explain("formatted")
    shuffle_inputs = "".join(
        re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    )
    assert "pseudonyms" in shuffle_inputs and "content" not in shuffle_inputs


@pytest.fixture
def staged(monkeypatch):
    """Record the names of all columns written to staging."""
    original_parquet = DataFrameWriter.parquet
    staged_columns = set()

    def parquet_spy(writer, path, **options):
        if "/stage-" in path:
            staged_columns.update(writer._df.columns)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return staged_columns


def test_round_trip_does_not_stage_payloads(spark, odd, staged):
    transfer.site_to_lake_round_trip(spark, odd.folder)
    assert "sidecar_key" in staged and not {"payload", "body"} & staged


@pytest.mark.parametrize(
    "job",
    [uploads.maf_file_verdict, uploads.maf_header_report, uploads.upload_receipts],
)
def test_regular_uploads_are_not_staged(spark, odd, monkeypatch, job):
    original_parquet = DataFrameWriter.parquet
    row_counts = []

    def parquet_spy(writer, path, **options):
        original_parquet(writer, path, **options)
        if "content" in writer._df.columns:
            row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    job(spark, odd.folder)
    assert row_counts == [0]


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "bucketed"])
def test_upload_rewrite_supports_scratch_folder_on_hadoop_filesystem(
    spark, odd, tmp_path, threshold
):
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.t{len(threshold)}.link./scratch", tmp_path.as_uri()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", f"viewfs://t{len(threshold)}/scratch")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert_same_rows(
        collect_tuples(uploads.upload_receipts(session, odd.folder)),
        site.upload_receipts(odd),
    )
    assert list(tmp_path.glob("variantlake/out-*")) and not session.catalog.listTables()


def test_raw_zone_is_shuffled_only_for_large_batches_and_results_match(
    spark, odd, monkeypatch, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    transfers_df, raw_zone_df = read_tables(
        session, odd.folder, "socket_transfers", "raw_objects"
    )
    puts_df = stage(receiving.socket_puts(parse_transfers(transfers_df)))
    raw_zone_df = stage(raw_zone_df)

    def stage_spy(df):
        if df.columns == ["object_key"]:
            df.explain("formatted")
        return stage(df)

    monkeypatch.setattr(receiving, "stage", stage_spy)
    broadcast_rows = collect_tuples(
        receiving.select_accepted_puts(puts_df, raw_zone_df)
    )
    assert broadcast_rows and "Exchange" not in nodes(capsys.readouterr().out)
    assert_same_rows(
        collect_tuples(
            receiving.select_accepted_puts(puts_df, raw_zone_df, broadcast_bytes=0)
        ),
        broadcast_rows,
    )
    assert "Exchange" in nodes(capsys.readouterr().out)
