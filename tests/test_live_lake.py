"""The streaming warehouse keeps its tables current, whether a patient's MAF file or clinical data arrives first."""

import time
from concurrent.futures import ThreadPoolExecutor

from tests.builders import (
    at,
    make_variant_call,
    make_concept,
    make_dependent_resource,
    make_fhir_item,
    maf,
    make_maf_item,
    patient,
    sidecar,
    stored,
    task,
    make_transfer,
    zstd,
)
from tests.support import (
    assert_same_rows,
    append_landing_file,
    stages_run,
    collect_tuples,
    write_tables,
    read_output_table,
)
from variantlake.operators.live_lake import LiveLake
from variantlake.sources.outputs import Outputs
from variantlake.sources.tables import read_table, read_tables
from variantlake.streaming.lake import warehouse_lake_stream


def test_stream_ingests_continuously_and_updates_only_affected_rows(spark, tmp_path):
    def make_condition(subject):
        return make_dependent_resource(
            "Condition", "c", subject, code=make_concept("aml")
        )

    append_landing_file(
        tmp_path,
        "variant_calls",
        [make_variant_call("old_T", 1), make_variant_call("idle_T", 1)],
    )
    append_landing_file(
        tmp_path,
        "raw_objects",
        [("a/file-1.maf", at(), maf("G|no_T|no_N")), ("a/empty.maf", at(), maf())],
    )
    append_landing_file(
        tmp_path,
        "central_resources",
        [stored(patient("r", "old"), 9000), stored(make_condition("r"), 9000)],
    )
    append_landing_file(tmp_path, "socket_transfers", [])
    same_id_items = [
        make_maf_item(zstd(maf("G|early_T|")), "x.maf.zst"),
        make_maf_item(maf("G|no_T|no_N"), "x.maf"),
    ]
    fhir_and_invalid_items = [
        make_fhir_item(patient("s", "late", gender="male")),
        make_maf_item(b"junk", "y.maf"),
    ]
    append_landing_file(
        tmp_path, "broker_tasks", [task(1, same_id_items + fhir_and_invalid_items)]
    )

    lake = LiveLake(
        Outputs(spark, tmp_path), read_table(spark, str(tmp_path), "variant_calls")
    )
    unchanged_patient = "idle", 2, 1, 1, 0, None, None
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            warehouse_lake_stream, spark, str(tmp_path), tmp_path, poll_seconds=0.5
        )
        while not (spark.streams.active or stream_future.done()):
            time.sleep(0.2)
        (query,) = spark.streams.active or stream_future.result()
        try:
            query.processAllAvailable()
            expected_initial = [
                unchanged_patient,
                ("old", 2, 1, 1, 2, None, "AML"),
                ("early", 1, 1, 1, 0, None, None),
            ]
            assert_same_rows(collect_tuples(lake.patients()), expected_initial)

            files = {
                "y.maf.zst": maf("G|late_T|early_T", "G|late_T|late_N"),
                "empty.maf.zst": maf("G|no_T|no_N"),
            }
            messages = [
                ({"suggested_name": name, "meta": sidecar(name)}, zstd(data))
                for name, data in files.items()
            ]
            append_landing_file(
                tmp_path,
                "socket_transfers",
                [make_transfer(i, *message, 5) for i, message in enumerate(messages)],
            )
            append_landing_file(
                tmp_path,
                "broker_tasks",
                [
                    task(
                        2,
                        [make_fhir_item(patient("t", "early"), make_condition("t"))],
                        9,
                    )
                ],
            )
            query.processAllAvailable()
        finally:
            query.stop()
    expected_final = [
        unchanged_patient,
        ("old", 2, 1, 1, 1, None, None),
        ("early", 1, 2, 1, 2, None, "AML"),
    ]
    assert_same_rows(
        collect_tuples(stream_future.result()),
        [*expected_final, ("late", 2, 1, 2, 1, "male", None)],
    )
    assert ("early_T", "early", 2, 1) in collect_tuples(lake.samples())
    assert [
        row.revision
        for row in read_output_table(spark, tmp_path, "lake/patient_revisions")
        if row[0] == "idle"
    ] == [1]
    assert read_output_table(spark, tmp_path, "quarantine/files") == [
        ("a/y.maf", "a", "y", "no_barcode_columns")
    ]


def init_lake(spark, folder, **table_rows):
    tables = write_tables(folder, **table_rows)
    calls_df, objects_df, resources_df = read_tables(
        spark, tables.folder, "variant_calls", "raw_objects", "central_resources"
    )
    lake = LiveLake(Outputs(spark, folder), calls_df)
    lake.start(objects_df, resources_df)
    return lake


def test_initial_load_reads_calls_once(spark, tmp_path):
    with stages_run(spark) as stages:
        lake = init_lake(
            spark,
            tmp_path,
            variant_calls=[make_variant_call("p_T", n) for n in range(2000)],
        )
    assert collect_tuples(lake.patients()) == [("p", 2, 1, 2000, 0, None, None)]
    assert 2000 <= sum(stage.inputRecords() for stage in stages) < 2100


def test_initial_load_handles_duplicates_and_null_barcodes_or_maf_id(spark, tmp_path):
    null_barcodes = {"tumor_sample_barcode": None, "matched_norm_sample_barcode": None}
    calls = [
        make_variant_call("p_T", 1),
        make_variant_call("p_T", 2, ingest_id=3, matched_norm_sample_barcode="p_T"),
    ]
    calls += [
        make_variant_call("p_T", 1, maf_id=None),
        make_variant_call("p_T", 1, maf_id="blank", ingest_id=7, **null_barcodes),
    ]
    objects = [
        ("a/blank.maf", at(), maf("G|no_T|no_N")),
        ("a/new.maf.zst", at(), zstd(maf("G|no_T|no_N"))),
    ]
    objects += [("a/new.maf", at(), maf("G|p_T|"))]
    lake = init_lake(spark, tmp_path, variant_calls=calls * 2, raw_objects=objects * 2)
    assert_same_rows(
        collect_tuples(lake.samples()), [("p_T", "p", 2, 8), ("p_N", "p", 1, 0)]
    )
    expected_files = [
        ("a", "file-1", 3),
        ("a", None, 1),
        ("a", "blank", 7),
        ("a", "new", 8),
    ]
    assert_same_rows(collect_tuples(lake.files.read()), expected_files)
