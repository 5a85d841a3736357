"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tests.builders import (
    make_variant_call,
    make_concept,
    make_dependent_resource,
    make_fhir_item,
    maf,
    make_maf_item,
    patient,
    site,
    task,
)
from tests.support import (
    assert_same_rows,
    append_landing_file,
    collect_tuples,
    write_tables,
)
from variantlake import cli
from variantlake.sources.outputs import Table
from variantlake.sources.tables import read_table


def test_options_are_passed_to_job(spark, odd, tmp_path):
    cli.main(
        [
            "portal_meta_files",
            odd.folder,
            "--out-dir",
            str(tmp_path),
            "--study-name",
            "Trial 100%",
        ]
    )
    assert (
        "name: Trial 100%\n"
        in (tmp_path / "packages/a/twin/meta_study.txt").read_text()
    )


def test_report_option_writes_result_to_table(spark, odd, tmp_path):
    cli.main(
        ["lake_as_of", odd.folder, "--moment", "2024-01-01", "--report", str(tmp_path)]
    )
    rows = Table(spark, str(tmp_path)).read().collect()
    assert {row.row_count for row in rows} == {0}
    assert sum(row.pending_rows for row in rows) == sum(
        row.ingest_id == 1 for row in odd.variant_calls
    )


def test_imports_and_validates_upload_directory(spark, tmp_path, capsys):
    data_dir = tmp_path / "tables"
    landing_dir = tmp_path / "drop"
    append_landing_file(data_dir, "partner_sites", [site("a")])
    (landing_dir / "a").mkdir(parents=True)
    for name, content in {"good.maf": maf("G|P_T|P_N"), "empty.maf": b""}.items():
        (landing_dir / "a" / name).write_bytes(content)
        cli.main(["import_uploads", str(data_dir), str(landing_dir)])
    capsys.readouterr()
    cli.main(["maf_file_verdict", str(data_dir)])
    assert sorted(re.findall(r"Ok|Maf\w+", capsys.readouterr().out)) == [
        "MafMissingColumn",
        "Ok",
    ]


def test_raw_zone_copy_can_be_reimported(spark, odd, tmp_path):
    cli.main(["raw_zone_copy", odd.folder, "--out-dir", str(tmp_path), "--prefix", ""])
    cli.main(["import_raw_zone", str(tmp_path / "tables"), str(tmp_path / "store")])
    restored_df = read_table(spark, str(tmp_path / "tables"), "raw_objects").drop(
        "stored_at"
    )
    assert_same_rows(
        collect_tuples(restored_df),
        [(row.object_key, row.content) for row in odd.raw_objects],
    )


def test_downstream_job_reads_upstream_outputs(spark, tmp_path):
    fhir_item = make_fhir_item(
        patient("r", "p2", gender="male"),
        make_dependent_resource("Condition", "c", "r", code=make_concept("aml")),
    )
    write_tables(
        tmp_path,
        broker_tasks=[task(1, [make_maf_item(maf("G|p2_T|p2_N")), fhir_item])],
        variant_calls=[make_variant_call("p1_T", 1)],
    )
    data_dir, received_dir, lake_dir, report_dir = (
        str(tmp_path / name) for name in ("", "received", "lake", "report")
    )
    cli.main(["task_receive_stream", data_dir, "--out-dir", received_dir])
    cli.main(
        [
            "lake_incremental_load",
            data_dir,
            "--after",
            received_dir,
            "--out-dir",
            lake_dir,
        ]
    )
    cli.main(
        [
            "lake_patients_build",
            data_dir,
            "--after",
            received_dir,
            "--after",
            lake_dir,
            "--report",
            report_dir,
        ]
    )
    patients_df = (
        Table(spark, report_dir).read().select("patient_id", "gender", "diagnosis")
    )
    assert_same_rows(
        collect_tuples(patients_df), [("p1", None, None), ("p2", "male", "AML")]
    )
    with pytest.raises(SystemExit):
        cli.main(
            [
                "lake_incremental_load",
                data_dir,
                "--after",
                lake_dir,
                "--out-dir",
                lake_dir,
            ]
        )


def test_prefix_option_filters_listing(spark, odd, tmp_path):
    cli.main(
        ["raw_zone_listing", odd.folder, "--prefix", "meta/", "--report", str(tmp_path)]
    )
    listed_keys = {
        row.object_key for row in Table(spark, str(tmp_path)).read().collect()
    }
    assert listed_keys == {
        row.object_key for row in odd.raw_objects if row.object_key.startswith("meta/")
    }


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
