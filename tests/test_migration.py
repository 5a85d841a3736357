"""A migration updates only the remapped pseudonyms, in one atomic step per table."""

from functools import partial

import pytest

from tests.builders import (
    at,
    make_variant_call,
    make_dependent_resource,
    patient,
    make_linkage_reply,
    stored,
)
from tests.support import (
    assert_same_rows,
    collect_tuples,
    write_tables,
    read_output_table,
)
from variantlake.plans.migration import warehouse_pseudonym_migration
from variantlake.sources.outputs import Outputs
from variantlake.sources.tables import read_tables

# The patient name is synthetic test data.
PATIENT = """{ "resourceType": "Patient", "id": "OLD", "name": [{"value": "OLD", "text": "Made-up"}], "n": 1.50,
  "contact": {"identifier": [{"value": "OLD"}]},
  "identifier": [{"system": "OLD", "value": %s}, {"value": "OLD2"}, {"value": null}, {"value": %s}] }"""


def test_migrates_both_tables_after_interruption_and_preserves_input(
    spark, tmp_path, stop_at
):
    issued_pseudonyms = [
        ("a", "p", "OLDER"),
        ("a", "p", "OLD"),
        ("a", "p", "NEW"),
        ("a", "p", None),
    ]
    issued_pseudonyms += [
        ("a", "q", "SHARED"),
        ("b", "q", "SHARED"),
        ("a", "q", "Q"),
        ("a", "r", "UNUSED"),
        ("a", "r", "R"),
    ]
    issued_pseudonyms += [
        ("b", "s", "S"),
        ("b", "s", 'S"é'),
        ("b", "t", "BACK"),
        ("b", "t", "GONE"),
        ("b", "t", "BACK"),
    ]
    barcodes = [
        ("OLD_T", "OLD_N_2"),
        ("OLD_T", "OLD_N_2"),
        ("SHARED_T", "OLD"),
        ("NEW_T", "OLDER_"),
        ("BACK_T", "S_N"),
    ]
    specimen = make_dependent_resource(
        "Specimen", "OLD", "OLD", identifier=[{"value": "OLD"}]
    )
    unchanged_resources = [stored(patient("x", "SHARED")), stored(specimen)]
    tables = write_tables(
        tmp_path / "in",
        linkage_replies=[
            make_linkage_reply(i, *ids) for i, ids in enumerate(issued_pseudonyms)
        ],
        variant_calls=[
            make_variant_call(tumor, 1, matched_norm_sample_barcode=normal)
            for tumor, normal in barcodes
        ],
        central_resources=[
            ("Patient", "OLD", at(), PATIENT % ('"\\u004fLD"', '"S"')),
            *unchanged_resources,
        ],
    )

    def read_state(*folders):
        calls_df, resources_df = read_tables(
            spark, [tables.folder, *folders], "variant_calls", "central_resources"
        )
        return sorted(row[5:7] for row in collect_tuples(calls_df)), sorted(
            collect_tuples(resources_df)
        )

    run_migration = partial(
        warehouse_pseudonym_migration, spark, tables.folder, tmp_path
    )
    initial_state = read_state()
    stop_at("warehouse/clinical/resources", run_migration)
    assert read_state(tmp_path)[1] == initial_state[1]
    expected = [
        ("OLD", "NEW", "a", 3, ["NEW", "NEW_N_2", "NEW_T"], ["OLD"], True),
        ("OLDER", "NEW", "a", 1, ["NEW_"], [], True),
        ("S", 'S"é', "b", 1, ['S"é_N'], ["OLD"], False),
    ]
    assert_same_rows(collect_tuples(run_migration()), expected)
    migrated_barcodes = [
        ("BACK_T", 'S"é_N'),
        ("NEW_T", "NEW_"),
        ("NEW_T", "NEW_N_2"),
        ("NEW_T", "NEW_N_2"),
        ("SHARED_T", "NEW"),
    ]
    assert read_state(tmp_path) == (
        migrated_barcodes,
        [
            ("Patient", "OLD", at(), PATIENT % ('"NEW"', '"S\\"é"')),
            *unchanged_resources,
        ],
    )
    assert read_state() == initial_state
    remappings = read_output_table(spark, tmp_path, "outgoing/pseudonym_moves")
    assert len(remappings) == 5 and not {"p", "r", "s", "t"} & {
        value for row in remappings for value in row
    }


def test_rejects_output_folder_with_loads_from_another_job(spark, empty, tmp_path):
    Outputs(spark, tmp_path).table("lake/variant_calls").append(spark.range(1))
    with pytest.raises(ValueError, match="--after"):
        warehouse_pseudonym_migration(spark, empty.folder, tmp_path)
