"""Tests that the typed store preserves all exchange fields and that identifier queries prune unused columns."""

from pyspark.sql.functions import col, struct, to_json

from tests.brute_force import site
from tests.brute_force.formats import (
    RESOURCE_SCHEMAS,
    exchange_json,
    matches_schema,
    load,
)
from tests.support import assert_same_rows, get_scan_schemas, collect_tuples
from variantlake.functions import fhir
from variantlake.operators.typed_store import TypedStore
from variantlake.plans.site_store import columnar_identifier_counts
from variantlake.sources.outputs import Outputs
from variantlake.sources.tables import read_table


def test_identifier_queries_prune_unused_columns(spark, sample, tmp_path):
    partner_id = site.patients(sample)[0].partner_id
    counts_df = columnar_identifier_counts(spark, sample.folder, tmp_path, partner_id)
    store = TypedStore(Outputs(spark, tmp_path))
    values_df = store.identifier_values(partner_id)
    identified_df = store.identified_counts(partner_id)
    for df in counts_df, values_df, identified_df:
        assert get_scan_schemas(df) == [
            "struct<partner_id:string,identifier:array<struct<value:string>>>"
        ]
    patient_identifiers = [
        patient.values
        for patient in site.patients(sample)
        if patient.partner_id == partner_id
    ]
    assert_same_rows(
        collect_tuples(values_df),
        {(partner_id, value) for values in patient_identifiers for value in values},
    )
    assert (
        collect_tuples(identified_df)
        == collect_tuples(counts_df.select(*identified_df.columns))
        == [(partner_id, sum(map(bool, patient_identifiers)))]
    )


def test_typed_store_deduplicates_and_serializes_to_exchange_json(spark, odd, tmp_path):
    store = TypedStore(Outputs(spark, tmp_path))
    resources_df = read_table(spark, odd.folder, "site_resources")
    store.replace(resources_df.union(resources_df))
    for resource_type, schema in fhir.SHAPES.items():
        docs = [
            load(row.resource_json)
            for row in odd.site_resources
            if row.resource_type == resource_type
        ]
        typed_df = store.table.read().where(
            (col("resource_type") == resource_type) & col("well_formed")
        )
        expected = [
            (exchange_json(doc),)
            for doc in docs
            if matches_schema(doc, RESOURCE_SCHEMAS[resource_type])
        ]
        assert_same_rows(
            collect_tuples(typed_df.select(to_json(struct(*schema.names)))), expected
        )
