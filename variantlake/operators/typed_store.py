"""The sites' clinical stores as typed, nested Parquet, so queries benefit from column pruning."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from variantlake.functions.fhir import EXCHANGE_TYPES, SHAPES
from variantlake.functions.json_shapes import (
    is_complete,
    parse_strict,
    extract_values_by_suffix,
)
from variantlake.functions.text import let, coalesce_empty_array
from variantlake.operators.charts import is_patient
from variantlake.operators.frames import evaluate_once
from variantlake.sources.outputs import Outputs
from variantlake.sources.resource_store import SITE_KEY

# Shared fields have the same schema across resource types, so one table can hold all four types.
_MERGED_SCHEMA = StructType(
    list({field.name: field for schema in SHAPES.values() for field in schema}.values())
).toNullable()
# Array columns that summarise a resource: name -> (element type, path suffixes of the values to collect).
_COLLECTED_COLUMNS = {
    "identifier_values": ("string", ("identifier.value",)),
    "codes": ("string", ("coding.code",)),
    "reference_values": ("string", (".reference",)),
    "numbers": ("double", ("Age.value", "Quantity.value")),
}


@cache
def _parse_typed_fields() -> Column:
    def parse_as(schema: StructType) -> Column:
        def align_to_merged_schema(resource: Column) -> Column:
            columns = {
                field.name: lit(None).cast(field.dataType) for field in _MERGED_SCHEMA
            }
            columns |= {name: resource[name] for name in schema.names}
            well_formed = is_complete(resource, schema).alias("well_formed")
            return struct(
                well_formed, *(value.alias(name) for name, value in columns.items())
            )

        return let(parse_strict("resource_json", schema), align_to_merged_schema)

    return coalesce(
        *(
            when(col("resource_type") == name, parse_as(schema))
            for name, schema in SHAPES.items()
        )
    )


def typed_resources(resources: DataFrame) -> DataFrame:
    """Parse resources of the four exchange types into a `well_formed` flag and one column per exchange field.

    A resource missing a required field keeps its other fields. If its JSON fails to parse, all fields are null.
    """
    parsed = evaluate_once(
        resources.where(col("resource_type").isin(*EXCHANGE_TYPES)),
        fields=_parse_typed_fields(),
    )
    return parsed.select("partner_id", "resource_id", "fields.*", "resource_type")


class TypedStore:
    """The `site/typed_resources` table. Contains patient-identifiable data.

    The table is partitioned by resource type and each file is sorted by site, so a query for one site's
    Patients reads one partition, and within it only the matching Parquet pages and selected leaf columns.
    """

    def __init__(self, out: Outputs):
        schema = f"partner_id string, resource_id string, well_formed boolean, {_MERGED_SCHEMA.toDDL()}, resource_type string"
        self.table = out.table("site/typed_resources", schema)

    def replace(self, resources: DataFrame) -> None:
        """Overwrite the table from the JSON stores, parsing each resource once and deduplicating on `SITE_KEY`."""
        typed = typed_resources(resources).dropDuplicates(SITE_KEY)
        self.table.replace(
            typed.sortWithinPartitions("resource_type", "partner_id"),
            partition_by="resource_type",
        )

    def patients(self, partner_id: str | None = None) -> DataFrame:
        """Return the Patients of one or all sites with their `identifiers` values, preserving order and duplicates."""
        patients = self.table.read().where(is_patient())
        if partner_id is not None:
            patients = patients.where(col("partner_id") == partner_id)
        identifiers = coalesce_empty_array(array_compact("identifier.value")).alias(
            "identifiers"
        )
        return patients.select("partner_id", "resource_id", identifiers)

    def identifier_values(self, partner_id: str | None = None) -> DataFrame:
        """Return the distinct Patient identifier values per site as `local_id`, optionally for a single site."""
        return (
            self.patients(partner_id)
            .select("partner_id", explode("identifiers").alias("local_id"))
            .distinct()
        )

    def identified_counts(self, partner_id: str | None = None) -> DataFrame:
        """Count the Patients with at least one identifier value per site, optionally for a single site."""
        by_site = self.patients(partner_id).groupBy("partner_id")
        return by_site.agg(count_if(size("identifiers") > 0).alias("with_identifier"))

    def describe(self) -> DataFrame:
        """Return each resource with its identifier values, codes, references and numbers, in JSON order."""

        def collect_values(element_type: str, suffixes: tuple[str, ...]) -> Column:
            by_type = (
                when(
                    col("resource_type") == name,
                    extract_values_by_suffix(struct(*schema.names), schema, suffixes),
                )
                for name, schema in SHAPES.items()
            )
            return coalesce(*by_type).cast(f"array<{element_type}>")

        array_cols = (
            collect_values(*spec).alias(name)
            for name, spec in _COLLECTED_COLUMNS.items()
        )
        return self.table.read().select(*SITE_KEY, "well_formed", "gender", *array_cols)
