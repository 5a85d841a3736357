"""Final scan of a site's outbound data for leaked local IDs, including IDs embedded in longer text."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    flatten,
    lit,
    size,
    transform,
)

from variantlake.functions.fhir import extract_string_values
from variantlake.functions.maf import fields_of
from variantlake.functions.text import trimmed
from variantlake.operators.chart_export import (
    build_chart_bundles,
    build_chart_entries,
    is_created,
)
from variantlake.operators.maf_files import is_first_piece
from variantlake.operators.pseudonyms import LOCAL_ID_KEY, pivot_replies
from variantlake.operators.shipping import Shipment, rewrite
from variantlake.operators.substrings import count_substring_matches
from variantlake.sources.scratch import stage

ITEM_KEY = ["partner_id", "kind", "item"]


@dataclass(frozen=True)
class Sweep:
    """A site's exportable charts and accepted uploads, with the `findings` of the leak scan.

    An item is a chart (kind Fhir, identified by local ID) or a file (kind Maf, identified by upload ID).
    """

    shipment: Shipment
    entries: DataFrame
    findings: DataFrame

    @classmethod
    def run(cls, shipment: Shipment, replies: DataFrame) -> "Sweep":
        """Scan every value, in its exported form, for all IDs in its site's Patient resources and replies."""
        entries = stage(
            build_chart_entries(
                shipment.statuses.where(is_created()), shipment.members
            ).drop("identifiers")
        )
        ids = shipment.members.select(
            "partner_id", explode("identifiers").alias("pattern")
        )
        ids = ids.union(pivot_replies(replies).select(*LOCAL_ID_KEY)).where(
            trimmed("pattern") != ""
        )
        matches = count_substring_matches(
            _extract_chart_values(entries).union(_extract_file_values(shipment)),
            ids,
            "partner_id",
        )
        return cls(
            shipment, entries, stage(matches.withColumnRenamed("pattern", "leaked_id"))
        )

    def held_back(self) -> DataFrame:
        """Return each item with findings and the number of distinct IDs it would leak."""
        return self.findings.groupBy(*ITEM_KEY).agg(
            count_distinct("leaked_id").alias("leaked_ids")
        )

    def clean_bundles(self) -> DataFrame:
        """Return the transaction bundle of each chart with no findings."""
        flagged = self._leaking("Fhir", "partner_id", col("item").alias("local_id"))
        return build_chart_bundles(
            self.entries.join(flagged, LOCAL_ID_KEY, "left_anti")
        )

    def clean_files(self) -> DataFrame:
        """Return the `Shipment.files` with no findings."""
        flagged = self._leaking(
            "Maf", col("item").try_cast("bigint").alias("upload_id")
        )
        return replace(
            self.shipment,
            decisions=self.shipment.decisions.join(flagged, "upload_id", "left_anti"),
        ).files()

    def _leaking(self, kind: str, *keys: Column | str) -> DataFrame:
        return self.findings.where(col("kind") == kind).select(*keys).distinct()


def _value_columns(
    kind: str, item_col: str, locations: Column, values: Column
) -> list[Column]:
    columns = {
        "kind": lit(kind),
        "item": col(item_col).cast("string"),
        "places": locations,
        "values": values,
    }
    return [
        col("partner_id"),
        *(column.alias(name) for name, column in columns.items()),
    ]


def _extract_chart_values(entries: DataFrame) -> DataFrame:
    return entries.select(
        *_value_columns(
            "Fhir",
            "local_id",
            array("request_url"),
            extract_string_values("resource_json"),
        )
    )


def _extract_file_values(shipment: Shipment) -> DataFrame:
    pieces = rewrite(
        shipment.uploads,
        shipment.decisions.where(is_created()).select("upload_id", "pseudonyms"),
    )
    rows = F.slice("records", 1 + is_first_piece().cast("int"), size("records"))
    return pieces.frame().select(
        *_value_columns(
            "Maf", "upload_id", col("names"), flatten(transform(rows, fields_of))
        )
    )
