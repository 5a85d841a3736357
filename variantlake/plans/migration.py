"""Job that propagates pseudonym changes from the sites' replies to the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from variantlake.operators import migration
from variantlake.session import run_concurrently
from variantlake.sources.outputs import Outputs
from variantlake.sources.resource_store import open_central_store
from variantlake.sources.scratch import job, stage
from variantlake.sources.tables import APPEND_TABLE_PATHS, DataDir, read_tables


@job
def warehouse_pseudonym_migration(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Migrate the lake's calls and the central charts from superseded pseudonyms to the current ones.

    Sites write their old-to-new mappings, which contain no local ids, to `outgoing/pseudonym_moves`. Using only
    these mappings, the warehouse writes `lake/variant_calls` and `warehouse/clinical`, each in a single commit;
    downstream jobs read them with `--after`. The job is idempotent and leaves its input unchanged. Use a dedicated
    output folder. Returns what each mapping changes, and whether it merges two ids that were both in use.
    """
    out = Outputs(spark, out_dir)
    replies, calls, resources = read_tables(
        spark, data_dir, "linkage_replies", "variant_calls", "central_resources"
    )
    variants = out.table(APPEND_TABLE_PATHS["variant_calls"])
    store = open_central_store(out, resources)
    if store.log.versions() or any(
        version.mode != "replace" for version in variants.versions()
    ):
        raise ValueError(
            f"{out.folder} holds another job's loads, which would be replaced; name it with --after"
        )
    mappings, usages = run_concurrently(
        spark,
        lambda: out.table("outgoing/pseudonym_moves").replace(
            migration.pseudonym_moves(replies)
        ),
        lambda: stage(migration.find_pseudonym_usages(calls, resources)),
    )
    run_concurrently(
        spark,
        lambda: variants.replace(migration.migrate_calls(calls, usages, mappings)),
        lambda: store.rewrite(
            lambda stored_resources: migration.migrate_store(
                stored_resources, usages, mappings
            )
        ),
    )
    return migration.build_migration_report(usages, mappings)
