"""Traverse paginated patient listings by following `next` links from the first page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from variantlake.functions.fhir import patient_identifiers
from variantlake.functions.text import find_first
from variantlake.operators.frames import last_per_key
from variantlake.operators.graphs import LOCAL_LIMIT, traverse_chains
from variantlake.operators.search_pages import parse_pages
from variantlake.sources.scratch import stage

_PAGE_KEY = ["search_id", "page_url"]


def _traverse_pages(
    pages: DataFrame, local_limit: int, *extra_columns: str
) -> DataFrame:
    """Return the latest copy of each listing page with its traversal `step`, which is null if it is unreachable."""
    parsed = parse_pages(pages.where(isnull("local_id")), ["identifiers"]).withColumns(
        {
            "well_formed": isnotnull("bundle"),
            "next_url": find_first(
                "bundle.link", lambda link: link["relation"] == "next"
            )["url"],
            "identifiers": patient_identifiers(col("bundle.entries")),
        }
    )
    parsed = parsed.select(
        *_PAGE_KEY, "page_id", "first_page", "well_formed", "next_url", *extra_columns
    )
    latest = stage(last_per_key(parsed, _PAGE_KEY, ["page_id"]))
    nodes = latest.select(
        *_PAGE_KEY, "next_url", when(col("first_page"), col("page_id"))
    )
    visited = traverse_chains(
        nodes.toDF("chain", "node", "link", "start_order"), local_limit
    )
    return latest.join(visited.toDF(*_PAGE_KEY, "step"), _PAGE_KEY, "left")


def chain_status(pages: DataFrame, local_limit: int = LOCAL_LIMIT) -> DataFrame:
    """Return the final traversal status of each listing, with the number of pages read and captured."""
    traversal = stage(_traverse_pages(pages, local_limit))
    is_visited = isnotnull("step")
    searches = traversal.groupBy("search_id").agg(
        count_if(is_visited & col("well_formed")).alias("pages_read"),
        count("*").alias("pages_captured"),
        max_by(struct("page_url", "well_formed", "next_url"), "step").alias("last"),
    )
    # If the last page links to a captured page, that page was already visited, so the links form a cycle.
    captured_urls = traversal.select(
        "search_id", col("page_url").alias("next_url"), lit(True).alias("exists")
    )
    status = (
        when(isnull("page_url"), "no_start")
        .when(~col("well_formed"), "bad_page")
        .when(isnull("next_url"), "complete")
        .when(isnull("exists"), "missing_page")
        .otherwise("cycle")
    )
    stop_url = when(col("well_formed"), col("next_url")).otherwise(col("page_url"))
    return (
        searches.select("*", "last.*")
        .join(captured_urls, ["search_id", "next_url"], "left")
        .select(
            "search_id",
            status.alias("status"),
            "pages_read",
            "pages_captured",
            stop_url.alias("stop_url"),
        )
    )


def listed_identifiers(pages: DataFrame, local_limit: int = LOCAL_LIMIT) -> DataFrame:
    """Return the distinct Patient identifiers of each listing that was captured from first page to last."""
    visited = stage(
        _traverse_pages(pages, local_limit, "identifiers").where(isnotnull("step"))
    )
    final_pages = visited.where(col("well_formed") & isnull("next_url"))
    return (
        visited.join(final_pages, "search_id", "left_semi")
        .select("search_id", "step", explode("identifiers").alias("local_id"))
        .groupBy("search_id", "local_id")
        .agg(F.min("step").alias("first_page_no"), count("*").alias("page_count"))
    )
