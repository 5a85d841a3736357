"""Tests that force the skew-handling code paths on small random inputs and compare with brute-force results."""

import random
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, floor, least, lit, when

from tests.brute_force import site
from tests.brute_force.formats import group_by_key, patient_of
from tests.builders import make_variant_call
from tests.support import assert_same_rows, collect_tuples, write_tables
from variantlake.operators import frames, graphs, paging, upload_checks
from variantlake.operators.cohort import compute_mutation_burden
from variantlake.plans import cohort, cohort_sql
from variantlake.sources.tables import read_table, read_tables


@pytest.mark.parametrize("local_limit", [2, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, local_limit):
    rng = random.Random(1)
    nodes = [f"{rng.random():.8f}" for _ in range(400)]
    edges = [("path", a, b) for a, b in zip(nodes[:150], nodes[1:])]
    edges += [("hub", max(nodes), node) for node in nodes]
    edges += [("random", *rng.choices(nodes, k=2)) for _ in range(250)]
    expected = []
    for scope, scope_edges in group_by_key(edges, lambda edge: edge[0]).items():
        clusters = []
        for _, *endpoints in scope_edges:
            overlapping = [cluster for cluster in clusters if cluster & set(endpoints)]
            clusters = [
                cluster for cluster in clusters if cluster not in overlapping
            ] + [set(endpoints).union(*overlapping)]
        expected += [
            (scope, node, min(cluster))
            for cluster in clusters
            for node in cluster - {min(cluster)}
        ]
    result_df = graphs.components(
        spark.createDataFrame(edges, "scope string, a string, b string"), local_limit
    )
    assert_same_rows(collect_tuples(result_df), expected)


def test_resolve_roots_handles_deep_chains_and_cycles(spark):
    rng = random.Random(2)
    links = {
        f"n{n}": rng.choice(
            [None, "gone", *(f"n{m}" for m in rng.choices(range(300), k=60))]
        )
        for n in range(300)
    }
    links |= {f"deep{n}": f"deep{n - 1}" if n else None for n in range(1100)}
    links |= {f"ring{n}": f"ring{(n + 1) % 64}" for n in range(64)}
    expected = []
    for node in links:
        path, current = {}, node
        while current in links and current not in path:
            path[current] = current = links[current]
        status = (
            "rooted" if current is None else "cycle" if current in path else "dangling"
        )
        expected.append(
            (
                node,
                links[node],
                status,
                *((list(path)[-1], len(path) - 1) if current is None else (None, None)),
            )
        )
    result_df = graphs.resolve_roots(
        spark.createDataFrame(list(links.items()), "node string, link string")
    )
    assert_same_rows(collect_tuples(result_df), expected)


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (paging.chain_status, site.fhir_page_chain),
        (paging.listed_identifiers, site.paged_identifiers),
    ],
)
def test_page_chains_above_local_limit_are_resolved_by_pointer_doubling(
    spark, odd, operator, expected
):
    assert_same_rows(
        collect_tuples(
            operator(read_table(spark, odd.folder, "search_pages"), local_limit=1)
        ),
        expected(odd),
    )


@pytest.mark.parametrize("few_patients", [0, 1000])
def test_both_id_search_strategies_find_same_leaks(spark, odd, few_patients):
    uploads_df, sites_df = read_tables(
        spark, odd.folder, "maf_uploads", "partner_sites"
    )
    valid_df = upload_checks.filter_valid_uploads(
        upload_checks.prepare_upload_files(uploads_df), sites_df
    )
    assert_same_rows(
        collect_tuples(upload_checks.leaked_ids(valid_df, few_patients)),
        site.maf_leak_scan(odd),
    )


def test_salted_join_matches_unsalted_join(spark):
    df = spark.range(90).select(least(col("id") % 7, lit(3)).alias("key"), "id")
    left = df.toDF("key", "a")
    right = df.where("id > 20").toDF("key", "b")
    assert_same_rows(
        collect_tuples(frames.salted_join(left, right, ["key"], "a", 15)),
        collect_tuples(left.join(right, "key")),
    )


def test_lag_crosses_block_boundaries(spark):
    values = list(accumulate(random.Random(3).choices([1, 2, 40], k=60)))
    df = spark.createDataFrame(
        [(key, value) for key in "ab" for value in values], "key string, value int"
    )
    result_df = frames.with_lag(
        df, "previous", ["key"], "value", floor(col("value") / 10)
    )
    assert_same_rows(
        collect_tuples(result_df),
        [(key, *pair) for key in "ab" for pair in zip(values, [None, *values])],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_near_duplicates_among_samples_that_share_many_hotspots(
    spark, tmp_path, threshold
):
    rng = random.Random(4)
    variants = {
        f"p{rng.randrange(40)}_T{i}": {
            n for n in range(18) if rng.random() < 1.15 - n / 20
        }
        | {100 + i % 9}
        for i in range(90)
    }
    variants |= {f"copy{i}_T": set(range(12)) for i in range(30)}
    expected = [
        (
            a,
            b,
            len(variants[a]),
            len(variants[b]),
            len(variants[a] & variants[b]),
            jaccard,
        )
        for a, b in combinations(sorted(variants), 2)
        if (jaccard := len(variants[a] & variants[b]) / len(variants[a] | variants[b]))
        >= threshold
        and patient_of(a) != patient_of(b)
        and min(len(variants[a]), len(variants[b])) >= 10
    ]
    tables = write_tables(
        tmp_path,
        variant_calls=[
            make_variant_call(name, n)
            for name, positions in variants.items()
            for n in positions
        ],
    )
    assert_same_rows(
        collect_tuples(cohort.near_duplicate_samples(spark, tables.folder, threshold)),
        expected,
    )


def test_near_duplicates_when_one_sample_has_hundreds_of_candidates(spark, tmp_path):
    variants = {"a_T": range(14)} | {
        f"p{n}_T": [*range(14), *range(100 + 6 * n, 106 + 6 * n)] for n in range(450)
    }
    tables = write_tables(
        tmp_path,
        variant_calls=[
            make_variant_call(name, n)
            for name, positions in variants.items()
            for n in positions
        ],
    )
    expected = [("a_T", name, 14, 20, 14, 0.7) for name in variants if name != "a_T"]
    assert_same_rows(
        collect_tuples(cohort.near_duplicate_samples(spark, tables.folder)), expected
    )


@pytest.mark.parametrize("source", ["odd", "sample"])
def test_medians_of_large_samples_are_exact(spark, request, source):
    tables = request.getfixturevalue(source)
    result_df = compute_mutation_burden(
        read_table(spark, tables.folder, "variant_calls"), large_sample_rows=12
    )
    assert_same_rows(
        collect_tuples(result_df),
        collect_tuples(tables.sql(cohort_sql.SAMPLE_MUTATION_BURDEN)),
    )


def test_mutation_clusters_are_merged_across_position_bins(spark, tmp_path):
    runs = {
        "across": range(2**20 - 3000, 2**20 + 3000, 1000),
        "just_across": range(2**20 - 2001, 2**20 + 3000, 1000),
        "broken": [
            *range(2**20 - 3001, 2**20, 1000),
            *range(2**20 + 1000, 2**20 + 4000, 1000),
        ],
        "very_long": range(-(2**20), 2**21 + 5000, 997),
    }
    rows = [
        make_variant_call("p_T", position, chromosome=name)
        for name, positions in runs.items()
        for position in positions
    ]
    tables = write_tables(tmp_path, variant_calls=rows)
    actual = collect_tuples(cohort.clustered_mutations(spark, tables.folder))
    assert len(actual) == 3
    assert_same_rows(actual, collect_tuples(tables.sql(cohort_sql.CLUSTERED_MUTATIONS)))


@pytest.mark.parametrize(
    ("prepare", "is_split"), [(frames.lookup_side, True), (lambda df: df, False)]
)
def test_aqe_skew_join_with_aggregate_requires_lookup_side(
    spark, capsys, prepare, is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(100_000).withColumn(
        "key", when(col("id") % 10 == 0, col("id")).otherwise(1)
    )
    joined_df = df.join(prepare(df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 100_000
    joined_df.explain()
    assert ("skew=true" in capsys.readouterr().out) == is_split
