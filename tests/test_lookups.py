import pytest
from pyspark.sql.functions import col, count, count_if

from tests.support import assert_same_rows, collect_tuples
from variantlake.operators.lookups import LOOKUP_BYTES_SETTING, Lookup, Sieve

FACT_ROWS = [(i % 400, "ab"[i % 2], f"text {i}") for i in range(600)]
FACT_ROWS += [(7, "b", "hot")] * 300 + [
    (None, "a", "no id"),
    (None, None, None),
    (3, None, "no kind"),
]
LOOKUP_ROWS = [(i, "ab"[i % 2], -i) for i in range(0, 2100, 7)] + [
    (7, "b", 0),
    (None, "a", 1),
]
# (broadcast limit in bytes, whether a Sieve pre-filter is built). In order: the table fits in a broadcast,
# the filter is sparse, the filter is dense, and the filter would be too small to be useful.
BROADCAST_LIMIT_CASES = [(1 << 20, False), (5000, True), (250, True), (0, False)]


def make_session_with_limit(spark, limit):
    session = spark.newSession()
    session.conf.set(LOOKUP_BYTES_SETTING, str(limit))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def brute_force_join(how):
    for row in FACT_ROWS:
        matches = [
            (*row, value) for *key, value in LOOKUP_ROWS if tuple(key) == row[:2]
        ]
        yield from {
            "inner": matches,
            "left": matches or [(*row, None)],
            "left_semi": [row] * bool(matches),
            "left_anti": [row] * (not matches),
        }[how]


@pytest.mark.parametrize(("limit", "has_sieve"), BROADCAST_LIMIT_CASES)
def test_all_join_types_match_brute_force_at_each_broadcast_limit(
    spark, limit, has_sieve
):
    session = make_session_with_limit(spark, limit)
    fact_df = session.createDataFrame(FACT_ROWS, "id long, _block string, _wide string")
    lookup = Lookup.of(
        session.createDataFrame(LOOKUP_ROWS, "id long, kind string, value long"),
        ["id", "kind"],
        40,
    )
    assert (lookup.sieve is not None) == has_sieve
    for how in "inner", "left", "left_semi", "left_anti":
        joined_df = lookup.join(fact_df, how, kind=col("_block"))
        assert joined_df.columns[:3] == fact_df.columns
        assert_same_rows(collect_tuples(joined_df), list(brute_force_join(how)))


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(200_000)
    candidates_df, rejected_df = Sieve.of(ids_df.where("id % 10 = 0"), 500).split(
        ids_df, ["id"]
    )
    n_candidates, n_true_positives = candidates_df.agg(
        count("*"), count_if(col("id") % 10 == 0)
    ).first()
    assert (
        n_true_positives == 20_000
        and n_candidates < 21_800
        and rejected_df.count() == 200_000 - n_candidates
    )


@pytest.mark.parametrize("limit", [-1, 1 << 20])
def test_join_handles_empty_input_on_either_side(spark, limit):
    session = make_session_with_limit(spark, limit)
    assert collect_tuples(
        Lookup.of(session.range(0), ["id"], 8).join(session.range(1), "left_anti")
    ) == [(0,)]
    assert (
        collect_tuples(
            Lookup.of(session.range(5), ["id"], 8).join(session.range(0), "left")
        )
        == []
    )


def test_join_rejects_key_and_join_types_unsafe_for_prefilter(spark):
    lookup = Lookup.of(spark.range(5), ["id"], 8)
    with pytest.raises(TypeError):
        lookup.join(spark.range(5), id=col("id").cast("int"))
    with pytest.raises(ValueError):
        lookup.join(spark.range(5), "full")
