"""Tests that local IDs are detected as substrings of any outgoing text and that only leak-free items are sent."""

import random
from collections import Counter
from itertools import cycle

import pytest

from tests.brute_force.formats import sha
from tests.builders import (
    at,
    make_concept,
    make_dependent_resource,
    maf,
    patient,
    make_linkage_reply,
    site,
    stored,
)
from tests.support import (
    assert_same_rows,
    read_folder_files,
    collect_tuples,
    write_tables,
    read_output_table,
)
from variantlake.operators.substrings import count_substring_matches
from variantlake.plans.uploads import outgoing_leak_sweep

ROWS_SCHEMA = "site string, item int, places array<string>, values array<string>"


@pytest.mark.parametrize("patterns_per_sieve", [100, 10_000])
def test_substring_counts_match_brute_force(spark, capsys, patterns_per_sieve):
    rng = random.Random(1)

    def make_text(length_limit):
        return "".join(rng.choices("aAé\0", k=rng.randrange(length_limit)))

    patterns = [(rng.choice("xy"), make_text(12)) for _ in range(300)] + [
        ("x", "b" * 300),
        ("x", None),
    ]
    rows = [
        (
            rng.choice("xyz"),
            n % 7,
            ["p", "q", "r"],
            [make_text(30) for _ in range(n % 4 * 3)],
        )
        for n in range(200)
    ]
    rows += [
        ("x", 8, ["p"], [None, "b" * 299, "c" * 600_000 + "b" * 400, "", "b" * 300]),
        ("y", 9, [], None),
    ]
    expected = Counter(
        (scope, item, location, pattern)
        for scope, item, locations, values in rows
        for location, value in zip(cycle(locations), values or [])
        for pattern_scope, pattern in set(patterns)
        if pattern_scope == scope and pattern and pattern in (value or "")
    )
    input_dfs = spark.createDataFrame(rows, ROWS_SCHEMA), spark.createDataFrame(
        patterns, "site string, pattern string"
    )
    result_df = count_substring_matches(*input_dfs, "site", patterns_per_sieve)
    assert_same_rows(
        collect_tuples(result_df), [(*key, count) for key, count in expected.items()]
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_item_containing_another_patients_id_is_quarantined(spark, tmp_path):
    resources = [
        patient("r", "P1"),
        patient("s", "P12"),
        make_dependent_resource("Condition", "c", "r", code=make_concept('like "P12"')),
    ]
    tables = write_tables(
        tmp_path,
        partner_sites=[site("a")],
        site_resources=[("a", *stored(resource)) for resource in resources],
        linkage_replies=[
            make_linkage_reply(1, "a", "P1", "X"),
            make_linkage_reply(2, "a", "P12", "Y"),
            make_linkage_reply(3, "a", 'q"7', None),
        ]
        + [
            make_linkage_reply(4, "b", "other", "Z"),
            make_linkage_reply(5, "a", " ", "W"),
        ],
        maf_uploads=[
            (1, "a", at(), maf("p1 other|P1_T|P1_N")),
            (2, "a", at(), maf(*['"aq""7q""7"|P1_T|P1_P1'] * 2)),
        ],
    )
    expected = [
        ("a", "Fhir", "P1", "Condition/c", "P1", 1),
        ("a", "Fhir", "P1", "Condition/c", "P12", 1),
        ("a", "Maf", "2", "Hugo_Symbol", 'q"7', 2),
        ("a", "Maf", "2", "Matched_Norm_Sample_Barcode", "P1", 2),
    ]
    assert_same_rows(
        collect_tuples(outgoing_leak_sweep(spark, tables.folder, tmp_path)), expected
    )
    assert_same_rows(
        read_output_table(spark, tmp_path, "site/held_back_items"),
        [("a", "Fhir", "P1", 2), ("a", "Maf", "2", 2)],
    )
    (bundle,), maf_id = read_output_table(spark, tmp_path, "outgoing/bundles"), sha(
        maf("p1 other|X_T|X_N")
    )
    assert '"value":"Y"' in bundle.bundle_json
    assert read_folder_files(tmp_path / "outgoing/files").keys() == {
        f"a/{maf_id}.maf.zstd",
        f"a/meta/{maf_id}.json",
    }
