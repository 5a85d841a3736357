import random
from collections import Counter
from itertools import combinations
from urllib.parse import urlsplit

import pytest
from pyspark.ml.fpm import FPGrowth

from tests.llm.support import (
    frame,
    sort_rows,
    make_text,
    read_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)
from variantlake.llm import jobs
from variantlake.llm.urls import (
    MiningConfig,
    Rule,
    classify_urls,
    mine_item_rules,
    mine_rules,
)

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"


def make_labelled_urls(domains):
    """Generate synthetic URLs, labelled blocked if the host has both `free` and `bets`, or the path has `pills`."""
    patterns = [("free-bets", "a", True), ("law-news", "pills", True)]
    patterns += [("free-news", "a", False), ("law-bets", "a", False)]
    return [
        (f"http://{host}.{domain}.test/{path}", blocked)
        for domain in domains
        for host, path, blocked in patterns
    ]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (None, "", "", None),
        ("example.com/en/", "", "", None),
        ("http://EXAMPLE.com/en/A?x=/y#z", "example.com", "/en/A", "example.com/en/"),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        ("x://É.net?u=http://b.com/", "É.net", "", None),
        ("://net/es/\nx", "net", "/es/\nx", "net/es/"),
    ]
    rows = [(page_id, case[0]) for page_id, case in enumerate(cases)]
    pages_df = with_conflicting_columns(
        frame(spark, [*rows, rows[2], (None, "http://com/")], PAGES)
    )
    block_rules = {"example.com/en/", "net/es/"}
    expected = [
        (page_id, *case[1:], "block" if case[3] in block_rules else "allow")
        for page_id, case in enumerate(cases)
    ]
    classified_df = classify_urls(pages_df, jobs.URL_RULES).drop(
        "mined_rule", "confidence"
    )
    assert collect_sorted_tuples(classified_df) == sort_rows(
        [*expected, (None, "com", "/", "com/", "allow")]
    )


def test_mining_finds_only_minimal_high_confidence_itemsets(spark):
    rows = [*make_labelled_urls(words(30, 1)), (None, True), ("http://a.test/", None)]
    rules_df = mine_rules(frame(spark, rows + rows[:1] * 50, LABELLED))
    assert collect_sorted_tuples(
        rules_df.select("tokens", "confidence", "support")
    ) == [
        (["host:bets", "host:free"], 1.0, 0.25),
        (["host:law", "host:news"], 1.0, 0.25),
        (["path:pills"], 1.0, 0.25),
    ]


def test_mined_rules_classify_unseen_urls_but_explicit_rules_take_precedence(spark):
    unseen_urls = [*make_labelled_urls(words(10, 2)), ("http://free-bets.com/", False)]
    unseen_urls.append((f"http://x.org/{make_text(5000, 3)} pills", True))
    pages_df = frame(
        spark, [(page_id, url) for page_id, (url, _) in enumerate(unseen_urls)], PAGES
    )
    classified_df = classify_urls(
        pages_df,
        jobs.URL_RULES,
        frame(spark, make_labelled_urls(words(30, 1)), LABELLED),
    )
    expected = [
        (page_id, "block" if blocked else "allow")
        for page_id, (_, blocked) in enumerate(unseen_urls)
    ]
    assert collect_sorted_tuples(
        classified_df.select("page_id", "verdict")
    ) == sort_rows(expected)


def test_without_labels_blocks_url_variants_but_not_other_sites(spark):
    verdicts = {
        "com/en": "block",
        "com/de": "allow",
        "net/es": "block",
        "net/de": "allow",
        "org/en": "allow",
    }
    cases = [
        (f"http://{subdomain}.example.{tld_path}/1", verdict)
        for subdomain in words(40, 1)
        for tld_path, verdict in verdicts.items()
    ]
    cases += [
        (url, "block")
        for url in (
            "http://example.com:80/en/1",
            "http://example.com./en/",
            "http://a.net/ES/1",
        )
    ]
    classified_df = classify_urls(
        frame(spark, [(page_id, url) for page_id, (url, _) in enumerate(cases)], PAGES),
        jobs.URL_RULES,
    )
    assert collect_sorted_tuples(
        classified_df.select("page_id", "verdict")
    ) == sort_rows(enumerate(verdict for _, verdict in cases))


def test_mining_handles_urls_sharing_hundreds_of_tokens(spark):
    rows = [(f"http://x.test/{'/'.join(words(300, 1))}/{i}", True) for i in range(20)]
    tokens = {"host:x", "host:test", *(f"path:{word}" for word in words(300, 1))}
    expected = [([token], 1.0, 1.0, token) for token in tokens]
    assert collect_sorted_tuples(mine_rules(frame(spark, rows, LABELLED))) == sort_rows(
        expected
    )


def test_mines_host_and_path_rule_despite_long_query_string(spark):
    urls = [f"http://x.example.com/en/{i}?a=1&b=2&c=3&d=4&e=5" for i in range(20)]
    urls += [
        f"http://x.example.{tld_path}/{i}"
        for tld_path in ("com/de", "org/en")
        for i in range(20)
    ]
    classified_df = classify_urls(
        frame(spark, enumerate(["http://x.example.com:80/en/1", *urls]), PAGES),
        jobs.URL_RULES,
    )
    verdict_df = classified_df.where("page_id = 0").select(
        "verdict", "mined_rule", "confidence"
    )
    assert collect_sorted_tuples(verdict_df) == [("block", "host:com path:en", 20 / 21)]


def test_mining_emits_rules_for_each_co_occurring_token(spark):
    left, right = ([f"{prefix}{i}" for i in range(30)] for prefix in "lr")
    patterns = [(left + right, True), (left, False), (right, False)]
    rows = [
        (f"http://x.test/{'/'.join(segments)}#{i}", blocked)
        for segments, blocked in patterns
        for i in range(5)
    ]
    expected = [
        (
            [f"path:{left_token}", f"path:{right_token}"],
            1.0,
            1 / 3,
            f"path:{left_token}",
        )
        for left_token in left
        for right_token in right
    ]
    assert collect_sorted_tuples(mine_rules(frame(spark, rows, LABELLED))) == sort_rows(
        expected
    )


def test_long_templates_yield_one_rule_without_combinatorial_explosion(spark):
    templates = ["/".join(f"{prefix}{i:03}" for i in range(200)) for prefix in "abcd"]
    patterns = [
        (templates, True),
        *((subset, False) for subset in combinations(templates, 3)),
    ]
    rows = [
        (f"http://x.test/{'/'.join(segments)}#{i}", blocked)
        for segments, blocked in patterns
        for i in range(5)
    ]
    labelled_df = frame(spark, rows, LABELLED)
    items = [f"path:{prefix}000" for prefix in "abcd"]
    assert collect_sorted_tuples(mine_item_rules(labelled_df).rules) == [
        (items, 1.0, 0.2, items[0])
    ]
    paths = ["a007/a150/b001/c199/d042", "a007/a150/b001/c199", "/".join(templates)]
    pages_df = frame(spark, enumerate(f"http://y.test/{path}" for path in paths), PAGES)
    assert collect_sorted_tuples(
        classify_urls(pages_df, [], labelled_df).select(
            "page_id", "verdict", "mined_rule"
        )
    ) == [
        (0, "block", "path:a150 path:b001 path:c199 path:d042"),
        (1, "allow", None),
        (2, "block", "path:a199 path:b199 path:c199 path:d199"),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"fp_growth_items": 13}, {"fp_growth_items": 5}]
)
def test_mining_long_urls_matches_brute_force_and_uses_fp_growth(
    spark, monkeypatch, options
):
    original_fit, basket_counts = FPGrowth.fit, []
    monkeypatch.setattr(
        FPGrowth,
        "fit",
        lambda estimator, baskets_df: basket_counts.append(baskets_df.count())
        or original_fit(estimator, baskets_df),
    )
    rng = random.Random(0)
    rows = []
    total_counts = Counter()
    blocked_counts = Counter()
    for i in range(120):
        tokens = sorted(rng.sample("abcdefghijklm", rng.randint(3, 12)))
        is_blocked = rng.random() < (0.85 if {"a", "b"} <= set(tokens) else 0.4)
        rows.append((f"http://x.test/{'/'.join(tokens)}#{i}", is_blocked))
        itemsets = [
            frozenset(itemset)
            for size in range(len(tokens))
            for itemset in combinations(tokens, size + 1)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    minimal_rules = []
    for itemset in sorted(blocked_counts, key=len):
        if (
            blocked_counts[itemset] >= 3
            and blocked_counts[itemset] / total_counts[itemset] >= 0.9
            and not any(rule < itemset for rule in minimal_rules)
        ):
            minimal_rules.append(itemset)
    expected = [
        (
            [f"path:{token}" for token in sorted(rule)],
            blocked_counts[rule] / total_counts[rule],
            blocked_counts[rule] / len(rows),
        )
        for rule in minimal_rules
    ]
    assert len(set(map(len, minimal_rules))) >= 3
    assert collect_sorted_tuples(
        mine_rules(frame(spark, rows, LABELLED), MiningConfig(**options)).drop("key")
    ) == sort_rows(expected)
    assert basket_counts[0] >= len(rows)


def test_rule_selection_matches_brute_force_and_breaks_ties(spark):
    rng = random.Random(1)
    labelled_df = frame(spark, make_labelled_urls(words(30, 1)), LABELLED)
    mined_rules = [
        (row.confidence, row.support, row.tokens)
        for row in mine_rules(labelled_df).collect()
    ]
    hosts = [
        rng.sample(["free", "bets", "law", "news", "pills"], rng.randint(1, 5))
        for _ in range(150)
    ]
    pages = [(-1, "http://a.org/x")]
    expected = [(-1, "allow", None)]
    for page_id, host_parts in enumerate(hosts):
        path = rng.choice(["pills", "free", "a"])
        url_tokens = {*(f"host:{part}" for part in host_parts), f"path:{path}"}
        best_rule = max(
            (rule for rule in mined_rules if set(rule[2]) <= url_tokens), default=None
        )
        pages.append((page_id, f"http://{'.'.join(host_parts)}.test/{path}"))
        expected.append(
            (
                page_id,
                *(("block", " ".join(best_rule[2])) if best_rule else ("allow", None)),
            )
        )
    tied_rules = [Rule("allow", "a.org", "/"), Rule("block", "a.org", "/")]
    classified_df = classify_urls(frame(spark, pages, PAGES), tied_rules, labelled_df)
    assert collect_sorted_tuples(
        classified_df.select("page_id", "verdict", "mined_rule")
    ) == sort_rows(expected)


def test_classify_urls_handles_empty_input_and_empty_rules(spark):
    assert (
        collect_sorted_tuples(classify_urls(frame(spark, [], PAGES), jobs.URL_RULES))
        == []
    )
    assert collect_sorted_tuples(
        classify_urls(frame(spark, [(1, "a://b/c")], PAGES), [])
    ) == [(1, "b", "/c", None, "allow", None, None)]


def test_url_verdicts_job_matches_brute_force(spark, sample_dir):
    url_by_id = dict(read_rows(sample_dir, "pages", "page_id", "url"))
    classified_rows = jobs.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in classified_rows) == sorted(url_by_id)
    for row in classified_rows:
        _, host, path, *_ = urlsplit(url_by_id[row.page_id])
        host_rules = [
            rule for rule in jobs.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        best_rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        expected = (
            (best_rule.host + best_rule.path, best_rule.verdict)
            if best_rule
            else (None, "block" if row.mined_rule else "allow")
        )
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *expected)
