"""Tests for strict JSON parsing: the entire input must be exactly one JSON value."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, get, inline, isnotnull, lit, size

from tests.builders import at, make_linkage_reply
from tests.support import to_arrow_table, assert_same_rows, collect_tuples, write_tables
from variantlake.functions.fhir import BUNDLE_SCHEMA, parse_bundle_resources
from variantlake.functions.json_shapes import (
    INTEGER,
    flatten_json,
    list_of,
    parse_strict,
    parse_outer,
    record,
)
from variantlake.functions.json_tokens import iter_leaf_tokens
from variantlake.functions.text import let
from variantlake.operators.messages import explode_task_items
from variantlake.plans import central_store, site_store

TRAILING_GARBAGE = ["x", ",", "}", "]", "}}", " 1", ',"x":1', ',"value":%s', ",%s"]
TRAILING_GARBAGE += ['},"x":{"y":1', '}} {"x":{"y":1', ',"end":true}']


@pytest.mark.parametrize(
    ("text", "shape"), [('{"a":1}', record(a=INTEGER)), ("[1]", list_of(INTEGER))]
)
def test_only_whitespace_may_follow_json_value(spark, text, shape):
    inputs = [
        f" {text}\n",
        "",
        text[:-1],
        *(text + suffix.replace("%s", text) for suffix in TRAILING_GARBAGE),
    ]
    df = spark.createDataFrame([(value,) for value in inputs], "text string")
    assert collect_tuples(df.where(isnotnull(parse_strict("text", shape)))) == [
        (inputs[0],)
    ]
    assert collect_tuples(df.where(size(flatten_json("text")) > 0)) == [(inputs[0],)]


def test_flatten_json_finds_deeply_nested_leaves(spark):
    text = (
        '{"n":null,"e":{},"l":[[1,true],{"s":"[x]"}],"d":'
        + '{"d":[' * 150
        + '"deep"'
        + "]}" * 150
        + "}"
    )
    leaves_df = (
        spark.range(1)
        .select(inline(flatten_json(lit(text))))
        .withColumn("value", col("value").cast("string"))
    )
    assert sorted(collect_tuples(leaves_df)) == [
        (".".join("d" * 151), "deep"),
        ("l", "1"),
        ("l", "true"),
        ("l.s", "[x]"),
    ]


def test_resources_exceeding_parser_depth_limit_are_audited_and_counted(
    spark, tmp_path
):
    text = (
        '{"id":"P1","n":null,"d":'
        + '{"d":[' * 1100
        + '"x_P\\u0031",1'
        + "]}" * 1100
        + "}"
    )
    resources = [("Patient", "whole", at(), text), ("Patient", "cut", at(), text[:-1])]
    tables = write_tables(
        tmp_path,
        central_resources=resources,
        site_resources=[("a", *row) for row in resources],
        linkage_replies=[make_linkage_reply(1, "a", "P1", "X")],
    )
    deep_path = ".".join("d" * 1101)
    leaks_df = central_store.central_leak_audit(spark, tables.folder)
    assert_same_rows(
        collect_tuples(leaks_df.select("resource_id", "path")),
        [("whole", "id"), ("whole", deep_path)],
    )
    field_counts_df = site_store.fhir_field_census(spark, tables.folder).select(
        "path", "resource_count", "value_count"
    )
    assert_same_rows(collect_tuples(field_counts_df), [("id", 1, 1), (deep_path, 1, 2)])


def make_nested_bundle(depth, innermost='"]}\\"["'):
    """Build a synthetic transaction bundle whose Patient has two fields nested `depth` levels deep."""
    pairs, remainder = divmod(depth, 2)
    nested = (
        '{"extension":[' * pairs
        + "[" * remainder
        + innermost
        + "]" * remainder
        + "]}" * pairs
    )
    patient = f'{{"a":{nested},"resourceType":"Patient","id":"p","b":{nested},"identifier":[{{"value":"[P1"}}]}}'
    entry = f'{{"resource":{patient},"request":{{"method":"PUT","url":"Patient/p"}}}}'
    return f' {{"resourceType":"Bundle","type":"transaction","entry":[{entry}]}} '


def test_deeply_nested_bundles_are_parsed_unless_malformed(spark):
    exchange_json = '{"resourceType":"Patient","id":"p","identifier":[{"value":"[P1"}]}'
    cases = [
        (make_nested_bundle(depth), exchange_json)
        for depth in (0, 496, 497, *range(994, 1004), 20_000)
    ]
    malformed = [
        make_nested_bundle(3000, "1 2"),
        make_nested_bundle(3000, "{]"),
        make_nested_bundle(3000)[:-2],
        make_nested_bundle(3000) + "}",
    ]
    cases += [
        (text, None)
        for text in (*malformed, json.dumps(make_nested_bundle(0)), "", None)
    ]
    df = spark.createDataFrame(
        [(i, text) for i, (text, _) in enumerate(cases)], "number long, text string"
    )
    parsed_bundle = let(
        parse_outer("text", BUNDLE_SCHEMA),
        lambda bundle: parse_bundle_resources(bundle, ["exchange_json"]),
    )
    result_df = df.select(
        "number", get(parsed_bundle["entries"], 0)["resource"]["exchange_json"]
    )
    assert_same_rows(
        collect_tuples(result_df),
        [(i, expected) for i, (_, expected) in enumerate(cases)],
    )


def test_task_with_deeply_nested_resource_is_accepted(spark):
    body = f'[{{"kind":"Fhir","bundle":{make_nested_bundle(3000)}}}]'
    tasks_df = spark.createDataFrame(
        to_arrow_table("broker_tasks", [(1, "task", "a.b.c", at(), at(), 60, body)])
    )
    assert collect_tuples(
        explode_task_items(tasks_df).select("refusal", "entry_count", "is_transaction")
    ) == [(None, 1, True)]


JSON_DOCUMENTS = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text(max_size=2),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=1), children, max_size=3),
)


@given(
    JSON_DOCUMENTS,
    st.integers(0, 12),
    st.integers(0, 1),
    st.sampled_from(["", *'{}[],:"0 ', '"a"']),
)
def test_tokenizer_accepts_same_inputs_as_json_loads(
    document, offset, removed_count, inserted_text
):
    def is_accepted_by(parser):
        try:
            parser(text[:offset] + inserted_text + text[offset + removed_count :])
        except ValueError:
            return False
        return True

    text = json.dumps(document)
    assert is_accepted_by(
        lambda mutated: list(iter_leaf_tokens(mutated))
    ) == is_accepted_by(json.loads)
