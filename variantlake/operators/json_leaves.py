"""Extract all leaf values from a DataFrame's JSON documents, regardless of their depth and size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    isnull,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import VariantType

from variantlake.functions.json_shapes import flatten_json, parse_strict
from variantlake.functions.json_tokens import leaf_tokens
from variantlake.operators.frames import evaluate_once

# Spark's VARIANT type supports 1,000 nesting levels. Documents up to this length cannot exceed its depth or size limit.
_MAX_SAFE_BYTES = 1900


def with_leaves(df: DataFrame, json_col: str) -> DataFrame:
    """Replace a JSON column with its `leaves`, as returned by `flatten_json`.

    A long document that Spark cannot parse gets a second row from a slower fallback parser that has no limits.
    """
    parsed = evaluate_once(df, leaves=flatten_json(json_col)).drop(json_col)
    rejected = df.where(
        when(
            octet_length(json_col) > _MAX_SAFE_BYTES,
            isnull(parse_strict(json_col, VariantType())),
        )
    )
    if rejected.isEmpty():
        return parsed

    def parse_leaf(leaf: Column) -> Column:
        return struct(
            leaf["path"].alias("path"), try_parse_json(leaf["token"]).alias("value")
        )

    tokenized = evaluate_once(
        rejected, leaves=leaf_tokens(make_valid_utf8(json_col))
    ).drop(json_col)
    return parsed.union(tokenized.withColumn("leaves", transform("leaves", parse_leaf)))
