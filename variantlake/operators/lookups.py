"""Join wide rows, such as whole texts or files, with a narrow lookup table that matches only some of them.

A lookup table within `spark.variantlake.lookupBytes` is broadcast. Above that limit, Spark would shuffle
every wide row, so the join keys are broadcast instead as a blocked Bloom filter (`Sieve`), which has the
same size limit and uses about three bytes per key. Only rows that pass the filter are shuffled for the
exact join. A saturated filter has more false positives, but never changes the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from variantlake.operators.frames import BROADCAST_BYTES, evaluate_once
from variantlake.sources.scratch import stage, stage_with_metrics

LOOKUP_BYTES_SETTING = "spark.variantlake.lookupBytes"

# A key sets one bit in each 64-bit word of its block.
_WORD_COLUMNS = [f"_word{i}" for i in range(8)]
_KEYS_PER_BLOCK = 40
# Size of one block in a broadcast hash table.
_BLOCK_BYTES = 112
# Above this many keys, a block filters out under a quarter of non-matching rows, so it isn't worth probing.
_SATURATED_BLOCK_THRESHOLD = 215


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter with `n_blocks` blocks, stored as a DataFrame of the non-empty ones."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: DataFrame, n_blocks: int) -> "Sieve":
        """Eagerly build a Bloom filter from the rows of `keys`."""
        # A block's keys are spread across partitions, so map-side aggregation would gain nothing.
        hashed = (
            keys.withColumns(_place(keys.columns, n_blocks))
            .select("_block", "_bits")
            .repartition("_block")
        )
        words = (
            bit_or(_bit_mask(i)).alias(name) for i, name in enumerate(_WORD_COLUMNS)
        )
        return cls(stage(hashed.groupBy("_block").agg(*words)), n_blocks)

    def flag(self, df: DataFrame, key: Sequence[str], flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether the Bloom filter might contain each row's key."""
        probed = df.withColumns(_place(key, self.n_blocks)).join(
            broadcast(self.blocks), "_block", "left"
        )
        bit_checks = (
            col(name).bitwiseAND(_bit_mask(i)) != 0
            for i, name in enumerate(_WORD_COLUMNS)
        )
        return probed.select(
            *df.columns, reduce(and_, bit_checks).eqNullSafe(True).alias(flag_column)
        )

    def split(self, df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        flagged = self.flag(df, key, "_passes")
        might_match = col("_passes")
        return flagged.where(might_match).select(*df.columns), flagged.where(
            ~might_match
        ).select(*df.columns)


def bloom_filter_block_count(spark: SparkSession, n_keys: int) -> int:
    """Return the number of Bloom filter blocks for `n_keys` keys, capped to fit within `lookupBytes`."""
    return max(
        1,
        min(
            math.ceil(n_keys / _KEYS_PER_BLOCK),
            _get_lookup_bytes(spark) // _BLOCK_BYTES,
        ),
    )


def _get_lookup_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(LOOKUP_BYTES_SETTING, None) or BROADCAST_BYTES)


def _place(key: Sequence[str], n_blocks: int) -> dict[str, Column]:
    return {
        "_block": pmod(xxhash64(*key), lit(n_blocks)),
        "_bits": xxhash64(lit(1), *key),
    }


def _bit_mask(word_index: int) -> Column:
    position = shiftright("_bits", 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", F.expr("1L"), position)


@dataclass(frozen=True)
class Lookup:
    """A staged lookup table with join key `key`. Its `rows` have a broadcast hint if they are small enough."""

    rows: DataFrame
    key: Sequence[str]
    sieve: Sieve | None = None

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], row_bytes: Column | int) -> "Lookup":
        """Eagerly stage `df` as a lookup. Duplicate keys are allowed; `row_bytes` is the in-memory size of a row."""
        staged, metrics = stage_with_metrics(
            df, count=count("*"), size=F.sum(lit(row_bytes))
        )
        if (metrics["size"] or 0) <= _get_lookup_bytes(df.sparkSession):
            return cls(broadcast(staged), key)
        n_blocks = bloom_filter_block_count(df.sparkSession, metrics["count"])
        if metrics["count"] > n_blocks * _SATURATED_BLOCK_THRESHOLD:
            return cls(staged, key)
        return cls(staged, key, Sieve.of(staged.select(*key), n_blocks))

    def join(
        self, wide_df: DataFrame, how: str = "inner", **key_exprs: Column
    ) -> DataFrame:
        """Join `wide_df` with the lookup using null-safe equality: `inner`, `left`, `left_semi` or `left_anti`.

        Each join key is the column of that name in `wide_df`, or an expression given in `key_exprs`, and must
        match the lookup's data type. The result has all columns of `wide_df`, regardless of name, plus the
        lookup's non-key columns for an inner or left join. A left or anti join may scan `wide_df` twice.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup has no {how} join")
        join_keys = {
            f"_key_{name}": key_exprs.get(name, col(name)) for name in self.key
        }
        packed = wide_df.select(
            struct("*").alias("_wide"),
            *(expr.alias(name) for name, expr in join_keys.items()),
        )
        if any(
            packed.schema[lhs].dataType != self.rows.schema[rhs].dataType
            for lhs, rhs in zip(join_keys, self.key)
        ):
            raise TypeError("keys of different types have different hashes")
        unmatched = None
        if self.sieve:
            packed = evaluate_once(packed, _key=struct(*join_keys)).select(
                "_wide", "_key.*"
            )
            packed, unmatched = self.sieve.split(packed, list(join_keys))
        joined = packed.join(
            self.rows,
            [col(lhs).eqNullSafe(col(rhs)) for lhs, rhs in zip(join_keys, self.key)],
            how,
        )
        if unmatched is not None and how in ("left", "left_anti"):
            joined = joined.unionByName(unmatched, allowMissingColumns=True)
        return joined.select(
            "_wide.*", *joined.drop("_wide", *join_keys, *self.key).columns
        )
