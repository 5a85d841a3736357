"""General DataFrame operations that stay parallel under key skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
)

from variantlake.functions.text import ColumnOrName
from variantlake.sources.scratch import stage_with_metrics

BROADCAST_BYTES = 32 << 20
TASK_ROWS_SETTING = "spark.variantlake.taskRows"
_DEFAULT_TASK_ROWS = 250_000
# Split a key's rows well below the per-task row target, since several keys may hash to the same partition.
PARTS_PER_TASK = 8


def evaluate_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as a parsed document, so that each is evaluated exactly once per row.

    The optimiser inlines a regular column's expression into every downstream filter that references
    it, but can't inline the output of a generator.
    """
    columns_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    return frame.select("*", inline(array(columns_struct)))


def lookup_side(aggregate: DataFrame) -> DataFrame:
    """Prepare a one-row-per-key aggregate for a join with a skewed DataFrame.

    Spark splits a skewed partition across tasks only if both sides of the join come directly from a
    shuffle. It would reuse the aggregate's partitioning, so this hides that partitioning to force a shuffle.
    Staged tables don't need this.
    """
    return aggregate.select(inline(array(struct(*aggregate.columns))))


def stage_lookup(
    frame: DataFrame, row_bytes: Column | int, limit: int = BROADCAST_BYTES
) -> DataFrame:
    """Stage the narrow side of a join with wide rows, and broadcast it if it totals at most `limit` bytes."""
    staged, metrics = stage_with_metrics(frame, size=F.sum(lit(row_bytes)))
    return broadcast(staged) if (metrics["size"] or 0) <= limit else staged


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the user-configured shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_key(frame: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition by key across all cores, for rows that cost far more to process than their size suggests."""
    return frame.repartition(get_parallelism(frame.sparkSession), *key_cols)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count for tasks that buffer all their rows, such as for sorting or deduplication."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def repartition_by_row_count(
    frame: DataFrame, n_rows: int, *key_cols: ColumnOrName
) -> DataFrame:
    """Repartition about `n_rows` rows by key, into enough partitions to meet the `get_rows_per_task` target.

    Spark sizes tasks by compressed bytes, and narrow rows take many times that in memory.
    """
    spark = frame.sparkSession
    return frame.repartition(
        max(
            math.ceil(n_rows / get_rows_per_task(spark)),
            spark.sparkContext.defaultParallelism,
        ),
        *key_cols,
    )


def first_per_key(
    frame: DataFrame, key_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, ordered by `order_cols`. Each task shuffles only one row per key."""
    return _select_one_per_key(frame, key_cols, order_cols, min_by)


def last_per_key(
    frame: DataFrame, key_cols: Sequence[str], order_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key, ordered by `order_cols`. Each task shuffles only one row per key."""
    return _select_one_per_key(frame, key_cols, order_cols, max_by)


def _select_one_per_key(
    frame: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in frame.columns if name not in key_cols]
    return (
        frame.groupBy(*key_cols)
        .agg(agg_func(struct(*value_cols), struct(*order_cols)).alias("_row"))
        .select(*key_cols, "_row.*")
    )


def with_lag(
    frame: DataFrame,
    output_col: str,
    key_cols: Sequence[str],
    order_col: str,
    block: Column,
) -> DataFrame:
    """Add the previous row's `order_col` value within each key, without sorting a whole key in one task.

    `block` splits `order_col` into ranges and must be non-decreasing in it. One window runs within
    each block, and another over the blocks' last values. `frame` is read twice.
    """
    with_block = frame.withColumn("_block", block)
    block_ends = with_block.groupBy(*key_cols, "_block").agg(
        F.max(order_col).alias("_end")
    )
    previous_ends = block_ends.withColumn(
        "_end", lag("_end").over(Window.partitionBy(*key_cols).orderBy("_block"))
    )
    lag_in_block = lag(order_col).over(
        Window.partitionBy(*key_cols, "_block").orderBy(order_col)
    )
    return with_block.join(previous_ends, [*key_cols, "_block"]).select(
        *frame.columns, coalesce(lag_in_block, "_end").alias(output_col)
    )


def with_running_aggregates(
    frame: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
    agg_func: Callable[[str], Column],
    merge_func: Callable[[Column, Column], Column],
    **source_cols: str,
) -> DataFrame:
    """Add running aggregates of `source_cols` over all preceding rows with the same key (null for the first row).

    `agg_func` is an aggregate such as a sum, and `merge_func` combines two of its partial results. As in `with_lag`,
    a key's rows are windowed one `block` at a time, and `frame` is read twice.
    """
    with_block = frame.withColumn("_block", block)
    preceding_rows = (Window.unboundedPreceding, -1)
    in_block_window = (
        Window.partitionBy(*key_cols, "_block")
        .orderBy(*order_cols)
        .rowsBetween(*preceding_rows)
    )
    cross_block_window = (
        Window.partitionBy(*key_cols).orderBy("_block").rowsBetween(*preceding_rows)
    )
    block_totals = with_block.groupBy(*key_cols, "_block").agg(
        *(agg_func(source).alias(name) for name, source in source_cols.items())
    )
    prefix_totals = block_totals.select(
        *key_cols,
        "_block",
        *(
            agg_func(name).over(cross_block_window).alias(f"_{name}")
            for name in source_cols
        ),
    )
    partials = with_block.withColumns(
        {
            name: agg_func(source).over(in_block_window)
            for name, source in source_cols.items()
        }
    )
    merged_cols = (
        coalesce(merge_func(col(name), col(f"_{name}")), name, f"_{name}").alias(name)
        for name in source_cols
    )
    return partials.join(prefix_totals, [*key_cols, "_block"]).select(
        *frame.columns, *merged_cols
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    rows_per_salt: int = 200,
) -> DataFrame:
    """Perform a many-to-many inner join, salting the hot keys. `left` is read twice.

    Spark splits a partition only if its input is large, but here a small input can produce a large
    output. A hot key's left rows are therefore salted by `salt_by`, and its right rows are replicated per salt.
    """
    join_keys = list(join_keys)
    salt_counts = left.groupBy(*join_keys).agg(
        ceil(count("*") / rows_per_salt).cast("int").alias("_salts")
    )
    hot_keys, metrics = stage_with_metrics(
        salt_counts.where(col("_salts") > 1), keys=count("*")
    )
    if not metrics["keys"]:
        return left.join(right, join_keys)
    n_salts = coalesce("_salts", lit(1))
    row_salt = pmod(F.hash(salt_by), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_left = left.join(hot_keys, join_keys, "left").select(
        *left.columns, row_salt.alias("_salt")
    )
    replicated_right = right.join(hot_keys, join_keys, "left").select(
        *right.columns, all_salts.alias("_salt")
    )
    return (
        repartition_by_key(salted_left, *join_keys, "_salt")
        .join(replicated_right.hint("merge"), [*join_keys, "_salt"])
        .drop("_salt")
    )
