"""Per-key overlap joins and aggregations on closed integer intervals (columns `start` and `end`) of any length."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    when,
)

from variantlake.functions.text import coalesce_zero
from variantlake.operators.frames import lookup_side, repartition_by_row_count
from variantlake.sources.scratch import stage, stage_with_metrics, stage_partitioned

# A task sorts one block of 2 ** BLOCK_BITS positions at a time.
BLOCK_BITS = 20

# Bins are 64 positions wide, and each coarser level is 8 times wider.
_FINEST_BITS, _LEVEL_BITS = 6, 3
_PROPER = -1
# Sort order of event types at the same position: a query is evaluated after start events but before end events.
_STARTS, _ASKS, _ENDS = range(3)


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join overlapping rows with equal keys, once per pair. The right interval becomes other_start, other_end.

    This is an equi-join on bins. An interval's level is the finest with bins at least as wide as it is, and two
    intervals join at the level of the longer one. Each therefore covers at most two bins per level, regardless
    of length, and short intervals are never paired in a wide bin. The sides' other columns must have different names.
    """
    length_bits = length(F.bin(col("end") - col("start")))
    level = greatest(length_bits + pmod(-length_bits, _LEVEL_BITS), lit(_FINEST_BITS))

    def assign_bins(df: DataFrame, other_df: DataFrame, is_left: bool) -> DataFrame:
        def level_key(join_level: Column, on_left_level: bool) -> Column:
            return struct(
                join_level.alias("_level"), lit(on_left_level).alias("_on_left")
            )

        # There are at most twenty levels to collect. Intervals with equal levels join on the left side's level.
        other_levels = [lvl for lvl, in other_df.select(level).distinct().collect()]
        probes = (
            when(
                level < lvl if is_left else level <= lvl,
                level_key(lit(lvl), not is_left),
            )
            for lvl in other_levels
        )
        keyed = df.select(
            "*", inline(array_compact(array(level_key(level, is_left), *probes)))
        )
        return keyed.withColumn(
            "_bin", expr("explode(sequence(start >> _level, end >> _level))")
        )

    right_binned = assign_bins(right, left, False).withColumnsRenamed(
        {"start": "other_start", "end": "other_end"}
    )
    pairs = assign_bins(left, right, True).join(
        right_binned, [*keys, "_level", "_on_left", "_bin"]
    )
    pairs = pairs.where(
        "start <= other_end AND other_start <= end AND _bin = greatest(start, other_start) >> _level"
    )
    return pairs.drop("_level", "_on_left", "_bin")


def stage_spans(spans: DataFrame) -> DataFrame:
    """Stage intervals partitioned by `_is_point`, so points and the few longer intervals can be read separately."""
    return stage_partitioned(
        spans.withColumn("_is_point", col("start") == col("end")), "_is_point"
    )


def sum_overlap_weights(
    spans: DataFrame,
    derived_rows: Sequence[Column],
    weighted: DataFrame,
    keys: Sequence[str],
    max_length: int,
) -> DataFrame:
    """Add to distinct spans the sum of each weight over rows with row.start <= span.end and row.end >= span.start.

    The weights are the other columns of `weighted`. Every span must satisfy end - start <= `max_length`.
    Each span also contributes `derived_rows`: structs of start, end and the weights, computed from its columns.
    Pairs are never materialized: a total is the weight started by the span's end minus that ended before its start.

    Starts, ends and queries are sweep-line *events*, which a task sorts and sums block by block. A span is shuffled
    as one narrow row to each block that it has events in (usually one), and is expanded into events after the shuffle.

    A row of `weighted` may be a *gap* (end < start), which counts toward the spans that cover it.
    The subtraction is only valid for gaps that are no wider than the span, so gaps are indexed by width
    in a Fenwick tree, and each span sums the few nodes that hold those gaps.
    Both DataFrames are read several times, and `spans` must come from `stage_spans`.
    """
    start = col("start")
    end = col("end")
    event_pos = col("_at")
    event_type = col("_turn")
    weights = weighted.drop(*keys, "start", "end").columns
    block_key = [*keys, "_node", "_block"]
    null_weights = dict.fromkeys(weights, lit(None).cast("bigint"))

    def make_event(
        position: Column, kind: int, values: Column | dict[str, Column] = null_weights
    ) -> Column:
        sort_fields = position.alias("_at"), lit(kind).alias("_turn")
        return struct(*sort_fields, *(values[name].alias(name) for name in weights))

    def make_endpoints(row: Column) -> list[Column]:
        return [
            make_event(row["start"], _STARTS, row),
            make_event(row["end"], _ENDS, row),
        ]

    def get_block(position: Column) -> Column:
        return shiftright(position, BLOCK_BITS)

    query_events = [make_event(start, _ASKS), make_event(when(start < end, end), _ASKS)]
    span_cols = spans.drop("_is_point").columns
    probes, gaps = _build_probes_and_gaps(spans, weighted, keys, max_length)
    endpoints = (
        weighted.where(start <= end).withColumn("_node", lit(_PROPER)).unionByName(gaps)
    )
    endpoints = endpoints.select(
        *keys,
        "_node",
        explode(array(*make_endpoints(struct("start", "end", *weights)))).alias(
            "_mark"
        ),
    )
    rows = probes.unionByName(endpoints, allowMissingColumns=True)
    is_span = isnull("_mark")
    span_events = [
        *query_events,
        *(event for row in derived_rows for event in make_endpoints(row)),
    ]

    def map_events(func: Callable[[Column], Column]) -> Column:
        """Return an array of `func` applied to each of a row's events. In gap nodes, a span has only query events."""
        single, all_events, queries = (
            array(*map(func, group))
            for group in ([col("_mark")], span_events, query_events)
        )
        return (
            when(~is_span, single)
            .when(col("_node") == _PROPER, all_events)
            .otherwise(queries)
        )

    events = inline(map_events(lambda event: event))

    # Carry the start and end totals of all preceding blocks into each block as two events before its first position.
    sums = {
        (name, side): F.sum(when(event_type == side, col(name)))
        for name in weights
        for side in (_STARTS, _ENDS)
    }
    blocks = (
        rows.select(*keys, "_node", events)
        .where(isnotnull(event_pos))
        .withColumn("_block", get_block(event_pos))
    )
    totals = (total.alias(f"_{name}_{side}") for (name, side), total in sums.items())
    blocks, metrics = stage_with_metrics(
        blocks.groupBy(*block_key).agg(count("*").alias("_n"), *totals),
        marks=F.sum("_n"),
    )
    preceding_window = (
        Window.partitionBy(*keys, "_node")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.select(
        *block_key,
        *(
            F.sum(f"_{n}_{side}").over(preceding_window).alias(f"_{n}_{side}")
            for n, side in sums
        ),
    )
    carry_pos = shiftleft("_block", BLOCK_BITS) - 1
    carry_events = (
        make_event(carry_pos, side, {name: col(f"_{name}_{side}") for name in weights})
        for side in (_STARTS, _ENDS)
    )
    carry_events = blocks.select(
        *block_key, explode(array(*carry_events)).alias("_mark")
    )

    block_ids = array_distinct(
        map_events(lambda event: get_block(coalesce(event["_at"], start)))
    )
    partitioned = rows.withColumn("_block", explode(block_ids)).unionByName(
        carry_events, allowMissingColumns=True
    )
    partitioned = repartition_by_row_count(
        partitioned, metrics["marks"] or 0, *block_key
    )
    block_events = partitioned.select("*", events).where(
        ~is_span | (get_block(event_pos) == col("_block"))
    )

    running_window = (
        Window.partitionBy(*block_key)
        .orderBy(event_pos, event_type)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def partial_sum(name: str) -> Column:
        started = when(event_pos == end, sums[name, _STARTS].over(running_window))
        ended = when(event_pos == start, sums[name, _ENDS].over(running_window))
        return (coalesce_zero(started) - coalesce_zero(ended)).alias(name)

    partials = stage_spans(
        block_events.select(*span_cols, event_type, *map(partial_sum, weights))
        .where(event_type == _ASKS)
        .drop(event_type)
    )
    # Most spans are points, whose single query result is already the total and needs no aggregation.
    range_totals = (
        partials.where("NOT _is_point")
        .groupBy(*span_cols)
        .agg(*(F.sum(name).alias(name) for name in weights))
    )
    return range_totals.unionByName(partials.where("_is_point").drop("_is_point"))


def _build_probes_and_gaps(
    spans: DataFrame, weighted: DataFrame, keys: Sequence[str], max_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return one row per span and Fenwick `_node` it queries, and one per node of each gap that a span may cover."""
    start = col("start")
    end = col("end")
    cell_bits = max_length.bit_length()
    ranges = spans.where("NOT _is_point")
    shifts = range(cell_bits + 1)
    # The largest shift reduces any length to zero, which yields the node of the proper (non-gap) intervals.
    query_nodes = array(
        *(shiftleft(shiftright(end - start, shift), shift) - 1 for shift in shifts)
    )
    node = explode(
        when(start < end, array_distinct(query_nodes)).otherwise(array(lit(_PROPER)))
    ).alias("_node")

    # A cell is wider than any span, so a span that covers a gap has an endpoint in the cell of the gap's start.
    first_cell = shiftright(start, cell_bits)
    last_cell = shiftright(end, cell_bits)
    cells = ranges.withColumn("_cell", explode(array(first_cell, last_cell)))
    cells = cells.groupBy(*keys, "_cell").agg(F.max(end - start).alias("_longest"))
    width = when(start > end, start - end)
    gaps = (
        weighted.where(width <= max_length)
        .withColumn("_cell", first_cell)
        .join(lookup_side(cells), [*keys, "_cell"])
    )
    update_nodes = array_distinct(
        array(*((width - 1).bitwiseOR((1 << shift) - 1) for shift in shifts))
    )
    gaps = (
        gaps.where(width <= col("_longest"))
        .withColumn("_node", explode(update_nodes))
        .where("_node < _longest")
    )
    gaps = gaps.join(
        lookup_side(ranges.select(*keys, node).distinct()),
        [*keys, "_node"],
        "left_semi",
    )
    return spans.drop("_is_point").select("*", node), stage(
        gaps.select(*weighted.columns, "_node")
    )
