"""Graph algorithms for chains and connected components, with iteration counts logarithmic in their size."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    try_add,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType

from variantlake.operators.frames import lookup_side
from variantlake.sources.scratch import stage, stage_with_metrics

_JUMPS_PER_PASS = 3
# Maximum number of nodes or edges that a task processes in memory at a time.
LOCAL_LIMIT = 100_000


def resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each node's root by following `link`. Expects one row per `node`; a root's link is null.

    Adds `status`: rooted, dangling if the path leads to an unknown node, or cycle. Rooted rows also
    get their `root` and `depth`. Uses pointer jumping: each pass replaces an unresolved node's pointer
    with its target's pointer, multiplying the distance covered. Resolved nodes leave the working set.
    """
    is_open = col("status") == "open"
    is_root = isnull("link")
    pointers, metrics = stage_with_metrics(
        links.select(
            "node",
            "link",
            coalesce("link", "node").alias("at"),
            when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
            when(is_root, "rooted").otherwise("open").alias("status"),
        ),
        open=count_if(is_open),
    )
    resolved = pointers.where(~is_open)
    unresolved = pointers.where(is_open)
    should_continue = metrics["open"]
    while should_continue:
        target_pointers = resolved.union(unresolved).select(
            col("node").alias("at"), struct("at", "depth", "status").alias("ahead")
        )
        updated = unresolved
        for _ in range(_JUMPS_PER_PASS):
            updated = _jump_pointers(updated, target_pointers)
        updated, metrics = stage_with_metrics(
            updated,
            open=count_if(is_open),
            just_finished=count_if(col("was_open") & ~is_open),
        )
        updated = updated.drop("was_open")
        resolved = resolved.union(updated.where(~is_open))
        unresolved = updated.where(is_open)
        # Every unresolved acyclic path has a node one jump from its end. If a jump resolved none, only cycles remain.
        should_continue = metrics["open"] and metrics["just_finished"]

    is_rooted = col("status") == "rooted"
    return resolved.union(unresolved).select(
        "node",
        "link",
        when(is_open, "cycle").otherwise(col("status")).alias("status"),
        when(is_rooted, col("at")).alias("root"),
        when(is_rooted, col("depth")).alias("depth"),
    )


def _jump_pointers(pointers: DataFrame, target_pointers: DataFrame) -> DataFrame:
    """Advance each pointer by one jump. A root points to itself at distance 0, so resolved pointers are unchanged."""
    return pointers.join(target_pointers, "at", "left").select(
        "node",
        "link",
        coalesce("ahead.at", "at").alias("at"),
        try_add("depth", "ahead.depth").alias("depth"),
        coalesce("ahead.status", lit("dangling")).alias("status"),
        (col("status") == "open").alias("was_open"),
    )


def traverse_chains(nodes: DataFrame, local_limit: int = LOCAL_LIMIT) -> DataFrame:
    """Traverse each `chain` along `link` from its node with the lowest `start_order`, until it ends or cycles.

    `nodes` is read several times and has one row per chain and `node`. Returns chain, node and
    a 1-based `step` for each visited node. Chains of up to `local_limit` nodes are traversed within
    a single task; larger ones use distributed pointer doubling.
    """
    is_large = col("size") > local_limit
    chains, metrics = stage_with_metrics(
        nodes.groupBy("chain")
        .agg(count("*").alias("size"), min_by("node", "start_order").alias("start"))
        .where(isnotnull("start")),
        large=count_if(is_large),
    )
    nodes = nodes.select("chain", "node", "link")
    visited = _traverse_in_tasks(nodes.join(chains.where(~is_large), "chain"))
    if metrics["large"]:
        visited = visited.union(
            _traverse_by_doubling(nodes.join(chains.where(is_large), "chain"))
        )
    return visited


@arrow_udf(ArrayType(LongType()))
def _compute_traversal_order(
    starts: pa.Array, nodes: pa.Array, links: pa.Array
) -> pa.Array:
    orders = []
    for node, node_ids, targets in zip(
        starts.to_pylist(), nodes.to_pylist(), links.to_pylist()
    ):
        unvisited = {node_id: position for position, node_id in enumerate(node_ids)}
        order = []
        while node in unvisited:
            order.append(unvisited.pop(node))
            node = targets[order[-1]]
        orders.append(order)
    return pa.array(orders, pa.list_(pa.int64()))


def _traverse_in_tasks(nodes: DataFrame) -> DataFrame:
    chains = nodes.groupBy("chain", "start").agg(
        collect_list(struct("node", "link")).alias("nodes")
    )
    order = _compute_traversal_order("start", "nodes.node", "nodes.link")
    path = transform(order, lambda position: get("nodes", position.cast("int"))["node"])
    steps = chains.select("chain", posexplode(path).alias("position", "node"))
    return steps.select(
        "chain", "node", (col("position") + 1).cast("bigint").alias("step")
    )


def _traverse_by_doubling(nodes: DataFrame) -> DataFrame:
    """Traverse chains by pointer doubling: join the first n steps to the n-step pointers to get the first 2n."""
    visited = nodes.where(col("node") == col("start")).select(
        "chain", "node", lit(1).cast("bigint").alias("step")
    )
    jumps = nodes.where(isnotnull("link")).select("chain", "node", "link")
    stride = 1
    while True:
        reached = visited.join(jumps, ["chain", "node"]).select(
            "chain", "link", col("step") + stride
        )
        visited, metrics = stage_with_metrics(
            visited.union(reached)
            .groupBy("chain", "node")
            .agg(F.min("step").alias("step")),
            new=count_if(col("step") > stride),
        )
        if not metrics["new"]:
            return visited.join(nodes, ["chain", "node"], "left_semi")
        next_jumps = jumps.toDF("chain", "link", "beyond")
        jumps = stage(
            jumps.join(next_jumps, ["chain", "link"]).select(
                "chain", "node", col("beyond").alias("link")
            )
        )
        stride *= 2


def components(edges: DataFrame, local_limit: int = LOCAL_LIMIT) -> DataFrame:
    """Compute the connected components of the edges (scope, a, b), independently for each scope.

    Returns scope, node and `root`, the component's minimum node, for all non-root nodes. Each task
    first runs union-find on its own edges. The remaining edges are contracted by the large-star
    and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    or merged in a single task if there are fewer than `local_limit`.
    """
    links = edges.where(col("a") != col("b")).select(
        "scope", greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    # Rebalancing keeps a small scope in one partition and splits a large one across many.
    links = _merge_local_components(links.hint("rebalance", "scope"), local_limit)
    links, metrics = stage_with_metrics(links, links=count("*"))
    if metrics["links"] < local_limit:
        return stage(_merge_local_components(links.coalesce(1), local_limit))
    while not _is_star_forest(links):
        links = stage(_small_star(_large_star(links)))
    return links


def _merge_local_components(links: DataFrame, local_limit: int) -> DataFrame:
    schema = links.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[tuple, tuple] = {}

        def find(node: tuple) -> tuple:
            while (parent := parents.get(node)) is not None:
                parents[node] = node = parents.get(parent, parent)
            return node

        def flush() -> pa.RecordBatch:
            rows = [
                {"scope": node[0], "node": node[1], "root": find(node)[1]}
                for node in list(parents)
            ]
            parents.clear()
            return pa.RecordBatch.from_pylist(rows, arrow_schema)

        for batch in batches:
            for scope, a, b in zip(*(column.to_pylist() for column in batch.columns)):
                low, high = sorted((find((scope, a)), find((scope, b))))
                if low != high:
                    parents[high] = low
                if len(parents) >= local_limit:
                    yield flush()
        yield flush()

    return links.mapInArrow(run_union_find, schema)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root links to another root."""
    endpoints = links.select(
        "scope", posexplode(array("node", "root")).alias("as_root", "node")
    )
    degrees = endpoints.groupBy("scope", "node").agg(
        count("*").alias("uses"), F.min("as_root").alias("only_root")
    )
    return degrees.where((col("uses") > 1) & (col("only_root") == 0)).isEmpty()


def _with_lowest_neighbour(links: DataFrame) -> DataFrame:
    min_neighbours = links.groupBy("scope", "node").agg(
        F.min(least("node", "root")).alias("lowest")
    )
    return links.join(lookup_side(min_neighbours), ["scope", "node"])


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _with_lowest_neighbour(
        links.union(links.select("scope", "root", "node"))
    )
    larger_neighbours = symmetric_edges.where(col("root") > col("node"))
    return larger_neighbours.select(
        "scope", col("root").alias("node"), col("lowest").alias("root")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        _with_lowest_neighbour(links)
        .select("scope", src.alias("node"), col("lowest").alias("root"))
        .distinct()
    )
