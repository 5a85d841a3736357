"""Exact Jaccard self-join of documents, computed as a blocked sparse product of their incidence matrix.

The matrix has one row per distinct shingle set and one column per shingle. Multiplying it by its
transpose gives all pairwise overlaps. Two rows link only if their overlap is at least the threshold
times the size of each set, and that bound prunes most of the product before it is computed:

1. Screening: a row with too many columns unique to it cannot link. Checking half of the columns
   rules out most rows, and these columns are shuffled as short keys.
2. Prefix filtering: the remaining rows keep their shared columns, rarest first. Identical columns,
   such as those of a shared passage, are merged into one weighted column. Linked rows must overlap
   in their first few columns (their prefixes).
3. Blocking: similar rows are grouped, and large groups are split into blocks. A row is multiplied
   with a group only if the group passes the size, prefix and column bitmap filters. This avoids
   shuffling and comparing pages that only share a few passages.
4. Clique detection: Jaccard distance is a metric, so all rows within half the maximum distance of
   one set link. In a large group of near duplicates, this resolves almost every pair without a product.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    arrays_zip,
    bit_or,
    bit_xor,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from variantlake.functions.text import collect_sorted_list
from variantlake.llm.batches import (
    make_binary_array,
    get_offsets_and_bytes,
    make_list_array,
    map_groups,
    mark_run_starts,
    sanitize_text,
)
from variantlake.llm.shingles import mix_hashes, iter_shingle_sets
from variantlake.llm.tiles import (
    Incidence,
    Pairs,
    link_cliques,
    link_tiles,
    needs_comparison,
    overlap_counts,
    with_components,
)
from variantlake.operators.frames import evaluate_once, lookup_side, get_parallelism
from variantlake.operators.lookups import Lookup
from variantlake.session import shuffle_cleanup
from variantlake.sources.scratch import stage, stage_with_metrics

_OUTPUT_COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"
_ENTRIES_PER_BUCKET = 1 << 20
_PACKED_BUCKET_SCHEMA = "bucket long, values binary, owners binary"
# A block holds fewer rows if they have more columns than this.
_COLUMNS_PER_ROW = 512
# A column id is its frequency class followed by this many bits of a hash of its rows.
_HASH_BITS = 58
_BITMAP_WORDS = 8
# A group's row bitmaps are merged into at most this many, which bounds the checks per probe row.
_BITMAPS_PER_GROUP = 64
_MIN_BLOCK_SIZE = 128


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 80, block_rows: int = 1024
) -> DataFrame:
    """Link the documents (doc_id, text) whose sets of `width`-word shingles are at least `percent` similar.

    Returns doc_id, n_shingles, component_id (the lowest id in the connected component) and n_links (the
    number of other documents linked directly). The threshold is inclusive. Shingles and columns are
    compared by hash; nothing else is approximate, and `block_rows` only controls the work per task.

    Null texts and texts without words are never linked, and a text with fewer than `width` words is a
    single shingle. Texts are never truncated. Duplicate rows count as one document. An id with several
    distinct sets gets a row for each, and a null id is never linked and has a null component.
    Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    with shuffle_cleanup(docs.sparkSession):
        items, metrics = stage_with_metrics(
            _compute_set_stats(texts, width), screened=F.sum("screened")
        )
        distinct_sets = stage(_deduplicate_sets(items))
        shared_counts = _count_shared(
            texts.where(isnotnull("id")), width, metrics["screened"] or 0
        )
        n_unshared = col("screened") - coalesce("shared", lit(0))
        candidates = distinct_sets.join(shared_counts, "id", "left").where(
            col("size") - n_unshared >= _ceil_fraction_of_size(percent, 100)
        )
        candidates = Lookup.of(
            candidates.select("row", "id", "text_hash", "size", "copies"),
            ["id", "text_hash"],
            64,
        )
        shingle_sets = stage(_with_shingles(candidates.join(texts), width))
        matrix = stage(
            _with_prefix_lengths(
                _find_shared_columns(shingle_sets).join(candidates.rows, "row"), percent
            )
        )
        matrix = _assign_groups(matrix, percent, block_rows)
        weighted_rows = F.sum(greatest(size("columns") / _COLUMNS_PER_ROW, lit(1)))
        # On a large cluster, use smaller blocks so that a group's tiles are spread across all tasks.
        min_blocks = least(
            ceil(weighted_rows / _MIN_BLOCK_SIZE),
            lit(math.isqrt(get_parallelism(docs.sparkSession))),
        )
        groups = matrix.groupBy("group").agg(
            greatest(ceil(weighted_rows / block_rows), min_blocks).alias("blocks")
        )
        links = link_tiles(
            _build_probes(matrix, percent),
            groups,
            lambda a, b: _find_similar_pairs(a, b, percent),
        )
        components = with_components(
            items, distinct_sets, links.union(link_cliques(matrix))
        )
    return components.select("item_id", "size", "component_id", "n_links").toDF(
        *_OUTPUT_COLUMNS
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest id in each `jaccard_join` component, with all its columns.

    If several rows have that id, only one is kept. Rows with a null id and documents without words are kept.
    """
    components = jaccard_join(docs, width, percent)
    near_duplicates = components.where(col("doc_id") != col("component_id")).select(
        "doc_id", lit(True).alias("is_copy")
    )
    duplicate_ids = (
        docs.groupBy("doc_id")
        .count()
        .where(col("count") > 1)
        .select("doc_id", lit(False))
    )
    affected_ids = (
        near_duplicates.union(duplicate_ids)
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or("is_copy").alias("is_copy"))
    )
    affected_ids = Lookup.of(affected_ids, ["doc_id"], row_bytes=48)
    unaffected_docs = affected_ids.join(docs, "left_anti")
    duplicate_ids = affected_ids.rows.where(~col("is_copy"))
    if duplicate_ids.isEmpty():
        return unaffected_docs
    rows = docs.select(
        "doc_id", xxhash64("text").alias("order"), struct("*").alias("row")
    )
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by("row", "order").alias("row"))
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _ceil_fraction_of_size(numerator: int, denominator: int) -> Column:
    """Return ceil(size * numerator / denominator), using exact integer arithmetic."""
    return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def _is_screened(hashes: np.ndarray) -> np.ndarray:
    return hashes < 1 << 63


def _compute_set_stats(texts: DataFrame, width: int) -> DataFrame:
    """Compute each document's shingle count, screened shingle count and 128-bit set fingerprint."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, offsets, hashes in _iter_shingle_sets(batches, width):
            keys = keys.append_column("size", pa.array(np.diff(offsets)))
            for name, values in (
                ("screened", _is_screened(hashes)),
                ("sum", hashes),
                ("check", mix_hashes(hashes)),
            ):
                prefix_sums = np.concatenate(
                    [np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)]
                )
                keys = keys.append_column(
                    name, pa.array(np.diff(prefix_sums[offsets]).view(np.int64))
                )
            yield keys

    stats = texts.mapInArrow(
        compute_stats,
        "id long, text_hash long, size long, screened long, sum long, check long",
    )
    fingerprint = when(isnotnull("id") & (col("size") > 0), struct("sum", "check"))
    group_keys = (
        col("id").alias("item_id"),
        fingerprint.alias("fingerprint"),
        "size",
        "screened",
    )
    return stats.groupBy(*group_keys).agg(F.min("text_hash").alias("text_hash"))


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices without the text column, along with the offsets and hashes of their shingle sets."""
    for batch in batches:
        keys = batch.drop_columns("text")
        for offsets, hashes in iter_shingle_sets(batch["text"], width):
            yield keys[: len(offsets) - 1], offsets, hashes
            keys = keys[len(offsets) - 1 :]


def _deduplicate_sets(items: DataFrame) -> DataFrame:
    representative = F.min(struct(col("item_id").alias("id"), "text_hash"))
    return (
        items.where(isnotnull("fingerprint"))
        .groupBy("fingerprint", "size", "screened")
        .agg(representative.alias("first"), count("*").alias("copies"))
        .select(
            monotonically_increasing_id().alias("row"),
            "fingerprint",
            "size",
            "screened",
            "first.*",
            "copies",
        )
    )


def _count_shared(texts: DataFrame, width: int, entries: int) -> DataFrame:
    """Return, per id, an upper bound on the number of its screened columns that occur in another document.

    Columns are identified by bucket and a 32-bit key. A collision can only overestimate the count.
    """
    n_buckets = max(
        math.ceil(entries / _ENTRIES_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, offsets, hashes in _iter_shingle_sets(batches, width):
            screened = np.flatnonzero(_is_screened(hashes))
            owners = np.repeat(ids["id"].to_numpy(), np.diff(offsets))[screened]
            hashes = hashes[screened]
            keys = hashes.astype(np.uint32)
            buckets = (hashes >> 32) % n_buckets
            # Two entries are enough to mark a column as shared. The rest get key 0, which always
            # counts as shared, and are bucketed by document id to avoid skew from hot columns.
            order = np.argsort(hashes)
            sorted_hashes = hashes[order]
            excess = order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]
            keys[excess], buckets[excess] = (
                0,
                mix_hashes(owners[excess].view(np.uint64)) % n_buckets,
            )
            yield _pack_buckets(buckets, keys, owners)

    def count_shared_keys(bucket: pa.RecordBatch) -> pa.RecordBatch:
        keys, owners = _unpack_buckets(bucket)
        order = np.argsort(keys)
        is_first = mark_run_starts(keys[order])
        is_unshared = is_first & np.append(is_first[1:], True) & (keys[order] != 0)
        owners, shared_counts = np.unique(
            owners[order[~is_unshared]], return_counts=True
        )
        return _pack_buckets(
            mix_hashes(owners.view(np.uint64)) % n_buckets, shared_counts, owners
        )

    def sum_counts(bucket: pa.RecordBatch) -> pa.RecordBatch:
        shared_counts, owners = _unpack_buckets(bucket)
        ids, inverse = np.unique(owners, return_inverse=True)
        return pa.record_batch(
            {"id": ids, "shared": np.bincount(inverse, shared_counts).astype(np.int64)}
        )

    by_column = texts.select("id", "text").mapInArrow(
        bucket_shingles, _PACKED_BUCKET_SCHEMA
    )
    by_owner = map_groups(
        by_column, ["bucket"], count_shared_keys, _PACKED_BUCKET_SCHEMA
    )
    return map_groups(by_owner, ["bucket"], sum_counts, "id long, shared long")


def _pack_buckets(
    buckets: np.ndarray, values: np.ndarray, owners: np.ndarray
) -> pa.RecordBatch:
    """Pack 32-bit values and their owner ids into one row per bucket, which is far smaller than one row per value."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(mark_run_starts(buckets[order]))
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int64),
            "values": make_binary_array(4 * offsets, values[order].astype(np.uint32)),
            "owners": make_binary_array(8 * offsets, owners[order]),
        }
    )


def _unpack_buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return get_offsets_and_bytes(batch["values"])[1].view(
        np.uint32
    ), get_offsets_and_bytes(batch["owners"])[1].view(np.int64)


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets, hashes in _iter_shingle_sets(batches, width):
            yield rows.append_column(
                "shingles",
                make_list_array(offsets, (hashes >> 64 - _HASH_BITS).view(np.int64)),
            )

    return texts.select("row", "text").mapInArrow(
        add_shingles, "row long, shingles array<long>"
    )


def _find_shared_columns(shingle_sets: DataFrame) -> DataFrame:
    """Return each row's shared `columns` (merged, rarest first), their `weights` and the total weight `shared`."""
    entries = shingle_sets.select("row", explode("shingles").alias("shingle"))
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("count"), bit_xor(xxhash64("row")).alias("rows")
    )
    column_id = shiftleft(floor(log(4.0, "count")), _HASH_BITS) + shiftrightunsigned(
        "rows", 64 - _HASH_BITS
    )
    shared_columns = shingle_stats.where(col("count") > 1).select(
        "shingle", column_id.alias("column")
    )
    weighted_entries = (
        entries.join(lookup_side(shared_columns), "shingle")
        .groupBy("row", "column")
        .count()
    )
    # A row's entries are scattered across partitions, so partial aggregation before the shuffle would not help.
    by_row = weighted_entries.repartition("row").groupBy("row")
    aggregated = by_row.agg(
        collect_sorted_list(struct("column", "count")).alias("entries"),
        F.sum("count").alias("shared"),
    )
    return aggregated.selectExpr(
        "row", "entries.column AS columns", "entries.count AS weights", "shared"
    )


def _with_prefix_lengths(matrix: DataFrame, percent: int) -> DataFrame:
    """Add the prefix filter lengths: `prefix` for any match, `short_prefix` for matches of equal or greater size.

    A row's `anchor` is the first column of the highest frequency class in its prefix. Near duplicates
    usually have the same anchor, even if their rare columns differ.
    """

    def compute_prefix_length(min_overlap: Column) -> Column:
        def merge(acc: Column, weight: Column) -> Column:
            length = acc["taken"] + (acc["slack"] >= 0).cast("int")
            return struct((acc["slack"] - weight).alias("slack"), length.alias("taken"))

        initial = struct(
            (col("shared") - min_overlap).alias("slack"), lit(0).alias("taken")
        )
        return aggregate("weights", initial, merge)["taken"]

    prefix = compute_prefix_length(_ceil_fraction_of_size(percent, 100))
    short_prefix = compute_prefix_length(
        _ceil_fraction_of_size(2 * percent, 100 + percent)
    )
    last_class = shiftright(get("columns", col("prefix") - 1), _HASH_BITS)
    anchor = array_min(
        F.filter(
            _prefix_columns(),
            lambda column: column >= shiftleft(last_class, _HASH_BITS),
        )
    )
    return (
        matrix.withColumns({"prefix": prefix, "short_prefix": short_prefix})
        .where(col("prefix") > 0)
        .withColumn("anchor", anchor)
    )


def _prefix_columns() -> Column:
    return F.slice("columns", 1, col("prefix"))


def _assign_groups(matrix: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Add each row's `group`: the clique around a core if the row is close enough to it, otherwise its anchor.

    Each anchor with more than `block_rows` rows has a core: the columns that occur in most of those
    rows. A row is compared with the most common core that contains its anchor.
    """
    hot_anchors = (
        matrix.groupBy("anchor")
        .agg(count("*").alias("crowd"))
        .where(col("crowd") > block_rows)
    )
    hot_anchors, metrics = stage_with_metrics(hot_anchors, crowds=count("*"))
    if not metrics["crowds"]:
        return matrix.withColumn("group", col("anchor"))
    entry = inline(arrays_zip("columns", "weights")).alias("column", "weight")
    entries = matrix.join(hot_anchors, "anchor").select(
        col("anchor").alias("core"), "crowd", entry
    )
    core_columns = stage(
        entries.groupBy(*entries.columns).count().where(2 * col("count") > col("crowd"))
    )
    core_sizes = core_columns.groupBy("core").agg(F.sum("weight").alias("core_size"))
    core_by_anchor = (
        core_columns.groupBy("column")
        .agg(F.max(struct("crowd", "core"))["core"])
        .toDF("anchor", "core")
    )
    candidate_entries = matrix.join(lookup_side(core_by_anchor), "anchor").select(
        "row", "size", "core", entry
    )
    overlaps = candidate_entries.join(
        core_columns, ["core", "column"], "left_semi"
    ).groupBy("row", "size", "core")
    is_near_core = (300 + percent) * col("overlap") >= (100 + percent) * (
        col("size") + col("core_size")
    )
    clique_members = (
        overlaps.agg(F.sum("weight").alias("overlap"))
        .join(lookup_side(core_sizes), "core")
        .where(is_near_core)
    )
    grouped = matrix.join(clique_members.select("row", "core"), "row", "left")
    return stage(
        grouped.withColumn("group", coalesce(-1 - col("core"), "anchor")).drop("core")
    )


def _with_bitmaps(matrix: DataFrame) -> DataFrame:
    """Add two bitmaps per row: `every` for all its columns, and `heavy` for those with a weight of at least `unit`.

    `unit` maximizes the lower bound on the heavy columns' total weight (`unit` times their count).
    """

    def set_bit(word: Column, column: Column) -> Column:
        return word.bitwiseOR(
            call_function("shiftleft", expr("1L"), (column % 64).cast("int"))
        )

    def build_bitmap(columns: Column) -> Column:
        def build_word(word_index: int) -> Column:
            word_columns = F.filter(
                columns,
                lambda column: shiftright(column, 6) % _BITMAP_WORDS == word_index,
            )
            return aggregate(word_columns, expr("0L"), set_bit)

        return array(*map(build_word, range(_BITMAP_WORDS)))

    weight_bounds = transform(
        sort_array("weights", asc=False), lambda unit, i: array(unit * (i + 1), unit)
    )
    heavy_columns = F.filter("columns", lambda _, i: get("weights", i) >= col("unit"))
    with_unit = evaluate_once(matrix, unit=array_max(weight_bounds)[1])
    return evaluate_once(
        with_unit, every=build_bitmap(col("columns")), heavy=build_bitmap(heavy_columns)
    )


def _build_probes(matrix: DataFrame, percent: int) -> DataFrame:
    """Replicate each row once per `other` group that may contain a match."""
    entries = _with_bitmaps(matrix).select(
        "*", posexplode(_prefix_columns()).alias("at", "column")
    )
    entries = entries.withColumn("is_early", col("at") < col("short_prefix"))
    bitmap_bucket = when(
        col("group") >= 0, pmod(xxhash64("heavy"), lit(_BITMAPS_PER_GROUP))
    ).alias("kind")
    group_stats = entries.groupBy(
        "column", col("group").alias("other"), bitmap_bucket
    ).agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        bool_or("is_early").alias("has_early"),
        array(*(bit_or(col("every")[word]) for word in range(_BITMAP_WORDS))).alias(
            "present"
        ),
    )
    n_missing_bits = sum(
        expr(f"bit_count(heavy[{word}] & ~present[{word}])")
        for word in range(_BITMAP_WORDS)
    )
    is_candidate = (
        (100 * col("size") >= percent * col("smallest"))
        & (100 * col("largest") >= percent * col("size"))
        & (col("is_early") | col("has_early"))
        & (
            col("shared") - col("unit") * n_missing_bits
            >= _ceil_fraction_of_size(percent, 100)
        )
    )
    probes = (
        entries.join(lookup_side(group_stats), "column")
        .where(is_candidate & needs_comparison())
        .select("row", "other")
    )
    rows = matrix.select("row", "id", "copies", "size", "columns", "weights", "group")
    return probes.distinct().join(rows, "row")


def _find_similar_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, percent: int
) -> Pairs:
    overlap = overlap_counts(
        Incidence.of(left["columns"], left["weights"]), Incidence.of(right["columns"])
    )
    size_sums = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
    return np.nonzero((100 + percent) * overlap >= percent * size_sums)
