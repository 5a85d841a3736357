"""Detect benchmark contamination in documents with a prefix-filtered containment join in pure Spark SQL.

Each benchmark item is split into sliding windows of words, and each window is a set of shingles. With
shingles ordered by ascending corpus frequency, full containment only requires a prefix of length one:
the window's rarest shingle. That shingle is the join key against the documents. Its position determines
where the window would start, a bounds check against the document length prunes candidates, and a
word-by-word comparison verifies the match.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from variantlake.operators.frames import BROADCAST_BYTES, evaluate_once, lookup_side
from variantlake.operators.lookups import Lookup
from variantlake.sources.scratch import stage, stage_with_metrics

# After lowercasing A-Z, a word is a run of a-z, digits and non-ASCII characters. Java matches explicitly
# listed characters with a single bit lookup, which is several times faster than matching negated ranges.
WORD_PATTERN = rf"[{string.ascii_lowercase}{string.digits}\x{{80}}-\x{{10FFFF}}]+"

_SHINGLE_WORDS = 3


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Measure the overlap between each document (doc_id, text) and the benchmark items (item_id, text).

    A window is `window` consecutive words of an item, or the entire item if it is shorter. Returns doc_id,
    n_words, n_hit (words covered by any matching window), `item_ids` (the matched items, sorted),
    `spans` (zero-based start and stop word offsets of each match) and `contaminated`, which is true if
    there is a match and at least `percent` percent of the words are covered.

    Null and empty texts in either table have no words, and long texts are never truncated. Words covered by
    multiple matches count once, as do duplicate rows in either table. A doc_id with several distinct texts,
    including null, gets one row per text. Items with a null ID count toward n_hit but are omitted from `item_ids`.
    Other columns are ignored. An empty benchmark flags no documents, and empty input returns no rows.

    Documents are not shuffled as long as the windows fit in `broadcast_bytes`. Otherwise, their shingles
    are shuffled along with the surrounding words, and the result is the same.
    """
    return _compute_overlap(docs, benchmark, window, percent, broadcast_bytes).drop(
        "text_hash"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Drop the rows that `benchmark_overlap` flags as contaminated. Keeps all columns and does not deduplicate."""
    contaminated_df = _compute_overlap(
        docs, benchmark, window, percent, BROADCAST_BYTES
    ).where("contaminated")
    contaminated_keys = Lookup.of(
        contaminated_df.select("doc_id", "text_hash"),
        ["doc_id", "text_hash"],
        row_bytes=64,
    )
    return contaminated_keys.join(docs, "left_anti", text_hash=xxhash64("text"))


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    percent: int,
    broadcast_bytes: int,
) -> DataFrame:
    window_bytes = (
        octet_length(concat_ws("", "window"))
        + 16 * (size("window") + size("item_ids"))
        + 64
    )
    windows, metrics = stage_with_metrics(
        _build_benchmark_windows(benchmark, window),
        size=F.sum(window_bytes),
        widths=collect_set("width"),
    )
    can_broadcast = (metrics["size"] or 0) <= broadcast_bytes
    join_hint = broadcast if can_broadcast else lookup_side

    texts = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    doc_shingles = _explode_document_shingles(
        evaluate_once(texts, words=_tokenize_words()).drop("text"),
        sorted(metrics["widths"]),
    )
    window_shingles = windows.withColumn(
        "offset", explode(sequence(lit(0), size("window") - col("width")))
    )
    window_shingles = window_shingles.withColumn(
        "shingle", _hash_shingle("window", col("offset"))
    )
    frequencies = (
        doc_shingles.join(
            join_hint(window_shingles.select("shingle").distinct()),
            "shingle",
            "left_semi",
        )
        .groupBy("shingle")
        .count()
    )
    rarest_shingle = F.min(
        struct(coalesce("count", lit(0)), col("shingle").alias("prefix"), "offset")
    )
    shingles_with_counts = window_shingles.join(
        lookup_side(frequencies), "shingle", "left"
    )
    prefixes = shingles_with_counts.groupBy("window", "item_ids").agg(
        rarest_shingle.alias("rarest")
    )
    prefixes = join_hint(
        stage(prefixes.select("window", "item_ids", "rarest.prefix", "rarest.offset"))
    )

    context_start = lit(0) if can_broadcast else greatest(col("at") - window, lit(0))
    if not can_broadcast:
        doc_shingles = doc_shingles.withColumn(
            "words", F.slice("words", context_start + 1, 2 * window)
        )
    start = col("at") - col("offset")
    stop = start + size("window")
    in_bounds = (start >= 0) & (stop <= col("n_words"))
    is_match = when(
        in_bounds,
        F.slice("words", start - context_start + 1, size("window")) == col("window"),
    )
    matches = doc_shingles.join(
        prefixes, (col("shingle") == col("prefix")) & is_match, "left"
    )
    # Keep position 0 so that documents without a match still produce a row.
    matches = matches.where(isnotnull("prefix") | (col("at") == 0))
    span = when(isnotnull("prefix"), struct(start.alias("start"), stop.alias("stop")))
    return _aggregate_per_document(matches.withColumn("span", span), percent)


def _tokenize_words() -> Column:
    text = coalesce("text", lit(""))
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window with the IDs of the items that contain it and its shingle width."""
    items = evaluate_once(
        benchmark.select("item_id", "text"), words=_tokenize_words()
    ).where(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    return (
        items.select("item_id", "words", explode(starts).alias("start"))
        .groupBy(F.slice("words", col("start"), window).alias("window"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("width", least(size("window"), lit(_SHINGLE_WORDS)))
    )


def _hash_shingle(words: str, start: Column) -> Column:
    """Hash the `width` consecutive words beginning at `start`."""
    return xxhash64(
        *(when(col("width") > i, get(words, start + i)) for i in range(_SHINGLE_WORDS))
    )


def _explode_document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents into one row per position and shingle width. Documents with no words get position 0."""
    return (
        docs.withColumn("n_words", size("words"))
        .withColumn("width", explode(lit(widths or [_SHINGLE_WORDS])))
        .withColumn(
            "at",
            explode(sequence(lit(0), greatest(col("n_words") - col("width"), lit(0)))),
        )
        .withColumn("shingle", _hash_shingle("words", col("at")))
    )


def _aggregate_per_document(matches: DataFrame, percent: int) -> DataFrame:
    def accumulate_coverage(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["stop"])
        n_covered = acc["words"] + end - greatest(acc["end"], span["start"])
        return struct(n_covered.alias("words"), end.alias("end"))

    doc_matches = matches.groupBy("doc_id", "text_hash", "n_words").agg(
        sort_array(collect_set("span")).alias("spans"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    n_hit = aggregate(
        "spans", struct(lit(0).alias("words"), lit(0).alias("end")), accumulate_coverage
    )["words"]
    overlap_df = doc_matches.select(
        "doc_id",
        "text_hash",
        col("n_words").cast("long"),
        n_hit.cast("long").alias("n_hit"),
        "item_ids",
        "spans",
    )
    meets_threshold = 100 * col("n_hit") >= percent * col("n_words")
    return overlap_df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)
