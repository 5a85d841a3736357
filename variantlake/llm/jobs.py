"""Jobs that run each corpus operator on a directory of tables and return a report of the full result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from variantlake.llm import bpe, corpus
from variantlake.llm.decontamination import benchmark_overlap
from variantlake.llm.divergence import source_divergence
from variantlake.llm.embeddings import find_near_duplicate_vectors
from variantlake.llm.infilling import InfillingConfig, fill_in_middle, restored
from variantlake.llm.jaccard import jaccard_join
from variantlake.llm.neighbours import find_nearest_neighbours
from variantlake.llm.quality import fit_quality
from variantlake.llm.sharding import assign_shards, write_shards
from variantlake.llm.token_store import TokenStore, write_tokens
from variantlake.llm.toxicity import fit_toxicity
from variantlake.llm.urls import Rule, classify_urls
from variantlake.llm.warc import Archive, write_archive
from variantlake.sources.scratch import job, new_scratch_path

# Crawl policy: allow and block rules by host and path.
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _load_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    corpus.limit_arrow_batch_size(spark)
    return corpus.read_corpus(spark, data_dir, table)


@job
def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose 5-word shingles have a Jaccard similarity of 0.8 or more.

    Returns doc_id, n_shingles, component_id (the group's lowest id) and n_links.
    """
    return jaccard_join(_load_corpus_table(spark, data_dir, "documents"))


@job
def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again.

    Returns doc_id, n_tokens, and the SHA-256 of the ids (as little-endian 32-bit integers) and of the decoded bytes.
    """
    vocabulary = bpe.Vocabulary.from_file(
        corpus.resolve_tokenizer_path(corpus.BYTE_RANKS_FILE, tokenizer_dir)
    )
    return bpe.round_trip(
        _load_corpus_table(spark, data_dir, "documents"), vocabulary, packed=True
    ).select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@job
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using the crawl rules, falling back to rules mined from their verdicts.

    Returns page_id, host, path, rule, verdict, and the applied mined rule with its confidence.
    """
    return classify_urls(_load_corpus_table(spark, data_dir, "pages"), URL_RULES)


@job
def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the embeddings with a cosine similarity of 0.9 or more, and keep the lowest id in each group.

    Returns vec_id, n_links, component_id and kept.
    """
    return find_near_duplicate_vectors(
        _load_corpus_table(spark, data_dir, "embeddings")
    )


def _build_score_report(docs: DataFrame, score: Column, label: str) -> DataFrame:
    scored = docs.select(
        "doc_id",
        corpus.HOLDOUT_FOLDS[label].holds().alias("held_out"),
        score.alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= corpus.DECISION_THRESHOLD).cast("int")
    )


@job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text quality classifier on the labels and score every document.

    Returns doc_id, held_out (its label was excluded from training), score, and predicted (1 for high quality).
    """
    docs = _load_corpus_table(spark, data_dir, "documents")
    return _build_score_report(
        docs,
        fit_quality(
            docs, corpus.read_training_labels(spark, data_dir, "quality")
        ).score(),
        "quality",
    )


@job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a word-based toxicity classifier on the labels and score every document after deobfuscating its words.

    Returns doc_id, held_out (its label was excluded from training), score, and predicted (1 for toxic).
    """
    docs = _load_corpus_table(spark, data_dir, "documents")
    return _build_score_report(
        docs,
        fit_toxicity(
            docs, corpus.read_training_labels(spark, data_dir, "toxic")
        ).score(),
        "toxic",
    )


@job
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that overlap the benchmark by 5% or more, based on matching word 13-grams.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids, sorted as strings and
    joined by commas) and contaminated.
    """
    overlap = benchmark_overlap(
        _load_corpus_table(spark, data_dir, "documents"),
        corpus.read_corpus(spark, data_dir, "benchmark"),
    )
    joined_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        sha2(joined_ids, 256).alias("items_sha256"),
        "contaminated",
    )


@job
def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to an indexed web archive with deduplicated payloads, then look up each page in it.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to, all read back from the archive.
    """
    pages = _load_corpus_table(spark, data_dir, "pages")
    output_path = out_dir or new_scratch_path(spark, "archive")
    write_archive(pages, output_path)
    captures = Archive(spark, output_path).captures_of_pages(pages)
    payload_size = length("payload").cast("long")
    return captures.select(
        "page_id",
        payload_size.alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


@job
def shard_documents(
    spark: SparkSession, data_dir: str, n_shards: int = 24, out_dir: str | None = None
) -> DataFrame:
    """Partition the documents into shards of nearly equal byte size, write them, and read them back.

    Returns doc_id, size, text_crc32, shard and slot. `law` is the balancing criterion (bytes). `grown_shard`
    is null because this layout does not guarantee stable assignments when a shard is added.
    """
    docs = _load_corpus_table(spark, data_dir, "documents")
    output_path = out_dir or new_scratch_path(spark, "shards")
    assigned = assign_shards(docs, n_shards)
    write_shards(assigned, output_path)
    stored = spark.read.schema(assigned.schema).parquet(output_path)
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return stored.select(
        "doc_id",
        "size",
        checksum,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


@job
def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write all documents' token ids, ordered by doc_id, as wavelet-matrix shards, and read them back.

    Returns doc_id, start (its global token offset), n_tokens, and the CRC-32 of its ids as little-endian
    32-bit integers.
    """
    docs = _load_corpus_table(spark, data_dir, "documents")
    output_path = out_dir or new_scratch_path(spark, "tokens")
    write_tokens(
        docs,
        corpus.resolve_tokenizer_path(corpus.WORD_TOKENIZER_FILE, tokenizer_dir),
        output_path,
        end_id,
    )
    stored = TokenStore(spark, output_path).documents(packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


@job
def audit_sources(
    spark: SparkSession, data_dir: str, min_documents: int = 3, top: int = 200
) -> DataFrame:
    """Measure how far each source's term distribution diverges from other sources in the same language.

    Returns lang, source, part, item, value and rank. Part `pair` ranks the other sources by
    chi-square distance, and part `term` ranks the source's `top` most overrepresented terms.
    """
    return source_divergence(
        _load_corpus_table(spark, data_dir, "documents"), min_documents, top
    )


@job
def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the k nearest neighbours by cosine similarity of each embedding whose id is a multiple of `query_every`.

    Returns query_id, rank, vec_id and score (the exact cosine similarity).
    """
    vectors = _load_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % query_every == 0), k
    )


@job
def infill_documents(
    spark: SparkSession, data_dir: str, infilling: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Rearrange the documents for fill-in-the-middle training, and restore each from its output.

    Returns doc_id, n (its token count), form, prefix_chars, middle_chars, and the SHA-256 of the output and
    of the restored text.
    """
    return fill_in_middle(
        _load_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        infilling,
    ).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restored(), 256).alias("restored_sha256"),
    )
