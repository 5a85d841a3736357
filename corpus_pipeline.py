"""Filter out low-quality, toxic, near-duplicate and benchmark-contaminated documents, then tokenize the rest.

Each stage takes the Spark session, the remaining documents, and the directory containing the labels and the
benchmark. Filter stages preserve the input columns regardless of their names, and empty input produces
empty output. Null text is treated as an empty string, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from variantlake.llm import bpe, corpus
from variantlake.llm.decontamination import drop_contaminated
from variantlake.llm.jaccard import drop_near_duplicates
from variantlake.llm.quality import fit_quality
from variantlake.llm.toxicity import fit_toxicity
from variantlake.sources.scratch import job, stage


@job
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality classifier, scored on text only. Keep all rows if there are no labels."""
    corpus.limit_arrow_batch_size(spark)
    model = fit_quality(docs, corpus.read_training_labels(spark, sf_dir, "quality"))
    return docs.where(model.score() >= corpus.DECISION_THRESHOLD)


@job
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by the toxicity classifier, scored on text only. Keep all rows if there are no labels."""
    corpus.limit_arrow_batch_size(spark)
    model = fit_toxicity(docs, corpus.read_training_labels(spark, sf_dir, "toxic"))
    return docs.where(model.score() < corpus.DECISION_THRESHOLD)


@job
def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group. Keep all rows with a null ID."""
    corpus.limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


@job
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that overlap the benchmark by 5% or more. Each row is evaluated on its text only."""
    return drop_contaminated(docs, corpus.read_corpus(spark, sf_dir, "benchmark"))


@job
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning doc_id, token_ids, n_tokens and the SHA-256 of the decoded tokens."""
    corpus.limit_arrow_batch_size(spark)
    vocabulary = bpe.Vocabulary.from_file(
        corpus.resolve_tokenizer_path(corpus.BYTE_RANKS_FILE)
    )
    decoded = bpe.round_trip(docs, vocabulary)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return decoded.select(
        "doc_id", "token_ids", n_tokens, sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", tokenize),
]


@job
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = corpus.read_corpus(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
