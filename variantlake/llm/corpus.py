"""Corpus table readers and settings shared by the jobs and pipeline stages.

Each table is stored at `<data_dir>/<name>.parquet`: documents (doc_id, text, lang, source), labels (doc_id, quality,
toxic), benchmark (item_id, text), pages (page_id, url, html) and embeddings (vec_id, embedding).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from variantlake.llm.training import Fold
from variantlake.session import set_defaults

# The fold each classifier holds out from training so that its accuracy can be evaluated.
HOLDOUT_FOLDS = {"quality": Fold(5, 0), "toxic": Fold(4, 2)}
# Minimum score at which a document is classified as high quality or as toxic.
DECISION_THRESHOLD = 0.3

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python workers, unless the user has already configured it."""
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)})


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read doc_id and `label_col` (aliased to `label`) from the labels table, excluding the holdout fold."""
    labels_df = read_corpus(spark, data_dir, "labels")
    return labels_df.where(~HOLDOUT_FOLDS[label_col].holds()).select(
        "doc_id", col(label_col).alias("label")
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
