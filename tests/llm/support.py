"""Helpers for building small test corpora. All generated text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    id row size count label score words text_hash fingerprint component_id order range rank doc group shard slot
    host path rule verdict token tokens payload digest token_ids decoded vector window at item_id is_copy""".split()


def frame(spark, rows, schema="doc_id long, text string", partitions=3):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_sorted_tuples(df):
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)


def sort_rows(rows):
    return sorted(rows, key=repr)


def words(count, seed):
    """Generate random pronounceable words, nearly all of them distinct."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfklmnprst" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(word_count, seed):
    return " ".join(words(word_count, seed))
