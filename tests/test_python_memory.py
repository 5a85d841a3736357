"""Arrow batches sent to Python workers stay within a few megabytes, regardless of file count or size."""

import hashlib

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, sha2

from tests.builders import maf
from variantlake.functions.codecs import compress
from variantlake.operators.maf_files import PIECE_BYTES_SETTING, MafFiles
from variantlake.sources.files import write_files

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def session(spark, monkeypatch):
    """Return a new session with mapInArrow patched to fail on input batches larger than 6 MB."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        assert batch.nbytes <= 6 << 20, f"a batch of {batch.nbytes} bytes"
        return batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    return spark.newSession()


def make_many_files_df(session):
    keys_df = session.range(200, numPartitions=1).select(
        col("id").cast("string").alias("object_key")
    )
    return keys_df.withColumn(
        "content", repeat(sha2("object_key", 256), 2000).cast("binary")
    )


def test_many_files_are_compressed_in_small_batches(session):
    files_df = make_many_files_df(session).selectExpr(
        "*", "1 AS zstd_level", "0 AS piece_no", "true AS is_last_piece"
    )
    assert compress(files_df).select("plain_hash").distinct().count() == 200


def test_many_files_are_written_in_small_batches(session, tmp_path):
    write_files(make_many_files_df(session), str(tmp_path))
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [128_000] * 200


def test_user_configured_batch_size_is_preserved(session, tmp_path):
    session.conf.set(BATCH_BYTES_CONF, "1000000")
    write_files(make_many_files_df(session).limit(1), str(tmp_path))
    assert session.conf.get(BATCH_BYTES_CONF) == "1000000"


def test_large_file_is_chunked_within_batch_size_limit(session):
    session.conf.set(PIECE_BYTES_SETTING, 1 << 20)
    row = b"G" * 991 + b"\tp_T\tp_N\n"
    content = concat(
        lit(maf()),
        repeat(lit(row.decode()), col("id").cast("int") + 20_000).cast("binary"),
    )
    chunks_df = MafFiles.scan(
        session.range(2, numPartitions=1).withColumn("content", content), "id"
    ).pieces
    hashes = dict(chunks_df.where("is_last_piece").select("id", "file_hash").collect())
    assert hashes == {
        file_id: hashlib.sha256(maf() + row * (20_000 + file_id)).hexdigest()
        for file_id in range(2)
    }
