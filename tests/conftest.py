import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import odd_rows
from tests.support import InputTables, write_tables
from variantlake.session import get_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many short queries, so the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so the tests use an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample():
    return InputTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.build_all_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd", "sample", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a job runner that injects a failure just before a table write, leaving a partially written directory."""

    def run_with_write_failure(table_name, job, skip=0):
        original_write = DataFrameWriter.parquet
        write_counter = count()

        def write_or_fail(writer, path, **options):
            if f"/{table_name}/" in path and next(write_counter) == skip:
                Path(path).mkdir(parents=True)
                Path(path, "part-0.parquet").write_bytes(b"cut off on purpose")
                raise InterruptedError("stopped by the test")
            original_write(writer, path, **options)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(DataFrameWriter, "parquet", write_or_fail)
            job()

    return run_with_write_failure
