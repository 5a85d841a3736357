"""Test helpers for writing input tables and comparing results."""

import math
import os
import re
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from variantlake.sources.outputs import Outputs
from variantlake.sources.tables import SCHEMAS


class InputTables:
    """Expose each input table in a directory as a lazily loaded attribute holding its rows."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name not in SCHEMAS:
            raise AttributeError(name)
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]
        setattr(self, name, rows)
        return rows

    def sql(self, query):
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in SCHEMAS:
                path = Path(self.folder, f"{name}.parquet")
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
            return connection.sql(query).to_arrow_table()


def to_arrow_table(name, rows):
    """Convert rows (dicts, or tuples in column order) to an Arrow table with the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def write_tables(input_dir, **rows):
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    Path(input_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows.get(name, [])), f"{input_dir}/{name}.parquet"
        )
    return InputTables(input_dir)


def append_landing_file(input_dir, name, rows):
    """Add a Parquet file to a table's landing directory, with a later modification time than the previous files."""
    landing_dir = Path(input_dir, f"{name}.parquet")
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(landing_dir.iterdir()))
    # Write to a hidden file and rename it so that a running stream never reads a partial file.
    pq.write_table(to_arrow_table(name, rows), temp_path := landing_dir / ".draft")
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(landing_dir / f"{file_index:04d}.parquet")


def collect_tuples(result):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def read_output_table(spark, output_dir, name):
    """Return the current rows of a job's output table."""
    return Outputs(spark, output_dir).table(name).read().collect()


def _row_sort_key(row):
    return repr(
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in row
            if not isinstance(value, float)
        ]
    )


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row!r}, expected {expected_row!r}"
    assert len(actual) == len(
        expected
    ), f"left over: {(actual[len(expected) :] or expected[len(actual) :])[:3]}"


def read_folder_files(root_dir):
    """Return the contents of every file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(root_dir)): path.read_bytes()
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    store = sc._jsc.sc().statusStore()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # A long-running session evicts skipped stages immediately. They processed no rows, so they can be ignored.
    stages += map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids))


def get_scan_schemas(df):
    """Return the read schema of each scan in a DataFrame's physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"ReadSchema: (.*)", plan)
