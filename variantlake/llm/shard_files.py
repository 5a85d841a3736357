"""Content-addressed files that tasks read and write directly, in a directory shared by all executors.

Files are named by their content hash and written atomically. Readers get the file names from a
table committed by Spark, so task retries and partial failures are safe.
"""

import uuid

import xxhash
from pyspark.sql import SparkSession

from variantlake.sources.files import locate
from variantlake.sources.filesystem import qualify_path


class FileStore:
    def __init__(self, spark: SparkSession, path: str):
        self.system, self.root = locate(qualify_path(spark, path))

    def put(self, content: bytes, suffix: str) -> str:
        """Store a file and return its name."""
        name = xxhash.xxh3_128_hexdigest(content) + suffix
        temp_path = f"{self.root}/.{uuid.uuid4().hex}.partial"
        self.system.create_dir(self.root)
        with self.system.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        self.system.move(temp_path, f"{self.root}/{name}")
        return name

    def get(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a whole file or a byte range from it."""
        with self.system.open_input_file(f"{self.root}/{name}") as file:
            return file.read_at(
                file.size() - offset if length is None else length, offset
            )
