"""Per-file Parquet schemas, which Spark's reader merges rather than exposing individually."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

_FOOTER_SCHEMA = "path string, row_count bigint, types map<string,string>"


def read_parquet_footers(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per file under `directory` with its `path`, `row_count` and `types` (Spark type by column)."""

    # Nested so that it is serialized by value and executors do not need to import this package.
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "path": pa.string(),
                "row_count": pa.int64(),
                "types": pa.map_(pa.string(), pa.string()),
            }
        )
        for batch in batches:
            footers = []
            for path in batch["path"].to_pylist():
                fs, fs_path = FileSystem.from_uri(
                    quote(path.replace("s3a://", "s3://", 1), safe=":/@")
                )
                footer = pq.read_metadata(fs_path, filesystem=fs)
                types = [
                    (c.name, from_arrow_type(c.type).simpleString())
                    for c in footer.schema.to_arrow_schema()
                ]
                footers.append(
                    {"path": path, "row_count": footer.num_rows, "types": types}
                )
            yield pa.RecordBatch.from_pylist(footers, schema)

    paths_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(directory)
        .select("path")
    )
    # Coalesce because Spark sizes tasks by total file size, while only the footers are read.
    return paths_df.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
        read_footers, _FOOTER_SCHEMA
    )
