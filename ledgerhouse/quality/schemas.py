"""Schema validation for incoming JSON and stored Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    map_contains_key,
    map_keys,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from ledgerhouse.functions.casts import try_date
from ledgerhouse.functions.json_fields import (
    is_number,
    is_string,
    scalar_text,
    with_json_fields,
)
from ledgerhouse.functions.nulls import drop_row_if_null
from ledgerhouse.quality.audit import Audit
from ledgerhouse.sources.feeds import BRONZE_FEEDS, LANDING_LINES, Feed
from ledgerhouse.sources.files import Location
from ledgerhouse.sources.footers import read_parquet_footers
from ledgerhouse.sources.table import NULL_PARTITION


def json_conforms(lines: DataFrame, feeds: Sequence[Feed] = BRONZE_FEEDS) -> Audit:
    """Count the JSON objects with a missing, undeclared or wrongly typed field, by feed and key."""
    feed_names = [feed.name for feed in feeds]
    declared_types = coalesce(
        *[
            when(col("feed") == feed.name, _build_type_map(feed.schema))
            for feed in feeds
        ]
    )
    json_objects = with_json_fields(lines.filter(col("feed").isin(feed_names))).filter(
        col("fields").isNotNull()
    )
    exploded_keys = json_objects.withColumn(
        "key_name", explode(array_union(map_keys(declared_types), map_keys("fields")))
    )
    declared_type = declared_types[col("key_name")]
    value = col("fields")[col("key_name")]
    type_matches = (
        when(declared_type == "double", is_number(value))
        .when(declared_type == "date", try_date(scalar_text(value)).isNotNull())
        .otherwise(is_string(value))
    )
    violation = _classify_schema_violation(
        declared_type.isNotNull(),
        map_contains_key("fields", col("key_name")),
        value.isNull() | type_matches,
    )
    findings = (
        exploded_keys.withColumn("problem", drop_row_if_null(violation))
        .groupBy("feed", "key_name", "problem")
        .agg(count("*").alias("line_count"), F.min("file_name").alias("first_file"))
    )
    return Audit("json_schema", findings, col("feed"), feed_names)


def files_conform(spark: SparkSession, base_dir: str, schema: StructType) -> Audit:
    """Validate the files in each `<base_dir>/delivery=<date>/` partition against the declared columns and types.

    Only the Parquet footers are read, on the executors. row_count is the number of rows in the affected files.
    """
    declared_types = _build_type_map(schema)
    delivery_date = try_date(regexp_extract("path", "/delivery=([^/]*)/", 1)).alias(
        "record_date"
    )
    file_columns = read_parquet_footers(spark, base_dir).select(
        delivery_date,
        "*",
        explode(array_union(map_keys(declared_types), map_keys("types"))).alias(
            "column_name"
        ),
    )
    declared_type = declared_types[col("column_name")]
    found_type = col("types")[col("column_name")]
    violation = _classify_schema_violation(
        declared_type.isNotNull(), found_type.isNotNull(), declared_type == found_type
    )
    findings = (
        file_columns.withColumns(
            {
                "problem": violation,
                "declared_type": declared_type,
                "found_type": found_type,
            }
        )
        .filter(col("problem").isNotNull())
        .groupBy("record_date", "column_name", "problem", "declared_type", "found_type")
        .agg(F.sum("row_count").alias("row_count"))
    )
    partition_names = Location(spark, base_dir).children()
    deliveries = [
        name.removeprefix("delivery=").replace(NULL_PARTITION, "undated")
        for name in partition_names
    ]
    subject = coalesce(col("record_date").cast("string"), lit("undated"))
    return Audit("file_schemas", findings, subject, deliveries)


def _build_type_map(schema: StructType) -> Column:
    return create_map(
        *[
            lit(item)
            for field in schema
            for item in (field.name, field.dataType.simpleString())
        ]
    )


def _classify_schema_violation(
    is_declared: Column, is_present: Column, type_matches: Column
) -> Column:
    return (
        when(~is_declared, "undeclared")
        .when(~is_present, "missing")
        .when(~type_matches, "wrong_type")
    )


def json_schema_audit(spark: SparkSession, data_dir: str) -> Audit:
    """Validate incoming JSON against the declared bronze schemas before ingestion."""
    return json_conforms(LANDING_LINES.read(spark, data_dir))


def dq_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing, undeclared and wrongly typed fields in the JSON awaiting ingestion."""
    return json_schema_audit(spark, data_dir).report().findings
