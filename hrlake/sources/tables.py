"""Readers for the raw workforce tables and the declared bronze schemas.

Each table is one Parquet dataset named ``<table>.parquet`` under a source
folder. Reads are lazy; callers select only the columns they need, so Spark
prunes the scan to those columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven bronze fields every producer delivers.
BRONZE_FIELDS = T.StructType([
    T.StructField("employee_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("salary", T.DoubleType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("location", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
])

# Records delivered by the HR source systems: the bronze fields plus the
# delivery row id and the landing batch.
STAFF_RECORDS_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())] + BRONZE_FIELDS.fields
    + [T.StructField("source_file", T.StringType())]
)

# Raw lines of landed JSON-lines files.
FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

NAME_LISTS_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

TRACKED_COLUMNS = ["first_name", "last_name", "email", "department", "job_title", "salary",
                   "hire_date", "location", "status"]


def table_path(source_dir: str, name: str) -> str:
    """Path of the Parquet dataset ``<name>.parquet`` under a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a source folder, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_staff_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw employee records as delivered: repeats, late rows and defects included."""
    return read_table(spark, source_dir, "staff_records", STAFF_RECORDS_SCHEMA)


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines of landed JSON-lines feed files."""
    return read_table(spark, source_dir, "staff_feed_lines", FEED_LINES_SCHEMA)


def read_name_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vocabularies for synthetic employees: (list_name, position, value)."""
    return read_table(spark, source_dir, "name_lists", NAME_LISTS_SCHEMA)
