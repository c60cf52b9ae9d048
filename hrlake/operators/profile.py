"""Column profile of a table: what is missing, blank, distinct and most common in each column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK = r"(?U)\A\s*\z"


def _as_text(field: T.StructField) -> Column:
    """A text that is equal exactly where the column's values are equal."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.TimestampType):
        c = F.unix_micros(c)  # no time zone, so no hour that occurs twice
    elif isinstance(field.dataType, T.DoubleType):
        c = c + F.lit(0.0)  # -0.0 equals 0.0
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: nulls, blanks, distinct values, and the most common value with its rows.

    One scan and one shuffle serve all columns: values are counted per column
    before the shuffle, so a value that most rows share costs one row per task.
    ``blanks`` and ``top_value`` are null for columns that hold no text; among
    equally common texts the smallest by code points is the top value.
    """
    fields = df.schema.fields
    text_columns = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), _as_text(f).alias("value")) for f in fields])).alias("c"))
    counts = cells.groupBy("c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n"))
    # A row without a count for each column keeps the profile whole for an empty table.
    names = df.sparkSession.createDataFrame([(f.name, None, 0) for f in fields], "column_name string, value string, n long")
    known, is_text = F.col("value").isNotNull(), F.col("column_name").isin(text_columns)
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("less"), "value")))
    return (counts.union(names).groupBy("column_name")
            .agg(F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("nulls"),
                 F.sum(F.when(F.col("value").rlike(BLANK), F.col("n")).otherwise(0)).alias("blanks"),
                 F.count("value").alias("distinct_values"), top.alias("top"))
            .select("column_name", "nulls", F.when(is_text, F.col("blanks")).alias("blanks"), "distinct_values",
                    F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_rows"), F.when(is_text, F.col("top.value")).alias("top_value")))
