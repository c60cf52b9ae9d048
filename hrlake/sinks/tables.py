"""Table-level helpers over the session catalog and a lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrlake.sinks.lake import Lake, TableWrite


def read_layer(spark: SparkSession, name: str) -> DataFrame:
    """An upstream layer by its (qualified) catalog name."""
    return spark.table(name)


def materialize(df: DataFrame, name: str, lake: Lake, layer: str, properties: dict[str, str] | None = None,
                comment: str = "") -> DataFrame:
    """Create the table, or replace its contents, as one atomic commit; returns the stored rows."""
    lake.write(name, df, layer, properties=dict(properties or {}), comment=comment)
    return lake.read(name)


def write_clustered(df: DataFrame, name: str, keys: list[str], lake: Lake, layer: str = "silver",
                    properties: dict[str, str] | None = None, comment: str = "") -> DataFrame:
    """Store ``df`` rebalanced by ``keys`` (skewed keys are split) and sorted within files by them,
    so file statistics let readers skip data for a key."""
    lake.write(name, df, layer, properties=dict(properties or {}), comment=comment, cluster_by=tuple(keys))
    return lake.read(name)


def tag_table(spark: SparkSession, name: str, comment: str, properties: dict[str, str]) -> DataFrame:
    """Attach a comment and properties to a catalog table; returns its stored properties."""
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in sorted(properties.items()))
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")
    if comment:
        escaped = comment.replace("'", "\\'")
        spark.sql(f"COMMENT ON TABLE {name} IS '{escaped}'")
    return spark.sql(f"SHOW TBLPROPERTIES {name}")


__all__ = ["read_layer", "materialize", "write_clustered", "tag_table", "TableWrite"]
