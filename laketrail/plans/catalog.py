"""Catalog lifecycle: databases, managed tables, descriptions and comments.

Metadata answers (table lists, column descriptions) are returned as small
DataFrames so they can be queried and joined like any other relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if it does not exist; a second call is a no-op."""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{where}")


def drop_database(spark: SparkSession, name: str, cascade: bool = False, if_exists: bool = True) -> None:
    """Drop a database.  Without ``cascade`` this fails while tables remain;
    with it, managed tables and their data go too."""
    spark.sql(
        f"DROP DATABASE {'IF EXISTS ' if if_exists else ''}{_quote(name)}{' CASCADE' if cascade else ''}"
    )


def use_catalog(spark: SparkSession, catalog: str) -> None:
    """Make ``catalog`` the current catalog."""
    spark.catalog.setCurrentCatalog(catalog)


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Create or replace a managed table with the rows of ``df``; returns
    the stored table."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def drop_table(spark: SparkSession, name: str, if_exists: bool = False) -> None:
    """Drop a table (a managed table's data is deleted).  Without
    ``if_exists`` a missing table is an error."""
    spark.sql(f"DROP TABLE {'IF EXISTS ' if if_exists else ''}{_quote(name)}")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of a database: ``database``, ``table_name`` (lower case)."""
    rows = [(database, t.name.lower()) for t in spark.catalog.listTables(database) if not t.isTemporary]
    return spark.createDataFrame(rows, "database string, table_name string")


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def describe_columns(spark: SparkSession, name: str, order: list[str] | None = None) -> DataFrame:
    """Columns of a stored table: ``col_name``, ``data_type`` (Spark's simple
    type name), ``comment`` and ``is_partition``.

    Partitioned tables list partition columns last in the catalog; pass
    the declared ``order`` to report columns as they were declared.
    """
    cols = spark.catalog.listColumns(name)
    if order:
        rank = {c.lower(): i for i, c in enumerate(order)}
        cols = sorted(cols, key=lambda c: rank.get(c.name.lower(), len(rank)))
    schema = {f.name.lower(): f for f in spark.table(name).schema.fields}
    rows = []
    for c in cols:
        field = schema.get(c.name.lower())
        dtype = _type_name(field.dataType) if field is not None else c.dataType
        rows.append((c.name, dtype, c.description, bool(c.isPartition)))
    return spark.createDataFrame(rows, "col_name string, data_type string, comment string, is_partition boolean")


def table_schema_rows(spark: SparkSession, name: str, label: str | None = None) -> DataFrame:
    """One row per column of a table: ``table_name``, ``position`` (from 1),
    ``col_name``, ``data_type``, ``nullable`` — a printable schema."""
    label = label or name.split(".")[-1].lower()
    fields = spark.table(name).schema.fields
    rows = [(label, i + 1, f.name, _type_name(f.dataType), bool(f.nullable)) for i, f in enumerate(fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, col_name string, data_type string, nullable boolean"
    )


def set_table_comment(spark: SparkSession, name: str, comment: str) -> None:
    """Attach a table-level description."""
    spark.sql(f"COMMENT ON TABLE {_quote(name)} IS {_literal(comment)}")


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The table-level description, or None."""
    return spark.catalog.getTable(name).description
