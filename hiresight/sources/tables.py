"""Reading the raw tables of a landing folder.

A landing folder holds one dataset per table, named ``<table>.<format>``
(for instance ``candidates.parquet``). Every reader applies the declared schema
of :mod:`hiresight.schemas`, so Spark skips schema inference and prunes
columns and pushes filters straight into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hiresight import schemas


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read ``table`` from ``data_dir`` under its declared schema."""
    reader = spark.read.schema(schemas.TABLES[table]).format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.option("mode", "FAILFAST")
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(table_path(data_dir, table, fmt))


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, T.TimestampType)
    return stored == declared


def scan_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table under its declared column names and types.

    Rows come back exactly as stored (repeated deliveries, NULLs and text
    untouched). For self-describing formats the stored schema is checked
    first: a missing column or a column of another type raises ``ValueError``
    instead of silently becoming NULL; extra stored columns are dropped.
    Text formats are parsed in FAILFAST mode, so a value of the wrong type
    fails the read.
    """
    declared = schemas.TABLES[table]
    if fmt in ("csv", "json"):
        reader = spark.read.schema(declared).format(fmt).option("mode", "FAILFAST")
        if fmt == "csv":
            reader = reader.option("header", "true")
        return reader.load(path)
    stored = spark.read.format(fmt).load(path)
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif not _same_type(stored_types[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{table} at {path}: " + "; ".join(problems))
    return stored.select(*[field.name for field in declared.fields])


def scan_stage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage log of a landing folder, read strictly (see :func:`scan_table`)."""
    return scan_table(spark, table_path(data_dir, "stage_transitions"), "stage_transitions")
