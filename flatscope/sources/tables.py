"""Checked loads of the listing tables.

Each table is read from Parquet under its declared schema. The file schema
is compared with the declaration first: a missing column, or a column whose
stored type cannot be read as the declared one without loss, fails the load
before any job runs. Extra stored columns are ignored, and only the declared
columns reach the plan, so column pruning starts at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatscope.sources import schemas

# Stored types that may be read as a wider declared type without loss.
_WIDENINGS = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ShortType, T.LongType),
    (T.ByteType, T.IntegerType),
    (T.ByteType, T.LongType),
    (T.FloatType, T.DoubleType),
    (T.IntegerType, T.DoubleType),
    (T.TimestampNTZType, T.TimestampType),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under another type."""


def _readable(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    return (type(stored), type(declared)) in _WIDENINGS


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and return exactly the declared columns."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif not _readable(stored[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[
        (F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType, name: str = "table") -> DataFrame:
    """Read a Parquet table at ``path`` and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema, name)


@dataclass(frozen=True)
class ListingTables:
    """The four listing tables, each conformed to its declared schema."""

    flats: DataFrame
    advertisement: DataFrame
    settlement_type: DataFrame
    city: DataFrame

    def replace(self, **changes) -> "ListingTables":
        values = {"flats": self.flats, "advertisement": self.advertisement,
                  "settlement_type": self.settlement_type, "city": self.city}
        values.update(changes)
        return ListingTables(**values)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder that holds one ``<name>.parquet`` per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, name), schemas.SCHEMAS[name], name)


def load_listing_tables(spark: SparkSession, base_dir: str) -> ListingTables:
    """Load flats, advertisement, settlement_type and city from ``base_dir``."""
    return ListingTables(
        flats=load_table(spark, base_dir, "flats"),
        advertisement=load_table(spark, base_dir, "advertisement"),
        settlement_type=load_table(spark, base_dir, "settlement_type"),
        city=load_table(spark, base_dir, "city"),
    )


def load_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw ad change feed from ``base_dir``."""
    return load_table(spark, base_dir, "ad_snapshots")
