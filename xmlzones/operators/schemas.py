"""Declared record schemas and validation against them.

A declared schema is rows of ``schema_name, version, ordinal, field_path,
data_type, nullable``; ``field_path`` is the element path below the document root
with parts joined by ``/``.  Stored records are flat, so a field's column is its
path parts joined by ``_`` (``author/fname`` gives ``author_fname``).

Validation looks at schemas only, never at values, so it needs no Spark job and
also works on streams.  Missing columns (compared with case) raise ``ValueError``,
extra columns draw a warning and are kept, and the first column whose type differs
raises ``TypeError``.  The same comparison is also available as DataFrames, so
findings can be stored.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

PATH_PART_SEPARATOR = "/"
COLUMN_SEPARATOR = "_"

# Columns the zones add themselves; a declared field with one of these names would
# be overwritten when records are stored.
BOOKKEEPING_COLUMNS = ["processing_time", "year", "month", "day", "hour", "date_partition"]

_TYPE_NAMES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "smallint": T.ShortType(),
    "tinyint": T.ByteType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
}


def type_from_name(name: str) -> T.DataType:
    """The Spark type a declared type name stands for (``string``, ``int``, ...)."""
    key = name.strip().lower()
    if key in _TYPE_NAMES:
        return _TYPE_NAMES[key]
    if key.startswith("decimal"):
        return T._parse_datatype_string(key)
    raise ValueError(f"unknown declared type {name!r}")


def type_name(data_type: T.DataType) -> str:
    """The name a type is compared by: Spark's simple string (``string``, ``int``,
    ``timestamp``, ...)."""
    return data_type.simpleString()


def column_name(field_path: str) -> str:
    """The stored column of a declared path: its parts joined by ``_``."""
    return field_path.replace(PATH_PART_SEPARATOR, COLUMN_SEPARATOR)


def column_expr(field_path_col):
    """:func:`column_name` as a column expression."""
    return F.replace(field_path_col, F.lit(PATH_PART_SEPARATOR), F.lit(COLUMN_SEPARATOR))


@dataclass(frozen=True)
class DeclaredField:
    ordinal: int
    field_path: str
    data_type: str
    nullable: bool = True

    @property
    def parts(self) -> list[str]:
        return self.field_path.split(PATH_PART_SEPARATOR)

    @property
    def column(self) -> str:
        return column_name(self.field_path)


def declared_fields(declared: DataFrame, schema_name: str, version: int) -> list[DeclaredField]:
    """The fields of one declared schema version, in ordinal order.

    The rows are metadata (a few per schema) and are brought to the driver."""
    rows = (
        declared.where((F.col("schema_name") == F.lit(schema_name)) & (F.col("version") == F.lit(version)))
        .select("ordinal", "field_path", "data_type", "nullable")
        .dropDuplicates(["ordinal"])
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise ValueError(f"no declared schema {schema_name} version {version}")
    return [DeclaredField(r.ordinal, r.field_path, r.data_type, bool(r.nullable)) for r in rows]


def flat_struct(fields: list[DeclaredField]) -> T.StructType:
    """The flat struct that stored records of a declared schema carry."""
    return T.StructType([T.StructField(f.column, type_from_name(f.data_type), f.nullable) for f in fields])


def as_struct(expected: T.StructType | str | None) -> T.StructType | None:
    """Accept a ``StructType`` or a DDL string; anything else is a ``TypeError``."""
    if expected is None:
        return None
    if isinstance(expected, T.StructType):
        return expected
    if isinstance(expected, str):
        parsed = T._parse_datatype_string(expected)
        if not isinstance(parsed, T.StructType):
            raise TypeError("expected schema must describe a struct")
        return parsed
    raise TypeError(f"expected schema must be a StructType or DDL string, not {type(expected).__name__}")


def validate_schema(actual: T.StructType, expected: T.StructType | str | None) -> list[str]:
    """Check a table schema against an expected one; returns the extra columns.

    Skipped when ``expected`` is None or empty.  Raises ``ValueError`` naming all
    missing columns (case-sensitive), then ``TypeError`` at the first column whose
    type differs (nullability ignored, no casting).  Extra columns are logged as a
    warning and kept; the zones' own bookkeeping columns are not extra."""
    expected_struct = as_struct(expected)
    if not expected_struct or not expected_struct.fields:
        return []
    actual_names = actual.fieldNames()
    expected_names = expected_struct.fieldNames()
    missing = [n for n in dict.fromkeys(expected_names) if n not in actual_names]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    extra = [n for n in actual_names if n not in expected_names and n not in BOOKKEEPING_COLUMNS]
    if extra:
        log.warning("extra columns kept: %s", ", ".join(extra))
    by_name = {f.name: f for f in actual.fields}
    for f in expected_struct.fields:
        got = by_name[f.name].dataType
        if type_name(got) != type_name(f.dataType):
            raise TypeError(f"column {f.name!r} has type {type_name(got)}, expected {type_name(f.dataType)}")
    return extra


def schema_outcome(actual: T.StructType, expected: T.StructType | str | None) -> str:
    """``ok``, ``missing_columns`` or ``type_mismatch``: what validation would do."""
    try:
        validate_schema(actual, expected)
    except ValueError:
        return "missing_columns"
    except TypeError:
        return "type_mismatch"
    return "ok"


# ---------------------------------------------------------------------------
# Reports as DataFrames


def declared_columns(declared: DataFrame) -> DataFrame:
    """One row per declared field, with the flat column name stored records use."""
    return declared.select(
        "schema_name",
        "version",
        "ordinal",
        column_expr(F.col("field_path")).alias("column"),
        "data_type",
        "nullable",
    )


def declared_schema_problems(declared: DataFrame) -> DataFrame:
    """Declared fields that cannot be stored safely, one row per problem:
    ``path_collision`` (another field has the same column), ``case_collision``
    (another field's column differs only in case), ``reserved_name`` (a
    bookkeeping column, ignoring case) and ``needs_quoting`` (a dot in the name)."""
    cols = declared.select("schema_name", "version", "field_path", column_expr(F.col("field_path")).alias("column"))
    same_name = Window.partitionBy("schema_name", "version", "column")
    same_lower = Window.partitionBy("schema_name", "version", F.lower("column"))
    flagged = cols.select(
        "schema_name",
        "version",
        "field_path",
        F.array(
            F.when(F.count(F.lit(1)).over(same_name) > 1, F.lit("path_collision")),
            F.when(F.size(F.collect_set("column").over(same_lower)) > 1, F.lit("case_collision")),
            F.when(F.lower("column").isin(BOOKKEEPING_COLUMNS), F.lit("reserved_name")),
            F.when(F.col("column").contains("."), F.lit("needs_quoting")),
        ).alias("problems"),
    )
    return (
        flagged.select("schema_name", "version", "field_path", F.explode("problems").alias("problem"))
        .where(F.col("problem").isNotNull())
        .dropDuplicates()
    )


def table_columns(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A table's columns and type names, from its schema (no data is read)."""
    rows = [(f.name, type_name(f.dataType)) for f in schema.fields]
    return spark.createDataFrame(rows, "column string, actual_type string")


def validation_report(spark: SparkSession, table_schema: T.StructType, declared: DataFrame) -> DataFrame:
    """How a table compares with every declared schema version, column by column.

    One row per (schema_name, version, column) for each declared name and each
    non-bookkeeping table column: ``missing``, ``extra``, ``type_mismatch`` or
    ``ok``, with the declared and actual type names.  Several fields with one name
    count once (the first by ordinal)."""
    decl = (
        declared_columns(declared)
        .groupBy("schema_name", "version", "column")
        .agg(F.min_by("data_type", "ordinal").alias("expected_type"))
    )
    table = table_columns(spark, table_schema)
    # Every version is compared with the table's own columns: a literal array as
    # wide as the table's schema, exploded once per version.
    own = [
        F.struct(F.lit(f.name).alias("column"), F.lit(type_name(f.dataType)).alias("actual_type"))
        for f in table_schema.fields
        if f.name not in BOOKKEEPING_COLUMNS
    ]
    versions = declared.select("schema_name", "version").distinct()
    table_per_version = versions.select(
        "schema_name", "version", F.explode(F.array(*own) if own else F.array()).alias("c")
    ).select("schema_name", "version", "c.column", "c.actual_type")
    declared_side = decl.join(F.broadcast(table), "column", "left")
    extra_side = table_per_version.join(decl, ["schema_name", "version", "column"], "left_anti").select(
        "schema_name", "version", "column", F.lit(None).cast("string").alias("expected_type"), "actual_type"
    )
    report = declared_side.select("schema_name", "version", "column", "expected_type", "actual_type").unionByName(extra_side)
    status = (
        F.when(F.col("actual_type").isNull(), F.lit("missing"))
        .when(F.col("expected_type").isNull(), F.lit("extra"))
        .when(F.lower("expected_type") != F.col("actual_type"), F.lit("type_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return report.select("schema_name", "version", "column", status.alias("status"), "expected_type", "actual_type")


def missing_columns(spark: SparkSession, table_schema: T.StructType, declared: DataFrame) -> DataFrame:
    """Declared columns the table lacks, per schema version."""
    return validation_report(spark, table_schema, declared).where("status = 'missing'").select("schema_name", "version", "column")


def extra_columns(spark: SparkSession, table_schema: T.StructType, declared: DataFrame) -> DataFrame:
    """Non-bookkeeping table columns a schema version does not declare."""
    return validation_report(spark, table_schema, declared).where("status = 'extra'").select("schema_name", "version", "column")


def type_mismatches(spark: SparkSession, table_schema: T.StructType, declared: DataFrame) -> DataFrame:
    """Declared columns present in the table with another type."""
    return (
        validation_report(spark, table_schema, declared)
        .where("status = 'type_mismatch'")
        .select("schema_name", "version", "column", "expected_type", "actual_type")
    )
