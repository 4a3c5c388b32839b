"""Round-trip-safe CSV reading and writing, and strict parsing of CSV records stored in a string column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

# RFC 4180 quoting with no trimming; Spark's defaults escape with backslashes and strip whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the file size to bound the work per read task.
_RECORDS_PER_FILE = 1_000_000

# Possessive quantifiers keep matching linear and non-recursive regardless of field length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER_PATTERN = r"-?[0-9]{1,18}"
_NUMERIC_PATTERNS = {
    "bigint": _INTEGER_PATTERN,
    "double": _INTEGER_PATTERN + r"(?:\.[0-9]++)?",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with a header. Nulls and empty strings are both written as empty fields."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        path, emptyValue=""
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files with a header, failing on a malformed record or a header that does not match ``schema``.

    If ``schema`` is omitted, it is inferred in an extra pass over the files.
    """
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(**_CSV_OPTIONS, **strict_options).csv(
        path, schema, inferSchema=schema is None
    )


def matches_schema(raw_record: Column, column_types: Mapping[str, str]) -> Column:
    """Check that a record has exactly one well-formed field per ``bigint``, ``double`` or ``string`` column.

    This is stricter than ``from_csv``, which accepts stray quotes, exponents and plus signs.
    """
    pattern = ",".join(
        f"(?:{_field_pattern(dtype)})" for dtype in column_types.values()
    )
    return coalesce(raw_record.rlike(rf"\A{pattern}\z"), lit(False))


def with_typed_fields(
    df: DataFrame, raw_record: Column, column_types: Mapping[str, str]
) -> DataFrame:
    """Add one typed column per field of a record that passes :func:`matches_schema`. A null record yields nulls."""
    record = col("_record")
    unquoted_fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")),
        _unquote,
    )
    cast_exprs = [
        f"{dtype}(nullif(_fields[{index}], '')) AS `{name}`"
        for index, (name, dtype) in enumerate(column_types.items())
    ]
    return (
        df.withColumn("_record", raw_record)
        .withColumn(
            "_fields",
            when(record.contains('"'), unquoted_fields).otherwise(split(record, ",")),
        )
        .selectExpr("*", *cast_exprs)
        .drop("_record", "_fields")
    )


def _field_pattern(dtype: str) -> str:
    if dtype == "string":
        return _FIELD_PATTERN
    return f'(?:{_NUMERIC_PATTERNS[dtype]})?|"(?:{_NUMERIC_PATTERNS[dtype]})?"'


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
