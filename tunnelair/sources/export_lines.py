"""Line-by-line parsing of CSV exports, so that a malformed line does not affect other records.

The functions take *data lines*: rows of `file_id` and `line_text` without headers or blank lines.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from tunnelair.functions.parsing import parse_decimal, parse_integer, parse_iso_time
from tunnelair.operators.once import with_pushdown_barrier
from tunnelair.sources.readings import prepare_readings
from tunnelair.sources.schemas import FIELDS, RESULT_FIELDS, TYPED_SCHEMA
from tunnelair.sources.tables import overwrite_table
from tunnelair.workspace import new_temp_dir

_CORRUPT_RECORD_COLUMN = "_ragged"
_LINE_SCHEMA = ", ".join(f"{name} string" for name in (*FIELDS, _CORRUPT_RECORD_COLUMN))
_LINE_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Spark's CSV parser fails outright on a line with more fields than this.
_PARSER_FIELD_LIMIT = 20480
_EXTRA_FIELDS_PATTERN = (
    rf'(?s)\A((?:(?>"(?:[^"]++|"")*+")?+[^,]*+,){{{len(FIELDS)}}}).*'
)


def filter_data_lines(export_lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines from a table of (`file_id`, `line_no`, `line_text`)."""
    is_data = (F.col("line_no") != 1) & (F.trim("line_text") != "")
    return export_lines.filter(is_data)


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the data lines of the CSV files at `path`, using each file's path as its `file_id`."""
    whole_line_options = {"header": True, "sep": "\x00\x01", "quote": "\x00"}
    lines = (
        spark.read.schema("line_text string").options(**whole_line_options).csv(path)
    )
    return lines.select(F.col("_metadata.file_path").alias("file_id"), "line_text")


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the first eleven fields as strings, and a `malformed` flag for any other field count."""
    text = F.col("line_text")
    may_exceed_limit = F.octet_length(text) >= _PARSER_FIELD_LIMIT
    text = F.when(
        may_exceed_limit, F.regexp_replace(text, _EXTRA_FIELDS_PATTERN, "$1")
    ).otherwise(text)
    parsed_df = lines.withColumn(
        "fields", F.from_csv(text, _LINE_SCHEMA, _LINE_OPTIONS)
    )
    fields_df = with_pushdown_barrier(parsed_df, "fields").select(
        *lines.columns, "fields.*"
    )
    return fields_df.withColumn("malformed", F.isnotnull(_CORRUPT_RECORD_COLUMN)).drop(
        _CORRUPT_RECORD_COLUMN
    )


def scan_typed(
    lines: DataFrame, path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return prepared readings that match the typed schema, and quarantined lines with a `reason`.

    Each line is parsed once and written under `path`, to the `outcome=typed` or
    `outcome=quarantined` partition.
    """
    parsers = {DoubleType(): parse_decimal, IntegerType(): parse_integer}
    numeric_fields = [field for field in TYPED_SCHEMA if field.dataType in parsers]
    parse_exprs = [
        parsers[field.dataType](F.trim(field.name)).alias(field.name)
        for field in numeric_fields
    ]
    numeric_columns = {
        field.name: F.col("numbers")[field.name] for field in numeric_fields
    }
    parse_failures = [
        F.isnotnull(name) & number.isNull() for name, number in numeric_columns.items()
    ]
    reason = F.when(F.col("malformed"), "field_count").when(
        reduce(operator.or_, parse_failures), "not_a_number"
    )
    fields_df = with_pushdown_barrier(
        split_fields(lines).withColumn("numbers", F.struct(*parse_exprs)), "numbers"
    )
    is_valid = F.isnull("reason")
    validated_df = prepare_readings(
        fields_df.withColumn("reason", reason)
        .withColumns(numeric_columns)
        .drop("numbers")
    )
    validated_df = validated_df.withColumns(
        {
            "line_text": F.when(~is_valid, F.col("line_text")),
            "outcome": F.when(is_valid, "typed").otherwise("quarantined"),
        }
    )
    stored_df = overwrite_table(
        validated_df, path or new_temp_dir(lines.sparkSession, "lines"), "outcome"
    )
    return (
        stored_df.filter("outcome = 'typed'").select("file_id", *RESULT_FIELDS),
        stored_df.filter("outcome = 'quarantined'").select(*lines.columns, "reason"),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer, per file and column, the narrowest type that fits all values in well-formed lines."""
    values_df = (
        split_fields(lines)
        .filter(~F.col("malformed"))
        .select(
            "file_id",
            F.posexplode(F.array(*map(F.trim, FIELDS))).alias("place", "value"),
        )
    )
    value, n_values = F.col("value"), F.count("value")
    match_counts = {
        "int": F.count(parse_integer(value, "int")),
        "bigint": F.count(parse_integer(value, "bigint")),
        "double": F.count(parse_decimal(value)),
        "timestamp": F.count(parse_iso_time(value)),
    }
    return (
        values_df.groupBy("file_id", (F.col("place") + 1).alias("position"))
        .agg(
            _narrowest_matching_type(match_counts, n_values).alias("inferred_type"),
            n_values.alias("n_values"),
            (n_values - match_counts["double"]).alias("n_not_numeric"),
        )
        .withColumn("column_name", F.element_at(F.lit(list(FIELDS)), F.col("position")))
        .select(
            "file_id",
            "position",
            "column_name",
            "inferred_type",
            "n_values",
            "n_not_numeric",
        )
    )


def _narrowest_matching_type(
    match_counts: dict[str, Column], n_values: Column
) -> Column:
    candidates = [
        F.when((n_values > 0) & (n == n_values), name)
        for name, n in match_counts.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))
