"""CSV files with headers, read with explicit schemas and written losslessly.

Set `multiline` for files whose quoted fields may contain line breaks. Such files are not
splittable, so it suits directories of many files rather than one large export.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tunnelair.operators.lookup import LookupTable
from tunnelair.operators.ordering import SUM_BEFORE, Ordering
from tunnelair.sources.files import require_safe_to_overwrite
from tunnelair.sources.schemas import (
    FIELDS,
    READING_ID_FIELD,
    COLUMN_RENAMES,
    TEXT_SCHEMA,
    TYPED_SCHEMA,
)
from tunnelair.workspace import materialize, store

_SPLIT_KEYS = ("file_path", "file_block_start")
_DIALECT = {"header": True, "escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An empty field is always read as null. Setting `nullValue` to a sentinel that never occurs keeps
# Spark from also reading a quoted empty string as null.
READ_OPTIONS = {**_DIALECT, "nullValue": "\x00null\x00"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read CSV files, failing if a header differs from `schema` in column names or order."""
    options = {**READ_OPTIONS, "multiLine": multiline, "enforceSchema": False}
    return spark.read.schema(schema).options(**options).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite the CSV export at `path`.

    With `single_file` the rows are still computed in parallel, but one task writes them all.
    """
    require_safe_to_overwrite(df.sparkSession, path)
    output_df = df.repartition(1) if single_file else df
    output_df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_text_readings(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read the eleven fields as strings."""
    header = _read_header(spark, path)
    _require_columns(header, TEXT_SCHEMA.names, path)
    return read_csv(
        spark, path, align_schema_to_header(TEXT_SCHEMA, header), multiline
    ).select(*FIELDS)


def read_typed_readings(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read `reading_id` and the eleven typed fields; unparseable numbers become null.

    The cleaning job's export contains four fields twice: as raw strings, and cleaned under their
    output column names. The cleaned columns are read. If there is no `reading_id` column, each
    row's id is its position across all files, ordered by path.
    """
    header = _read_header(spark, path)
    cleaned_names = {
        field: name for field, name in COLUMN_RENAMES.items() if name in header
    }
    fields = [
        StructField(cleaned_names.get(f.name, f.name), f.dataType) for f in TYPED_SCHEMA
    ]
    _require_columns(header, [field.name for field in fields], path)
    df = read_csv(
        spark,
        path,
        align_schema_to_header([READING_ID_FIELD, *fields], header),
        multiline,
    )
    columns = [F.col(field.name).alias(name) for field, name in zip(fields, FIELDS)]
    if READING_ID_FIELD.name in header:
        return df.select(READING_ID_FIELD.name, *columns)
    return _with_row_ids(
        df.select(*columns, *(f"_metadata.{name}" for name in _SPLIT_KEYS))
    )


def align_schema_to_header(
    fields: Iterable[StructField], header: Sequence[str]
) -> StructType:
    """Build a schema in the order of the lowercase `header`, typing unknown columns as strings."""
    fields_by_name = {field.name: field for field in fields}
    return StructType(
        [fields_by_name.get(name, StructField(name, StringType())) for name in header]
    )


def _read_header(spark: SparkSession, path: str) -> list[str]:
    return [
        name.lower() for name in spark.read.options(**READ_OPTIONS).csv(path).columns
    ]


def _require_columns(
    header: Sequence[str], required_columns: Sequence[str], path: str
) -> None:
    if missing := [name for name in required_columns if name not in header]:
        raise ValueError(f"The header of {path} lacks {', '.join(missing)}")


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Assign row ids that do not depend on the input splits, without sorting the rows.

    Spark assigns consecutive ids within a split. Each split's ids are offset to start at the total
    row count of all preceding splits.
    """
    numbered_df = materialize(df.withColumn("number", F.monotonically_increasing_id()))
    split_stats = store(
        numbered_df.groupBy(*_SPLIT_KEYS).agg(
            F.min("number").alias("first"), F.count("*").alias("n")
        )
    )
    ordering = Ordering.of(
        split_stats.frame, [], [*_SPLIT_KEYS, "first"], split_stats.n_rows
    )
    cumulative_df = ordering.accumulate(
        split_stats.frame, SUM_BEFORE, before=F.col("n")
    )
    offsets = LookupTable.of(
        cumulative_df.selectExpr(*_SPLIT_KEYS, "before - first AS shift"), _SPLIT_KEYS
    )
    return offsets.join_to(numbered_df).selectExpr(
        f"number + shift AS {READING_ID_FIELD.name}", *FIELDS
    )
