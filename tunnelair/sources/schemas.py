"""Input schemas and output column names for the eleven fields of a sensor reading."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The timestamp is a string even in typed input: stations use two formats, and some send bad values.
TYPED_SCHEMA = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("station", StringType()),
        StructField("line", StringType()),
        StructField("co2", DoubleType()),
        StructField("pm25", DoubleType()),
        StructField("noise_db", DoubleType()),
        StructField("humidity", DoubleType()),
        StructField("temperature", DoubleType()),
        StructField("weather", StringType()),
        StructField("passenger_traffic", IntegerType()),
        StructField("event", StringType()),
    ]
)
FIELDS = tuple(TYPED_SCHEMA.names)
DECIMAL_FIELDS = tuple(
    field.name for field in TYPED_SCHEMA if field.dataType == DoubleType()
)
TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in FIELDS])

READING_ID_FIELD = StructField("reading_id", LongType())
READINGS_SCHEMA = StructType([READING_ID_FIELD, *TYPED_SCHEMA])
NUMBERED_FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("delivery_no", IntegerType()),
        *TEXT_SCHEMA,
    ]
)
EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

COLUMN_RENAMES = {
    "station": "station_id",
    "line": "line_id",
    "noise_db": "noise",
    "passenger_traffic": "passengers",
}
RESULT_FIELDS = tuple(COLUMN_RENAMES.get(name, name) for name in FIELDS)
MEASURES = ("pm25", "co2", "noise", "humidity", "temperature", "passengers")
