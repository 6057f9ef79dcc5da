"""Storage of cleaned readings as a Parquet table partitioned by date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunnelair.cleaning.rules import build_export_rows
from tunnelair.operators.lookup import LookupTable
from tunnelair.sources.files import HadoopPath, require_safe_to_overwrite
from tunnelair.sources.schemas import TEXT_SCHEMA
from tunnelair.sources.tables import create_literal_df

HISTORY = "history"


def export_by_date(raw_df: DataFrame, output: str) -> DataFrame:
    """Overwrite `output/cleaned_by_date` with clean rows, verify the count and return the table."""
    cleaned_df = build_export_rows(raw_df)
    observation = Observation()
    path = f"{output}/cleaned_by_date"
    require_safe_to_overwrite(raw_df.sparkSession, path)
    observed_df = _rebalance_by_date(cleaned_df).observe(
        observation, F.count("*").alias("n_rows")
    )
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("date").parquet(path)

    exported_df = (
        raw_df.sparkSession.read.schema(cleaned_df.schema)
        .parquet(path)
        .select(*cleaned_df.columns)
    )
    n_written = observation.get["n_rows"]
    n_found = exported_df.count()
    if n_written != n_found:
        raise OSError(
            f"{n_written} rows were written to {path}, but it holds {n_found}"
        )
    return exported_df


def date_summary(df: DataFrame) -> DataFrame:
    """Compute row and station counts, time range and mean PM2.5 per date of a cleaned table."""
    return df.groupBy("date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("station_id").alias("n_stations"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.avg("pm25").alias("pm25_avg"),
    )


@dataclass(frozen=True)
class IncrementalTable:
    """An incrementally loaded table of cleaned readings that stores each delivery exactly once.

    `table/` is partitioned by date and load, so a load never reads or rewrites another load's rows,
    and retrying an interrupted load overwrites only its own partitions. Completed loads are
    recorded in `receipts/` and skipped on later runs.
    """

    spark: SparkSession
    path: str

    def load_history(self, raw_df: DataFrame) -> bool:
        """Backfill clean rows that predate the feed. Return False if there was nothing to load."""
        return bool(self._load(raw_df.withColumn("load", F.lit(HISTORY))))

    def load_deliveries(self, raw_df: DataFrame) -> int:
        """Load each new `delivery_no`'s clean rows in one write; return the new delivery count."""
        return self._load(
            raw_df.withColumn("load", F.concat(F.lit("delivery-"), "delivery_no"))
        )

    def read(self) -> DataFrame:
        """Read all stored rows, including the `load` column that identifies their source."""
        empty_df = create_literal_df(self.spark, [], TEXT_SCHEMA).withColumn(
            "load", F.lit(HISTORY)
        )
        schema = build_export_rows(empty_df, "load").schema
        return self._read("table", schema).select(*schema.names)

    def _load(self, raw_df: DataFrame) -> int:
        completed_df = self._read("receipts", "load string")
        new_loads = LookupTable.of(
            raw_df.select("load").distinct().join(completed_df, "load", "left_anti"),
            ["load"],
        )
        n_new = new_loads.frame.count()
        if n_new:
            cleaned_df = build_export_rows(
                new_loads.join_to(raw_df, "left_semi"), "load"
            )
            writer = cleaned_df.hint("rebalance", "date", "load").write.mode(
                "overwrite"
            )
            writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("date", "load").parquet(f"{self.path}/table")
            new_loads.frame.write.mode("append").parquet(f"{self.path}/receipts")
        return n_new

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        directory = HadoopPath(self.spark, self.path) / name
        return self.spark.read.schema(schema).parquet(
            *([directory.path] if directory.exists() else [])
        )


def load_summary(df: DataFrame) -> DataFrame:
    """Count the backfill and feed rows for each date of an `IncrementalTable`."""
    is_from_feed = F.col("load") != HISTORY
    return df.groupBy("date").agg(
        F.count_if(~is_from_feed).alias("n_history"),
        F.count_if(is_from_feed).alias("n_feed"),
        F.count_distinct(F.when(is_from_feed, F.col("load"))).alias("n_deliveries"),
        F.avg("pm25").alias("pm25_avg"),
    )


def _rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by date to limit file counts; AQE coalesces small partitions and splits large ones."""
    return df.hint("rebalance", "date")
