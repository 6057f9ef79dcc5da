"""Library size thresholds. They are regular Spark configs and can be set with `--conf`."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BLOCK_ROWS_KEY = "spark.tunnelair.blockRows"
BROADCAST_BYTES_KEY = "spark.tunnelair.broadcastBytes"
DENSE_TREE_CELLS_KEY = "spark.tunnelair.denseTreeCells"


def block_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group or table is not worth splitting across tasks."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, "50000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, for broadcasting a lookup table."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 << 20)))


def get_max_dense_tree_cells(spark: SparkSession) -> int:
    """Return the maximum training rows times bins for fitting trees on MLlib's dense histograms."""
    return int(spark.conf.get(DENSE_TREE_CELLS_KEY, "500000000"))


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configs, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    changed_keys = [key for key in values if original_values[key] != values[key]]
    for key in changed_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])
