"""Deterministic sampling and train/test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair.functions import clock
from tunnelair.functions.draws import SEED, deterministic_uniform, sample_fraction
from tunnelair.operators.ordering import SUM_BEFORE, Ordering
from tunnelair.workspace import store

TRAIN, TEST = "train", "test"

# The percentage of rows used for training, and the sample size for quick experiments.
TRAIN_PERCENT = 80
TRIAL_ROWS = 100_000


def sample(df: DataFrame, n_rows: int = TRIAL_ROWS, seed: int = SEED) -> DataFrame:
    """Return a uniform sample of about `n_rows` readings, or all of them if there are fewer."""
    return df.filter(
        deterministic_uniform("reading_id", "sample", seed)
        < sample_fraction(n_rows, df.count())
    )


def random_split(
    df: DataFrame,
    id_col: str = "reading_id",
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Add a pseudo-random `split` column that is deterministic for each row ID."""
    return df.withColumn(
        "split",
        _split_label(
            deterministic_uniform(id_col, "split", seed) < train_percent / 100
        ),
    )


def temporal_split(df: DataFrame, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add `cutoff` and `split` columns so that every test row is later than every training row.

    The cutoff is the earliest timestamp with at least `train_percent` of the rows at or before it.
    It is computed exactly from per-timestamp counts, so the rows themselves are never sorted.
    """
    timestamp_counts = store(df.groupBy("timestamp").count(), total=F.sum("count"))
    ordering = Ordering.of(
        timestamp_counts.frame, [], ["timestamp"], timestamp_counts.n_rows
    )
    meets_threshold = 100 * (F.col("earlier") + F.col("count")) >= train_percent * (
        timestamp_counts.metrics["total"] or 0
    )
    (cutoff,) = (
        ordering.accumulate(timestamp_counts.frame, SUM_BEFORE, earlier=F.col("count"))
        .filter(meets_threshold)
        .agg(clock.to_epoch_seconds(F.min("timestamp")))
        .first()
    )
    df = df.withColumn("cutoff", clock.from_epoch_seconds(F.lit(cutoff)))
    return df.withColumn("split", _split_label(F.col("timestamp") <= F.col("cutoff")))


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == TRAIN)


def held_out_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == TEST)


def _split_label(is_training: Column) -> Column:
    return F.when(is_training, TRAIN).otherwise(TEST)
