"""Deterministic sampling by row ID, independent of partitioning, row order and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def deterministic_uniform(row_id: Column | str, salt: str, seed: int = SEED) -> Column:
    """Hash `row_id` to a uniform value in [0, 1). Different salts give independent values."""
    hashed = F.xxhash64(F.lit(salt), F.lit(seed), row_id)
    return F.shiftrightunsigned(hashed, 11) / float(1 << 53)


def sample_fraction(target_rows: int, total_rows: int) -> float:
    """Return the sampling fraction that yields about `target_rows` rows, capped at 1.0."""
    return 1.0 if total_rows <= target_rows else target_rows / total_rows
