"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session unchanged, or create one if there is none."""
    if (active_session := SparkSession.getActiveSession()) is not None:
        return active_session
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
