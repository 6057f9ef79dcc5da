"""End-to-end jobs run on CSV copies of the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tunnelair.analysis import profiles
from tunnelair.analysis.index import BaselineStats
from tunnelair.concurrency import map_concurrently
from tunnelair.sources import replay, tables
from tunnelair.sources.readings import prepare_readings
from tunnelair.workspace import new_temp_dir, scratch_space

_MAIN_JOBS = ("etl", "analysis", "ml", "graph", "streaming")
