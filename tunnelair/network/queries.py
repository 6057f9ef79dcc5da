"""Queries on the station network built from a data directory's `readings` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunnelair.network import co_pollution
from tunnelair.network.graph import Network
from tunnelair.sources import tables


def _load_network(spark: SparkSession, data_dir: str) -> Network:
    return Network(tables.readings(spark, data_dir))


def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station-to-line mapping, the most compact representation of the network."""
    return _load_network(spark, data_dir).stops


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station with its mean pollution levels, line count and degrees."""
    return _load_network(spark, data_dir).vertices_with_degrees()


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations, lines and edges in the network."""
    return _load_network(spark, data_dir).size()


def same_line_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge table, with one row per station pair and shared line."""
    return _load_network(spark, data_dir).edges()


def co_pollution_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily PM2.5 correlation for pairs of stations that share a line."""
    return co_pollution.build_weighted_edges(_load_network(spark, data_dir))


def co_pollution_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of connected stations with strongly correlated daily PM2.5."""
    return co_pollution.find_clusters(_load_network(spark, data_dir))
