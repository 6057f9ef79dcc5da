"""Correlate and cluster connected stations by their daily PM2.5."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunnelair.functions.measures import round_for_comparison, pearson
from tunnelair.network.graph import TILE_KEYS, Network, build_edges
from tunnelair.operators.components import with_component
from tunnelair.operators.lookup import LookupTable
from tunnelair.operators.ordering import SUM, Ordering
from tunnelair.workspace import store

# Minimum overlapping days for a correlation, and minimum correlation to cluster two stations.
MIN_COMMON_DAYS = 10
MIN_EDGE_CORRELATION = 0.7

# Each edge requires a scan of its daily series, so use smaller tiles than the plain edge table.
_TILE_STOPS = 100


def build_weighted_edges(
    network: Network, min_days: int = MIN_COMMON_DAYS
) -> DataFrame:
    """Return adjacent vertex pairs with the correlation `corr` of their daily means over `n_days`.

    Each vertex's means are packed into an array aligned to all dates in the network. A pair is
    assigned to the first line its vertices share, and is correlated in the task that builds its
    tile of that line. Pairs are never shuffled, and filters on the result run in the same task.
    """
    daily = store(network.daily_pm25(), dates=F.collect_set(F.unix_date("date")))
    dates = F.lit(sorted(daily.metrics["dates"])).cast("array<int>")
    means_by_date = F.map_from_entries(
        F.collect_list(F.struct(F.unix_date("date"), "pm25_avg"))
    )
    aligned = F.map_zip_with(
        F.map_from_arrays(dates, dates), "days", lambda date, _, mean: mean
    )
    lines = network.stops.groupBy("id").agg(F.collect_list("line_id").alias("lines"))
    series = (
        daily.frame.groupBy("id")
        .agg(means_by_date.alias("days"))
        .filter(F.size("days") >= min_days)
        .withColumn("days", F.map_values(aligned))
        .join(lines, "id")
    )
    stops = LookupTable.of(series, ["id"]).join_to(network.placed_stops)
    stops = stops.withColumn(
        "lines", F.filter("lines", lambda line: line < F.col("line_id"))
    )

    x, y = "src_days", "dst_days"
    x_varies, y_varies = (
        round_for_comparison(F.min(side)) < round_for_comparison(F.max(side))
        for side in (x, y)
    )
    return (
        build_edges(stops, carried=("days", "lines"), tile_stops=_TILE_STOPS)
        .filter(~F.arrays_overlap("src_lines", "dst_lines"))
        .select(*TILE_KEYS, "src", "dst", F.inline(F.arrays_zip(x, y)))
        .dropna(subset=[x, y])
        .groupBy(*TILE_KEYS, "src", "dst")
        .agg(
            F.count("*").alias("n_days"),
            F.when(x_varies & y_varies, pearson(x, y)).alias("corr"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop(*TILE_KEYS)
    )


def find_clusters(
    network: Network,
    min_days: int = MIN_COMMON_DAYS,
    min_corr: float = MIN_EDGE_CORRELATION,
) -> DataFrame:
    """Assign each vertex a `cluster`: the smallest id reachable over strongly correlated edges."""
    edges = build_weighted_edges(network, min_days).filter(
        round_for_comparison("corr") >= min_corr
    )
    members = store(with_component(network.vertices().select("id"), edges))
    cluster_ordering = Ordering.of(members.frame, ["component"], ["id"], members.n_rows)
    members_with_size = cluster_ordering.accumulate(
        members.frame, SUM, cluster_size=F.lit(1)
    )
    return members_with_size.withColumnRenamed("component", "cluster")
