"""The station graph, represented as stops instead of an edge list.

Two stations have one edge for each line they share, so a line of n stations implies n(n-1)/2
edges. The graph is therefore stored as *stops*, one row per station and line. A sum over a
station's edges is a sum over the other stops on its lines; for directed edges, which run from the
lower to the higher id, it is a running sum in id order. The cost is linear in the number of stops.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunnelair import settings
from tunnelair.functions.parsing import station_number
from tunnelair.operators.lookup import LookupTable, estimate_row_bytes
from tunnelair.operators.once import with_pushdown_barrier
from tunnelair.operators.ordering import SUM_BEFORE, SUM_OF_OTHERS, Ordering
from tunnelair.sources.readings import (
    has_no_missing_values,
    prepare_readings,
    filter_valid_time,
)
from tunnelair.sources.schemas import FIELDS
from tunnelair.workspace import materialize, store

VERTEX_MEASURES = ("pm25", "co2", "passengers")
VERTEX_MEANS = tuple(f"{name}_avg" for name in VERTEX_MEASURES)
EDGE_KIND = "same_line"

TILE_KEYS = ("line_id", "src_tile", "dst_tile")
_TILE_STOPS = 500


class Network:
    """Graph of stations connected by shared lines, built from typed readings.

    Readings missing a `required` value are dropped. A station's id is the number in its name, so
    ST_7 and ST_007 are one vertex; readings whose station has no number are counted as rejected.
    """

    def __init__(self, readings: DataFrame, required: tuple[str, ...] = FIELDS):
        is_complete = F.col("is_whole")
        has_id = F.isnotnull("id")
        vertex_id = station_number(F.col("station_id"))
        prepared_readings = prepare_readings(
            readings.withColumn("is_whole", has_no_missing_values(required))
        )
        per_stop = (
            prepared_readings.groupBy("is_whole", "station_id", "line_id")
            .agg(
                F.count("*").alias("n"),
                *(F.sum(name).alias(name) for name in VERTEX_MEASURES),
            )
            .groupBy("is_whole", F.when(is_complete, vertex_id).alias("id"), "line_id")
            .agg(
                F.min("station_id").alias("name"),
                *(F.sum(name).alias(name) for name in ("n", *VERTEX_MEASURES)),
            )
        )
        totals = store(
            per_stop,
            stop_bytes=F.sum(estimate_row_bytes(per_stop.select("id", "line_id"))),
            read=F.sum("n"),
            used=F.sum(F.when(has_id, F.col("n"))),
            rejected=F.sum(F.when(is_complete & ~has_id, F.col("n"))),
        )
        self.rows_read = totals.metrics["read"] or 0
        self.rows_used = totals.metrics["used"] or 0
        self.rows_rejected = totals.metrics["rejected"] or 0
        self.max_stops = totals.n_rows
        self._totals = totals.frame.filter(has_id).drop("is_whole")
        self._whole_rows = prepared_readings.filter(is_complete)
        self._stops_by_vertex = LookupTable(
            self.stops, ("id",), totals.metrics["stop_bytes"] or 0
        )

    @property
    def stops(self) -> DataFrame:
        """One row per vertex `id` and `line_id`."""
        return self._totals.select("id", "line_id")

    @cached_property
    def along_lines(self) -> Ordering:
        """Ordering for aggregating stops, partitioned by line and sorted by vertex id."""
        return Ordering.of(self.stops, ["line_id"], ["id"], self.max_stops)

    @cached_property
    def across_lines(self) -> Ordering:
        """Ordering for aggregating stops, partitioned by vertex id and sorted by line."""
        return Ordering.of(self.stops, ["id"], ["line_id"], self.max_stops)

    @cached_property
    def placed_stops(self) -> DataFrame:
        """Stops with counts of the preceding (`n_before`) and other (`n_others`) stops on the line."""
        stops_with_counts = self.along_lines.accumulate(
            self._totals, SUM_BEFORE, n_before=F.lit(1)
        )
        stops_with_counts = self.along_lines.accumulate(
            stops_with_counts, SUM_OF_OTHERS, n_others=F.lit(1)
        )
        return self.reusable(stops_with_counts)

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize `df` if a line may be long enough to split, as splitting reads it repeatedly."""
        is_small = self.max_stops <= settings.block_rows(df.sparkSession)
        return df if is_small else materialize(df)

    def at_stops(self, vertex_df: DataFrame) -> DataFrame:
        """Join per-vertex rows to each of the vertex's stops, adding `line_id`."""
        if self._stops_by_vertex.fits_broadcast:
            return self._stops_by_vertex.join_to(vertex_df)
        # A hub may be on any number of lines, so distribute the stops across tasks to avoid skew.
        return LookupTable.of(vertex_df, ["id"]).join_to(self.stops)

    def vertices(self) -> DataFrame:
        """Return each vertex with its smallest `station_id` as `name` and its mean readings."""
        return self._totals.groupBy("id").agg(*_vertex_aggregates())

    def vertices_with_degrees(self) -> DataFrame:
        """Return the vertices with their line count, in-degree and out-degree."""
        return self.placed_stops.groupBy("id").agg(
            *_vertex_aggregates(),
            F.count("*").alias("n_lines"),
            F.sum("n_before").alias("in_degree"),
            F.sum(F.col("n_others") - F.col("n_before")).alias("out_degree"),
        )

    def size(self) -> DataFrame:
        """Return a single row with the vertex, line and edge counts."""
        return self.placed_stops.agg(
            F.count_distinct("id").alias("n_vertices"),
            F.count_if(F.col("n_before") == 0).alias("n_lines"),
            F.zeroifnull(F.sum("n_before")).alias("n_edges"),
        )

    def pm25_per(self, period: Column) -> DataFrame:
        """Return `pm25_avg` per vertex and `period`, an aliased expression over `timestamp`."""
        readings_with_id = filter_valid_time(self._whole_rows).withColumn(
            "id", station_number(F.col("station_id"))
        )
        vertex_readings = with_pushdown_barrier(readings_with_id, "id").filter(
            F.isnotnull("id")
        )
        return vertex_readings.groupBy("id", period).agg(
            F.avg("pm25").alias("pm25_avg")
        )

    def daily_pm25(self) -> DataFrame:
        return self.pm25_per(F.to_date("timestamp").alias("date"))

    def edges(self) -> DataFrame:
        """Return the full edge list for export to other tools. It is not needed internally."""
        attr = F.lit(EDGE_KIND).alias("attr")
        return build_edges(self.placed_stops).select("src", "dst", "line_id", attr)


def _vertex_aggregates() -> list[Column]:
    means = [
        (F.sum(name) / F.sum("n")).alias(f"{name}_avg") for name in VERTEX_MEASURES
    ]
    return [F.min("name").alias("name"), *means]


def build_edges(
    stops: DataFrame, carried: tuple[str, ...] = (), tile_stops: int = _TILE_STOPS
) -> DataFrame:
    """Build edges (`src`, `dst`, `line_id`) with `TILE_KEYS` and both endpoints' `carried` columns.

    Each line's self-join is split into tiles of `tile_stops` by `tile_stops` stops. The tiles are
    distributed across the cluster, so no single task holds a long line or emits all its edges.
    """
    stop_tile = F.floor(F.col("n_before") / tile_stops)
    last_tile = F.floor(F.col("n_others") / tile_stops)
    n_partitions = settings.get_shuffle_parallelism(stops.sparkSession)

    def build_join_side(side: str, src_tile: Column, dst_tile: Column) -> DataFrame:
        return stops.select(
            "line_id",
            src_tile.alias("src_tile"),
            dst_tile.alias("dst_tile"),
            F.col("id").alias(side),
            *(F.col(name).alias(f"{side}_{name}") for name in carried),
        ).repartition(n_partitions, *TILE_KEYS)

    sources = build_join_side(
        "src", stop_tile, F.explode(F.sequence(stop_tile, last_tile))
    )
    targets = build_join_side(
        "dst", F.explode(F.sequence(F.lit(0), stop_tile)), stop_tile
    )
    endpoint_columns = [f"{side}_{name}" for name in carried for side in ("src", "dst")]
    return (
        sources.join(targets.hint("merge"), list(TILE_KEYS))
        .filter(F.col("src") < F.col("dst"))
        .select("src", "dst", *TILE_KEYS, *endpoint_columns)
    )
