"""Tests comparing graph results computed from stops with an edge-by-edge reference."""

from itertools import combinations

import numpy as np
import pytest

from tests.helpers import (
    assert_rows_equal,
    frame,
    sql,
    collect_tuples,
)
from tests.messy_tables import reading
from tunnelair.network.graph import Network, build_edges
from tunnelair.sources import tables
from tunnelair.sources.schemas import READINGS_SCHEMA

# Allows for the residual error with a convergence threshold of 0.0001 and a damping factor of 0.85.
SCORE_TOLERANCE = 1e-3


def make_network(spark, lines, pm25=lambda station: 20.0):
    """Build a network with one line per list of station numbers."""
    stops = [
        (station, f"L{line_idx}")
        for line_idx, line in enumerate(lines)
        for station in line
    ]
    rows = [
        reading(n, f"ST_{s:03}", line, pm25=pm25(s))
        for n, (s, line) in enumerate(stops)
    ]
    return Network(frame(spark, rows, READINGS_SCHEMA))


def exact_pagerank(data_dir, edge_view, by_pollution=False):
    """Return PageRank scores by vertex ID, solving the linear system over all edges."""
    pm25 = dict(collect_tuples(sql(data_dir, "SELECT id, pm25_avg FROM vertices")))
    vertex_index = {vertex: n for n, vertex in enumerate(pm25)}
    adjacency = np.zeros((len(vertex_index), len(vertex_index)))
    for src, dst in collect_tuples(sql(data_dir, f"SELECT src, dst FROM {edge_view}")):
        adjacency[vertex_index[dst], vertex_index[src]] += 1
    transition = adjacency / np.maximum(adjacency.sum(axis=0), 1)
    reset_weights = (
        np.maximum(list(pm25.values()), 0)
        if by_pollution
        else np.ones(len(vertex_index))
    )
    scores = np.linalg.solve(
        np.eye(len(vertex_index)) - 0.85 * transition, reset_weights
    )
    return dict(zip(vertex_index, (scores / scores.mean()).tolist()))


@pytest.mark.parametrize("tile_stops", [1, 3, 10])
def test_tiling_generates_each_edge_once(spark, tile_stops):
    lines = [range(1, 11), (2, 3), (50,)]
    edges_df = build_edges(
        make_network(spark, lines).placed_stops, tile_stops=tile_stops
    )
    expected = [
        (*pair, f"L{n}")
        for n, line in enumerate(lines)
        for pair in combinations(line, 2)
    ]
    assert_rows_equal(edges_df.select("src", "dst", "line_id"), expected)


def test_network_counts_rows_and_allows_nulls_in_optional_columns(spark):
    rows = [
        reading(1, "ST_7"),
        reading(2, "ST_007"),
        reading(3, "DEPOT"),
        reading(4, event=None),
    ]
    readings_df = frame(spark, rows, READINGS_SCHEMA)
    strict_network = Network(readings_df)
    assert (
        strict_network.rows_read,
        strict_network.rows_used,
        strict_network.rows_rejected,
    ) == (4, 2, 1)
    assert collect_tuples(strict_network.vertices().select("id", "name")) == [
        (7, "ST_007")
    ]
    assert Network(readings_df, required=("station", "line", "pm25")).rows_used == 3
