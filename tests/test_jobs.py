"""End-to-end tests that run the jobs through the CLI on a synthetic CSV file."""

import csv
import json
import random
from pathlib import Path

import pytest

from tests.helpers import QUERIES
from tests.messy_tables import make_raw_reading
from tunnelair import workspace
from tunnelair.cli import main
from tunnelair.learning.models import BOOSTED, FOREST, EnsembleConfig
from tunnelair.sources.schemas import FIELDS

N_VALID_ROWS = 300
SMALL_ENSEMBLES = (
    EnsembleConfig(FOREST, n_trees=3, depth=3),
    EnsembleConfig(BOOSTED, n_trees=2, depth=2),
)


def write_source(source_dir, rows) -> str:
    source_dir.mkdir()
    with (source_dir / "readings.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, FIELDS)
        writer.writeheader()
        writer.writerows(rows)
    return str(source_dir)


@pytest.fixture
def source(tmp_path):
    rng = random.Random(4)
    rows = [
        make_raw_reading(
            station=f"ST_00{n % 3}",
            time=f"01/03/2024 {n % 24:02}:{n % 59:02}",
            pm25=round(20 * (n % 3) + rng.uniform(1, 9), 1),
            event=rng.choice(["none", "market", "holiday"]),
        )
        for n in range(N_VALID_ROWS)
    ]
    edge_cases = [
        make_raw_reading(time="junk"),
        make_raw_reading(pm25=None),
        make_raw_reading(station="DEPOT"),
    ]
    return write_source(tmp_path / "in", rows + edge_cases)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, source, output):
    def run_command(job, *options):
        main([job, source, str(output), "--show", "1", *options])
        return json.loads((output / "report.json").read_text())

    return run_command


@pytest.mark.parametrize(
    "arguments", [[], ["tidy", "in", "out"]], ids=["no name", "unknown name"]
)
def test_invalid_command_prints_usage_and_fails(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    stderr = capsys.readouterr().err
    assert exc_info.value.code == 2 and "usage" in stderr
    assert all(name in stderr for name in arguments[:1])


def test_etl_writes_report_and_overwrites_export(run, output):
    run("etl")
    report = run("etl", "--single-file", "--quarantine")
    assert (report["rows_read"], report["rows_used"]) == (
        N_VALID_ROWS + 3,
        N_VALID_ROWS + 1,
    )
    assert report["rows_dropped"] == {"bad_pm25": 1, "bad_timestamp": 1}
    [export_file] = (output / "cleaned").glob("*.csv")
    header, *lines = export_file.read_text().splitlines()
    assert header.split(",") == list(report["columns"])
    assert len(lines) == N_VALID_ROWS + 1


def test_etl_overwrites_partial_export_but_not_unrelated_files(run, output):
    cleaned_dir = output / "cleaned"
    (cleaned_dir / "_temporary").mkdir(parents=True)
    (cleaned_dir / "part-00000.csv").write_text("half written")
    (cleaned_dir / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        run("etl")
    (cleaned_dir / "notes.txt").rename(output / "notes.txt")
    run("etl")
    assert not (cleaned_dir / "part-00000.csv").exists()


def test_graph_reports_size_and_cleans_up_checkpoints(spark, run, output):
    checkpoint_dir = Path(spark.conf.get(workspace.CHECKPOINT_DIR_KEY))
    paths_before = set(checkpoint_dir.glob("tunnelair-*/*"))
    report = run("graph", "--undirected")
    assert set(checkpoint_dir.glob("tunnelair-*/*")) == paths_before
    expected_counts = {
        "rows_used": N_VALID_ROWS + 1,
        "rows_without_station_id": 1,
        "n_vertices": 3,
        "n_edges": 3,
    }
    assert expected_counts.items() <= report.items()
    stations = spark.read.parquet(str(output / "stations")).collect()
    assert [row.pagerank for row in stations] == pytest.approx([1, 1, 1])


def test_streaming_processes_each_file_once(run):
    first, second = run("streaming"), run("streaming")
    assert (first["rows_read"], first["rows_used"]) == (
        N_VALID_ROWS + 3,
        N_VALID_ROWS + 2,
    )
    assert (
        first["last_trigger"]["windows_new"]
        == first["last_trigger"]["windows_total"]
        > 0
    )
    assert second["rows_read"] == 0


def test_overlapping_windows_count_each_row_once(run):
    report = run("streaming", "--slide", "4 minutes")
    assert (report["rows_read"], report["rows_used"]) == (
        N_VALID_ROWS + 3,
        N_VALID_ROWS + 2,
    )


@pytest.mark.parametrize(
    "name, count", [("clean", "count(*)"), ("profiles", "sum(n_feed)")]
)
def test_watch_starts_stream_by_name(spark, source, output, name, count):
    main(["watch", name, source, str(output), "--history", source])
    result_df = spark.read.parquet(str(output / "table"))
    assert result_df.selectExpr(count).first()[0] == N_VALID_ROWS + 1


@pytest.mark.parametrize(
    "name, need", [("status", "a numbered feed"), ("line-index", "a history")]
)
def test_stream_raises_on_missing_required_input(spark, source, output, name, need):
    with pytest.raises(ValueError, match=f"needs {need}"):
        main(["watch", name, source, str(output)])
    assert not output.exists()


def test_queries_can_be_listed_and_run(spark, small_tables, output, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "top_polluters", small_tables, "--output", str(output)])
    assert spark.read.parquet(str(output / "top_polluters")).count() == 10
