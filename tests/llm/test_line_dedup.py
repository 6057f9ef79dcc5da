"""Test line deduplication against a reference, and `LineIndex` across batches and restarts."""

import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows_equal, assert_tables_equal, executed_plan, frame
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
)
from tunnelair.llm import line_dedup, queries
from tunnelair.llm.line_dedup import LineIndex, drop_common_lines, hash_lines

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def key_of(line):
    return re.sub(
        "[A-Z]", lambda match: match[0].lower(), line.strip(line_dedup.WHITESPACE)
    )


def reference_line_dedup(texts, min_documents):
    doc_lines = [(text or "").split("\n") for text in texts]
    doc_freq = Counter(
        key for lines in doc_lines for key in set(map(key_of, lines)) if key
    )
    retained_lines = [
        [line for line in lines if doc_freq[key_of(line)] < min_documents]
        for lines in doc_lines
    ]
    return [
        (n, "\n".join(after), len(before), len(before) - len(after))
        for n, (before, after) in enumerate(zip(doc_lines, retained_lines))
    ]


def test_keys_are_trimmed_ascii_lowercased_and_counted_once_per_document(spark):
    texts = [
        "Menu\nÉté\n\nx\nx\nx",
        " MENU\t\r\nété\n",
        "own\n\x0bmenu\x0c\nété\n \nx",
        "menu\xa0",
    ]
    expected = [
        (0, "Été\n\nx\nx\nx", 6, 1),
        (1, "été\n", 3, 1),
        (2, "own\nété\n \nx", 5, 1),
    ]
    assert_rows_equal(
        drop_common_lines(documents(spark, texts), 3),
        [*expected, (3, "menu\xa0", 1, 0)],
    )


@pytest.mark.parametrize("n_batches", [1, 5])
def test_edge_case_and_long_texts_match_reference_for_any_batch_count(
    spark, either_scale, n_batches
):
    rng = random.Random(1)
    texts = [
        "\n".join(["Hot", *(f"l{rng.randrange(80)}" for _ in range(4))])
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:7] * 2,
        "\n".join(f"L{n}" for n in range(30_000)),
    ]
    cleaned_df = drop_common_lines(
        with_clashing_columns(documents(spark, texts)), 3, n_batches
    )
    assert_rows_equal(cleaned_df.select(RESULT_COLUMNS), reference_line_dedup(texts, 3))
    assert_rows_equal(
        cleaned_df.select("key", "line_no", "fact").distinct(), [("mine",) * 3]
    )


def test_rows_sharing_an_id_including_null_count_as_one_document(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (1, "b\na"), (None, "c\nb"), (None, "c")]
    expected = [(1, "a", 2, 1)] * 3 + [(None, "c", 2, 1), (None, "c", 1, 0)]
    assert_rows_equal(
        drop_common_lines(frame(spark, rows, DOCUMENT_SCHEMA), 2), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'"
        )
        expected = connection.sql(queries.COMMON_LINE_REMOVAL_SQL).to_arrow_table()
    result = queries.common_line_removal(spark, medium_tables)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_tables_equal(result, expected)
    assert not re.search("Python|Pandas|Arrow", executed_plan(result))


def test_index_runs_are_sorted_compacted_by_level_and_skip_known_common_lines(
    spark, tmp_path
):
    index = LineIndex(spark, str(tmp_path), min_documents=2, runs_per_level=2)
    for batch_no in range(5):
        unique_lines = "\n".join(f"{batch_no}-{n}" for n in range(40))
        index.add(
            hash_lines(
                frame(spark, [(batch_no, f"menu\n{unique_lines}")], DOCUMENT_SCHEMA)
            ),
            batch_no,
        )
    assert [run[:3] for run in index.runs()] == [(0, 3, 2), (4, 4, 0)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        run.name for run in index.runs()
    ]
    assert [pq.read_table(tmp_path / run.name).num_rows for run in index.runs()] == [
        161,
        40,
    ]
    for file in tmp_path.rglob("*.parquet"):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)


def test_index_persists_across_restarts_and_batches_are_idempotent(spark, tmp_path):
    def reopen_and_clean(batch_no, text):
        index = LineIndex(
            spark, str(tmp_path / "it's here"), min_documents=2, runs_per_level=2
        )
        return (
            index.clean_batch(
                frame(spark, [(batch_no, text)], DOCUMENT_SCHEMA), batch_no
            )
            .first()
            .text
        )

    assert reopen_and_clean(0, "menu\na") == reopen_and_clean(0, "menu\na") == "menu\na"
    assert reopen_and_clean(1, "menu\nb") == "b"
    [success_marker] = tmp_path.rglob("batches-0-1-*/_SUCCESS")
    success_marker.unlink()
    assert reopen_and_clean(1, "menu\nb") == "b"
    assert reopen_and_clean(2, "a\nc\nmenu") == "c"
    with pytest.raises(ValueError, match="Batch 3 must come before"):
        reopen_and_clean(7, "late")
    with pytest.raises(ValueError, match="stops counting at 2"):
        LineIndex(spark, str(tmp_path / "it's here"), min_documents=3)
