"""End-to-end tests of the corpus pipeline on synthetic documents."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import assert_rows_equal, frame, losing_executors, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tunnelair.llm import queries
from tunnelair.llm.corpus import tokenizer_file
from tunnelair.workspace import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 80) for doc_id in range(12)}
INPUT_TEXTS = {
    **{doc_id: f"Accept all cookies\n{text}" for doc_id, text in CLEAN_TEXTS.items()},
    20: CLEAN_TEXTS[3].upper(),
    21: f"{generate_text(21, 40)} jo.doe@example.org {generate_text(22, 40)}",
    22: None,
    23: "12345 !!!",
    24: generate_text(24, 9000),
}
ROWS = [
    (doc_id, text, "xx", None, len(text or "")) for doc_id, text in INPUT_TEXTS.items()
]


def stage_results(spark, docs):
    """Run the pipeline and return each stage's output, keyed by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, ""))
    return results


def test_each_stage_applies_only_its_own_transformation(spark):
    docs = with_clashing_columns(frame(spark, ROWS, DOCUMENT_SCHEMA))
    *filtered, packed = stage_results(spark, docs).values()
    for result in filtered:
        assert result.dtypes == docs.dtypes
        assert result.filter(
            "n_chars != length(text) OR row != 'mine' OR score != 'mine'"
        ).isEmpty()
    valid, line_deduped, doc_deduped, anonymized = (
        dict(collect_tuples(df["doc_id", "text"])) for df in filtered
    )

    assert valid == {
        doc_id: INPUT_TEXTS[doc_id] for doc_id in INPUT_TEXTS.keys() - {22, 23}
    }
    assert line_deduped == valid | CLEAN_TEXTS
    assert doc_deduped == {
        doc_id: line_deduped[doc_id] for doc_id in valid.keys() - {20}
    }
    assert anonymized == doc_deduped | {21: anonymized[21]}
    assert "jo.doe" not in anonymized[21] and re.search(
        r" \w\w\.\w{3}@\w{7}\.org ", anonymized[21]
    )

    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER_FILE))
    pieces = sorted(collect_tuples(packed["doc_id", "piece", "ids"]))
    for doc_id, text in anonymized.items():
        ids = np.frombuffer(
            b"".join(ids for piece_doc_id, _, ids in pieces if piece_doc_id == doc_id),
            "<u4",
        )
        assert ids.tolist() == [*tokenizer.encode(text).ids, queries.EOS_TOKEN_ID]


def test_pipeline_handles_nulls_edge_case_texts_and_duplicate_rows(spark):
    edge_case_rows = [
        (100 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [
        *ROWS[:3],
        ROWS[0],
        (None, generate_text(50, 80), None, None, None),
        *edge_case_rows,
    ]
    packed = stage_results(spark, frame(spark, rows, DOCUMENT_SCHEMA))[
        "best_fit_packing"
    ]
    regular_docs = packed.filter("doc_id IS NULL OR doc_id < 100")
    assert_rows_equal(regular_docs.select("doc_id"), [(0,), (1,), (2,), (None,)])


def test_pipeline_handles_empty_input(spark):
    assert all(
        result.isEmpty()
        for result in stage_results(spark, frame(spark, [], DOCUMENT_SCHEMA)).values()
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    frame(spark, ROWS, DOCUMENT_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def test_cli_writes_packed_output(data_dir, tmp_path):
    corpus_pipeline.main([data_dir, str(tmp_path / "packed")])
    assert set(pq.read_table(tmp_path / "packed")["doc_id"].to_pylist()) == {
        *CLEAN_TEXTS,
        21,
        24,
    }


@pytest.mark.parametrize("job", [corpus_pipeline.run, queries.document_perplexity])
def test_results_are_unaffected_by_executor_loss(spark, data_dir, job):
    with losing_executors(spark):
        recovered_rows = collect_tuples(job(spark, data_dir))
    assert_rows_equal(recovered_rows, collect_tuples(job(spark, data_dir)))
