"""Test the Viterbi encoder and the decoder against the SentencePiece library."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.helpers import assert_rows_equal, frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tunnelair.llm import queries
from tunnelair.llm.corpus import tokenizer_file
from tunnelair.llm.sentence_pieces import decode, encode, load_model


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(queries.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def texts(model_path):
    """Return edge-case texts plus random piece sequences, which produce near-tied segmentations."""
    reference = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(1)
    random_texts = [
        reference.decode(rng.choices(range(259, 32_000), k=12)) for _ in range(1500)
    ]
    char_runs = [char * length + "x" for char in " a-0" for length in range(1, 40)]
    without_spaces = [text.replace(" ", "") for text in random_texts[:500]]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *without_spaces,
        *char_runs,
        "▁ mark ▁",
        "ab" * 9000,
        generate_text(1, 20_000),
    ]


def write_modified_model(model_path, output_dir, modify):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    modify(model)
    (output_dir / "changed.model").write_bytes(model.SerializeToString())
    return str(output_dir / "changed.model")


def as_unigram(model):
    """Convert to a unigram model with random integer scores, so that sums and ties are exact."""
    rng = random.Random(2)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randint(3, 12)


def as_tidying_unigram_without_bytes(model):
    as_unigram(model)
    model.trainer_spec.byte_fallback, model.normalizer_spec.remove_extra_whitespaces = (
        False,
        True,
    )
    del model.pieces[3:259]


def as_it_is(model):
    pass


@pytest.mark.parametrize(
    "change", [as_it_is, as_unigram, as_tidying_unigram_without_bytes]
)
def test_encode_matches_sentencepiece(spark, model_path, texts, tmp_path, change):
    path = write_modified_model(model_path, tmp_path, change)
    reference = SentencePieceProcessor(model_file=path)
    docs = documents(spark, texts).coalesce(2)
    expected = [
        (doc_id, reference.encode(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(docs.select("doc_id", encode("text", load_model(path))), expected)


def test_encode_decode_round_trip(spark, model_path):
    model = load_model(model_path)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(2, 200_000)]
    docs = with_clashing_columns(documents(spark, texts))
    decoded = decode(encode("text", model), model)
    assert_rows_equal(
        docs.select("doc_id", decoded),
        [(n, text or "") for n, text in enumerate(texts)],
    )
    assert docs.limit(0).select(decoded).isEmpty()


def test_decode_matches_sentencepiece_for_arbitrary_ids(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    rng = random.Random(3)
    id_lists = [
        rng.choices(range(rng.choice([4, 300, 32_000])), k=n % 7) for n in range(600)
    ]
    expected = [
        (ids, reference.decode(ids) if ids else "") for ids in [[1, 272, 2], *id_lists]
    ]
    expected += [
        (None, ""),
        ([272, None, -5, 99_999], reference.decode([272, 0, 0, 0])),
    ]
    df = frame(spark, [(ids,) for ids, _ in expected], "ids array<int>")
    assert_rows_equal(
        df.withColumn("text", decode("ids", load_model(model_path))), expected
    )


def test_rejects_unsupported_model_type(model_path, tmp_path):
    def as_word_model(model):
        model.trainer_spec.model_type = TrainerSpec.WORD

    with pytest.raises(ValueError, match="Only unigram and BPE"):
        load_model(write_modified_model(model_path, tmp_path, as_word_model))


def test_query_matches_sentencepiece(spark, model_path, medium_tables):
    reference = SentencePieceProcessor(model_file=model_path)
    encoded = {
        row["doc_id"]: reference.encode(row["text"])
        for row in read_table_rows(medium_tables)
    }
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded.items()]
    assert_rows_equal(queries.sentence_piece_ids(spark, medium_tables), expected)
