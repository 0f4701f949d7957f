"""Tests comparing chunk-table encoding with SentencePiece encoding of the full text."""

import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from claimloom.llm import pieces, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_colliding_columns
from tests.support import values


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.read_model()


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(st.text("  ▁the.\n\r\x81é😀", max_size=25), min_size=1, max_size=4)
)
def test_chunked_encoding_matches_full_text_encoding(library, texts):
    chunks, counts = pieces.split_chunks(pa.array(texts))
    chunk_iter = iter(chunks.to_pylist())
    actual = [
        [n for _ in range(count) for n in library.encode(next(chunk_iter))]
        for count in counts
    ]
    assert actual == library.encode(texts)


@pytest.mark.parametrize("block_bytes", [pieces.BLOCK_BYTES, 700])
def test_ids_and_decoded_text_match_sentencepiece(
    spark, monkeypatch, model, library, block_bytes
):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(pieces, "BLOCKS_PER_TABLE", 9)
    rng = random.Random(0)
    whitespace_texts = [
        "".join(rng.choices([" ", " " * 7, "a", "the", "\n"], k=30)) for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_texts,
        *map(prose, range(40)),
        prose(1, 40_000),
        "<s> </s> <unk>",
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, "twice"), (5, "twice")]

    encoded = pieces.encode_documents(
        with_colliding_columns(documents(spark, rows), "ids"), model
    )
    actual = values(encoded.withColumn("decoded", pieces.decode("ids", model)))
    expected = [
        (n, library.encode(text or "", add_bos=True, add_eos=True)) for n, text in rows
    ]
    assert Counter((n, tuple(ids), text) for n, ids, text in actual) == Counter(
        (n, tuple(ids), library.decode(ids)) for n, ids in expected
    )


def test_handles_empty_input_empty_text_and_null_token_ids(spark, model):
    assert pieces.encode_documents(documents(spark, []), model).count() == 0
    blank_docs = documents(spark, [None, ""])
    encoded = pieces.encode_documents(blank_docs, model, add_bos=False, add_eos=False)
    assert sorted(values(encoded)) == [(0, []), (1, [])]
    ids_df = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert values(ids_df.select(pieces.decode("ids", model))) == [("",), ("",)]


def test_query_hashes_token_ids_as_little_endian_uint32(spark, data_root, library):
    data_dir = f"{data_root}/sf0.001"
    expected = []
    for doc_id, text in values(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    ):
        ids = library.encode(text, add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert sorted(values(queries.piece_round_trip(spark, data_dir))) == sorted(expected)
