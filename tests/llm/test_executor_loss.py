"""Tests that block-based and multi-shuffle operators recover from losing all shuffle output."""

import pytest

from claimloom.llm import pieces
from claimloom.llm.line_dedup import dedup_lines
from claimloom.llm.mixing import MixConfig, mix_documents
from claimloom.llm.sharding import assign_shards
from tests.llm.corpus import documents, prose
from tests.support import values
from tests.test_executor_loss import simulate_shuffle_loss

OPERATORS = {
    "lines": dedup_lines,
    "mix": lambda docs: mix_documents(docs, MixConfig(total=1.5, block_words=50)),
    "pieces": lambda docs: pieces.encode_documents(
        docs, pieces.read_model(), as_bytes=True
    ),
    "shards": assign_shards,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_recomputing_lost_stages_is_deterministic(spark, monkeypatch, name):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", 2_000)
    rows = [(n, prose(n % 50), "ab"[n % 2]) for n in range(70)]
    result = OPERATORS[name](documents(spark, rows).repartition(3, "doc_id"))
    before = sorted(values(result))
    simulate_shuffle_loss(spark)
    assert len(before) >= len(rows) and sorted(values(result)) == before
