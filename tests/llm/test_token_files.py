"""Token files give back every id, in document order, from any position."""

from __future__ import annotations

import numpy as np
import pytest

from roomrank.llm.token_files import pack, read_token_file, tokens_at, unpack, write_token_file
from roomrank.session import run_dir


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 31, 32])
def test_packed_ids_come_back_from_any_position(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype(np.uint64)
    packed = pack(ids, bits)
    assert len(packed) == 126 * bits
    for start, count in ((0, 1003), (5, 100), (998, 5), (17, 0)):
        assert (unpack(packed, bits, start, count) == ids[start : start + count]).all()


def test_round_trip(spark, docs, tokenizer, token_ids):
    path = run_dir(spark, "token-file-test")
    write_token_file(docs, path, tokenizer, block_tokens=500)
    whole = np.concatenate([token_ids[doc_id] for doc_id in sorted(token_ids)])
    found = read_token_file(spark, path).collect()
    assert len(found) == len(token_ids)
    for row in found:
        assert np.frombuffer(row["ids"], "<u4").tolist() == token_ids[row["doc_id"]]
        assert whole[row["start"] : row["start"] + row["n_tokens"]].tolist() == token_ids[row["doc_id"]]
    for start, count in ((0, 5), (700, 2000), (len(whole) - 3, 10)):
        assert tokens_at(spark, path, start, count).tolist() == whole[start : start + count].tolist()


def test_no_documents(spark, no_docs, tokenizer):
    path = run_dir(spark, "token-file-test")
    write_token_file(no_docs, path, tokenizer)
    assert read_token_file(spark, path).count() == 0
    assert len(tokens_at(spark, path, 0, 5)) == 0
