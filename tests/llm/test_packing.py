"""Packed sequences hold every token once, without gaps, in nearly as few sequences as possible."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

from roomrank.llm.packing import best_two_fit, pack_sequences, token_pieces


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(5)
    lengths = np.clip(rng.lognormal(5, 1, 20_000).astype(int), 1, 512)
    plan = best_two_fit(Counter(lengths.tolist()), 512)
    used = Counter()
    for times, chosen in plan:
        assert 0 < sum(chosen) <= 512
        for length in chosen:
            used[length] += times
    assert used == Counter(lengths.tolist())
    assert sum(times for times, _ in plan) <= 1.002 * lengths.sum() / 512 + 1


def test_two_pieces_replace_the_shortest():
    # Greedy filling takes 6 + 3 and leaves 1 free; 2 + 2 in place of the 3 fill it.
    assert (1, [6, 2, 2]) in best_two_fit({6: 1, 3: 1, 2: 2}, 10)


def test_documents_are_whole_in_their_sequences(docs, tokenizer, token_ids):
    packed = pack_sequences(token_pieces(docs, tokenizer, 128), 128).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        assert row["start"] == len(ids[row["doc_id"]]) and row["length"] == len(row["ids"]) // 4
        assert row["piece"] == 0 or row["length"] == 128
        ids[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert ids == token_ids
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= 1.02 * sum(map(len, token_ids.values())) / 128 + 1


def test_no_documents(no_docs, tokenizer):
    assert pack_sequences(token_pieces(no_docs, tokenizer, 128), 128).count() == 0
