"""Kept conversations equal those found by comparing each with all others. All turns are made up for the test."""

from __future__ import annotations

from roomrank.llm.chats import rendered_conversations

LOGS = {
    1: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    2: [("user", "hi"), ("assistant", "hello")],
    3: [("user", "hi")],
    4: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    5: [("assistant", "hi")],
    6: [(None, "x"), ("user", None)],
    7: [(None, "x")],
    8: [("user", None), ("user", "hi")],
    9: [("user", "bye"), ("assistant", "hello"), ("user", "hi")],
}


def test_snapshots_collapse(spark):
    rows = [(conv_id, turn, role, text, "x") for conv_id, turns in LOGS.items() for turn, (role, text) in enumerate(turns)]
    rows += [(1, 0, "user", "hi", "again"), (None, 0, "user", "lost", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string").repartition(4)
    kept = {
        a: turns for a, turns in LOGS.items()
        if not any(other[: len(turns)] == turns and (len(other) > len(turns) or b < a) for b, other in LOGS.items() if a != b)
    }
    want = {a: "".join(f"<|im_start|>{role or ''}\n{text or ''}<|im_end|>\n" for role, text in turns) for a, turns in kept.items()}
    found = rendered_conversations(frame).collect()
    assert {row["conv_id"]: row["text"] for row in found} == want
    assert {row["conv_id"]: row["n_turns"] for row in found} == {a: len(turns) for a, turns in kept.items()}


def test_no_turns(spark):
    assert rendered_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
