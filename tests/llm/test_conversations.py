"""Snapshots of conversations against a plain comparison of all prefixes.  The chat turns are made up for the test."""

from __future__ import annotations

from reelrank.llm import conversations

CHATS: dict[int, list[tuple[str | None, str | None]]] = {
    1: [("user", "hi"), ("assistant", "hello")],
    2: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    3: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],  # a copy of 2
    4: [("user", "hi")],
    5: [("user", "hi"), ("assistant", "other <|im_end|>")],
    6: [(None, "hi"), ("assistant", None)],
    7: [(None, "hi")],
    8: [("hi", None)],
    9: [("assistant", "hello"), ("user", "hi")],
}


def test_only_maximal_conversations_are_rendered(spark):
    rows = [(c, t * 10, r, x, 0) for c, turns in CHATS.items() for t, (r, x) in enumerate(turns)]
    rows += rows[:4] + [(None, 0, "user", "nobody's", 0), (10, None, "user", "last"), (10, 5, "user", "first")][:1]
    rows += [(10, None, "user", "last", 0), (10, 5, "user", "first", 0)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, n int").repartition(4)
    chats = CHATS | {10: [("user", "first"), ("user", "last")]}
    kept = {c for c, t in chats.items() if not any(o[:len(t)] == t and (len(o) > len(t) or i < c) for i, o in chats.items() if i != c)}
    got = {r.conv_id: r for r in conversations.render_conversations(turns).collect()}
    assert set(got) == kept == {2, 5, 6, 8, 9, 10}
    assert got[2].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n")
    assert got[5].text.count("<|im_end|>") == 2 and got[6].text.startswith("<|im_start|>unknown\nhi<|im_end|>")
    assert {c: r.n_turns for c, r in got.items()} == {c: len(chats[c]) for c in kept}
    assert conversations.render_conversations(turns.limit(0)).count() == 0
