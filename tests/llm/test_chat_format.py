"""Conversations written and read back; long ones keep a small plan.  All messages are invented."""

import hashlib

from churnscope.llm import chat_format

SCHEMA = "conv_id long, turn int, role string, text string"


def test_report_equals_plain_reading(spark):
    texts = ["hi", None, "", "</turn> ### user: x", "\\b \\\\l <:#", "line\nline", "é🙂"]
    rows = [(c, t, ("user", "assistant")[t % 2], texts[(c + t) % len(texts)]) for c in range(9) for t in range(c + 1)]
    rows += [(50, 3, "assistant", "same"), (50, 3, "assistant", "same"), (None, 0, None, "x"), (60, None, "assistant", "a: b")]
    got = {r.conv_id: r for r in chat_format.conversation_report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(got) == {r[0] for r in rows}
    for conv_id, r in got.items():
        turns = sorted((t for t in rows if t[0] == conv_id), key=lambda t: (t[1] is not None, t[1]))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        trained = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(turns), sha(said), len(trained), sha(trained))


def test_long_conversations_keep_a_small_plan(spark):
    turns = spark.createDataFrame([(1, t, ("user", "assistant")[t % 2], f"turn {t}") for t in range(128)], SCHEMA)
    done = chat_format.conversation_report(turns)
    assert done._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 4
    assert done.first().n_turns == 128


def test_no_conversations(spark):
    assert chat_format.conversation_report(spark.createDataFrame([], SCHEMA)).count() == 0
