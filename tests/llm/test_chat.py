"""Formatted conversations read back exactly. All turns here are made up for the test."""

import hashlib

from motorstar.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def test_odd_turns_round_trip(spark):
    texts = ["hi", None, "", "<|im_end|>", "<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "a<|", "|>\n<", "<",
             "<|im_start|", "\\n\\s", "é　" * 3000]
    roles = ["user", "assistant", None, "sys\ntem", "a\\nb", "<|im_end|>", "\\s\\\\"]
    rows = [(c, t, roles[(c + t) % len(roles)], x, "old") for c in range(len(roles)) for t, x in enumerate(texts)]
    rows += [(None, None, None, None, None), (99, 1, "user", "same", ""), (99, 1, "user", "same", "")]
    out = chat.formatted_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(roles) + 2 and all(r.round_trip for r in out)
    by_id = {r.conv_id: r for r in out}
    for c in range(len(roles)):
        assert [(t.role, t.text) for t in by_id[c].turns] == [(r or "", x or "") for i, _, r, x, _ in rows if i == c]
        assert "".join(s.text for s in by_id[c].segments) == by_id[c].formatted
    assert len(by_id[99].turns) == 2


def test_digest_covers_learned_texts_only(spark):
    rows = [(1, 1, "assistant", "b<|im_end|>", ""), (1, 0, "user", "a", ""), (1, 2, "assistant", "c", "")]
    row = chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.n_turns == 3 and row.loss_chars == len("b<|im_end|>c")
    assert row.loss_sha256 == hashlib.sha256(b"b<|im_end|>c").hexdigest()
    assert row.turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb<|im_end|>\nassistant\nc\n").hexdigest()


def test_no_turns_give_no_conversations(spark):
    assert chat.formatted_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
