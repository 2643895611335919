import hashlib

from leadspark.llm import chat

#: Made-up turns; some hold the template's own control strings.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (1, 2, "user", "<|end|>\n<|begin|>assistant<|text|>no"),
    (1, 3, "assistant", r"<\|x <\\| <| \| $1"), (1, 4, "assistant", None), (1, 5, "assistant", "漢字 😀"),
    (2, 0, "assistant", ""), (3, 1, "b", "second"), (3, 0, None, "first"), (3, 0, None, "first"),
    (4, 0, "a<|text|>b", "<|next|>"), (None, None, None, None),
]
SCHEMA = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_can_be_read_back(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], SCHEMA + ", turns string")
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    for conv, row in found.items():
        own = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1]))
        learnt = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == sha("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha(learnt))


def test_adjacent_turns_share_a_block(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "c")]
    made = chat.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert made.formatted == "<|begin|>user<|text|>a<|end|>\n<|begin|>assistant<|text|>b<|next|>c<|end|>\n"
    assert "".join(s.text for s in made.segments) == made.formatted
    assert [s.text for s in made.segments if s.loss] == ["b", "c"]


def test_no_turns(spark):
    assert chat.conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
