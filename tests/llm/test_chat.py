"""Conversations survive formatting exactly, control strings in their texts included."""

from __future__ import annotations

import os

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelhouse.llm import chat, token_counts


@given(st.lists(st.sampled_from(["<", "/s>", "</s>", "\\", "[INST]", "[/INST]", "[", "x"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(control in escaped for control in chat.CONTROLS)


def test_turns_and_trained_texts_read_back(spark):
    # Made-up turns, some of them written in the template's own control strings.
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (2, 1, "assistant", None), (2, 0, "user", "é\n"), (2, 2, "assistant", "a"), (2, 2, "assistant", "a"),
        (None, None, None, None),
        # One turn number under several texts, and one very long run of blanks.
        *[(3, 0, "user", t) for t in ("b", "a", "ab", "Z", "é", "10", "9")], (4, 0, "assistant", "a" + " " * 1_200_000 + "b"),
    ]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    schema = "conv_id long, turn long, role string, text string"
    formatted = chat.format_conversations(spark.createDataFrame(rows, schema), path)
    found = {r["conv_id"]: r for r in chat.read_back(formatted, path).collect()}
    for conv in (1, 2, 3, 4, None):
        turns = sorted(((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        assert [tuple(t) for t in found[conv]["turns"]] == [t[1:] for t in turns]
        assert "".join(found[conv]["trained"]) == "".join(t[2] for t in turns if t[1] == "assistant")
    assert chat.format_conversations(spark.createDataFrame([], schema), path).count() == 0


def test_views_equal_their_lists_also_in_a_slice():
    for lists in (pa.array([[1, 2], [], [3], [4, 5, 6]], pa.list_(pa.int32())), pa.array([[True], [], [False, True], [True]], pa.list_(pa.bool_()))):
        for part in (lists, lists.slice(1, 2), lists.slice(4)):
            assert [v.tolist() for v in chat.views(part)] == part.to_pylist()


def test_only_long_runs_of_blanks_need_a_second_vocabulary():
    encoder = token_counts.Encoder({bytes([b]): b for b in range(256)})
    assert encoder.encode("a  b") == list(b"a  b") and "one_piece" not in vars(encoder)
    assert encoder.encode("a" + " " * 10_001 + "b") == list(b"a" + b" " * 10_001 + b"b") and "one_piece" in vars(encoder)
