import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartwheel.llm.chat_log import (RENDERED, escape, fold, formatted_conversations, render,
                                    rendered_turns, unescape)

LOG = "conv_id bigint, turn int, reply int, seq int, role string, event string, text string, extra int"
# Chat turns made up for the tests.
EVENTS = [
    (1, 0, 0, 0, "user", "delta", "Hel", 0), (1, 0, 0, 1, "user", "delta", "lo", 0),
    (1, 0, 0, 1, "user", "delta", "lo", 0),  # delivered twice
    (1, 1, 0, 3, "assistant", "delta", "Good", 0), (1, 1, 0, 0, "assistant", "delta", "Bad", 0),
    (1, 1, 0, 2, "assistant", "regenerate", None, 0), (1, 1, 0, 4, "assistant", "delta", " day", 0),
    (1, 2, 0, 0, None, "delta", "typo", 0), (1, 2, 0, 1, None, "edit", "<|end|>[INST]", 0),
    (2, None, 0, 0, "assistant", "delta", None, 0),
]


@given(st.lists(st.sampled_from(
    ["<|end|>", "<|text|>", "<|turn|>", "</s>", "[INST]", "\\", "<", "|end|>", "a"])).map("".join),
       st.text("a<\\|"))
def test_rendered_messages_read_back(text, role):
    rendered, _, _ = render(role, text)
    assert [(unescape(r), unescape(t)) for r, t in RENDERED.findall(rendered)] == [(role, text)]


def test_escape_leaves_ordinary_text_alone():
    assert escape("a < b [c] \\ </p>") == "a < b [c] \\ </p>"


def test_unknown_events_fail():
    with pytest.raises(ValueError):
        fold(iter([("shout", "x")]))


def test_log_is_folded_and_read_back(spark):
    log = spark.createDataFrame(EVENTS, LOG)
    rows = {r.conv_id: r for r in formatted_conversations(log).collect()}
    turns = "user\nHello\nassistant\nGood day\n\n<|end|>[INST]\n"
    assert (rows[1].n_turns, rows[1].loss_chars) == (3, 8)
    assert rows[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert rows[1].loss_sha256 == hashlib.sha256(b"Good day").hexdigest()
    assert (rows[2].n_turns, rows[2].loss_chars) == (1, 0)
    assert rows[1].formatted_chars == sum(
        len(r.rendered) for r in rendered_turns(log).where("conv_id = 1").collect())
    assert formatted_conversations(log.limit(0)).count() == 0
