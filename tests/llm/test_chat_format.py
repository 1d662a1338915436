"""Chat formatting: everything said comes back from the rendered text, and the
loss mask covers exactly the assistant's words. All conversations are made up."""

from __future__ import annotations

import hashlib

import pytest

from campusflow.llm.chat_format import (
    MARKS, escape, format_conversations, marked_turns, read_back, read_turns, render, unescape,
)

TURNS = "conv_id long, turn long, role string, text string, part string"


def instruct(turns):
    """A template with its own layout that trims texts."""
    return "<s>" + "".join(f"[INST] {t.strip()} [/INST]" if r == "user" else f" {t.strip()}</s>" for r, t in turns)


def only_last_thought(turns):
    """A template that drops the assistant's thoughts from all but the last turn."""
    *old, (role, text) = turns
    return "".join(f"{r}: {t.split('#')[-1]}\n" for r, t in old) + f"{role}: {text}\n"


@pytest.mark.parametrize("text", ["", "plain", *MARKS, "".join(MARKS), r"<\/s> <\\/s> [\INST]", "<<s>>", "a\\", "<|im_end|", "\n<s"])
def test_escape_is_reversible_and_hides_marks(text):
    assert unescape(escape(text)) == text
    assert not any(mark in escape(text) for mark in MARKS)
    turns = [(text, text), ("assistant", text)]
    assert read_turns(marked_turns(turns)) == turns


def test_loss_covers_the_answers_of_any_template():
    turns = [("user", "  ask x "), ("assistant", " xx yes "), ("user", "x"), ("assistant", "")]
    sample = render(turns, instruct)
    assert [sample.text[a:b] for a, b in sample.loss] == ["xx yes", ""]
    assert "".join(sample.text[a:b] for a, b in sample.spans) == sample.text == instruct(turns)


def test_templates_that_rewrite_history_are_found():
    turns = [("user", "hi"), ("assistant", "hm#hello"), ("user", "bye")]
    assert render(turns[:2], only_last_thought).rewritten_by is None
    sample = render(turns, only_last_thought)
    assert sample == (only_last_thought(turns), None, None, 2)


def expected(rows):
    said = {}
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")
    for conv_id, _, role, text, _ in sorted(rows, key=key):
        said.setdefault(conv_id, []).append((role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    out = set()
    for conv_id, turns in said.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        out.add((conv_id, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned)))
    return out


def test_conversations_come_back_whole(spark):
    rows = [(1, 1, "assistant", "b </s>", "x"), (1, 0, "user", "a", "x"), (2, 0, None, None, None), (2, None, "user", "é漢😀", "x"),
            (3, 0, "user", "same", "x"), (3, 0, "user", "same", "x"), (3, 0, "assistant", "tie", "x"), (None, 0, "assistant", "", "x"),
            (4, 0, "user\nassistant", "role with a break", "x"), (5, 0, "assistant", "long <s> " * 300_000, "x")]
    rows += [(6, i, ("user", "assistant")[i % 2], f"turn {i}", "x") for i in range(150)]
    samples = format_conversations(spark.createDataFrame(rows, TURNS).repartition(7), max_turns=4)
    assert samples.filter("conv_id = 6").count() == 38
    found = read_back(samples).collect()
    assert {tuple(r)[:5] for r in found} == expected(rows) and len(found) == 7


def test_no_conversations(spark):
    assert read_back(format_conversations(spark.createDataFrame([], TURNS))).count() == 0
