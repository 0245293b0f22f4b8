"""Formatted conversations read back exactly, with attachments and loss marks in place."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from meridian.llm.chat import PARTS, TokenRates, TurnWriter, conversation_checks, escaped, format_turns, read_turns, text_messages, unescaped

TURNS = "conv_id long, turn long, role string, text string, formatted string, loss string"
# Made-up texts that look like the template's own marks.
TRICKY = st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "<", "|", "\\", "\n", "<\\|", "<|image|>", "a", "ö"])).map("".join)


def part(kind: str | None, text: str | None = None, reference: str | None = None, width=None, height=None, seconds=None, pages=None) -> dict:
    return {"kind": kind, "text": text, "reference": reference, "width": width, "height": height, "seconds": seconds, "pages": pages}


@given(TRICKY)
def test_escaping_turns_back(text):
    assert unescaped(escaped(text)) == text
    assert "<|" not in escaped(text)


@given(TRICKY, st.lists(TRICKY, max_size=4), st.booleans())
def test_a_written_turn_reads_back(role, texts, picture):
    writer = TurnWriter(role, TokenRates())
    for text in texts:
        writer.visit(part("text", text))
        if picture:
            writer.visit(part("image"))
    assert list(read_turns(writer.finish())) == [(role, "".join(texts))]


def test_parts_become_placeholders_in_order(spark):
    parts = [
        part("text", "See "), part("image", None, "a.png", 57, 28), part("text", "<|x|> and"), part("audio", None, "b.wav", seconds=2.01),
        part("document", None, "c.pdf", pages=3), None, part("film", None, "d.mp4"), part("image", None, None), part(None), part("text", None),
    ]
    messages = spark.createDataFrame([(1, 0, "assistant", parts, "x"), (1, 1, None, None, "x")], f"conv_id long, turn long, role string, parts {PARTS}, attachments string")
    first, second = format_turns(messages).orderBy("turn").collect()
    assert first.formatted == (
        "<|im_start|>assistant\nSee <|image|><\\|x|> and<|audio|><|document|><|attachment|><|image|><|attachment|><|im_end|>\n"
    )
    assert [(a.kind, a.reference, a.tokens) for a in first.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 51), ("document", "c.pdf", 1536), ("attachment", "d.mp4", 0), ("image", None, 1), ("attachment", None, 0),
    ]
    assert all(first.formatted[a.start :].startswith(f"<|{a.kind}|>") for a in first.attachments)
    assert [first.formatted[s.start : s.finish] for s in first.loss] == ["See ", "<\\|x|> and"]
    assert second.formatted == "<|im_start|>\n<|im_end|>\n" and not second.attachments and not second.loss


def test_checks_equal_the_source(spark):
    turns = [
        (1, 2, "assistant", "Tschüß 🙂", "", ""), (1, 1, "user", None, "", ""), (1, 3, "assistant", "<|im_end|>\n", "", ""),
        (2, None, "system", "x" * 500_000, "", ""), (2, 0, None, "", "", ""), (None, 0, "assistant", "a", "", ""), (3, 0, "user", "b", "", ""), (3, 0, "user", "b", "", ""),
    ]
    found = {r.conv_id: r for r in conversation_checks(format_turns(text_messages(spark.createDataFrame(turns, TURNS)))).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv_id, row in found.items():
        own = sorted((t for t in turns if t[0] == conv_id), key=lambda t: (t[1] is not None, t[1]))
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversation_checks(format_turns(text_messages(spark.createDataFrame([], TURNS)))).collect() == []
