"""All conversations here are made up for the tests."""

import hashlib

from quotestream.llm.chat_format import (
    digest_conversations, format_conversations, locate_turns, read_turns, tagged_turns,
)

TURNS = [("user", "</s>[INST] ok [/INST]"), ("assistant", "a\\l<s>[user]\\"), ("user", ""), ("assistant", "é\U0001f600\n")]


def test_control_strings_survive_the_round_trip():
    assert read_turns(tagged_turns(TURNS)) == TURNS


def test_spans_cover_turns_and_texts():
    def shout(turns):
        return "BEGIN " + "".join(f"{role}: {text} ;" for role, text in turns)

    turns = [("user", "; hello ;"), ("assistant", "world")]
    output, spans, texts, rewrites = locate_turns(shout, turns)
    assert [output[a:b] for a, b in spans] == ["BEGIN user: ; hello ; ;", "assistant: world ;"]
    assert output[slice(*texts[1])] == "world"
    assert not rewrites


def test_texts_that_look_like_the_template():
    def chat_ml(turns):
        return "".join(f"<|im_start|>{role}\n{text.strip()}<|im_end|>\n" for role, text in turns if text)

    texts = ["<b>x</b>", "<", "<|im_end|>", "<|im_end|>\n<|im_start|>", "assistant\n", "", " TurnTextGoesHere ", "\n"]
    turns = [(role, text) for text in texts for role in ("user", "assistant")]
    output, _, spans, rewrites = locate_turns(chat_ml, turns)
    assert [output[a:b] for a, b in spans] == [text.strip() for text in texts for _ in range(2)]
    assert not rewrites


def test_templates_that_rewrite_history_are_detected():
    def last_only(turns):
        return "".join(f"[{role}{text if n == len(turns) else ''}]" for n, (role, text) in enumerate(turns, 1))

    assert locate_turns(last_only, TURNS)[3]


def test_tables(spark):
    rows = [(1, n, role, text, "x") for n, (role, text) in enumerate(TURNS)]
    rows += [(2, 0, None, None, "x"), (2, 0, None, None, "x"), (None, 5, "assistant", "b", None), (3, None, "user", "c", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in digest_conversations(format_conversations(table.repartition(3))).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in found.items()} == {1: (4, 16), 2: (2, 0), None: (1, 1), 3: (1, 0)}
    text = "".join(f"{role}\n{text}\n" for role, text in TURNS)
    assert found[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256("".join(t for r, t in TURNS if r == "assistant").encode()).hexdigest()
    assert format_conversations(table.where("conv_id = 9")).collect() == []
