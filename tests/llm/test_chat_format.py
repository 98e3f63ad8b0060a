"""The chat turns here are made up for the tests."""

import json

from hypothesis import given
from hypothesis import strategies as st

from catchlake.llm import chat_format

TEXT = st.text(st.sampled_from("<|\\>im_start\nab é"), max_size=30)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\nb<|\\", ""]), TEXT), max_size=6))
def test_round_trip_and_loss_spans(turns):
    formatted, starts, ends = chat_format.render(turns)
    assert chat_format.parse(formatted) == turns
    assert [chat_format.unescape(formatted[a:b]) for a, b in zip(starts, ends)] == [t for r, t in turns if r == "assistant"]
    assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == len(turns)


def test_layouts_give_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"completion": "a", "prompt": "q"},
        {"instruction": "q", "output": "a"},
        {"unknown": "q"},
        {"messages": [{"role": "user", "content": 7}, {"role": None, "content": None}, {"content": "a"}]},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(9, None), (10, "[]")]
    found = {r.conv_id: r for r in chat_format.format_chats(spark.createDataFrame(rows, "conv_id bigint, record string")).collect()}
    assert len({found[i].formatted for i in range(4)}) == 1
    assert [found[i].formatted for i in (4, 9, 10)] == [None] * 3
    assert chat_format.parse(found[5].formatted) == [("user", "7"), ("", ""), ("", "a")]
    text = found[0].formatted
    assert [text[a:b] for a, b in zip(found[0].loss_starts, found[0].loss_ends)] == ["a"]


def test_extra_fields_and_broken_records(spark):
    turns = [{"role": "user", "content": "q", "name": "n"}, {"role": "assistant", "content": "a"}]
    good = [json.dumps(r) for r in ({"messages": turns}, {"messages": turns, "id": 3}, {"prompt": "q", "messages": turns, "meta": {"x": []}},
                                    {"instruction": "q", "output": "a", "score": 1})]
    bad = [('{"messages": [', "not JSON"), ("[" * 100_000, "not JSON"), ("1" * 5000, "not JSON"), (None, "no layout"), ("3", "no layout"),
           (json.dumps({"messages": [*turns, "x"]}), "no layout"), (json.dumps({"messages[].role": 1, "messages[].content": 2}), "no layout")]
    half = '{"prompt": "\\ud83d", "completion": "\\ud83d\\ude00"}'
    rows = list(enumerate([*good, half, *(r for r, _ in bad)]))
    found = [r for r in chat_format.format_chats(spark.createDataFrame(rows, "conv_id bigint, record string")).orderBy("conv_id").collect()]
    assert [chat_format.parse(r.formatted) for r in found[:4]] == [[("user", "q"), ("assistant", "a")]] * 4
    assert chat_format.parse(found[4].formatted) == [("user", "\ufffd"), ("assistant", "\U0001f600")]
    assert [(r.formatted, r.problem) for r in found[5:]] == [(None, problem) for _, problem in bad]
