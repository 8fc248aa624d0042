import json

from hypothesis import given
from hypothesis import strategies as st

from iolens.llm.chat_format import CONTROL_STRINGS, END, SEPARATOR, START, Layout, chat_digests, chat_records, escape, format_chats, read_turns, unescape, write_turns

# Made-up texts that are rich in control strings, whole, broken and already defused.
pieces = st.sampled_from([*CONTROL_STRINGS, *(c[0] + "\\" + c[1:] for c in CONTROL_STRINGS), "<", "[", "\\", "|im_end|>", "/s>", "\n", "é", " "])
texts = st.lists(pieces | st.text(max_size=3), max_size=12).map("".join)


@given(texts)
def test_escapes_are_reversible_and_leave_no_control_string(text):
    escaped = escape(text)
    assert unescape(escaped) == text
    assert not any(control in escaped for control in CONTROL_STRINGS)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant"]) | texts, texts), max_size=5))
def test_turns_can_be_read_back(turns):
    formatted, spans = write_turns(turns)
    assert read_turns(formatted) == turns
    assert [unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]


def formatted(spark, records, **options):
    rows = [(i, r if r is None or isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
    return format_chats(spark.createDataFrame(rows, "conv_id long, record string"), **options)


def test_layouts_lead_to_the_same_turns(spark):
    # Made-up chats.
    found = formatted(
        spark,
        [
            {"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Hello"}]},
            {"id": 7, "conversations": [{"from": "human", "value": "Hi"}, {"value": "Hello", "from": "gpt"}]},
            {"prompt": "Hi", "response": "Hello"},
            {"completion": "Hello", "prompt": "Hi", "source": {"name": "x"}},
            {"instruction": "Hi", "output": "Hello"},
        ],
    ).collect()
    expected = f"{START}user{SEPARATOR}Hi{END}{START}assistant{SEPARATOR}Hello{END}"
    assert {r["text"] for r in found} == {expected}
    assert {tuple(expected[s["start"] : s["end"]] for s in r["loss"]) for r in found} == {("Hello",)}
    assert len({r["layout"] for r in found}) == 5


def test_unknown_and_broken_records(spark):
    rows = formatted(spark, [{"question": "Hi"}, {"prompt": "Hi"}, {"prompt": "Hi", "response": "a", "messages": []}, None, "", "{broken", "[1]"]).collect()
    assert all(r["text"] is None and r["layout"] is None for r in rows)
    assert [r["fingerprint"] is not None for r in rows] == [True, True, True, False, False, False, False]
    own = formatted(spark, [{"question": "Hi", "answer": 5}], layouts=[Layout("questions", fields=(("user", "question"), ("assistant", "answer")))]).first()
    assert read_turns(own["text"]) == [("user", "Hi"), ("assistant", "5")]
    assert chat_digests(formatted(spark, [None])).first()["n_turns"] is None


def test_records_from_rows_by_turn(spark):
    rows = [(1, 1, "assistant", None), (1, None, None, "first"), (1, 1, "assistant", None), (None, 0, "user", "x" * 100_000), (2, 0, "user", "</s>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as record", "2 as layout")
    found = {r["conv_id"]: read_turns(r["text"]) for r in format_chats(chat_records(turns)).collect()}
    assert found == {1: [("", "first"), ("assistant", ""), ("assistant", "")], None: [("user", "x" * 100_000)], 2: [("user", "</s>")]}
    assert format_chats(chat_records(turns.limit(0))).count() == 0
    assert format_chats(chat_records(turns.limit(0))).columns == ["conv_id", "layout", "fingerprint", "text", "loss"]
