"""Chat records of many layouts as training text with a loss mask.

Collections of chats name their fields differently: lists of messages, prompts with
responses, instructions with outputs. A record's layout is recognised by a fingerprint, the
hash of its nested field paths, which selects a declared mapping to turns of a role and a
text. Turns are then written with one template:

    <|im_start|>role<|im_sep|>text<|im_end|>

Control strings of this and other common templates inside roles and texts are defused by a
backslash behind their first character, and a text that already looks defused gets one more,
so every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROL_STRINGS = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED_ROLE = "assistant"

_FORMATTED = pa.schema(
    {
        "layout": pa.string(),
        "fingerprint": pa.int64(),
        "text": pa.string(),
        "loss": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGESTS = pa.schema(
    {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
)


@dataclass(frozen=True)
class Layout:
    """How the turns of one kind of record are found.

    Either `messages` names a list whose entries hold `role` and `text`, or `fields` lists
    (role, field) pairs in the order of the turns. `roles` renames roles.
    """

    name: str
    messages: str | None = None
    role: str = "role"
    text: str = "content"
    fields: tuple[tuple[str, str], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def path_sets(self) -> list[set[str]]:
        """The sets of nested field paths that records of this layout have."""
        if self.messages:
            return [{f"{self.messages}[].{self.role}", f"{self.messages}[].{self.text}"}, {f"{self.messages}[]"}]
        return [{name for _, name in self.fields}]

    def turns(self, record: dict) -> list[tuple[str, str]]:
        if self.messages:
            found = [(m.get(self.role), m.get(self.text)) for m in record[self.messages]]
        else:
            found = [(role, record[name]) for role, name in self.fields]
        return [(self.roles.get(_text(role), _text(role)), _text(text)) for role, text in found]


LAYOUTS = (
    Layout("messages", messages="messages"),
    Layout("from and value", messages="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt and response", fields=(("user", "prompt"), ("assistant", "response"))),
    Layout("prompt and completion", fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout("system, prompt and response", fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("instruction and output", fields=(("user", "instruction"), ("assistant", "output"))),
    Layout("instruction, input and output", fields=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def _text(value: object) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def field_paths(value: object, path: str = "") -> set[str]:
    """The paths of a record's innermost fields; [] stands for the entries of a list."""
    if isinstance(value, dict):
        return {p for name, inner in value.items() for p in field_paths(inner, f"{path}.{name}" if path else name)}
    if isinstance(value, list):
        return {p for inner in value for p in field_paths(inner, f"{path}[]")} or {f"{path}[]"}
    return {path}


def fingerprint(paths: set[str]) -> int:
    """A signed 64-bit hash of a set of field paths."""
    digest = xxhash.xxh3_64_intdigest("\n".join(sorted(paths)).encode("utf-8", "surrogatepass"))
    return digest - (1 << 64) if digest >> 63 else digest


def _patterns() -> tuple[re.Pattern, re.Pattern]:
    rest = {first: "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS if c[0] == first) for first in "<["}
    either = lambda defused: "|".join(rf"{re.escape(first)}{defused}(?=\\*(?:{rests}))" for first, rests in rest.items())
    return re.compile(either("")), re.compile(either(r"\\"))


_LIVE, _DEFUSED = _patterns()


def escape(text: str) -> str:
    """Defuse control strings; `unescape` gives the text back."""
    return _LIVE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _DEFUSED.sub(lambda m: m[0][0], text)


def write_turns(turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the [start, end) character spans that the model learns to write."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((length + len(head), length + len(head) + len(body)))
        parts += (head, body, END)
        length += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that `write_turns` wrote."""
    turns = []
    for part in formatted.split(END)[:-1]:
        role, text = part.removeprefix(START).split(SEPARATOR)
        turns.append((unescape(role), unescape(text)))
    return turns


def _with_columns(rows: DataFrame, compute: Callable[..., dict], columns: pa.Schema) -> DataFrame:
    """conv_id and the columns that `compute` gives for the other values of each row."""

    def compute_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [compute(*values) for values in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            computed = pa.RecordBatch.from_pylist(done, schema=columns)
            yield pa.RecordBatch.from_arrays([batch.column(0), *computed.columns], names=["conv_id", *columns.names])

    schema = StructType([rows.schema["conv_id"], *from_arrow_schema(columns).fields])
    return rows.mapInArrow(compute_all, schema)


def chat_records(turns: DataFrame) -> DataFrame:
    """(conv_id, record): the rows (conv_id, turn, role, text) of each conversation as a JSON list of messages.

    Turns are in order of turn, null first; equal ones in order of role and text. Null roles
    and texts become empty. A conversation is one row, so it must fit into a task's memory.
    """
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("turns"))
    messages = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    return ordered.select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def format_chats(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """(conv_id, layout, fingerprint, text, loss) of every JSON record (conv_id, record).

    `loss` holds the [start, end) character spans of the assistant's texts. Fields at the top
    of a record that no layout uses don't count for its fingerprint. Missing roles and texts
    are empty; other values than text are written as JSON. A record of an unknown layout
    keeps its fingerprint, so that a mapping can be added, and has a null layout, text and
    loss; so does one that is null or no JSON object, with a null fingerprint.
    """
    by_fingerprint = {fingerprint(paths): layout for layout in layouts for paths in layout.path_sets()}
    used = {re.split(r"\.|\[\]", path)[0] for layout in layouts for paths in layout.path_sets() for path in paths}

    def convert(record: str | None) -> dict:
        try:
            parsed = json.loads(record) if record else None
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return {}
        parsed = {name: value for name, value in parsed.items() if name in used}
        key = fingerprint(field_paths(parsed))
        layout = by_fingerprint.get(key)
        if layout is None:
            return {"fingerprint": key}
        text, spans = write_turns(layout.turns(parsed))
        return {"layout": layout.name, "fingerprint": key, "text": text, "loss": [{"start": start, "end": end} for start, end in spans]}

    return _with_columns(records.select("conv_id", "record"), convert, _FORMATTED)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What formatted chats say when read back, one row each.

    turns_sha256 covers role and text of every turn, each followed by a line feed;
    loss_chars and loss_sha256 cover the text under the loss mask. Both are taken after
    undoing the escapes. Records without a known layout have only nulls.
    """
    sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def read(text: str | None, loss: list[dict] | None) -> dict:
        if text is None:
            return {}
        turns = read_turns(text)
        learned = "".join(unescape(text[span["start"] : span["end"]]) for span in loss)
        return {
            "n_turns": len(turns),
            "turns_sha256": sha("".join(f"{role}\n{said}\n" for role, said in turns)),
            "loss_chars": len(learned),
            "loss_sha256": sha(learned),
            "formatted_chars": len(text),
        }

    return _with_columns(formatted.select("conv_id", "text", "loss"), read, _DIGESTS)
