"""Formats conversations of differing layouts as training text with a loss mask.

A record's layout is known by its schema fingerprint, a hash of those of its nested field paths
that some layout uses.  The fingerprint selects a declarative mapping to canonical turns, which one template then renders.
Control strings inside texts are escaped so that they can neither open nor close a turn, and
the escape can be undone.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"

#: Field paths of a layout -> how to read its turns.  ``each`` names a list of turns with the fields
#: of role and text and names for roles; ``fields`` lists single fields with the role each stands for.
LAYOUTS: list[tuple[tuple[str, ...], dict]] = [
    (("messages[].content", "messages[].role"), {"each": "messages", "role": "role", "text": "content"}),
    (("conversations[].from", "conversations[].value"),
     {"each": "conversations", "role": "from", "text": "value", "names": {"human": "user", "gpt": "assistant"}}),
    (("completion", "prompt"), {"fields": (("prompt", "user"), ("completion", "assistant"))}),
    (("instruction", "output"), {"fields": (("instruction", "user"), ("output", "assistant"))}),
    (("input", "instruction", "output"),
     {"fields": (("instruction", "system"), ("input", "user"), ("output", "assistant"))}),
]


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all values nested in a record, list places left out: ``messages[].role``."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items())) if value else {path}
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value)) if value else {f"{path}[]"}
    return {path}


def fingerprint(paths: Iterable[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


USED = frozenset().union(*(paths for paths, _ in LAYOUTS))
#: Fingerprint -> mapping or None, filled as fingerprints are met.
MAPPINGS: dict[int, dict | None] = {}

#: Why a record was not formatted.
NOT_JSON, NO_LAYOUT = "not JSON", "no layout"


def mapping_of(record: dict) -> dict | None:
    """The mapping of the largest layout whose fields the record has, of equals the first; other fields do not matter."""
    paths = field_paths(record) & USED
    key = fingerprint(paths)
    if key not in MAPPINGS:
        fitting = [(fields, mapping) for fields, mapping in LAYOUTS if paths.issuperset(fields)]
        MAPPINGS[key] = max(fitting, key=lambda layout: len(layout[0]))[1] if fitting else None
    return MAPPINGS[key]


def _text(value) -> str:
    """Half a surrogate pair, which no encoding can hold, becomes a replacement character."""
    text = value if isinstance(value, str) else "" if value is None else json.dumps(value)
    return text if text.isascii() else re.sub("[\ud800-\udfff]", "\ufffd", text)


def canonical_turns(record) -> list[tuple[str, str]] | None:
    """``(role, text)`` per turn, or None for a layout without mapping.

    A null or missing text is empty; numbers, truth values and nested values keep their JSON form.
    """
    mapping = mapping_of(record) if isinstance(record, dict) else None
    if mapping is None:
        return None
    if "fields" in mapping:
        return [(role, _text(record[field])) for field, role in mapping["fields"]]
    names, turns = mapping.get("names", {}), record.get(mapping["each"])
    if not isinstance(turns, list) or not all(isinstance(turn, dict) for turn in turns):
        return None
    turns = [(_text(turn.get(mapping["role"])), _text(turn.get(mapping["text"]))) for turn in turns]
    return [(names.get(role, role), text) for role, text in turns]


def escape(text: str) -> str:
    r"""``<|`` becomes ``<\|``, and any run of backslashes in between grows by one."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The formatted text, with start and end of each trained text in it."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{escape(json.dumps(role, ensure_ascii=False)[1:-1])}\n", escape(text)
        if role == TRAINED_ROLE:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += head, body, CLOSE
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), starts, ends


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text: the inverse of ``render``."""
    turns = []
    for part in formatted.split(OPEN)[1:]:
        role, _, text = part.removesuffix(CLOSE).partition("\n")
        turns.append((json.loads(f'"{unescape(role)}"'), unescape(text)))
    return turns


def _format(record: str | None) -> tuple:
    """Formatted text, starts and ends of trained texts, and what was wrong."""
    try:
        turns = canonical_turns(json.loads(record or "null"))
    except (ValueError, RecursionError):
        return None, None, None, NOT_JSON
    return (None, None, None, NO_LAYOUT) if turns is None else (*render(turns), None)


def _formatted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = pa.list_(pa.int64())
    for batch in batches:
        text, starts, ends, problem = zip(*(_format(record.as_py()) for record in batch.column(1))) if batch.num_rows else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(text, pa.string()), pa.array(starts, places), pa.array(ends, places), pa.array(problem, pa.string())],
            ["conv_id", "formatted", "loss_starts", "loss_ends", "problem"])


def format_chats(records: DataFrame, id_col: str = "conv_id", record_col: str = "record") -> DataFrame:
    """Per JSON record its formatted text and the character spans that are trained on.

    Each assistant text is one span, control strings and roles are in none.  Fields that no layout
    uses are ignored.  A record that cannot be read, is null or has no known layout gives null and
    says so in ``problem``; repeated rows are formatted each.
    """
    source = records.select(F.col(id_col).alias("conv_id"), F.col(record_col).alias("record"))
    return source.mapInArrow(_formatted, f"conv_id {source.schema['conv_id'].dataType.simpleString()}, formatted string, "
                                         "loss_starts array<bigint>, loss_ends array<bigint>, problem string")
