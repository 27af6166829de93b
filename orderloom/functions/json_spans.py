"""Locate value spans in JSON text, for the few jobs that need the original source text.

Spark's parser returns parsed values but not their offsets. These helpers run on executors.
"""

import json
import re
import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark import cloudpickle

# A path is a tuple of segments: ".<key>" for an object field, or this marker for an array element.
ARRAY_ELEMENT = "[]"

_TOKEN_PATTERN = re.compile(r'("(?:[^"\\]++|\\.)*+")(\s*:)?|[\[\]{}]|[^\s,\[\]{}"]+')
_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "[": "array",
    "{": "struct",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_INTEGER_PATTERN = re.compile(r"-?\d{1,19}")
_NEXT_CONTAINER_PATTERN = re.compile(r'"\s*:\s*([\[{])|\{')

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class JsonValue(NamedTuple):
    """A value's location and type. ``shadowed`` marks values under a key already seen."""

    record: int
    path: tuple[str, ...]
    element: int | None
    kind: str
    start: int
    end: int
    shadowed: bool


@dataclass
class _Container:
    value: JsonValue
    size: int = 0
    keys: set[str] = field(default_factory=set)


def iter_json_values(text: str) -> Iterator[JsonValue]:
    """Yield every value of a valid document in post-order (children before their container).

    Top-level records are included with an empty path. ``element`` is the index in the nearest
    enclosing array.
    """
    stack, record_count, key = [], 0, None
    for token in _TOKEN_PATTERN.finditer(
        text, max(text.find("{"), 0), text.rfind("}") + 1
    ):
        if token[2]:
            key = string_value(token[1])
        elif token[0] in "]}":
            yield stack.pop().value._replace(end=token.end())
        else:
            if not stack:
                path, element, shadowed = (), None, False
                record_count += 1
            elif (parent := stack[-1]).value.kind == "array":
                path = (*parent.value.path, ARRAY_ELEMENT)
                element = parent.size
                shadowed = parent.value.shadowed
                parent.size += 1
            else:
                path = (*parent.value.path, f".{key}")
                element = parent.value.element
                shadowed = parent.value.shadowed or key in parent.keys
                parent.keys.add(key)
            value = JsonValue(
                record_count - 1,
                path,
                element,
                _infer_token_type(token[0]),
                *token.span(),
                shadowed,
            )
            if token[0] in "[{":
                stack.append(_Container(value))
            else:
                yield value


def string_value(literal: str) -> str:
    """Decode a JSON string literal, replacing unpaired surrogates (invalid in UTF-8) with '?'."""
    if "\\" not in literal:
        return literal[1:-1]
    return json.loads(literal).encode(errors="replace").decode()


def quote_values(text: str, paths: Collection[tuple[str, ...]]) -> str:
    """Quote the raw values at ``paths`` in a valid document, leaving strings and nulls as is."""
    parts, offset = [], 0
    for value in iter_json_values(text):
        if value.path in paths and value.kind not in ("string", "null"):
            parts += text[offset : value.start], json.dumps(
                text[value.start : value.end]
            )
            offset = value.end
    return "".join([*parts, text[offset:]])


def recover_records(text: str, fields: Collection[str]) -> Iterator[str | None]:
    """Yield the text of each intact record in malformed JSON, and None for each corrupt one.

    After a parse error, scanning resumes at the next object. It is accepted as a record only if
    it has one of ``fields`` and is not a key's value, so objects nested in a corrupt record are
    not mistaken for additional records.
    """
    decoder = json.JSONDecoder(parse_int=str)
    position = 0
    in_sync = True
    while match := _NEXT_CONTAINER_PATTERN.search(text, position):
        start = match.end() - 1
        is_member = match[1] is not None
        in_sync = in_sync and not text[position:start].strip(" \t\r\n,[]")
        try:
            parsed, position = decoder.raw_decode(text, start)
        except (ValueError, RecursionError) as error:
            if in_sync:
                yield None
            position, in_sync = max(getattr(error, "pos", 0), start + 1), False
        else:
            in_sync = in_sync or not is_member and not parsed.keys().isdisjoint(fields)
            if in_sync:
                yield text[start:position]


def _infer_token_type(token: str) -> str:
    if _INTEGER_PATTERN.fullmatch(token) and -(2**63) <= int(token) < 2**63:
        return "bigint"
    return _TYPE_BY_FIRST_CHAR.get(token[0], "double")
