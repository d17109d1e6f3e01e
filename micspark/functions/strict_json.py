"""Strict JSON parsing for Spark tasks that preserves the source text of every number.

Spark's built-in reader converts numbers to strings via a double, which turns genome id 573.10 into
573.1. It also accepts single quotes and trailing content, so a corrupt download could be treated as valid.
"""

import json
import re
from collections.abc import Iterable, Iterator
from typing import Any


class RawNumber(str):
    """A JSON number stored as its source text."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _make_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=RawNumber, parse_float=RawNumber, parse_constant=_reject_constant
    )


_WHITESPACE_RE = re.compile(r"[ \t\n\r]*")
_DELIMITER_RE = re.compile(r"[ \t\n\r]*([,\]}:])[ \t\n\r]*")
_SURROGATE_RE = re.compile("[\ud800-\udfff]")
# The parser reports a truncated literal or escape sequence within this many characters of the end of input.
_MAX_TOKEN_LENGTH = 12

PARSE_ERRORS = (ValueError, RecursionError)


def load(text: str) -> Any:
    """Parse the entire text as a single JSON value. Raises one of ``PARSE_ERRORS`` if it is malformed."""
    return _make_decoder().decode(text)


def dump(value: Any) -> str:
    """Serialize a parsed value as compact JSON."""
    if isinstance(value, RawNumber):
        return value
    if isinstance(value, list):
        return f"[{','.join(map(dump, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{dump(key)}:{dump(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, str):
        return _replace_surrogates(json.dumps(value, ensure_ascii=False))
    return "null" if value is None else str(value).lower()


def as_text(value: Any) -> str | None:
    """Pass through None and strings, replacing unpaired surrogates, and serialize other parsed values as JSON."""
    if isinstance(value, str):
        return value if value.isascii() else _replace_surrogates(value)
    return None if value is None else dump(value)


def type_name(value: Any) -> str:
    """Return the JSON type name of a parsed value."""
    return {
        RawNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }.get(type(value), "null")


def answer_items(body: str) -> list[str]:
    """Return the source text of each item in a response's top-level or ``data`` array, collapsed to one line.

    Any other JSON returns an empty list. Raises one of ``PARSE_ERRORS`` if the body is not valid JSON.
    """
    decoder = _make_decoder()
    pos = _WHITESPACE_RE.match(body).end()
    items: list[str] = []
    if body.startswith("[", pos):
        items, pos = _scan_array(decoder, body, pos)
    elif body.startswith("{", pos) and body.startswith(
        '"', first_key_pos := _WHITESPACE_RE.match(body, pos + 1).end()
    ):
        pos, delimiter = first_key_pos, ","
        while delimiter == ",":
            key, pos = decoder.raw_decode(body, pos)
            _, pos = _read_delimiter(body, pos, ":" if type(key) is str else "")
            if key == "data" and body.startswith("[", pos):
                items, pos = _scan_array(decoder, body, pos)
            else:
                items, pos = [] if key == "data" else items, decoder.raw_decode(
                    body, pos
                )[1]
            delimiter, pos = _read_delimiter(body, pos, ",}")
    else:
        _, pos = decoder.raw_decode(body, pos)
    if _WHITESPACE_RE.match(body, pos).end() < len(body):
        raise ValueError("Something follows the document")
    # JSON strings cannot contain raw line breaks, so every line break is whitespace between tokens.
    return [
        "".join(map(str.strip, item.replace("\r", "\n").split("\n"))) for item in items
    ]


def split_json_array(chunks: Iterable[str]) -> Iterator[str]:
    """Split a streamed JSON array into smaller arrays, regardless of formatting, buffering about one chunk.

    The outputs are all well-formed arrays if and only if the input is one, in which case they contain
    its items in order.
    """
    decoder, buffer = _make_decoder(), ""
    for chunk in chunks:
        if stripped := buffer.lstrip(" \t\n\r"):
            if (split_pos := _find_last_item_separator(decoder, stripped)) is None:
                yield ""
                return
            if split_pos:
                yield stripped[:split_pos] + "]"
                buffer = "[" + stripped[split_pos + 1 :]
        buffer += chunk
    yield buffer


def _find_last_item_separator(decoder: json.JSONDecoder, text: str) -> int | None:
    """Return the index of the last comma between two complete items of a possibly truncated array.

    Returns 0 if there is no such comma, or None if the text does not start with a valid array prefix.
    """
    if not text.startswith("["):
        return None
    pos = _WHITESPACE_RE.match(text, 1).end()
    split_pos = 0
    last_comma_pos = 0
    try:
        while not text.startswith("]", pos):
            end, split_pos = decoder.raw_decode(text, pos)[1], last_comma_pos
            if not (match := _DELIMITER_RE.match(text, end)) or match[1] != ",":
                break
            pos, last_comma_pos = match.end(), match.start(1)
    except json.JSONDecodeError as error:
        is_truncated = error.pos >= len(
            text
        ) - _MAX_TOKEN_LENGTH or error.msg.startswith("Unterminated string")
        return split_pos if is_truncated else None
    except PARSE_ERRORS:
        return None
    return split_pos


def _scan_array(
    decoder: json.JSONDecoder, text: str, pos: int
) -> tuple[list[str], int]:
    """Scan the array starting at ``pos`` and return each item's source text and the array's end offset."""
    items = []
    pos = _WHITESPACE_RE.match(text, pos + 1).end()
    delimiter = ","
    if text.startswith("]", pos):
        return items, pos + 1
    while delimiter == ",":
        _, end = decoder.raw_decode(text, pos)
        items.append(text[pos:end])
        delimiter, pos = _read_delimiter(text, end, ",]")
    return items, pos


def _read_delimiter(text: str, pos: int, allowed: str) -> tuple[str, int]:
    if not (match := _DELIMITER_RE.match(text, pos)) or match[1] not in allowed:
        raise ValueError(f"Unexpected text at character {pos}")
    return match[1], match.end()


def _replace_surrogates(text: str) -> str:
    """Replace unpaired surrogates with '?', since JSON escapes allow them but UTF-8 cannot encode them."""
    return _SURROGATE_RE.sub("?", text)
