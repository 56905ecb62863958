"""Fallback parser for JSON documents that Spark's parser rejects or would round.

Spark limits nesting depth and the length of numbers, keys and strings, and rejects duplicate keys.
Valid documents are rewritten to fit those limits; no job reads data that exceeds them.
"""

import json
import re
from collections.abc import Collection
from decimal import Decimal
from itertools import chain

_MAX_NESTING_DEPTH = 100
_MAX_TEXT_LENGTH = 50_000
_STRING_OR_BRACKET = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*"|[][{}])')


class _NumberLiteral(str):
    """The source text of a JSON number."""


def normalize_json(text: str | None, integer_keys: Collection[str]) -> str | None:
    """Return equivalent JSON that Spark can parse, or None if `text` is not valid JSON.

    Duplicate keys keep their last value. A number under one of `integer_keys` is rewritten as a
    plain integer, or remains a number that is not a valid bigint.
    """
    if text is None:
        return None
    try:
        try:
            value = _parse_json(text)
        except RecursionError:
            value = _parse_json(_prune_deep_values(text))
    except ValueError:
        return None
    return _write(value, integer_keys)


def _parse_json(text: str) -> object:
    return json.loads(
        text,
        parse_int=_NumberLiteral,
        parse_float=_NumberLiteral,
        parse_constant=_reject_constant,
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _prune_deep_values(text: str) -> str:
    """Validate deeply nested values, innermost first, and replace them with empty arrays."""
    stack: list[list[str]] = [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            fragment = "".join(stack.pop())
            if len(stack) > _MAX_NESTING_DEPTH:
                _parse_json(fragment)
                fragment = "[]"
            stack[-1].append(fragment)
    return "".join(chain.from_iterable(stack))


def _write(
    value: object, integer_keys: Collection[str], key: str = "", depth: int = 0
) -> str:
    if depth > _MAX_NESTING_DEPTH:
        return "[]"
    if isinstance(value, _NumberLiteral):
        return (
            _normalize_integer(value)
            if key in integer_keys
            else repr(float(value)).replace("inf", "1e999")
        )
    if isinstance(value, list):
        return (
            f"[{','.join(_write(item, integer_keys, '', depth + 1) for item in value)}]"
        )
    if isinstance(value, dict):
        members = (
            f"{json.dumps(name)}:{_write(item, integer_keys, name, depth + 1)}"
            for name, item in value.items()
            if len(name.encode(errors="replace")) <= _MAX_TEXT_LENGTH
        )
        return f"{{{','.join(members)}}}"
    return json.dumps(
        "" if isinstance(value, str) and len(value) > _MAX_TEXT_LENGTH else value
    )


def _normalize_integer(number: str) -> str:
    if not number.lower().partition("e")[0].strip("-0."):
        return "0"
    is_integer = 1 <= abs(float(number)) < 1e19 and Decimal(number) == int(
        Decimal(number)
    )
    return str(int(Decimal(number))) if is_integer else "0.5"
