"""Strict JSON parsing with Spark's built-in parser.

``from_json`` is too permissive for validation: it accepts single quotes and NaN, coerces numbers to
strings, skips malformed fields and ignores anything after the first value. This module uses strict
options, returns null on any error, and reads fields as variants to preserve their JSON type. Each
document is wrapped as ``[sentinel, document, sentinel]``, where the sentinel is the document's hash:
the array has exactly these three elements only if the document is a single complete value.

Spark's parser also rejects some valid JSON: very long numbers or keys, deep nesting, and duplicate keys
within a field. The few rejected documents therefore fall back to a Python parser without those limits.
"""

import json
import re
import sys
from collections.abc import Callable, Sequence
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    isnull,
    json_array_length,
    lit,
    replace,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(("maxNumLen", "maxStringLen"), str(2**31 - 1))
_SENTINEL_FIELD = "_seal"
_JSON_WHITESPACE = " \t\r\n"
_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]++', re.DOTALL)


def with_object_fields(
    rows: DataFrame, column: str, text: Column, names: Sequence[str]
) -> DataFrame:
    """Add a struct of variants with the named fields of a JSON object, or null if ``text`` is not a valid object.

    For duplicate keys, the last value is used. Only scalar values are guaranteed to be preserved: a nested
    array or object may be returned as an empty array.
    """
    parsed = _parse_with_sentinel(
        text,
        _record_type(names),
        f'{{"{_SENTINEL_FIELD}":%d}}',
        lambda sentinel: sentinel[_SENTINEL_FIELD],
    )
    fallback = from_json(
        _reparse_fallback(column, text, "{}", names),
        _record_type(names),
        _UNLIMITED_LENGTH_OPTIONS,
    )
    return rows.withColumn(column, parsed).withColumn(
        column, coalesce(column, fallback)
    )


def with_array_length(rows: DataFrame, column: str, text: Column) -> DataFrame:
    """Add the length of a JSON array, or null if ``text`` is not a valid array."""
    length = array_size(
        _parse_with_sentinel(
            text, "array<string>", "[%d]", lambda sentinel: get(sentinel, 0)
        )
    )
    fallback = json_array_length(_reparse_fallback(column, text, "[]", ()))
    return rows.withColumn(column, length).withColumn(
        column, coalesce(column, fallback)
    )


def with_array_records(
    rows: DataFrame, column: str, text: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of each element of a JSON array, or null if ``text`` is not a valid array.

    Non-object elements become nulls, so positions are preserved.
    """
    record_type = _record_type(names)
    typed_records = _parse_with_sentinel(
        text,
        f"array<{record_type}>",
        f'[{{"{_SENTINEL_FIELD}":%d}}]',
        lambda sentinel: get(sentinel, 0)[_SENTINEL_FIELD],
    )
    # Parsing each full element as a variant is slower, so it only runs when the typed parse fails.
    variants = _parse_with_sentinel(
        text, "array<variant>", "[%d]", lambda sentinel: get(sentinel, 0)
    )
    parsed = coalesce(
        typed_records,
        transform(variants, lambda element: element.try_cast(record_type)),
    )
    fallback = from_json(
        _reparse_fallback(column, text, "[]", names),
        f"array<{record_type}>",
        _UNLIMITED_LENGTH_OPTIONS,
    )
    return rows.withColumn(column, parsed).withColumn(
        column, coalesce(column, fallback)
    )


def get_typed_value(field: Column, sql_type: str) -> Column:
    """Return the field's value if its JSON type matches ``sql_type`` (string, bigint or boolean), else null."""
    return when(schema_of_variant(field) == sql_type.upper(), field.try_cast(sql_type))


def _record_type(names: Sequence[str]) -> str:
    return (
        "struct<"
        + ", ".join(f"`{name}`: variant" for name in (*names, _SENTINEL_FIELD))
        + ">"
    )


def _parse_with_sentinel(
    text: Column,
    sql_type: str,
    sentinel_format: str,
    read_sentinel: Callable[[Column], Column],
) -> Column:
    text_hash = xxhash64(text)
    sentinel = replace(lit(sentinel_format), lit("%d"), text_hash.cast("string"))
    envelope = concat(
        lit('{"parts":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )

    def unwrap_envelope(parsed: Column) -> Column:
        parts = parsed["parts"]
        first_matches, last_matches = (
            read_sentinel(get(parts, index)).try_cast("bigint") == text_hash
            for index in (0, 2)
        )
        return when(
            parsed["damage"].isNull()
            & (array_size(parts) == 3)
            & first_matches
            & last_matches,
            get(parts, 1),
        )

    parsed = from_json(
        envelope, f"parts array<{sql_type}>, damage string", _STRICT_OPTIONS
    )
    # Bind the result to a lambda variable so it is parsed once despite being referenced several times.
    return when(
        _has_outer_brackets(text, sentinel_format),
        get(transform(array(parsed), unwrap_envelope), 0),
    )


def _has_outer_brackets(text: Column, brackets: str) -> Column:
    """Check the outer brackets, which rules out most truncated documents before the parser's slow error path."""
    trimmed = btrim(text, lit(_JSON_WHITESPACE))
    return trimmed.startswith(brackets[0]) & trimmed.endswith(brackets[-1])


def _reparse_fallback(
    parsed_column: str, text: Column, brackets: str, names: Sequence[str]
) -> Column:
    """Return simplified JSON with only the named fields where ``parsed_column`` is null but ``text`` is valid."""

    def serialize_field(value: Any) -> str:
        return (
            "[]"
            if isinstance(value, list | dict)
            else value if isinstance(value, _RawNumber) else json.dumps(value)
        )

    def serialize_record(value: Any) -> str:
        if not isinstance(value, dict):
            return "null"
        return (
            "{"
            + ",".join(
                f"{json.dumps(name)}:{serialize_field(value[name])}"
                for name in names
                if name in value
            )
            + "}"
        )

    def simplify(document: str) -> str | None:
        try:
            value = _parse_shallow(document)
        except ValueError:
            return None
        return (
            f"[{','.join(map(serialize_record, value))}]"
            if isinstance(value, list)
            else serialize_record(value)
        )

    def simplify_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                raw and simplify(raw.decode(errors="replace"))
                for raw in documents.to_pylist()
            ],
            pa.string(),
        )

    rejected = when(
        isnull(parsed_column) & _has_outer_brackets(text, brackets), text.cast("binary")
    )
    return arrow_udf(simplify_batch, "string")(rejected)


class _RawNumber(str):
    """A JSON number preserved as its source text."""


def _parse_shallow(document: str) -> Any:
    """Parse JSON iteratively, validating arrays and objects below the second level and replacing them with ``[]``."""

    def load(text: str) -> Any:
        return json.loads(
            text, parse_int=_RawNumber, parse_float=_RawNumber, parse_constant=int
        )  # int() rejects NaN

    stack: list[list[str]] = [[]]
    for token in _TOKEN_PATTERN.findall(document):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 1:
            fragment = "".join(stack.pop())
            if len(stack) > 2:
                load(fragment)
                fragment = "[]"
            stack[-1].append(fragment)
    return load("".join(chain.from_iterable(stack[:3])))
