"""Ethereum ABI encoding and decoding of attestations, shared by the publish call and the event it emits.

The head consists of seven 32-byte big-endian words, one per field. For a string, the head word is the byte
offset of its body: a length word followed by the UTF-8 bytes, zero-padded to a multiple of 32.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    rpad,
    substring,
    try_validate_utf8,
    unhex,
    when,
)

# Attestation fields and their ABI types, in encoding order.
FIELDS = {
    "day": "string",
    "chain": "string",
    "summary_hash": "bytes32",
    "has_anomaly": "bool",
    "evidence_rows": "uint256",
    "model": "string",
    "uri": "string",
}
TEXT_FIELDS = tuple(name for name, abi_type in FIELDS.items() if abi_type == "string")

# The selector of the registry's publish function, and the first topic of the event it emits.
PUBLISH_SELECTOR = "0xe5d69733"
PUBLISH_TOPIC = "0x5ca32eef640db57722da8ca4806a320ab01549c9d0f2b84899fcdd1c347b11d1"

_WORD_BYTES = 32
_HEAD_BYTES = _WORD_BYTES * len(FIELDS)


def encode_fields() -> Column:
    """ABI-encode the columns named in ``FIELDS`` as lowercase hex without a ``0x`` prefix."""
    head, tail, offset = [], [], lit(_HEAD_BYTES)
    for name, abi_type in FIELDS.items():
        if abi_type == "string":
            length = octet_length(name)
            padded_length = length + pmod(-length, _WORD_BYTES)
            head.append(_encode_word(offset))
            tail += [_encode_word(length), rpad(F.hex(name), padded_length * 2, "0")]
            offset = offset + padded_length + _WORD_BYTES
        elif abi_type == "bytes32":
            head.append(substring(name, 3, 2 * _WORD_BYTES))
        else:
            head.append(_encode_word(col(name)))
    return lower(concat(*head, *tail))


def build_decoding_steps(data: Column) -> list[dict[str, Column]]:
    """Return the column mappings to apply in order to decode a log's ``data``. The last one produces ``FIELDS``.

    Malformed input never raises. All fields are null unless ``data`` is ``0x`` followed by whole hex bytes with a
    complete head. A string is null if it is out of bounds or invalid UTF-8; a count is null if it is 2^63 or more.
    """
    hex_length = octet_length(data) - 2
    has_head = (
        data.startswith("0x") & (hex_length >= 2 * _HEAD_BYTES) & (hex_length % 2 == 0)
    )
    # Slicing binary takes constant time, whereas slicing a string scans it from the start.
    raw_bytes = when(
        has_head, unhex(substring(data.cast("binary"), 3, hex_length).cast("string"))
    )

    def word_at(offset: Column | int) -> Column:
        return substring("_raw", offset + 1, _WORD_BYTES)

    def max_size(name: str) -> Column:
        return expr(f"octet_length(_raw) - {_WORD_BYTES} - _{name}_at")

    def decode_string(name: str) -> Column:
        body = substring(
            "_raw", col(f"_{name}_at") + (_WORD_BYTES + 1), f"_{name}_size"
        )
        return when(
            col(f"_{name}_size") <= max_size(name),
            try_validate_utf8(body.cast("string")),
        )

    head = {name: word_at(index * _WORD_BYTES) for index, name in enumerate(FIELDS)}
    decoders = {
        "string": decode_string,
        "bytes32": lambda name: concat(lit("0x"), lower(F.hex(head[name]))),
        "bool": lambda name: head[name] != lit(bytes(_WORD_BYTES)),
        "uint256": lambda name: _decode_word(head[name], "bigint"),
    }
    return [
        {"_raw": raw_bytes},
        {f"_{n}_at": _decode_word(head[n], "int") for n in TEXT_FIELDS},
        {
            f"_{n}_size": when(
                max_size(n) >= 0, _decode_word(word_at(col(f"_{n}_at")), "int")
            )
            for n in TEXT_FIELDS
        },
        {name: decoders[abi_type](name) for name, abi_type in FIELDS.items()},
    ]


def _encode_word(number: Column) -> Column:
    return lpad(F.hex(number.cast("bigint")), 2 * _WORD_BYTES, "0")


def _decode_word(word: Column, sql_type: str) -> Column:
    """Decode a word to the given Spark integer type, returning null on overflow."""
    fits_64_bits = substring(word, 1, _WORD_BYTES - 8) == lit(bytes(_WORD_BYTES - 8))
    return when(
        fits_64_bits,
        conv(F.hex(substring(word, _WORD_BYTES - 7, 8)), 16, 10).try_cast(sql_type),
    )
