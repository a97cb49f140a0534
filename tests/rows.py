"""Builders for small input tables. All addresses, hashes and texts in the tests are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tidegauge import schemas
from tidegauge.functions.abi import PUBLISH_TOPIC
from tidegauge.settings import PUBLISHER_ADDRESS, REGISTRY_ADDRESS
from tidegauge.sources.inputs import literal_rows

_id_counter = count(1)


def address(number: int) -> str:
    return f"0x{number:040x}"


def digest(number: int) -> str:
    return f"0x{number:064x}"


def august_date(day: int) -> date:
    return date(2025, 8, day)


def utc(text: str) -> datetime:
    """An instant in 2025, written like "08-29 14:59:59"."""
    return datetime.fromisoformat(f"2025-{text}").replace(tzinfo=UTC)


def uppercase_hex(hex_text: str) -> str:
    return "0x" + hex_text[2:].upper()


W1, W2, W3, W4 = (address(0xA000 + n) for n in range(1, 5))
B0, B1, B2, B3 = (address(0xB000 + n) for n in range(4))
USDT, USDC, DAI, USDE, WETH = (address(0xC000 + n) for n in range(5))

ADDRESS_BOOK_ROWS = [
    ("ethereum", "stargate", B0, None),
    ("ethereum", "stargate", B1, None),
    ("ethereum", "across", B2, None),
    ("ethereum", "cbridge", B3, None),
]
TOKENS = [
    (USDT, "USDT", None, "6"),
    (USDC, "USDC", None, "6"),
    (DAI, "DAI", None, "18"),
    (USDE, "USDe", None, "18"),
    (WETH, "WETH", None, "18"),
]
_DECIMALS = {token: int(decimals) for token, _, _, decimals in TOKENS}


def make_transfer(
    sender,
    receiver,
    amount,
    token=USDC,
    at="08-29 00:00",
    loaded=None,
    tx=None,
    log_index=0,
) -> tuple:
    """Build a transfer row. A numeric ``amount`` is scaled from tokens to base units; a string or None is stored as is."""
    if isinstance(amount, int | float):
        amount = str(int(Decimal(str(amount)).scaleb(_DECIMALS.get(token, 0))))
    return (
        digest(tx or next(_id_counter)),
        log_index,
        1,
        utc(at),
        token,
        sender,
        receiver,
        amount,
        utc(loaded or at),
    )


def make_leg_inputs(
    spark: SparkSession, transfers, tokens=TOKENS, address_book=ADDRESS_BOOK_ROWS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        literal_rows(spark, schemas.TRANSFERS, transfers),
        literal_rows(spark, schemas.TOKENS, tokens),
        literal_rows(spark, schemas.ADDRESS_BOOK, address_book),
    )


def make_flow(
    day: int,
    bridge,
    token,
    amount_in,
    amount_out,
    tx_count=1,
    wallets=1,
    chain="ethereum",
) -> tuple:
    amounts = [
        None if amount is None else Decimal(str(amount))
        for amount in (amount_in, amount_out)
    ]
    net = None if None in amounts else amounts[0] - amounts[1]
    return august_date(day), chain, bridge, token, *amounts, net, tx_count, wallets


# Daily flows with missing days: the 21st is outside the 7-day window before the 29th, and cbridge has no flows on the 29th.
WEEK_OF_FLOWS = [
    make_flow(21, "stargate", "USDC", 1000, 0),
    make_flow(22, "stargate", "USDC", 30, 10, 2, 2),
    make_flow(28, "stargate", "USDC", 50, 10, 4, 3),
    make_flow(28, "across", "DAI", 0, 20),
    make_flow(28, "cbridge", "USDT", 10, 0),
    make_flow(29, "stargate", "USDC", 100, 10, 5, 4),
    make_flow(29, "across", "DAI", 0, 10),
    make_flow(29, "across", "USDT", 0, 20, 2, 1),
]


def make_request(
    number: int, day=None, chain=None, body=None, is_json=True, at="08-30 00:00"
) -> tuple:
    return number, utc(at), day, chain, is_json, body


def make_reply(
    number: int, text, error=None, model="writer-1", at="08-30 00:00:05"
) -> tuple:
    return number, model, text, error, utc(at)


def make_briefing(
    day: int, text, chain="ethereum", rows_json="[]", model="writer-1"
) -> tuple:
    return august_date(day), chain, model, text, rows_json, utc("08-30 00:00")


def encode_event_data(
    day,
    chain="ethereum",
    summary_hash=digest(1),
    flag=0,
    rows=1,
    model="writer-1",
    uri="",
) -> str:
    """ABI-encode an attestation. String fields also accept bytes, so tests can inject invalid UTF-8."""
    offsets, tail = [], b""
    for text in (day, chain, model, uri):
        raw = text if isinstance(text, bytes) else text.encode()
        offsets.append(224 + len(tail))
        tail += len(raw).to_bytes(32) + raw + bytes(-len(raw) % 32)
    head_words = *offsets[:2], int(summary_hash, 16), flag, rows, *offsets[2:]
    return "0x" + (b"".join(int(word).to_bytes(32) for word in head_words) + tail).hex()


def make_log(data, index=0, contract=REGISTRY_ADDRESS, topics=(PUBLISH_TOPIC,)) -> dict:
    return {"log_index": index, "address": contract, "topics": topics, "data": data}


def make_receipt(
    number: int, block_number: int, logs, sender=PUBLISHER_ADDRESS, status=1
) -> tuple:
    return digest(number), block_number, utc("08-30 00:00"), sender, status, logs


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples sorted ascending, nulls first. Timestamps are in UTC."""
    records = (rows.select(*columns) if columns else rows).toArrow().to_pylist()
    return sorted(
        (tuple(record.values()) for record in records),
        key=lambda row: [(v is not None, v) for v in row],
    )


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
