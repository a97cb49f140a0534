"""Extract legs: stablecoin transfers from the perspective of a bridge address.

A leg is a transfer joined to one token row and one address book entry. A transfer between two bridge
addresses therefore produces two legs, and a self-transfer produces one that is both inflow and outflow.
As long as both lookup tables are small enough to broadcast, extraction needs no shuffle and also works
on streaming DataFrames.
"""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, equal_null, expr, length, lit, when

from tidegauge.functions import money, text
from tidegauge.functions.days import local_day, local_instant
from tidegauge.operators.address_book import get_bridge_addresses
from tidegauge.operators.transfers import (
    explode_endpoints,
    lowercase_addresses,
    select_stablecoins,
)
from tidegauge.settings import DAILY_RUN_TIME, DEFAULT_SCOPE, TIME_ZONE, Scope
from tidegauge.sources.sizing import broadcast_if_small

MAX_DECIMALS = 255  # a token's decimals field is a uint8

LEG_COLUMNS = (
    "transaction_hash",
    "log_index",
    "block_timestamp",
    "day",
    "bridge",
    "bridge_address",
    "token_symbol",
    "is_inflow",
    "is_outflow",
    "wallet",
    "amount_usd",
)
REJECT_DETAILS = ("transaction_hash", "log_index", "value", "decimals", "reason")


def match_legs(
    transfers: DataFrame,
    tokens: DataFrame,
    book: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
    book_columns: Sequence[str] = (),
) -> DataFrame:
    """Return all legs, with the transfer columns, ``LEG_COLUMNS``, ``chain`` and any ``book_columns``.

    ``reason`` explains why a leg's amount cannot be computed, and is null for valid legs. A null value
    or null decimals does not cause a rejection: the leg stays valid, with a null amount.
    """
    stablecoins = select_stablecoins(tokens, scope).withColumn(
        "exponent", _parse_decimals()
    )
    bridges = get_bridge_addresses(book, scope.chain).select(
        "bridge_address", "bridge", *book_columns
    )
    is_inflow = equal_null("to_address", "bridge_address")
    amount = money.scale_amount(col("value"), col("exponent"))
    # Join the address book first, as it is far more selective than the stablecoin join.
    return (
        lowercase_addresses(transfers)
        .withColumn("bridge_address", explode_endpoints())
        .join(broadcast_if_small(bridges), "bridge_address")
        .join(broadcast_if_small(stablecoins), "token_address")
        .withColumns(
            {
                "day": local_day("block_timestamp", scope.time_zone),
                "chain": lit(scope.chain),
                "is_inflow": is_inflow,
                "is_outflow": equal_null("from_address", "bridge_address"),
                "wallet": when(is_inflow, col("from_address")).otherwise(
                    col("to_address")
                ),
                "amount_usd": amount,
                "reason": _rejection_reason(amount),
            }
        )
        .drop("exponent")
    )


def filter_valid_legs(legs: DataFrame) -> DataFrame:
    """Return the valid rows of ``match_legs``, which count towards flows."""
    return legs.filter("reason IS NULL").drop("reason")


def filter_rejected_legs(legs: DataFrame) -> DataFrame:
    """Return the rejected rows of ``match_legs``, with the columns needed to investigate them."""
    return legs.filter("reason IS NOT NULL").select(
        "day", "chain", "bridge", "token_symbol", *REJECT_DETAILS
    )


def extract_bridge_legs(
    transfers: DataFrame,
    tokens: DataFrame,
    book: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Extract the valid legs from transfers. These are the input to all flow and wallet operators."""
    return filter_valid_legs(match_legs(transfers, tokens, book, scope))


def inflow_usd() -> Column:
    """Return the leg's amount if it is an inflow to the bridge, otherwise zero."""
    return expr("if(is_inflow, amount_usd, 0)")


def outflow_usd() -> Column:
    """Return the leg's amount if it is an outflow from the bridge, otherwise zero."""
    return expr("if(is_outflow, amount_usd, 0)")


def is_late_arrival(
    run_time: time = DAILY_RUN_TIME, time_zone: str = TIME_ZONE
) -> Column:
    """Return whether a leg was loaded too late for the next-morning run that processes its day."""
    return col("loaded_at") >= local_instant(date_add("day", 1), run_time, time_zone)


def _parse_decimals() -> Column:
    """Parse a token's decimals as an integer, returning null if missing or invalid."""
    decimals = col("decimals")
    parsed = decimals.try_cast("int")
    return when(decimals.rlike(text.DIGITS) & (parsed <= MAX_DECIMALS), parsed)


def _rejection_reason(amount: Column) -> Column:
    # Checking the digit count first avoids parsing the amount a second time for nearly all legs.
    may_overflow = length("value") - col("exponent") >= money.AMOUNT_DIGITS
    return (
        when(~col("value").rlike(text.DIGITS), "bad_value")
        .when(expr("decimals IS NOT NULL AND exponent IS NULL"), "bad_decimals")
        .when(may_overflow & amount.isNull(), "too_large")
    )
