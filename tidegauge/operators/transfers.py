"""Filter, normalize and validate raw token transfers."""

from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lower,
    nullif,
    upper,
    when,
)

from tidegauge.functions import text
from tidegauge.functions.days import local_day, local_midnight
from tidegauge.settings import DEFAULT_SCOPE, TIME_ZONE, Scope
from tidegauge.sources.sizing import broadcast_if_small

ADDRESS_COLUMNS = ("token_address", "from_address", "to_address")
REQUIRED_COLUMNS = (
    "transaction_hash",
    "log_index",
    "block_number",
    "block_timestamp",
    "token_address",
    "loaded_at",
)


def filter_by_date_range(
    transfers: DataFrame, start_day: date, end_day: date, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Return transfers on the local dates ``start_day`` to ``end_day``, inclusive.

    Filtering on the raw timestamp allows predicate pushdown. If a ``day`` partition column exists, partitions
    are also pruned, with a one-day margin on each side in case it was derived in another time zone.
    """
    one_day = timedelta(days=1)
    if "day" in transfers.columns:
        transfers = transfers.filter(
            col("day").between(start_day - one_day, end_day + one_day)
        )
    timestamp = col("block_timestamp")
    return transfers.filter(
        (timestamp >= local_midnight(start_day, time_zone))
        & (timestamp < local_midnight(end_day + one_day, time_zone))
    )


def get_date_range(
    transfers: DataFrame, time_zone: str = TIME_ZONE
) -> tuple[date, date] | None:
    """Return the first and last local date with a transfer, or None if there are no transfers."""
    bounds = (
        local_day(agg_fn("block_timestamp"), time_zone) for agg_fn in (F.min, F.max)
    )
    start_day, end_day = transfers.agg(*bounds).first()
    return (start_day, end_day) if start_day else None


def lowercase_addresses(transfers: DataFrame) -> DataFrame:
    """Lowercase the address columns; mixed case only encodes a checksum."""
    return transfers.withColumns({name: lower(name) for name in ADDRESS_COLUMNS})


def explode_endpoints() -> Column:
    """Explode a transfer into its receiver and sender addresses. The sender is null for a self-transfer.

    This allows an equi-join instead of a "receiver OR sender" condition, which needs a nested loop join.
    """
    return explode(array("to_address", nullif("from_address", "to_address")))


def select_stablecoins(tokens: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return ``token_address, token_symbol, decimals`` for each token row that is a stablecoin in ``scope``."""
    stablecoins = tokens.select(
        lower("address").alias("token_address"),
        upper("symbol").alias("token_symbol"),
        "decimals",
    ).filter(col("token_symbol").isin([symbol.upper() for symbol in scope.symbols]))
    if scope.trusted_tokens is None:
        return stablecoins
    return stablecoins.filter(
        col("token_address").isin([address.lower() for address in scope.trusted_tokens])
    )


def filter_two_party_transfers(transfers: DataFrame) -> DataFrame:
    """Return transfers between two distinct, non-null addresses, lowercased as ``sender`` and ``receiver``."""
    return (
        lowercase_addresses(transfers)
        .withColumnsRenamed({"from_address": "sender", "to_address": "receiver"})
        .filter("sender <> receiver")
    )


def filter_stablecoin_transfers(
    transfers: DataFrame, tokens: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the stablecoin transfers from ``filter_two_party_transfers``, regardless of value."""
    stablecoins = broadcast_if_small(
        select_stablecoins(tokens, scope).select("token_address")
    )
    return filter_two_party_transfers(transfers).join(
        stablecoins, "token_address", "left_semi"
    )


def validation_error() -> Column:
    """Return the rejection reason for a row read from an export, or null if the row is valid."""
    has_missing_field = reduce(or_, (isnull(name) for name in REQUIRED_COLUMNS))
    has_invalid_address = reduce(
        or_, (~col(name).rlike(text.ADDRESS) for name in ADDRESS_COLUMNS)
    )
    return (
        when(isnotnull("unreadable_line"), "unreadable")
        .when(has_missing_field, "missing_field")
        .when(~col("value").rlike(text.UINT256_DIGITS), "bad_value")
        .when(has_invalid_address, "bad_address")
    )
