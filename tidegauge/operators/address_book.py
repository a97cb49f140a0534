"""Read, extend and audit the manually maintained bridge address book."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    row_number,
    struct,
    zeroifnull,
)

from tidegauge import schemas
from tidegauge.functions import text
from tidegauge.operators.transfers import (
    explode_endpoints,
    lowercase_addresses,
    filter_stablecoin_transfers,
)
from tidegauge.settings import CHAIN, DEFAULT_SCOPE, Scope
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.sizing import broadcast_if_small

BOOK_KEY = ["chain", "bridge", "bridge_address"]
UNNAMED_BRIDGE = "unknown"

# Well-known Ethereum bridge contracts used to seed an empty address book.
SEED_ENTRIES = (
    ("ethereum", "stargate", "0xdf0770df86a8034b3efef0a1bb3c889b8332ff56", "seed"),
    ("ethereum", "stargate", "0x38ea452219524bb87e18de1c24d3bb59510bd783", "seed"),
    ("ethereum", "across", "0x5c7bcd6e7de5423a257d81b442095a1a6ced35c5", "seed"),
    ("ethereum", "cbridge", "0x5427fefa711eff984124bfbb1ab6fbf5e3da1820", "seed"),
)


def create_seed_entries(
    spark: SparkSession, entries: Sequence[Sequence[str]] = SEED_ENTRIES
) -> DataFrame:
    """Build a DataFrame of ``(chain, bridge, bridge_address, notes)`` entries to merge into an address book."""
    return lowercase_keys(literal_rows(spark, schemas.ADDRESS_BOOK, entries))


def lowercase_keys(address_book: DataFrame) -> DataFrame:
    """Lowercase the chain, bridge and address columns, leaving notes unchanged."""
    return address_book.withColumns({name: lower(name) for name in BOOK_KEY})


def tidy(address_book: DataFrame) -> DataFrame:
    """Return the lowercased, deduplicated ``(chain, bridge, bridge_address)`` keys."""
    return (
        lowercase_keys(address_book)
        .select("chain", _normalize_bridge_name(), "bridge_address")
        .distinct()
    )


def get_bridge_addresses(address_book: DataFrame, chain: str = CHAIN) -> DataFrame:
    """Return one chain's entries as the flow job joins them: chain and address as stored, duplicates kept."""
    entries = address_book.filter((col("chain") == chain) & isnotnull("bridge_address"))
    return entries.withColumn("bridge", _normalize_bridge_name()).drop("chain", "notes")


def get_listed_addresses(address_book: DataFrame, chain: str = CHAIN) -> DataFrame:
    """Return each distinct lowercased ``address`` listed for a chain, regardless of the stored case."""
    return (
        get_bridge_addresses(lowercase_keys(address_book), chain)
        .select(col("bridge_address").alias("address"))
        .distinct()
    )


def find_new_entries(address_book: DataFrame, additions: DataFrame) -> DataFrame:
    """Return the lowercased additions missing from the address book. Additions are not deduplicated."""
    return lowercase_keys(additions).join(address_book, BOOK_KEY, "left_anti")


def merge_additions(address_book: DataFrame, additions: DataFrame) -> DataFrame:
    """Append the rows from ``find_new_entries``, flagged as ``inserted``. Existing rows are unchanged."""
    new_entries = find_new_entries(address_book, additions).withColumn(
        "inserted", lit(True)
    )
    return address_book.withColumn("inserted", lit(False)).unionByName(new_entries)


def audit_address_book(
    address_book: DataFrame, transfers: DataFrame, chain: str = CHAIN
) -> DataFrame:
    """Report format validity, entry count and transfer activity for each listed address.

    An address that has transfers but is not ``matchable`` is silently missing from the flows; one with
    multiple ``book_rows`` is counted multiple times.
    """
    address = lower("bridge_address")
    entry_stats = (
        address_book.filter((lower("chain") == chain) & isnotnull("bridge_address"))
        .groupBy(address.alias("address"))
        .agg(
            count("*").alias("book_rows"),
            count_distinct(_normalize_bridge_name()).alias("bridges"),
            bool_or((col("chain") == chain) & (col("bridge_address") == address)).alias(
                "matchable"
            ),
        )
    )
    transfer_stats = (
        lowercase_addresses(transfers)
        .select(explode_endpoints().alias("address"), "block_timestamp")
        .join(
            broadcast_if_small(get_listed_addresses(address_book, chain)),
            "address",
            "left_semi",
        )
        .groupBy("address")
        .agg(count("*").alias("transfers"), F.max("block_timestamp").alias("last_seen"))
    )
    return entry_stats.join(transfer_stats, "address", "left").select(
        "address",
        "book_rows",
        "bridges",
        col("address").rlike(text.ADDRESS).alias("well_formed"),
        "matchable",
        zeroifnull("transfers").alias("transfers"),
        "last_seen",
    )


def find_unlisted_candidates(
    transfers: DataFrame,
    tokens: DataFrame,
    address_book: DataFrame,
    k: int = 100,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the top ``k`` unlisted addresses, ranked by the lesser of their stablecoin sender and receiver counts.

    A bridge both receives from and pays out to many addresses; a merchant or an airdrop does only one.
    """
    endpoints = array(
        struct(col("receiver").alias("address"), lit(True).alias("receives")),
        struct(col("sender").alias("address"), lit(False).alias("receives")),
    )
    candidates = (
        filter_stablecoin_transfers(transfers, tokens, scope)
        .select("sender", "receiver")
        .distinct()
        .select(inline(endpoints))
        .groupBy("address")
        .agg(
            count_if("receives").alias("senders"),
            count_if(~col("receives")).alias("receivers"),
        )
        .filter("senders > 0 AND receivers > 0")
        .join(
            broadcast_if_small(get_listed_addresses(address_book, scope.chain)),
            "address",
            "left_anti",
        )
    )
    sort_cols = [least("senders", "receivers").desc(), "address"]
    rank = row_number().over(Window.orderBy(*sort_cols)).alias("rank")
    return candidates.orderBy(*sort_cols).limit(k).select(rank, "*")


def _normalize_bridge_name() -> Column:
    return lower(coalesce("bridge", lit(UNNAMED_BRIDGE))).alias("bridge")
