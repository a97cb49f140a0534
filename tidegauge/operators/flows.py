"""Daily bridge inflows and outflows per token.

Flow keys have low cardinality and are heavily skewed, so legs are always pre-aggregated by key and wallet.
This distributes a hot bridge across the cluster and reduces the exact distinct wallet count to a plain count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, struct, when

from tidegauge.functions import money
from tidegauge.operators import address_book
from tidegauge.operators.legs import (
    REJECT_DETAILS,
    extract_bridge_legs,
    inflow_usd,
    outflow_usd,
)
from tidegauge.operators.rows import repeat_rows
from tidegauge.settings import DEFAULT_SCOPE, Scope
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.sizing import broadcast_if_small

FLOW_KEY = ("day", "chain", "bridge", "token_symbol")
FLOW_MEASURES = (
    "in_amount_usd",
    "out_amount_usd",
    "net_amount_usd",
    "tx_count",
    "unique_wallets",
)

# Leg columns required by the aggregations below.
FLOW_INPUTS = (*FLOW_KEY, "wallet", "is_inflow", "is_outflow", "amount_usd")


def wallet_flows(legs: DataFrame, keys: Sequence[str] = FLOW_KEY) -> DataFrame:
    """Aggregate inflow, outflow and leg count per key and wallet. The results are additive."""
    return legs.groupBy(*keys, "wallet").agg(
        F.sum(inflow_usd()).alias("in_usd"),
        F.sum(outflow_usd()).alias("out_usd"),
        count("*").alias("tx_count"),
    )


def daily_flows(legs: DataFrame, keys: Sequence[str] = FLOW_KEY) -> DataFrame:
    """Compute the five ``FLOW_MEASURES`` per key.

    ``tx_count`` counts legs, including those with a null amount. An inflow or outflow total is null only
    if every leg is in that direction and has a null amount.
    """
    measures = _build_measure_columns(
        col("in_usd"), col("out_usd"), F.sum("tx_count"), count("wallet")
    )
    return wallet_flows(legs, keys).groupBy(*keys).agg(*measures)


def combine_wallet_flows(partials: DataFrame) -> DataFrame:
    """Compute ``daily_flows`` from multiple ``wallet_flows`` results, which may share wallets."""
    measures = _build_measure_columns(
        col("in_usd"), col("out_usd"), F.sum("tx_count"), count_distinct("wallet")
    )
    return partials.groupBy(*FLOW_KEY).agg(*measures)


def flows_from_sums(sums: DataFrame) -> DataFrame:
    """Compute ``daily_flows`` from summed ``wallet_flows`` with a precomputed distinct ``wallets`` count."""
    measures = _build_measure_columns(
        col("in_usd"), col("out_usd"), F.sum("tx_count"), F.sum("wallets")
    )
    return sums.groupBy(*FLOW_KEY).agg(*measures)


def compute_flows_and_rejects(
    matched_legs: DataFrame,
    scratch: ScratchFolder,
    aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame] = daily_flows,
    detail_columns: Sequence[str] = REJECT_DETAILS,
) -> tuple[DataFrame, DataFrame]:
    """Return valid legs aggregated by ``aggregate_fn``, and the flow key and ``detail_columns`` of rejected legs.

    Both come from a single scan of the transfers: rejected legs (those with a ``reason``) pass through the
    aggregation as separate groups and are split off after the result is materialized.
    """
    tagged = matched_legs.withColumn(
        "reject", when(isnotnull("reason"), struct(*detail_columns))
    )
    aggregated = scratch.save(aggregate_fn(tagged, (*FLOW_KEY, "reject")))
    rejects = aggregated.filter("reject IS NOT NULL").select(
        *FLOW_KEY, "reject.*", "tx_count"
    )
    return aggregated.filter("reject IS NULL").drop("reject"), repeat_rows(
        rejects, "tx_count"
    )


def compute_corrected_flows(
    transfers: DataFrame,
    tokens: DataFrame,
    book: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Compute daily flows without double counting.

    Transfers, token rows and address book entries are deduplicated, and entries match case-insensitively.
    Transfers between two addresses of the same bridge are excluded, and ``tx_count`` counts transactions.
    """
    book = address_book.tidy(book)
    bridge_wallets = address_book.get_bridge_addresses(
        book, scope.chain
    ).withColumnRenamed("bridge_address", "wallet")
    # Deduplicate the legs rather than the transfers, which are far more numerous.
    legs = (
        extract_bridge_legs(transfers, tokens, book, scope)
        .join(broadcast_if_small(bridge_wallets), ["bridge", "wallet"], "left_anti")
        .select(
            *FLOW_KEY,
            *(
                "transaction_hash",
                "log_index",
                "block_number",
                "block_timestamp",
                "token_address",
            ),
            *(
                "value",
                "decimals",
                "bridge_address",
                "wallet",
                "is_inflow",
                "is_outflow",
                "amount_usd",
            ),
        )
        .distinct()
    )
    counts = count_distinct("transaction_hash"), count_distinct("wallet")
    return legs.groupBy(*FLOW_KEY).agg(
        *_build_measure_columns(inflow_usd(), outflow_usd(), *counts)
    )


def _build_measure_columns(
    inflow: Column, outflow: Column, tx_count: Column, wallet_count: Column
) -> list[Column]:
    total_in = F.sum(inflow)
    total_out = F.sum(outflow)
    amounts = (
        total_in.cast(money.STORAGE_TYPE),
        total_out.cast(money.STORAGE_TYPE),
        money.difference(total_in, total_out),
    )
    return [
        measure.alias(name)
        for measure, name in zip((*amounts, tx_count, wallet_count), FLOW_MEASURES)
    ]
