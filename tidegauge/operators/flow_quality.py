"""Data quality checks for flows: late-arriving data, address book changes, stale tables and spoofed tokens."""

from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    equal_null,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    lower,
    sequence,
    struct,
    substring,
    trim,
    upper,
    when,
    zeroifnull,
)

from tidegauge.functions import money
from tidegauge.functions.days import local_instant, seconds_between
from tidegauge.operators.address_book import merge_additions
from tidegauge.operators.flows import FLOW_MEASURES
from tidegauge.operators.legs import (
    is_late_arrival,
    inflow_usd,
    match_legs,
    outflow_usd,
    filter_valid_legs,
)
from tidegauge.operators.rows import top_k, with_running_totals
from tidegauge.settings import DAILY_RUN_TIME, DEFAULT_SCOPE, TIME_ZONE, Scope
from tidegauge.sources.scratch import materialize
from tidegauge.sources.sizing import broadcast_if_small

_KEY = ["day", "bridge", "token_symbol"]


def restate_for_late_arrivals(
    legs: DataFrame, run_time: time = DAILY_RUN_TIME, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Return flows with legs that arrived after the scheduled run, with their as-of-run and final metrics."""
    changed_flows = _compare_before_and_after(
        legs.withColumn("amount_usd", zeroifnull("amount_usd")),
        is_late_arrival(run_time, time_zone),
    )
    return changed_flows.select(
        *_KEY,
        (col("legs_after") - col("legs_before")).alias("late_legs"),
        zeroifnull("net_before").alias("net_at_run_usd"),
        col("net_after").alias("net_final_usd"),
        col("wallets_before").alias("wallets_at_run"),
        col("wallets_after").alias("wallets_final"),
        "last_loaded_at",
    )


def completeness_by_run_hour(
    legs: DataFrame, max_hours: int = 48, time_zone: str = TIME_ZONE
) -> DataFrame:
    """Measure the data a daily run would miss if it started 0 to ``max_hours`` hours after the end of its day.

    Returns the count and volume of legs that would not have arrived yet, and the count and share of flow
    rows that would have to be restated. Use this to choose the schedule.
    """
    delay_seconds = seconds_between(
        local_instant(date_add("day", 1), time.min, time_zone), "loaded_at"
    )
    # The last run hour that would miss the leg, or -1 if none would.
    last_missed_hour = least(
        greatest(floor(delay_seconds / 3600), lit(-1)), lit(max_hours)
    )
    is_latest = col("missed_until") == F.max("missed_until").over(
        Window.partitionBy(*_KEY)
    )
    totals_by_delay = (
        legs.groupBy(*_KEY, last_missed_hour.alias("missed_until"))
        .agg(count("*").alias("legs"), money.sum_amounts("amount_usd").alias("volume"))
        .withColumn("is_latest", is_latest)
        .groupBy("missed_until")
        .agg(
            F.sum("legs").alias("legs"),
            F.sum("volume").alias("volume"),
            count_if("is_latest").alias("flows"),
        )
    )

    def sum_missed(col_name: str) -> Column:
        return F.sum(F.expr(f"if(run_hour <= missed_until, {col_name}, 0)"))

    return (
        totals_by_delay.withColumn(
            "run_hour", explode(sequence(lit(0), lit(max_hours)))
        )
        .groupBy("run_hour")
        .agg(
            sum_missed("legs").alias("missed_legs"),
            sum_missed("volume").alias("missed_volume_usd"),
            sum_missed("flows").alias("incomplete_flows"),
            (sum_missed("flows") / F.sum("flows")).alias("incomplete_share"),
        )
    )


def restate_for_book_additions(
    transfers: DataFrame,
    tokens: DataFrame,
    address_book: DataFrame,
    additions: DataFrame,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return flows that change when ``additions`` are merged into the address book, with old and new metrics.

    The merge is insert-only, so a single pass with the merged address book yields both: the old legs
    are those that match existing entries.
    """
    legs = filter_valid_legs(
        match_legs(
            transfers,
            tokens,
            merge_additions(address_book, additions),
            scope,
            ["inserted"],
        )
    )
    existed_before = col("legs_before") > 0
    return _compare_before_and_after(legs, col("inserted")).select(
        *_KEY,
        col("net_before").alias("old_net_usd"),
        col("net_after").alias("new_net_usd"),
        when(existed_before, col("legs_before")).alias("old_tx_count"),
        col("legs_after").alias("new_tx_count"),
        when(existed_before, col("wallets_before")).alias("old_wallets"),
        col("wallets_after").alias("new_wallets"),
    )


def reconcile(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Compare one chain's stored flows with recomputed ones: equal, differs, missing or leftover."""
    joined = stored.select(*_KEY, struct(*FLOW_MEASURES).alias("stored")).join(
        computed.select(*_KEY, struct(*FLOW_MEASURES).alias("computed")), _KEY, "full"
    )
    status = (
        when(isnull("stored"), "missing")
        .when(isnull("computed"), "leftover")
        .when(equal_null("stored", "computed"), "equal")
        .otherwise("differs")
    )
    return joined.select(
        *_KEY,
        status.alias("status"),
        col("stored.net_amount_usd").alias("stored_net_usd"),
        col("computed.net_amount_usd").alias("computed_net_usd"),
        col("stored.tx_count").alias("stored_tx_count"),
        col("computed.tx_count").alias("computed_tx_count"),
    )


def compute_contract_shares(legs: DataFrame) -> DataFrame:
    """Compute each contract's share of its symbol's volume, and rank by wallet count, which is harder to fake.

    Anyone can deploy any number of spoofed tokens, so to avoid skew a symbol's contracts are ranked in
    buckets of wallet count and address prefix.
    """
    contracts = materialize(
        legs.groupBy("token_symbol", "token_address").agg(
            count("*").alias("legs"),
            count_distinct("wallet").alias("wallets"),
            money.sum_amounts("amount_usd").alias("volume_usd"),
        )
    )
    ranked = with_running_totals(
        contracts.withColumn("contracts", lit(1)),
        ["token_symbol"],
        section=[-col("wallets"), substring("token_address", 1, 4)],
        order=["token_address"],
        measures=["contracts", "volume_usd"],
    )
    share = money.ratio(col("volume_usd"), col("volume_usd_overall"))
    return ranked.select(
        *contracts.columns,
        share.alias("volume_share"),
        (col("contracts_before") + 1).alias("rank"),
    )


def get_most_used_contracts(legs: DataFrame) -> DataFrame:
    """Return ``token_symbol, token_address`` for each symbol's contract with the most distinct wallets."""
    wallet_counts = legs.groupBy("token_symbol", "token_address").agg(
        count_distinct("wallet").alias("wallets")
    )
    return top_k(
        wallet_counts, ["token_symbol"], [desc("wallets"), "token_address"], 1
    ).drop("wallets", "rank")


def resolve_trusted_contracts(
    allowlist: DataFrame, legs: DataFrame, chain: str = DEFAULT_SCOPE.chain
) -> DataFrame:
    """Return a chain's trimmed, case-normalised ``allowlist``, using ``get_most_used_contracts`` for other symbols."""
    chain_allowlist = allowlist.filter(lower(trim("chain")) == chain).select(
        upper(trim("token_symbol")).alias("token_symbol"),
        lower(trim("token_address")).alias("token_address"),
    )
    return chain_allowlist.union(
        get_most_used_contracts(
            legs.join(broadcast_if_small(chain_allowlist), "token_symbol", "left_anti")
        )
    )


def restate_without_untrusted_contracts(
    legs: DataFrame, trusted_contracts: DataFrame
) -> DataFrame:
    """Return flows with legs outside their symbol's ``trusted_contracts``, with metrics including and excluding them."""
    trusted_contracts = trusted_contracts.select(
        "token_symbol", "token_address", lit(True).alias("trusted")
    ).distinct()
    flagged_legs = legs.join(
        broadcast_if_small(trusted_contracts), ["token_symbol", "token_address"], "left"
    )
    changed_flows = _compare_before_and_after(
        flagged_legs.withColumn("amount_usd", zeroifnull("amount_usd")),
        isnull("trusted"),
    )
    return changed_flows.select(
        *_KEY,
        (col("legs_after") - col("legs_before")).alias("untrusted_legs"),
        col("net_after").alias("net_usd"),
        zeroifnull("net_before").alias("trusted_net_usd"),
        col("wallets_after").alias("wallets"),
        col("wallets_before").alias("trusted_wallets"),
    )


def _compare_before_and_after(legs: DataFrame, is_added: Column) -> DataFrame:
    """Compute net flow, leg count and wallet count without and with the ``is_added`` legs, for affected keys only."""
    is_original = ~col("added")
    measure_exprs = {
        "in_before": when(is_original, inflow_usd()),
        "out_before": when(is_original, outflow_usd()),
        "legs_before": is_original.cast("int"),
        "in_after": inflow_usd(),
        "out_after": outflow_usd(),
        "legs_after": lit(1),
    }
    wallet_totals = (
        legs.withColumn("added", is_added)
        .groupBy(*_KEY, "wallet")
        .agg(
            *(F.sum(expr).alias(name) for name, expr in measure_exprs.items()),
            F.max("loaded_at").alias("loaded_at"),
        )
    )
    return (
        wallet_totals.groupBy(*_KEY)
        .agg(
            money.difference(F.sum("in_before"), F.sum("out_before")).alias(
                "net_before"
            ),
            money.difference(F.sum("in_after"), F.sum("out_after")).alias("net_after"),
            F.sum("legs_before").alias("legs_before"),
            F.sum("legs_after").alias("legs_after"),
            count_if(F.expr("wallet IS NOT NULL AND legs_before > 0")).alias(
                "wallets_before"
            ),
            count("wallet").alias("wallets_after"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter("legs_after > legs_before")
    )
