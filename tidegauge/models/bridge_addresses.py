"""Classify addresses by transfer behaviour to find bridges missing from the address book."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    when,
)

from tidegauge.concurrency import run_concurrently
from tidegauge.models.fitting import MAX_ITERATIONS, fit_probability
from tidegauge.operators.address_book import get_listed_addresses
from tidegauge.operators.transfers import filter_two_party_transfers, select_stablecoins
from tidegauge.settings import DEFAULT_SCOPE, Scope
from tidegauge.sources.scratch import ScratchFolder, materialize
from tidegauge.sources.sizing import broadcast_if_small

_FEATURES = {
    "log_counterparties": "ln(count(*))",
    "log_weaker_side": "log1p(least(count_if(sent > 0), count_if(sent < transfers)))",
    "log_repeats": "ln(avg(transfers))",
    "one_sidedness": "abs(sum(sent) / sum(transfers) - 0.5)",
    "stablecoin_share": "sum(in_stablecoins) / sum(transfers)",
    # A bridge transacts mostly with small wallets, whereas a busy wallet transacts mostly with hubs.
    # Counterparties below the activity threshold default to a degree (reach) of 2.
    "log_counterparty_reach": "avg(ln(coalesce(reach, 2)))",
}


def score_addresses(
    transfers: DataFrame,
    tokens: DataFrame,
    address_book: DataFrame,
    min_counterparties: int = 5,
    scope: Scope = DEFAULT_SCOPE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for how closely each active address resembles those in the address book.

    Addresses are split into two folds by their last digit, and each fold is scored by a model trained on the
    other. This prevents an address's own label from leaking into its score.
    """
    listed = get_listed_addresses(address_book, scope.chain).withColumn(
        "in_book", lit(True)
    )
    with ScratchFolder(transfers.sparkSession) as scratch:
        examples = materialize(
            _build_address_features(
                _count_counterparty_transfers(transfers, tokens, scope, scratch),
                min_counterparties,
                scratch,
            )
            .join(broadcast_if_small(listed), "address", "left")
            .fillna(False, "in_book")
            .withColumn("fold", (~col("address").rlike(r"[0-7]\z")).cast("int"))
        )
    train_dfs = (examples.filter(f"fold <> {fold}") for fold in (0, 1))
    fit_tasks = (
        partial(fit_probability, df, list(_FEATURES), "in_book", 0.01, max_iterations)
        for df in train_dfs
    )
    fold0_score, fold1_score = run_concurrently(examples.sparkSession, *fit_tasks)
    score = when(col("fold") == 0, fold0_score).otherwise(fold1_score)
    return examples.select(
        "address", "counterparties", "in_book", "fold", score.alias("score")
    )


def _count_counterparty_transfers(
    transfers: DataFrame, tokens: DataFrame, scope: Scope, scratch: ScratchFolder
) -> DataFrame:
    """Count transfers per address and counterparty. Each pair is aggregated once, then emitted in both directions."""
    stablecoins = (
        select_stablecoins(tokens, scope)
        .select("token_address", lit(True).alias("stable"))
        .distinct()
    )
    pairs = scratch.save(
        filter_two_party_transfers(transfers)
        .join(broadcast_if_small(stablecoins), "token_address", "left")
        .groupBy(
            least("sender", "receiver").alias("low"),
            greatest("sender", "receiver").alias("high"),
        )
        .agg(
            count("*").alias("transfers"),
            count_if(expr("sender < receiver")).alias("from_low"),
            count("stable").alias("in_stablecoins"),
        )
    )
    directions = array(
        expr("struct(low AS address, high AS other, from_low AS sent)"),
        expr("struct(high AS address, low AS other, transfers - from_low AS sent)"),
    )
    return pairs.select(inline(directions), "transfers", "in_stablecoins")


def _build_address_features(
    pair_counts: DataFrame, min_counterparties: int, scratch: ScratchFolder
) -> DataFrame:
    degrees = pair_counts.groupBy("address").agg(count("*").alias("reach"))
    active = scratch.save(degrees.filter(col("reach") >= min_counterparties))
    return (
        pair_counts.join(active, "address", "left_semi")
        .join(active.withColumnRenamed("address", "other"), "other", "left")
        .groupBy("address")
        .agg(
            count("*").alias("counterparties"),
            *(expr(sql).alias(name) for name, sql in _FEATURES.items()),
        )
    )
