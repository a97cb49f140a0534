"""Select and format the largest flows per day and chain as evidence for briefings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tidegauge.functions.money import round_to_cents
from tidegauge.operators.flows import FLOW_KEY
from tidegauge.operators.rows import top_k

MAX_EVIDENCE_ROWS = 200


def select_flows(
    flows: DataFrame,
    chain: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
    bridges: Sequence[str] | None = None,
) -> DataFrame:
    """Apply the given filters to the flow table. An empty ``bridges`` list is ignored."""
    if chain:
        flows = flows.filter(col("chain") == chain)
    if start_date:
        flows = flows.filter(col("day") >= start_date)
    if end_date:
        flows = flows.filter(col("day") <= end_date)
    if bridges:
        flows = flows.filter(col("bridge").isin(list(bridges)))
    return flows


def get_top_flows(flows: DataFrame, limit: int = MAX_EVIDENCE_ROWS) -> DataFrame:
    """Return the top ``limit`` flows by absolute net per day and chain, with amounts rounded to cents.

    The ranking uses the rounded net so that it matches the displayed figures. ``flows`` must have
    one row per key, as the flow table does.
    """
    rounded = flows.select(
        *FLOW_KEY,
        *(
            round_to_cents(f"{prefix}_amount_usd").alias(f"{prefix}_usd")
            for prefix in ("in", "out", "net")
        ),
        "tx_count",
        "unique_wallets",
    )
    return top_k(
        rounded,
        ["day", "chain"],
        [F.abs("net_usd").desc_nulls_last(), "bridge", "token_symbol"],
        limit,
    )


def get_top_flows_for_bridges(
    flows: DataFrame, bridges: DataFrame, limit: int = MAX_EVIDENCE_ROWS
) -> DataFrame:
    """Apply ``get_top_flows`` to only the bridges listed in ``bridges`` for each day and chain."""
    return get_top_flows(
        flows.join(bridges, ["day", "chain", "bridge"], "left_semi"), limit
    )
