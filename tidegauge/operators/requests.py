"""Resolve briefing requests to targets (day and chain) and assign a route to each target."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    date_sub,
    lit,
    lower,
    nvl2,
    struct,
    when,
)

from tidegauge.functions import strict_json
from tidegauge.functions.days import local_day, parse_iso_date
from tidegauge.functions.text import null_if_empty
from tidegauge.operators.anomalies import get_top_anomalous_bridges
from tidegauge.operators.rows import evaluate_once, collect_in_rank_order
from tidegauge.settings import DEFAULT_SCOPE, Scope

TARGET_KEY = ["day", "chain"]

ANOMALY_ROUTE = "anomaly"
CONTRAST_ROUTE = "contrast"


def resolve_requests(requests: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Add the requested ``day`` and ``chain``, and a ``valid`` flag for the day.

    The order of precedence is query string, JSON body, then the defaults: the scope's chain and the day
    before the request. A supplied day that cannot be parsed is invalid and does not fall back.
    """
    needs_body = col("is_json") & (
        null_if_empty("query_day").isNull() | null_if_empty("query_chain").isNull()
    )
    parsed = strict_json.with_object_fields(
        requests, "fields", when(needs_body, col("body")), TARGET_KEY
    )
    with_params = evaluate_once(
        parsed, {f"given_{name}": _get_parameter(name) for name in TARGET_KEY}
    )
    default_day = date_sub(local_day("received_at", scope.time_zone), 1)
    day = nvl2("given_day", parse_iso_date(col("given_day")), default_day)
    return with_params.withColumns(
        {
            "day": day,
            "chain": lower(coalesce("given_chain", lit(scope.chain))),
            "valid": day.isNotNull(),
        }
    ).drop("fields", "given_day", "given_chain")


def get_latest_per_target(resolved: DataFrame) -> DataFrame:
    """Return the latest valid request per day and chain, which supersedes earlier ones, and the request count."""
    return (
        resolved.filter("valid")
        .groupBy(*TARGET_KEY)
        .agg(
            F.max(struct("received_at", "request_id")).alias("latest"),
            count("*").alias("requests"),
        )
        .select(*TARGET_KEY, "latest.request_id", "latest.received_at", "requests")
    )


def assign_routes(targets: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add each target's ``anomaly_bridges`` in rank order, their count as ``flagged``, and its ``route``."""
    ranked = (
        get_top_anomalous_bridges(anomalies)
        .groupBy(*TARGET_KEY)
        .agg(collect_in_rank_order("bridge").alias("anomaly_bridges"))
    )
    bridges = coalesce("anomaly_bridges", array())
    return targets.join(ranked, TARGET_KEY, "left").withColumns(
        {
            "anomaly_bridges": bridges,
            "flagged": array_size(bridges),
            "route": nvl2("anomaly_bridges", lit(ANOMALY_ROUTE), lit(CONTRAST_ROUTE)),
        }
    )


def choose_by_route(on_anomaly: Column | str, on_contrast: Column | str) -> Column:
    """Select one of two values based on the ``route`` column. Strings are treated as literals."""
    return when(col("route") == ANOMALY_ROUTE, on_anomaly).otherwise(on_contrast)


def _get_parameter(name: str) -> Column:
    from_body = strict_json.get_typed_value(col(f"fields.{name}"), "string")
    return coalesce(null_if_empty(f"query_{name}"), null_if_empty(from_body))
