"""Derive request outcomes and per-model reliability metrics from text model replies."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    trunc,
    when,
)

from tidegauge.functions.days import local_day, seconds_between
from tidegauge.operators.briefings import clean_reply_text

NO_REPLY = "no_reply"


def match_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Match replies to requests and return each request's ``outcome``: no_reply, error, empty or ok."""
    return derive_outcomes(
        aggregate_by_request(union_requests_and_replies(requests, replies))
    )


def union_requests_and_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Union requests and replies into partial records keyed by request ID. Both inputs may be streams.

    Unlike a stream-stream outer join, a union does not require a time bound on the reply.
    """
    status = (
        when(isnotnull("error_text"), "error")
        .when(clean_reply_text().isNull(), "empty")
        .otherwise("ok")
    )
    return requests.select("request_id", "received_at").unionByName(
        replies.select("request_id", "model", "replied_at", status.alias("verdict")),
        allowMissingColumns=True,
    )


def aggregate_by_request(*dfs: DataFrame) -> DataFrame:
    """Merge the inputs into one row per request ID, taking the minimum non-null value of each column."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    aggregations = (
        F.min(name).alias(name) for name in combined.drop("request_id").columns
    )
    return combined.groupBy("request_id").agg(*aggregations)


def derive_outcomes(aggregated: DataFrame) -> DataFrame:
    """Return the current outcome of each request, excluding replies with no matching request."""
    return aggregated.filter("received_at IS NOT NULL").select(
        "request_id",
        coalesce("verdict", lit(NO_REPLY)).alias("outcome"),
        "model",
        seconds_between("received_at", "replied_at").alias("wait_seconds"),
        "received_at",
        local_day("received_at").alias("received_on"),
    )


def compute_reliability(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``match_replies`` output into outcome and latency metrics per week (starting Monday) and model.

    Requests without a reply are counted under a null model.
    """
    outcome = col("outcome")
    return outcomes.groupBy(trunc("received_on", "week").alias("week"), "model").agg(
        count("*").alias("requests"),
        count_if(outcome == "error").alias("errors"),
        count_if(outcome == "empty").alias("empty_replies"),
        avg((outcome == "ok").cast("int")).alias("usable_share"),
        avg("wait_seconds").alias("mean_wait_seconds"),
        F.max("wait_seconds").alias("max_wait_seconds"),
    )
