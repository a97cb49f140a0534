"""Serialize a briefing's supporting rows to JSON model payloads and snapshots, and parse stored snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    inline_outer,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, DecimalType

from tidegauge.functions import strict_json
from tidegauge.functions.money import round_to_cents
from tidegauge.operators.contrast import CHAIN_LEVEL, Baseline, build_report
from tidegauge.operators.evidence import get_top_flows_for_bridges
from tidegauge.operators.flows import FLOW_KEY
from tidegauge.operators.requests import CONTRAST_ROUTE, TARGET_KEY, choose_by_route
from tidegauge.operators.rows import collect_in_rank_order
from tidegauge.sources.scratch import ScratchFolder

MAX_SNAPSHOT_CHARS = 900_000
MAX_PAYLOAD_EVIDENCE_ROWS = 100

_MIN_ROW_CHARS = 100  # lower bound: the field names alone exceed this in both evidence and contrast rows
_KEEP_NULLS = {"ignoreNullFields": "false"}
_NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def build_supporting_rows(
    routes: DataFrame,
    flows: DataFrame,
    pair_baseline: Baseline = "sum",
    scratch: ScratchFolder | None = None,
) -> DataFrame:
    """Return ``day, chain, rank, is_evidence, row_json`` for each row that supports a routed target's briefing.

    The anomaly route uses the flows of the flagged bridges; the contrast route uses the contrast report.
    """
    flagged = routes.select(*TARGET_KEY, explode("anomaly_bridges").alias("bridge"))
    unflagged = routes.filter(col("route") == CONTRAST_ROUTE).select(*TARGET_KEY)
    evidence = get_top_flows_for_bridges(flows, flagged)
    report = build_report(flows, unflagged, pair_baseline, scratch)
    return _to_json_rows(evidence).unionByName(_to_json_rows(report))


def with_snapshot(
    routes: DataFrame, rows: DataFrame, max_chars: int = MAX_SNAPSHOT_CHARS
) -> DataFrame:
    """Add each target's supporting rows as a JSON array truncated to ``max_chars``, and their ``row_count``.

    Truncation leaves invalid JSON and sets ``truncated``. Rows that cannot fit within the limit are
    counted but not collected, so memory use is bounded regardless of report size.
    """
    candidate_row = when(
        col("rank") <= max_chars // _MIN_ROW_CHARS + 1, struct("rank", "row_json")
    )
    aggregated = rows.groupBy(*TARGET_KEY).agg(
        count("*").alias("row_count"),
        sort_array(collect_list(candidate_row))["row_json"].alias("elements"),
    )
    return (
        routes.join(aggregated, TARGET_KEY, "left")
        .withColumns(
            {
                "row_count": zeroifnull("row_count"),
                "source_rows_json": _json_array(col("elements")),
            }
        )
        .drop("elements")
        .transform(cut_snapshot, max_chars)
    )


def cut_snapshot(
    briefings: DataFrame, max_chars: int = MAX_SNAPSHOT_CHARS
) -> DataFrame:
    """Truncate an existing ``source_rows_json`` to ``max_chars`` and set ``truncated`` if it was longer."""
    return briefings.withColumns(
        {
            "source_rows_json": substring("source_rows_json", 1, max_chars),
            "truncated": length("source_rows_json") > max_chars,
        }
    )


def with_payload(
    routes: DataFrame, rows: DataFrame, max_evidence: int = MAX_PAYLOAD_EVIDENCE_ROWS
) -> DataFrame:
    """Add the JSON payload for the text model and the number of supporting rows it contains.

    The payload holds the first ``max_evidence`` rows on the anomaly route, or the full contrast report.
    """
    included_rows = rows.filter(~col("is_evidence") | (col("rank") <= max_evidence))
    aggregated = included_rows.groupBy(*TARGET_KEY).agg(
        collect_in_rank_order("row_json").alias("elements")
    )

    def build_payload(rows_field: str, *extra_fields: str) -> Column:
        header = to_json(
            struct(col("day").cast("string").alias("date"), "chain", *extra_fields)
        )
        json_prefix = regexp_replace(header, r"\}\z", "")
        return concat(
            json_prefix,
            lit(f',"{rows_field}":'),
            _json_array(col("elements")),
            lit("}"),
        )

    return (
        routes.join(aggregated, TARGET_KEY, "left")
        .withColumns(
            {
                "payload_rows": zeroifnull(array_size("elements")).cast("bigint"),
                "payload_json": choose_by_route(
                    build_payload("evidence", "anomaly_bridges"),
                    build_payload("contrast"),
                ),
            }
        )
        .drop("elements")
    )


def with_quoted_flows(briefings: DataFrame) -> DataFrame:
    """Add ``quotes``, an array of ``position, bridge, token_symbol, net`` for a stored snapshot's bridge rows.

    The column is null if the snapshot is not a complete JSON array.
    """

    def parse_flow(element: Column, position: Column) -> Column:
        level, *net_amounts = (
            element[name].try_cast("string")
            for name in ("level", "net_usd", "net_usd_d")
        )
        keys = (
            strict_json.get_typed_value(element[name], "string").alias(name)
            for name in ("bridge", "token_symbol")
        )
        row = struct(
            position.alias("position"), *keys, coalesce(*net_amounts).alias("net")
        )
        return when(~level.eqNullSafe(CHAIN_LEVEL), row)

    def is_complete(row: Column) -> Column:
        return row["bridge"].isNotNull() & row["token_symbol"].isNotNull()

    fields = ("level", "bridge", "token_symbol", "net_usd", "net_usd_d")
    parsed = strict_json.with_array_records(
        briefings, "quotes", col("source_rows_json"), fields
    )
    return parsed.withColumn(
        "quotes", F.filter(transform("quotes", parse_flow), is_complete)
    )


def compute_snapshot_drift(briefings: DataFrame, flows: DataFrame) -> DataFrame:
    """Compare each net flow in a stored snapshot with its current value in the flow table."""
    exploded = (
        with_quoted_flows(briefings)
        .select(*TARGET_KEY, inline_outer("quotes"))
        .filter("position IS NOT NULL")
    )
    snapshot = exploded.withColumn("snapshot_net_usd", _parse_amount(col("net"))).drop(
        "net"
    )
    current = flows.select(
        *FLOW_KEY, round_to_cents("net_amount_usd").alias("current_net_usd")
    )
    return snapshot.join(current, list(FLOW_KEY), "left").select(
        *snapshot.columns,
        "current_net_usd",
        expr("current_net_usd - snapshot_net_usd").alias("drift_usd"),
    )


def _parse_amount(text: Column) -> Column:
    """Parse a decimal amount, returning null if it is non-numeric or too large.

    The magnitude is checked as a double first, because a decimal cast would expand any exponent.
    """
    magnitude = F.abs(when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))
    return (
        when(magnitude < 1e-3, "0")
        .when(magnitude < 1e31, text)
        .try_cast("decimal(32,2)")
    )


def _to_json_rows(ranked: DataFrame) -> DataFrame:
    """Serialize rows to JSON, writing dates and decimals as strings so that amounts are not parsed as floats."""
    fields = [
        (
            f"cast({field.name} AS string) AS {field.name}"
            if isinstance(field.dataType, DateType | DecimalType)
            else field.name
        )
        for field in ranked.drop("rank").schema
    ]
    row_json = to_json(expr(f"struct({', '.join(fields)})"), _KEEP_NULLS)
    is_evidence = lit("level" not in ranked.columns)
    return ranked.select(
        *TARGET_KEY,
        "rank",
        is_evidence.alias("is_evidence"),
        row_json.alias("row_json"),
    )


def _json_array(elements: Column) -> Column:
    return concat(lit("["), concat_ws(",", elements), lit("]"))
