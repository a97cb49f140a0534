"""Job that applies late-arriving transfers to the tables written by a sequence run."""

from datetime import time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    equal_null,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tidegauge.jobs.briefings import store_briefings
from tidegauge.jobs.flows import store_flows
from tidegauge.jobs.progress import ProgressTracker
from tidegauge.jobs.sequence import (
    read_attested_days,
    compose_scheduled_briefings,
    run_partition_value,
    read_target_rows,
)
from tidegauge.operators.anomalies import HISTORY_DAYS
from tidegauge.operators.attestations import attest
from tidegauge.operators.flows import compute_flows_and_rejects
from tidegauge.operators.generation import TextModel
from tidegauge.operators.legs import is_late_arrival, match_legs
from tidegauge.operators.requests import TARGET_KEY
from tidegauge.operators.transfers import filter_by_date_range
from tidegauge.settings import DAILY_RUN_TIME, DEFAULT_SCOPE, Scope
from tidegauge.sources.scratch import ScratchFolder, materialize
from tidegauge.sources.tables import differs
from tidegauge.sources.warehouse import (
    ATTESTATIONS,
    BEFORE_REPAIR,
    BRIEFINGS,
    SEQUENCE_FLOWS,
    Warehouse,
)

_OLD_NAMES = {
    name: f"old_{name}" for name in ("route", "summary_hash", "evidence_rows")
}


class NothingToRepairError(LookupError):
    """Raised when the given sequence run has not finished or was never started."""


def repair_sequence(
    warehouse: Warehouse,
    transfers: DataFrame,
    tokens: DataFrame,
    address_book: DataFrame,
    run_id: str,
    repair_id: str,
    model: TextModel | None = None,
    run_time: time = DAILY_RUN_TIME,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Update the output of sequence run ``run_id`` from ``transfers``, its original input plus late arrivals.

    Flows are recomputed for days with legs loaded after ``run_time`` the next morning. Later days' scores depend on
    them, so the following month's briefings are also regenerated, but only changed ones are stored and attested.

    Returns each day's before and after values, its ``late_legs`` count, and the required registry ``action``: publish,
    republish or keep. A rerun with the same ``repair_id`` resumes an interrupted repair and returns the same rows.
    """
    if "attestations" not in ProgressTracker(warehouse, "sequence", run_id).finished():
        raise NothingToRepairError(
            f"no run named '{run_id}' has finished in {warehouse.folder.path}"
        )
    before = _snapshot_days_before_repair(warehouse, run_id, repair_id)

    late_legs = match_legs(transfers, tokens, address_book, scope).filter(
        is_late_arrival(run_time, scope.time_zone)
    )
    late_counts = materialize(
        late_legs.groupBy(TARGET_KEY).agg(count_if(isnull("reason")).alias("late_legs"))
    )
    if late_days := late_counts.agg(collect_set("day")).first()[0]:
        legs = match_legs(
            filter_by_date_range(
                transfers, min(late_days), max(late_days), scope.time_zone
            ),
            tokens,
            address_book,
            scope,
        )
        _restate_flows(
            warehouse,
            run_id,
            legs.filter(col("day").isin(late_days)),
            late_counts.filter("late_legs > 0"),
        )

    targets, flows = _read_targets_and_flows(warehouse, run_id)
    if affected_days := {
        day + timedelta(days=offset)
        for day in late_days
        for offset in range(HISTORY_DAYS + 1)
    }:
        _regenerate_briefings(
            warehouse, targets.filter(col("day").isin(affected_days)), flows, model
        )

    is_unchanged = expr(
        "summary_hash = old_summary_hash AND evidence_rows = old_evidence_rows"
    )
    action = (
        when(isnull("old_summary_hash"), "publish")
        .when(is_unchanged, "keep")
        .otherwise("republish")
    )
    after = (
        read_attested_days(warehouse, targets, flows)
        .join(before, TARGET_KEY, "left")
        .join(late_counts, TARGET_KEY, "left")
    )
    comparison_columns = (
        column for name, old_name in _OLD_NAMES.items() for column in (old_name, name)
    )
    return after.fillna(0, "late_legs").select(
        *TARGET_KEY, "late_legs", *comparison_columns, action.alias("action")
    )


def _read_targets_and_flows(
    warehouse: Warehouse, run_id: str
) -> tuple[DataFrame, DataFrame]:
    flows = (
        warehouse.table(SEQUENCE_FLOWS).read([run_partition_value(run_id)]).drop("run")
    )
    return materialize(flows.select(TARGET_KEY).distinct()), flows


def _snapshot_days_before_repair(
    warehouse: Warehouse, run_id: str, repair_id: str
) -> DataFrame:
    """Return the pre-repair snapshot. It is taken only once, since a later one would show every day as unchanged."""
    repair_key = f"{run_id}/{repair_id}"
    progress = ProgressTracker(warehouse, "repair", repair_key)
    table = warehouse.table(BEFORE_REPAIR)
    if "recording" not in progress.finished():
        snapshot = read_attested_days(
            warehouse, *_read_targets_and_flows(warehouse, run_id)
        ).withColumnsRenamed(_OLD_NAMES)
        table.replace_partitions(
            snapshot.withColumn("run", lit(run_partition_value(repair_key)))
        )
        progress.mark("recording")
    return table.read([run_partition_value(repair_key)])


def _restate_flows(
    warehouse: Warehouse, run_id: str, legs: DataFrame, days: DataFrame
) -> None:
    """Recompute and store the flows for ``days`` from the valid ``legs``, and quarantine the rejected ones."""
    sequence_flows = warehouse.table(SEQUENCE_FLOWS)
    run_partition = run_partition_value(run_id)
    with ScratchFolder(warehouse.spark) as scratch:
        flows, rejects = compute_flows_and_rejects(legs, scratch)
        restated = flows.join(days, TARGET_KEY, "left_semi")
        store_flows(warehouse, restated, rejects)
        unchanged = sequence_flows.read([run_partition]).join(
            days, TARGET_KEY, "left_anti"
        )
        sequence_flows.replace_partitions(
            unchanged.unionByName(restated.withColumn("run", lit(run_partition)))
        )


def _regenerate_briefings(
    warehouse: Warehouse, targets: DataFrame, flows: DataFrame, model: TextModel | None
) -> None:
    """Regenerate and attest only stale briefings. Model-generated text stays valid until its evidence changes."""
    stored = read_target_rows(warehouse, BRIEFINGS, targets).select(
        *TARGET_KEY, struct("*").alias("old")
    )
    evidence_changed = ~equal_null("old.source_rows_json", "source_rows_json")
    template_changed = isnull("old.model") & ~equal_null(
        "old.summary_text", "summary_text"
    )
    with ScratchFolder(warehouse.spark) as scratch:
        joined = compose_scheduled_briefings(targets, flows).join(
            stored, TARGET_KEY, "left"
        )
        stale = scratch.save(
            joined.filter(evidence_changed | template_changed).drop("old")
        )
        store_briefings(
            warehouse,
            compose_scheduled_briefings(stale, flows, model) if model else stale,
        )
        records = scratch.save(attest(read_target_rows(warehouse, BRIEFINGS, targets)))
        warehouse.table(ATTESTATIONS).insert_or_correct(records, differs, scratch)
