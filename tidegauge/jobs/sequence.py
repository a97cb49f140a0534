"""End-to-end pipeline from transfers to flows, anomalies, briefings and attestation records."""

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from tidegauge.jobs.briefings import compose_briefings, store_briefings
from tidegauge.jobs.flows import store_flows
from tidegauge.jobs.progress import ProgressTracker
from tidegauge.operators.anomalies import score_bridges
from tidegauge.operators.attestations import attest
from tidegauge.operators.flows import compute_flows_and_rejects
from tidegauge.operators.generation import TextModel
from tidegauge.operators.legs import match_legs
from tidegauge.operators.requests import TARGET_KEY, assign_routes
from tidegauge.settings import DEFAULT_SCOPE, Scope
from tidegauge.sources.scratch import ScratchFolder, materialize
from tidegauge.sources.tables import TableSpec
from tidegauge.sources.warehouse import (
    ATTESTATIONS,
    BRIEFINGS,
    SEQUENCE_FLOWS,
    Warehouse,
)


def run_sequence(
    warehouse: Warehouse,
    transfers: DataFrame,
    tokens: DataFrame,
    address_book: DataFrame,
    run_id: str,
    model: TextModel | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Store the flows for ``transfers``, then write a briefing and an attestation for each day that has flows.

    Anomalies and evidence are computed only from this run's flows, and briefings for other days are unchanged.
    Without a ``model``, briefings use the template. Each stage reads the previous stage's stored output, and
    a restart with the same ``run_id`` resumes after the last completed stage. Returns each day's route, summary
    text and attestation.
    """
    progress = ProgressTracker(warehouse, "sequence", run_id)
    completed_stages = progress.finished()
    run_flows = warehouse.table(SEQUENCE_FLOWS)
    run_partition = run_partition_value(run_id)

    if "flows" not in completed_stages:
        with ScratchFolder(warehouse.spark) as scratch:
            flows, rejects = compute_flows_and_rejects(
                match_legs(transfers, tokens, address_book, scope), scratch
            )
            store_flows(warehouse, flows, rejects)
            run_flows.replace_partitions(
                flows.withColumn("run", lit(run_partition)), covering=[(run_partition,)]
            )
        progress.mark("flows")
    flows = run_flows.read([run_partition]).drop("run")
    targets = materialize(flows.select(*TARGET_KEY).distinct())

    if "briefings" not in completed_stages:
        store_briefings(warehouse, compose_scheduled_briefings(targets, flows, model))
        progress.mark("briefings")

    if "attestations" not in completed_stages:
        with ScratchFolder(warehouse.spark) as scratch:
            warehouse.table(ATTESTATIONS).upsert(
                scratch.save(attest(read_target_rows(warehouse, BRIEFINGS, targets)))
            )
        progress.mark("attestations")
    return read_attested_days(warehouse, targets, flows)


def run_partition_value(run_id: str) -> str:
    """Hash the run id into a value that is safe to use as a partition directory name."""
    return sha256(run_id.encode()).hexdigest()


def compose_scheduled_briefings(
    targets: DataFrame, flows: DataFrame, model: TextModel | None = None
) -> DataFrame:
    """Run ``compose_briefings`` for days with no associated request, scoring anomalies from ``flows``."""
    request_defaults = {
        "request_id": lit(None).cast("bigint"),
        "received_at": current_timestamp(),
    }
    return compose_briefings(
        targets.select(TARGET_KEY).withColumns(request_defaults),
        flows,
        score_bridges(flows),
        model,
    )


def read_target_rows(
    warehouse: Warehouse, spec: TableSpec, targets: DataFrame
) -> DataFrame:
    """Read a table's rows for the target days and chains, scanning only the matching partitions."""
    table = warehouse.table(spec)
    rows = table.read(table.partitions_of(targets)).withColumn(
        "day", col("day").cast("date")
    )
    return rows.join(targets.select(TARGET_KEY), TARGET_KEY, "left_semi")


def read_attested_days(
    warehouse: Warehouse, targets: DataFrame, flows: DataFrame
) -> DataFrame:
    """Return each target's route, derived from ``flows``, with its stored summary text and attestation."""
    return (
        assign_routes(
            read_target_rows(warehouse, BRIEFINGS, targets), score_bridges(flows)
        )
        .join(read_target_rows(warehouse, ATTESTATIONS, targets), TARGET_KEY)
        .select(
            *TARGET_KEY,
            "route",
            "summary_text",
            "summary_hash",
            "has_anomaly",
            "evidence_rows"
        )
    )
