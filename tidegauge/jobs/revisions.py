"""Regenerate a day's briefing for each request, record every revision and queue outbox messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, expr, lit, zeroifnull

from tidegauge import schemas
from tidegauge.functions.keccak import keccak256
from tidegauge.jobs.briefings import compose_briefings
from tidegauge.operators.briefings import (
    messages,
    filter_replies_for_targets,
    with_recorded_summary,
)
from tidegauge.operators.requests import (
    TARGET_KEY,
    resolve_requests,
    get_latest_per_target,
)
from tidegauge.operators.rows import with_running_totals
from tidegauge.settings import DEFAULT_SCOPE, Scope
from tidegauge.sources.inputs import literal_rows
from tidegauge.sources.scratch import ScratchFolder, materialize
from tidegauge.sources.sizing import prepare_skewed_join
from tidegauge.sources.tables import differs
from tidegauge.sources.warehouse import (
    BRIEFING_REVISIONS,
    BRIEFINGS,
    INVALID_REQUESTS,
    OUTBOX,
    Warehouse,
)

_REQUEST_KEY = list(BRIEFING_REVISIONS.keys)
_REVISION_KEY = [*TARGET_KEY, "revision"]


def run_revisions(
    warehouse: Warehouse,
    requests: DataFrame,
    flows: DataFrame,
    anomalies: DataFrame | None = None,
    replies: DataFrame | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Answer each valid request with its recorded reply or the fallback template, and quarantine invalid requests.

    Each target's latest revision is stored as its briefing, and every model-generated text is queued in the outbox.
    Revisions are immutable: requests that already have one are skipped, and a late-arriving request gets the next
    revision number. Returns the revisions for these requests, each with its outbox ``message``.
    """
    history, briefings, outbox = map(
        warehouse.table, (BRIEFING_REVISIONS, BRIEFINGS, OUTBOX)
    )
    if replies is None:
        replies = literal_rows(warehouse.spark, schemas.MODEL_REPLIES)

    with ScratchFolder(warehouse.spark) as scratch:
        resolved, days = scratch.save_and_measure(
            resolve_requests(requests, scope), history.partition_values()
        )
        warehouse.table(INVALID_REQUESTS).insert_new(resolved.filter("NOT valid"))
        valid_requests = resolved.filter("valid").select(
            *_REQUEST_KEY, "received_at", "valid"
        )
        unanswered = scratch.save(
            valid_requests.join(history.read(days), _REQUEST_KEY, "left_anti")
        )
        if not unanswered.isEmpty():
            answers = _answer_requests(unanswered, flows, anomalies, replies, scratch)
            history.upsert(
                _assign_revisions(
                    answers, history.read(days), briefings.read(days), scratch
                )
            )

        # The remaining writes derive only from the history table, so a rerun recovers from a failure at this point.
        stored = history.read(days)
        latest = scratch.save(
            _get_latest_revisions(stored).join(
                get_latest_per_target(resolved), TARGET_KEY, "left_semi"
            )
        )
        briefings.insert_or_correct(latest, differs, scratch)
        revisions = stored.join(valid_requests, _REQUEST_KEY, "left_semi").drop(
            "source_rows_json"
        )
        revisions, months = scratch.save_and_measure(
            revisions, outbox.partition_values()
        )
        outbox.insert_new(messages(revisions))
        return materialize(revisions.join(outbox.read(months), _REQUEST_KEY, "left"))


def _answer_requests(
    requests: DataFrame,
    flows: DataFrame,
    anomalies: DataFrame | None,
    replies: DataFrame,
    scratch: ScratchFolder,
) -> DataFrame:
    """Compute each request's summary text and hash. The template and source snapshot are built once per target."""
    composed = compose_briefings(
        get_latest_per_target(requests), flows, anomalies, into=scratch
    )
    templated = requests.join(
        composed.select(*TARGET_KEY, col("summary_text").alias("template_text")),
        TARGET_KEY,
    )
    return scratch.save(
        with_recorded_summary(templated, filter_replies_for_targets(requests, replies))
        .withColumns(
            {
                "summary_hash": keccak256("summary_text"),
                "created_at": col("received_at"),
            }
        )
        .join(composed.select(*_REQUEST_KEY, "source_rows_json"), _REQUEST_KEY, "left")
    )


def _assign_revisions(
    answers: DataFrame, history: DataFrame, briefings: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Add ``revision`` and ``changed``. A briefing that predates the first revision is treated as revision 0."""
    latest = _get_latest_revisions(history.select(*_REVISION_KEY, "summary_hash"))
    originals = briefings.join(answers.select(TARGET_KEY).distinct(), TARGET_KEY).join(
        latest, TARGET_KEY, "left_anti"
    )
    baseline = scratch.save(
        latest.union(originals.select(*TARGET_KEY, lit(0), keccak256("summary_text")))
    )

    hashes = answers.select(
        *_REQUEST_KEY, "received_at", "summary_hash", lit(1).alias("answers")
    )
    minute = expr("unix_seconds(received_at) div 60")
    counted = with_running_totals(
        hashes, TARGET_KEY, [minute], ["received_at", "request_id"], ["answers"]
    )
    revision = zeroifnull("revision") + col("answers_before") + 1
    numbered = counted.join(
        baseline.select(*_REVISION_KEY), TARGET_KEY, "left"
    ).withColumn("revision", revision)
    numbered = scratch.save(numbered)

    combined = baseline.union(numbered.select(baseline.columns))
    previous = combined.selectExpr(
        *TARGET_KEY, "revision + 1 AS revision", "summary_hash AS previous_hash"
    )
    changed = (~equal_null("summary_hash", "previous_hash")).alias("changed")
    compared = numbered.join(previous, _REVISION_KEY, "left").select(
        *_REQUEST_KEY, "revision", changed
    )
    return scratch.save(answers.join(compared, _REQUEST_KEY))


def _get_latest_revisions(history: DataFrame) -> DataFrame:
    max_revisions = history.groupBy(*TARGET_KEY).agg(
        F.max("revision").alias("revision")
    )
    return history.join(prepare_skewed_join(max_revisions), _REVISION_KEY, "left_semi")
