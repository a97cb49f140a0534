"""Incremental sessionization of wallet activity into bursts.

Spark's session windows require a watermark to emit results, which would drop late legs. Instead, legs are
written to a journal partitioned by day, and each micro-batch recomputes only the bursts its legs can affect.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    floor,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tidegauge.concurrency import run_concurrently
from tidegauge.functions.days import local_day
from tidegauge.jobs.progress import ProgressTracker
from tidegauge.operators.legs import extract_bridge_legs
from tidegauge.operators.movements import MAX_BURST_GAP_SECONDS, bursts
from tidegauge.operators.wallets import filter_known_wallets
from tidegauge.settings import DEFAULT_SCOPE, Scope
from tidegauge.sources.scratch import ScratchFolder
from tidegauge.sources.tables import Table, TableSpec
from tidegauge.sources.warehouse import Warehouse
from tidegauge.streaming.memory import (
    filter_before_batch,
    build_bucket_filter,
    append_to_journal,
)
from tidegauge.streaming.runner import CATCH_UP, StreamConfig, start

_BUCKET_SECONDS = 900

# Legs are grouped by these columns and their amounts summed before being written to the journal.
_LEG_KEY = ("day", "wallet", "block_timestamp", "transaction_hash", "bridge")

LEG_JOURNAL = TableSpec(
    "burst_leg_journal",
    """day date, batch bigint, wallet string, block_timestamp timestamp, transaction_hash string,
       bridge string, amount_usd decimal(37,9)""",
    keys=(*_LEG_KEY, "batch"),
    partition_by=("day",),
    cluster_by=("block_timestamp",),
)

# When a burst is extended or merged with a later one, its old row is soft-deleted via the superseded flag.
BURSTS = TableSpec(
    "wallet_bursts",
    """wallet string, started_at timestamp, ended_at timestamp, transactions bigint, bridges bigint,
       volume_usd decimal(38,9), superseded boolean, end_day date""",
    keys=("wallet", "ended_at"),
    partition_by=("end_day",),
    cluster_by=("wallet",),
)


def start_bursts(
    warehouse: Warehouse,
    transfers: DataFrame,
    tokens: DataFrame,
    book: DataFrame,
    max_gap_seconds: int = MAX_BURST_GAP_SECONDS,
    scope: Scope = DEFAULT_SCOPE,
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Start a query that maintains each wallet's bursts. A late leg can extend a burst or merge two."""
    legs_df = filter_known_wallets(
        extract_bridge_legs(transfers, tokens, book, scope)
    ).select(*_LEG_KEY, "amount_usd")
    journal, bursts_table = map(warehouse.table, (LEG_JOURNAL, BURSTS))
    updater = _BurstUpdater(
        journal,
        bursts_table,
        ProgressTracker(warehouse, "bursts", "days"),
        max_gap_seconds,
        scope.time_zone,
    )
    return start(legs_df, warehouse, "bursts", updater.write_batch, pace)


def read_current_bursts(warehouse: Warehouse) -> DataFrame:
    """Return the current bursts with at least two transactions, including those that may still be extended."""
    return (
        warehouse.read(BURSTS)
        .filter("NOT superseded AND transactions > 1")
        .drop("superseded", "end_day")
    )


@dataclass(frozen=True)
class _BurstUpdater:
    """Keeps the bursts table in sync with the leg journal.

    Bursts are partitioned by end day. ``index`` records a "<first day> <last day>" step for multi-day
    bursts, so a late leg can be matched to them without scanning all later partitions.
    """

    journal: Table
    table: Table
    index: ProgressTracker
    max_gap_seconds: int
    time_zone: str

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(batch_df.sparkSession) as scratch:
            aggregated_df = batch_df.groupBy(*_LEG_KEY).agg(
                F.sum("amount_usd").alias("amount_usd")
            )
            new_legs_df, days = scratch.save_and_measure(
                aggregated_df, self.journal.partition_values()
            )
            affected_df, prior_legs_df = self._recall(new_legs_df, batch_id, scratch)
            run_concurrently(
                batch_df.sparkSession,
                lambda: self._revise(
                    affected_df, new_legs_df.unionByName(prior_legs_df), scratch
                ),
                lambda: append_to_journal(self.journal, new_legs_df, batch_id, days),
            )

    def _recall(
        self, new_legs_df: DataFrame, batch_id: int, scratch: ScratchFolder
    ) -> tuple[DataFrame, DataFrame]:
        """Return stored bursts within the max gap of the new legs, and prior legs within those bursts or that gap."""
        if self.journal.is_empty() and self.table.is_empty():
            return self.table.read(), new_legs_df.limit(0)
        event_time = col("block_timestamp")
        max_gap = timedelta(seconds=self.max_gap_seconds)
        search_ranges_df = _merge_time_ranges(
            self._per_day(new_legs_df, event_time - max_gap, event_time + max_gap)
        )
        search_ranges_df, days = scratch.save_and_measure(
            search_ranges_df, self.journal.partition_values()
        )
        day_ranges = (step.split() for step in self.index.finished())
        end_days = {
            last
            for first, last in day_ranges
            if any(first <= day <= last for day in days)
        }

        stored_df = self.table.read({*days, *end_days}).filter("NOT superseded")
        burst_bounds = col("started_at"), col("ended_at")
        affected_df = scratch.save(
            self._per_day(stored_df, *burst_bounds)
            .drop("since", "until")
            .join(search_ranges_df, ["wallet", "day"])
            .filter("ended_at >= since AND started_at <= until")
            .select(stored_df.columns)
            .distinct()
        )
        ranges_df = _merge_time_ranges(
            search_ranges_df.union(
                self._per_day(affected_df, *burst_bounds).select(
                    search_ranges_df.columns
                )
            )
        )
        buckets = sequence(
            *(
                floor(unix_seconds(bound) / _BUCKET_SECONDS)
                for bound in ("since", "until")
            )
        )
        pruning_stats = struct(
            self.journal.partition_values(),
            array_distinct(flatten(collect_set(buckets))),
        )
        ranges_df, (days, buckets) = scratch.save_and_measure(ranges_df, pruning_stats)
        bucket_starts = [bucket * _BUCKET_SECONDS for bucket in buckets]
        time_filter = build_bucket_filter(
            "block_timestamp", bucket_starts, _BUCKET_SECONDS, "timestamp_seconds({})"
        )
        prior_legs_df = (
            filter_before_batch(self.journal.read(days), batch_id)
            .filter(time_filter)
            .join(ranges_df, ["wallet", "day"])
        )
        return affected_df, scratch.save(
            prior_legs_df.filter("block_timestamp BETWEEN since AND until").select(
                new_legs_df.columns
            )
        )

    def _revise(
        self, affected_df: DataFrame, legs_df: DataFrame, scratch: ScratchFolder
    ) -> None:
        """Recompute bursts from ``legs_df`` and upsert them, superseding outdated rows in ``affected_df``."""
        # An isolated transaction needs no row, since a new leg nearby will find it in the journal.
        recomputed_df = bursts(legs_df, self.max_gap_seconds).filter(
            "transactions > 1 OR started_at < ended_at"
        )
        start_day, end_day = (
            local_day(bound, self.time_zone) for bound in ("started_at", "ended_at")
        )
        multi_day_ranges = collect_set(
            when(start_day < end_day, concat_ws(" ", start_day, end_day))
        )
        recomputed_df, day_ranges = scratch.save_and_measure(
            recomputed_df, multi_day_ranges
        )
        self.index.mark(*set(day_ranges) - self.index.finished())
        superseded_df = affected_df.join(
            recomputed_df, list(BURSTS.keys), "left_anti"
        ).withColumn("superseded", lit(True))
        current_df = recomputed_df.withColumns(
            {"superseded": lit(False), "end_day": end_day}
        )
        self.table.upsert(current_df.unionByName(superseded_df))

    def _per_day(self, rows: DataFrame, since: Column, until: Column) -> DataFrame:
        """Add the ``since``/``until`` range and explode into one row per ``day`` that the range overlaps."""
        days = sequence(
            local_day(since, self.time_zone), local_day(until, self.time_zone)
        )
        return rows.withColumns({"since": since, "until": until}).withColumn(
            "day", explode(days)
        )


def _merge_time_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge the time ranges of each wallet and day into a single covering range."""
    return ranges_df.groupBy("wallet", "day").agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )
