"""Streaming jobs that maintain registry state and detect tampering from transaction receipts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tidegauge.concurrency import run_concurrently
from tidegauge.operators.attestations import attest
from tidegauge.operators.audits import find_conflicting_events
from tidegauge.operators.registry import (
    EVENT_KEY,
    decode_events,
    deduplicate_events,
    entry_key,
    build_keyed_state,
    get_latest_entries,
    decode_valid_events,
)
from tidegauge.settings import PUBLISHER_ADDRESS, REGISTRY_ADDRESS
from tidegauge.sources.scratch import ScratchFolder, materialize
from tidegauge.sources.sizing import broadcast_if_small
from tidegauge.sources.tables import TableSpec
from tidegauge.sources.warehouse import (
    BLOCK_RANGE_PARTITION,
    REGISTRY_STATE,
    UNDECODABLE_EVENTS,
    Warehouse,
)
from tidegauge.streaming.memory import (
    filter_before_batch,
    build_bucket_filter,
    with_batch_id,
    append_to_journal,
    collect_buckets,
)
from tidegauge.streaming.runner import CATCH_UP, StreamConfig, start

_BUCKET_BLOCKS = 100

PUBLICATIONS = TableSpec(
    "registry_publications",
    """tx_hash string, position int, log_index int, block_number bigint, sender string, day string,
       chain string, summary_hash string, batch bigint""",
    keys=tuple(EVENT_KEY),
    partition_by=(BLOCK_RANGE_PARTITION,),
    cluster_by=("block_number",),
)

TAMPER_ALERTS = TableSpec(
    "tamper_alerts",
    """tx_hash string, position int, block_number bigint, day string, chain string, sender string,
       by_stranger boolean, published_hash string, briefing_hash string""",
    keys=tuple(EVENT_KEY),
    partition_by=(BLOCK_RANGE_PARTITION,),
)


def start_registry_state(
    warehouse: Warehouse,
    receipts: DataFrame,
    contract: str = REGISTRY_ADDRESS,
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Start a query that maintains the state table. The latest event is determined by chain order, not arrival order.

    Each event is stored once in ``PUBLICATIONS``, where duplicates are looked up by block. Only new events
    are merged into the stored state rows, so an entry's history is never re-read.
    """
    publications_table, state_table, quarantine_table = map(
        warehouse.table, (PUBLICATIONS, REGISTRY_STATE, UNDECODABLE_EVENTS)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(batch_df.sparkSession) as scratch:
            pruning_stats = struct(
                publications_table.partition_values(),
                collect_buckets("block_number", _BUCKET_BLOCKS),
            )
            events_df, (block_ranges, bucket_starts) = scratch.save_and_measure(
                deduplicate_events(batch_df), pruning_stats
            )
            prior_events_df = filter_before_batch(
                publications_table.read(block_ranges), batch_id
            ).filter(build_bucket_filter("block_number", bucket_starts, _BUCKET_BLOCKS))
            new_events_df = events_df.filter("valid").join(
                prior_events_df, EVENT_KEY, "left_anti"
            )
            new_events_df, days = scratch.save_and_measure(
                new_events_df.select("*", entry_key()), state_table.partition_values()
            )

            def update_state() -> None:
                entry_keys_df = broadcast_if_small(new_events_df.select("entry"))
                stored_df = scratch.save(
                    state_table.read(days)
                    .select("*", entry_key())
                    .join(entry_keys_df, "entry", "left_semi")
                )
                state_table.upsert(
                    scratch.save(
                        _merge_registry_entries(stored_df, new_events_df, batch_id)
                    )
                )

            run_concurrently(
                warehouse.spark,
                update_state,
                lambda: append_to_journal(
                    publications_table, new_events_df, batch_id, block_ranges
                ),
                lambda: quarantine_table.insert_new(events_df.filter("NOT valid")),
            )

    return start(
        decode_events(receipts, contract),
        warehouse,
        "registry_state",
        write_batch,
        pace,
    )


def start_tamper_alerts(
    warehouse: Warehouse,
    receipts: DataFrame,
    briefings: DataFrame,
    contract: str = REGISTRY_ADDRESS,
    publisher: str = PUBLISHER_ADDRESS,
    pace: StreamConfig = CATCH_UP,
) -> StreamingQuery:
    """Append one alert for each event whose published hash differs from the stored briefing's hash.

    Briefings are hashed once at startup; restart the query to pick up newer ones.
    """
    alerts_table = warehouse.table(TAMPER_ALERTS)
    briefing_hashes_df = materialize(
        attest(briefings).select("day", "chain", "summary_hash")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(batch_df.sparkSession) as scratch:
            conflicts_df = find_conflicting_events(
                deduplicate_events(batch_df), briefing_hashes_df, publisher
            )
            conflicts_df, block_ranges = scratch.save_and_measure(
                conflicts_df, alerts_table.partition_values()
            )
            alerts_table.insert_new(conflicts_df)
        alerts_table.tidy(block_ranges)

    return start(
        decode_valid_events(receipts, contract),
        warehouse,
        "tamper_alerts",
        write_batch,
        pace,
    )


def _merge_registry_entries(
    stored_df: DataFrame, new_events_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the updated state rows for the entries affected by ``new_events_df``.

    Events already reflected in ``stored_df`` are skipped. This happens when a rebuild has covered
    their block or when this batch is being retried.
    """
    is_applied = (col("batch") == batch_id) | (
        col("block_number") <= col("rebuilt_through")
    )
    progress_df = stored_df.select("entry", "batch", "rebuilt_through")
    pending_df = new_events_df.join(progress_df, "entry", "left").filter(
        ~is_applied.eqNullSafe(True)
    )
    combined_df = pending_df.unionByName(
        stored_df.join(pending_df, "entry", "left_semi"), allowMissingColumns=True
    ).drop("entry")
    merged_df = get_latest_entries(
        combined_df, counted=coalesce("publish_count", lit(1))
    )
    return with_batch_id(
        build_keyed_state(merged_df.join(progress_df, "entry", "left")), batch_id
    )
