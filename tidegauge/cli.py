"""Run the bridge-flow jobs. External data is read from --inputs; results are stored in --warehouse."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tidegauge import schemas, settings
from tidegauge.functions.days import yesterday
from tidegauge.jobs import (
    attestations,
    briefings,
    flows,
    ingest,
    proofs,
    registry,
    repair,
    revisions,
    sequence,
)
from tidegauge.operators.address_book import create_seed_entries
from tidegauge.operators.anomalies import score_bridges, score_day
from tidegauge.operators.attestations import get_next_nonce
from tidegauge.operators.generation import TextModel
from tidegauge.operators.proofs import evaluate_proof_requests, select_proofs
from tidegauge.plans.catalog import QUERIES
from tidegauge.session import build_session
from tidegauge.sources import warehouse as batch_tables
from tidegauge.sources.files import read_proof_folder, read_receipt_files
from tidegauge.sources.inputs import InputTables
from tidegauge.sources.tables import TableSpec
from tidegauge.sources.warehouse import (
    ADDRESS_BOOK,
    BRIEFINGS,
    FLOWS_DAILY,
    FLOWS_DATA,
    TRANSFERS,
    Warehouse,
)
from tidegauge.streaming import alerts, bursts, landing, requests
from tidegauge.streaming import briefings as briefing_stream
from tidegauge.streaming import flows as flow_streams
from tidegauge.streaming import registry as registry_streams
from tidegauge.streaming.runner import StreamConfig, read_file_stream

_LEG_STREAMS = {
    "live-flows": flow_streams.start_live_flows,
    "closed-days": flow_streams.start_closed_days,
    "flow-alerts": alerts.start_flow_alerts,
    "bursts": bursts.start_bursts,
}
_OTHER_STREAMS = (
    "landing",
    "briefings",
    "request-outcomes",
    "registry-state",
    "tamper-alerts",
)

_PREVIEW_ROWS, _PREVIEW_CHARS = 50, 80

_TABLES = {
    spec.name: spec
    for module in (
        batch_tables,
        flow_streams,
        landing,
        alerts,
        bursts,
        briefing_stream,
        requests,
        registry_streams,
    )
    for spec in vars(module).values()
    if isinstance(spec, TableSpec)
}


@dataclass(frozen=True)
class RunContext:
    """The parsed arguments, Spark session and tables for one CLI invocation."""

    args: argparse.Namespace
    given_session: SparkSession | None = None

    @cached_property
    def spark(self) -> SparkSession:
        return self.given_session or build_session()

    @property
    def inputs(self) -> InputTables:
        return InputTables(self.spark, self._required("inputs"))

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark,
            self._required("warehouse"),
            vars(self.args).get("keep_replaced"),
        )

    @property
    def scope(self) -> settings.Scope:
        trusted_tokens = (
            tuple(self.args.trusted_token) if self.args.trusted_token else None
        )
        return settings.Scope(
            self.args.chain.lower(), self.args.time_zone, trusted_tokens=trusted_tokens
        )

    def transfers(self) -> DataFrame:
        return (
            self.warehouse.read(TRANSFERS)
            if self.args.ingested
            else self.inputs.transfers()
        )

    def receipts(self) -> DataFrame:
        receipts_path = self.args.receipt_files
        return (
            read_receipt_files(self.spark, receipts_path)
            if receipts_path
            else self.inputs.receipts()
        )

    def model(self) -> TextModel | None:
        return pkgutil.resolve_name(self.args.model) if self.args.model else None

    def feed(self, option: str, schema: str) -> DataFrame:
        return read_file_stream(
            self.spark,
            self._required(option),
            schema,
            self.args.files_per_batch,
            self.args.format,
        )

    def report(
        self, rows: DataFrame, preview: DataFrame | None = None, part: str = ""
    ) -> None:
        """Write ``rows`` to --output if set; otherwise show ``preview`` (or ``rows``) with a truncation notice."""
        if self.args.output:
            rows.write.parquet(f"{self.args.output}/{part}")
        else:
            (preview or rows).show(_PREVIEW_ROWS, truncate=_PREVIEW_CHARS)
            print(
                f"Up to {_PREVIEW_ROWS} rows of {_PREVIEW_CHARS} characters a value; --output writes everything."
            )

    def _required(self, option: str) -> str:
        value = getattr(self.args, option)
        if not value:
            raise SystemExit(
                f"tidegauge {self.args.command}: --{option.replace('_', '-')} is required"
            )
        return value


def init(run: RunContext) -> None:
    """Initialize a warehouse by seeding the address book with known bridges or importing existing tables."""
    if run.args.proof_shards:
        proofs.open_proof_table(run.warehouse, run.args.proof_shards)
    if not run.args.from_inputs:
        flows.update_address_book(run.warehouse, create_seed_entries(run.spark))
        return
    inputs = run.inputs
    source_dfs = {
        ADDRESS_BOOK: inputs.address_book(),
        FLOWS_DAILY: inputs.flows(),
        FLOWS_DATA: inputs.flows(),
        # Briefing tables from single-chain setups have no chain column.
        BRIEFINGS: inputs.briefings().fillna(run.scope.chain, "chain"),
    }
    for spec, df in source_dfs.items():
        table = run.warehouse.table(spec)
        if spec.keys:
            table.insert_new(df)
        elif table.is_empty():
            table.append(df)


def ingest_files(run: RunContext) -> None:
    """Ingest exported JSON Lines transfers, quarantining invalid and duplicate rows."""
    run.report(
        ingest.ingest_transfers(
            run.warehouse, run.args.path, run.args.time_zone
        ).orderBy("day")
    )


def daily_flows(run: RunContext) -> None:
    """Update the address book and upsert the flows for one day (default: yesterday)."""
    tokens_df = run.inputs.tokens()
    additions_df = run.inputs.book_additions()
    flows.run_daily_flows(
        run.warehouse, run.transfers(), tokens_df, additions_df, run.args.day, run.scope
    )


def backfill(run: RunContext) -> None:
    """Recompute flows for a date range. Rerun to resume after an interruption."""
    changes_df = flows.run_backfill(
        run.warehouse,
        run.transfers(),
        run.inputs.tokens(),
        run.args.first,
        run.args.last,
        additions=run.inputs.book_additions(),
        run_id=run.args.run_id,
        days_per_step=run.args.days_per_step,
        tables=(FLOWS_DAILY, FLOWS_DATA),
        scope=run.scope,
    )
    run.report(changes_df, changes_df.groupBy("action").count())


def brief(run: RunContext) -> None:
    """Generate, store and enqueue briefings for one day and chain, or for a table of requests."""
    args = run.args
    flows_df = run.warehouse.read(FLOWS_DAILY)
    model = run.model()
    options = {"send_on_fallback": args.send_on_fallback, "scope": run.scope}
    if args.requested:
        anomalies_df = (
            score_bridges(flows_df) if args.own_scores else run.inputs.anomalies()
        )
        requests_df = run.inputs.briefing_requests()
        reply_source = model or run.inputs.model_replies()
        result_df = briefings.run_briefings(
            run.warehouse, requests_df, flows_df, anomalies_df, reply_source, **options
        )
    else:
        day = args.day or yesterday(args.time_zone)
        anomalies_df = (
            score_day(flows_df, day) if args.own_scores else run.inputs.anomalies()
        )
        result_df = briefings.run_one_briefing(
            run.warehouse,
            flows_df,
            day,
            None,
            anomalies_df,
            model,
            again=args.again,
            **options,
        )
    run.report(
        result_df,
        result_df.select(
            "day", "chain", "route", "model", "fallback", "reason", "row_count"
        ),
    )


def revise(run: RunContext) -> None:
    """Create one briefing revision per request from the recorded replies, and enqueue a message for each."""
    inputs = run.inputs
    flows_df = run.warehouse.read(FLOWS_DAILY)
    revisions_df = revisions.run_revisions(
        run.warehouse,
        inputs.briefing_requests(),
        flows_df,
        inputs.anomalies(),
        inputs.model_replies(),
        run.scope,
    )
    run.report(
        revisions_df,
        revisions_df.select(
            "day", "chain", "revision", "request_id", "fallback", "changed"
        ),
    )


def attest(run: RunContext) -> None:
    """Enqueue publish calls for one chain's briefings for a day or date range (default: yesterday)."""
    args = run.args
    briefings_df = run.warehouse.read(BRIEFINGS)
    calls_df = attestations.run_attestations(
        run.warehouse,
        briefings_df,
        *(
            args.day,
            args.first,
            args.last,
            args.first_nonce,
            args.dry_run,
            args.time_zone,
        ),
        chain=None if args.all_chains else run.scope.chain,
        sent=(
            get_next_nonce(run.receipts(), args.publisher)
            if args.first_nonce is None
            else 0
        ),
    ).orderBy("nonce")
    run.report(
        calls_df,
        calls_df.select(
            "nonce", "day", "chain", "summary_hash", "has_anomaly", "evidence_rows"
        ),
    )


def catch_up(run: RunContext) -> None:
    """Enqueue publish calls only for briefings whose digest is missing from the registry."""
    stored_df = run.warehouse.read(BRIEFINGS)
    calls_df = attestations.run_catch_up(
        run.warehouse, stored_df, run.receipts(), run.args.contract, run.args.publisher
    )
    run.report(
        calls_df, calls_df.select("nonce", "day", "chain", "reason").orderBy("nonce")
    )


def mirror_registry(run: RunContext) -> None:
    """Rebuild the table of the registry's latest digests from receipts."""
    registry.rebuild_state(run.warehouse, run.receipts(), run.args.contract)


def decode(run: RunContext) -> int:
    """Decode and save proofs for the given transactions, or all proof requests. Exit with 1 if any is unmatched."""
    tx_hashes = run.args.hashes or run.inputs.proof_requests()
    decoded = proofs.decode_transactions(
        run.warehouse, tx_hashes, run.receipts(), run.args.contract
    )
    run.report(decoded.proofs, part="proofs")
    if decoded.unmatched.isEmpty():
        return 0
    run.report(decoded.unmatched, part="unmatched")
    return 1


def merge_proofs(run: RunContext) -> None:
    """Merge saved proof files and the decoded proofs for all proof requests into the proof dataset."""
    files_df = (
        read_proof_folder(run.spark, run.args.folder)
        if run.args.folder
        else run.inputs.proof_files()
    )
    decoded_df = select_proofs(
        evaluate_proof_requests(
            run.inputs.proof_requests(), run.receipts(), run.args.contract
        )
    )
    merged_df = proofs.merge_archive(run.warehouse, files_df, decoded_df)
    run.report(merged_df, merged_df.groupBy("action").count())


def run_all(run: RunContext) -> None:
    """Run the restartable end-to-end pipeline from transfers to flows, briefings and attestation records."""
    address_book_df = run.warehouse.read(ADDRESS_BOOK)
    days_df = sequence.run_sequence(
        run.warehouse,
        run.transfers(),
        run.inputs.tokens(),
        address_book_df,
        run.args.run_id,
        run.model(),
        run.scope,
    )
    run.report(days_df, days_df.drop("summary_text").orderBy("day"))


def repair_run(run: RunContext) -> None:
    """Apply late-arriving transfers to the output of a run-all, and list the days that need re-attestation."""
    source_dfs = run.transfers(), run.inputs.tokens(), run.warehouse.read(ADDRESS_BOOK)
    run_ids = run.args.run_id, run.args.repair_id
    days_df = repair.repair_sequence(
        run.warehouse, *source_dfs, *run_ids, run.model(), scope=run.scope
    )
    run.report(
        days_df,
        days_df.select("day", "late_legs", "old_route", "route", "action").orderBy(
            "day"
        ),
    )


def stream(run: RunContext) -> None:
    """Run a streaming query that updates a table as new files arrive in a directory."""
    args, warehouse = run.args, run.warehouse
    config = StreamConfig(args.interval, args.partitions)
    if args.name in _LEG_STREAMS:
        tokens_df = run.inputs.tokens()
        address_book_df = warehouse.read(ADDRESS_BOOK)
        transfers_df = run.feed("feed", schemas.TRANSFERS)
        query = _LEG_STREAMS[args.name](
            warehouse,
            transfers_df,
            tokens_df,
            address_book_df,
            scope=run.scope,
            pace=config,
        )
    elif args.name == "landing":
        query = landing.start_landing(
            warehouse, run.feed("feed", schemas.TRANSFERS), args.time_zone, config
        )
    elif args.name == "briefings":
        requests_df = run.feed("feed", schemas.BRIEFING_REQUESTS)
        read_flows = partial(warehouse.read, FLOWS_DAILY)
        query = briefing_stream.start_briefings(
            warehouse,
            requests_df,
            read_flows,
            run.inputs.anomalies,
            run.model(),
            args.send_on_fallback,
            run.scope,
            config,
        )
    elif args.name == "request-outcomes":
        source_dfs = run.feed("feed", schemas.BRIEFING_REQUESTS), run.feed(
            "reply_feed", schemas.MODEL_REPLIES
        )
        query = requests.start_request_outcomes(warehouse, *source_dfs, config)
    elif args.name == "registry-state":
        receipts_df = run.feed("feed", schemas.RECEIPTS)
        query = registry_streams.start_registry_state(
            warehouse, receipts_df, args.contract, config
        )
    else:
        receipts_df = run.feed("feed", schemas.RECEIPTS)
        briefings_df = warehouse.read(BRIEFINGS)
        query = registry_streams.start_tamper_alerts(
            warehouse, receipts_df, briefings_df, args.contract, args.publisher, config
        )
    query.awaitTermination()


def close_days(run: RunContext) -> None:
    """Flush the days still open in the closed-days stream after its input has ended."""
    flow_streams.close_open_days(run.warehouse)


def run_query(run: RunContext) -> None:
    """Run a predefined query over the input directory, or list the queries if no name is given."""
    if not run.args.name:
        for name, query_fn in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    if run.args.describe:
        print(inspect.getdoc(QUERIES[run.args.name]))
        return
    run.report(QUERIES[run.args.name](run.spark, run.inputs.path))


def run_sql(run: RunContext) -> None:
    """Run a Spark SQL statement, with warehouse tables available by name as temporary views."""
    for name in _TABLES.keys() & set(run.warehouse.folder.names()):
        if name in run.args.statement.lower():
            run.warehouse.read(_TABLES[name]).createOrReplaceTempView(name)
    run.report(run.spark.sql(run.args.statement))


def compact(run: RunContext) -> None:
    """Compact the small files of a partitioned table. Stop all writers to the table first."""
    run.warehouse.table(_TABLES[run.args.table]).compact(run.args.partitions or None)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidegauge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument("--inputs", help="folder of <table>.parquet inputs")
    common_args.add_argument(
        "--warehouse", help="folder of the tables that the jobs maintain"
    )
    common_args.add_argument(
        "--chain", default=settings.CHAIN, help="default: %(default)s"
    )
    common_args.add_argument(
        "--time-zone",
        default=settings.TIME_ZONE,
        help="where days begin; default: %(default)s",
    )
    common_args.add_argument(
        "--trusted-token",
        action="append",
        help="count only these token addresses; repeatable",
    )

    transfer_args = argparse.ArgumentParser(add_help=False)
    transfer_args.add_argument(
        "--ingested",
        action="store_true",
        help="read the transfers that 'ingest' has loaded",
    )

    on_chain_args = argparse.ArgumentParser(add_help=False)
    on_chain_args.add_argument(
        "--contract",
        default=settings.REGISTRY_ADDRESS,
        help="the registry; '' accepts any",
    )
    on_chain_args.add_argument(
        "--publisher", default=settings.PUBLISHER_ADDRESS, help="the publishing account"
    )
    on_chain_args.add_argument(
        "--receipt-files", help="read receipts from these JSON-lines files"
    )

    model_args = argparse.ArgumentParser(add_help=False)
    model_args.add_argument(
        "--model", metavar="MODULE:NAME", help="a TextModel that writes the briefings"
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of a preview",
    )

    def add_command(
        name: str,
        action: Callable[[RunContext], int | None],
        *groups: argparse.ArgumentParser,
    ) -> Callable:
        sub = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            parents=[common_args, *groups],
        )
        sub.set_defaults(action=action)
        return sub.add_argument

    add = add_command("init", init)
    add(
        "--from-inputs",
        action="store_true",
        help="copy the book, flows and briefings from --inputs",
    )
    add(
        "--proof-shards",
        type=int,
        help="partitions of the proof dataset; allow one per 100,000 proofs",
    )

    add = add_command("ingest", ingest_files, output_args)
    add("path", help="file or folder of JSON lines")

    add = add_command("daily-flows", daily_flows, transfer_args)
    add("--day", **date_kwargs)

    add = add_command("backfill", backfill, transfer_args, output_args)
    add("--first", required=True, **date_kwargs)
    add("--last", required=True, **date_kwargs)
    add("--run-id", help="a new name recomputes days that an earlier backfill finished")
    add(
        "--days-per-step",
        type=int,
        default=31,
        help="how much work a stop can lose; default: %(default)s",
    )

    add = add_command("brief", brief, model_args, output_args)
    add("--day", **date_kwargs)
    add(
        "--again",
        action="store_true",
        help="ask for a new text and message although the day has been briefed",
    )
    add("--requested", action="store_true", help="answer the briefing_requests table")
    add(
        "--own-scores",
        action="store_true",
        help="score anomalies from the flows instead of using the monitor",
    )
    add("--send-on-fallback", action="store_true", help="also queue template texts")

    add_command("revise", revise, output_args)

    add = add_command("attest", attest, on_chain_args, output_args)
    for option in ("--day", "--first", "--last"):
        add(option, **date_kwargs)
    add("--all-chains", action="store_true", help="instead of just --chain")
    add(
        "--first-nonce",
        type=int,
        help="default: after the publisher's transactions and the queued calls",
    )
    add("--dry-run", action="store_true", help="deliver the calls without queuing them")

    add_command("catch-up", catch_up, on_chain_args, output_args)
    add_command("mirror-registry", mirror_registry, on_chain_args)

    add = add_command("decode", decode, on_chain_args, output_args)
    add("hashes", nargs="*", help="transaction hashes, with or without 0x")

    add = add_command("merge-proofs", merge_proofs, on_chain_args, output_args)
    add("--folder", help="folder of proof files, instead of the proof_files table")

    add = add_command("run-all", run_all, transfer_args, model_args, output_args)
    add("--run-id", required=True, help="give the same name again to resume")

    add = add_command("repair", repair_run, transfer_args, model_args, output_args)
    add("--run-id", required=True, help="the run-all to repair")
    add("--repair-id", required=True, help="give the same name again to resume")

    add = add_command("stream", stream, on_chain_args, model_args)
    add("name", choices=[*_LEG_STREAMS, *_OTHER_STREAMS])
    add("--feed", help="folder in which transfers, requests or receipts arrive")
    add("--reply-feed", help="folder in which model replies arrive")
    add("--format", choices=["parquet", "json"], default="parquet")
    add("--files-per-batch", type=int, default=1_000)
    add(
        "--interval",
        help="such as '1 minute'; without it, stop when the feed is worked off",
    )
    add(
        "--send-on-fallback",
        action="store_true",
        help="for briefings: also queue template texts",
    )
    add(
        "--keep-replaced",
        type=int,
        default=10,
        help="superseded versions of its own to keep; default: %(default)s",
    )
    add("--partitions", type=int, help="shuffle partitions; default: the session's")

    add_command("close-days", close_days)

    add = add_command("query", run_query, output_args)
    add("name", nargs="?", choices=QUERIES, metavar="NAME")
    add(
        "--describe",
        action="store_true",
        help="say what the query returns instead of running it",
    )

    add = add_command("sql", run_sql, output_args)
    add("statement")

    add = add_command("compact", compact)
    add(
        "table",
        choices=[name for name, spec in _TABLES.items() if spec.partition_by],
        metavar="TABLE",
    )
    add("partitions", nargs="*", help="days or shards; default: all")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidegauge").setLevel(logging.INFO)
    try:
        return args.action(RunContext(args, spark)) or 0
    except (
        batch_tables.MissingTableError,
        attestations.NonceInUseError,
        repair.NothingToRepairError,
    ) as error:
        raise SystemExit(f"tidegauge {args.command}: {error}") from None
