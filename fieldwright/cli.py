"""The command line: one subcommand per job that a scheduler would start."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from fieldwright import files
from fieldwright.catalog import discover_queries
from fieldwright.functions.times import HOUR, truncate_to_day
from fieldwright.plans import repairs
from fieldwright.plans.backfill import FAILED_WINDOWS, backfill
from fieldwright.plans.compaction import compact_target
from fieldwright.plans.event_report import write_event_report
from fieldwright.plans.increments import load_range
from fieldwright.plans.quarantine import (
    recheck_quarantine,
    refetch_quarantine,
    sync_released,
)
from fieldwright.plans.staging import clear_staging, stage_into
from fieldwright.plans.sync import (
    LEDGER,
    onboard_form,
    run_sync,
    run_sync_with_settings,
    sync_into,
)
from fieldwright.scratch import scratch_scope
from fieldwright.session import build_session
from fieldwright.settings import (
    LOOKBACK,
    NAME_NORMALIZERS,
    POLL_PERIOD,
    REQUISITION,
    USAGE,
    Form,
)
from fieldwright.sources.archive import archive_payloads
from fieldwright.sources.changes import Target
from fieldwright.sources.database import extract_by_month
from fieldwright.sources.database_target import DatabaseTarget
from fieldwright.sources.polling import PollSchedule
from fieldwright.sources.responses import LiveResponses
from fieldwright.sources.service import ServiceClient
from fieldwright.sources.store import Store
from fieldwright.streaming.landing import (
    start_service_polling,
    skip_halted_poll,
    start_live_staging,
    start_live_sync,
)
from fieldwright.streaming.runner import StreamJob, read_parquet_stream
from fieldwright.streaming.staging import start_staging
from fieldwright.streaming.sync import start_sync
from fieldwright.tables import DOCUMENTS, FEED, LIST_RESPONSES, PAYLOADS, SERVICE_EVENTS

Arguments = argparse.Namespace

REPAIRS = {
    "surplus-documents": repairs.remove_surplus_requisitions,
    "missing-items": repairs.insert_missing_items,
    "missing-costs": repairs.reprice_items,
    "twin-products": repairs.merge_products,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fieldwright").setLevel(logging.INFO)
    arguments.run(SparkSession.getActiveSession() or build_session(), arguments)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, *paths: str, times: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for path in paths:
            command.add_argument(f"--{path}", required=True, metavar="PATH")
        for time in times:
            default = (
                {"default": datetime.now()} if time == "now" else {"required": True}
            )
            command.add_argument(f"--{time}", type=datetime.fromisoformat, **default)
        return command

    kinds = [REQUISITION, USAGE]
    sync = add(_sync, "input", "target", times=["now"])
    sync.add_argument("--kinds", nargs="+", choices=kinds, default=kinds)
    sync.add_argument(
        "--revisit", nargs="+", choices=["ignored", "orphan", "expired"], default=[]
    )
    add(_sync_with_settings, "settings", times=["now"])
    add(_sync_range, "input", "target", times=["start", "end", "now"])
    sync_database = add(_sync_database, "input", "connection", times=["now"])
    refill = add(_backfill, "service", "input", "target", times=["start", "end", "now"])
    refill.add_argument(
        "--request-length", type=_seconds, default=HOUR, metavar="SECONDS"
    )
    retry = add(_retry_rejected, "input", "target", times=["now"])
    retry.add_argument(
        "--service", metavar="PATH", help="fetch the activities again first"
    )

    onboard = add(_onboard, "input", "target", times=["now"])
    onboard.add_argument("--form", required=True)
    onboard.add_argument("--kind", required=True, choices=kinds)
    onboard.add_argument("--items-slot", required=True, type=int)
    onboard.add_argument("--has-pay-type", action="store_true")

    add(_repair, "input", "target").add_argument("problem", choices=REPAIRS)
    compact = add(_compact, "target")
    compact.add_argument(
        "--input", metavar="PATH", help="needed only for a target that is new"
    )
    compact.add_argument(
        "--with-inputs", action="store_true", help="lay out the input tables too"
    )
    add(_archive, "input", "output", times=["start", "end"])

    extract = add(_extract, "connection", "output")
    for option in ("--table", "--split-on", "--time-column"):
        extract.add_argument(option, required=True)
    extract.add_argument(
        "--equal-to", type=json.loads, default={}, help="JSON object of values"
    )

    stage = add(_stage, "input", "target", times=["start", "end"])
    stage.add_argument("--clear", action="store_true", help="empty the table first")

    events = add(_report_events, "input", "output", times=["delivered-at"])
    events.add_argument(
        "--columns", nargs="+", type=int, required=True, help="positions from 1"
    )

    follow = add(_follow_feed, "source", "input", "target", "checkpoint")
    poll = add(_poll, "service", "target", "checkpoint", times=["start"])
    for command in (poll, refill):
        command.add_argument(
            "--zone", required=True, help="the service's, such as Europe/Madrid"
        )
    poll.add_argument(
        "--polls-per-batch", type=int, default=PollSchedule.polls_per_batch
    )
    poll.add_argument(
        "--skip-halted", action="store_true", help="go past a poll that stays broken"
    )
    poll.add_argument(
        "--then", choices=["sync", "stage"], help="what to do with each landed batch"
    )
    poll.add_argument(
        "--input", metavar="PATH", help="the form catalog and ERP tables, to sync"
    )
    lists = add(_follow_lists, "source", "input", "target", "checkpoint")
    for stream in (follow, poll, lists):
        stream.add_argument(
            "--period", type=_seconds, default=POLL_PERIOD, metavar="SECONDS"
        )
        stream.add_argument(
            "--once", action="store_true", help="stop after catching up"
        )
        stream.add_argument("--compact-every", type=int, metavar="BATCHES")
    for stream in (follow, poll):
        stream.add_argument(
            "--lookback", type=_seconds, default=LOOKBACK, metavar="SECONDS"
        )
        stream.add_argument(
            "--deliveries", metavar="PATH", help="where booked documents arrive"
        )
    for command in (sync, sync_database, refill, follow, poll):
        command.add_argument(
            "--matching", choices=NAME_NORMALIZERS, default="exact", help="of names"
        )
    for command in (stage, refill, follow, poll, lists):
        command.add_argument(
            "--connection", metavar="PATH", help="write to this database instead"
        )

    query = add(_query, "input")
    query.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    query.add_argument(
        "--output", metavar="PATH", help="a new folder for the result as Parquet"
    )
    add(_queries)
    return parser


def _sync(spark: SparkSession, args: Arguments) -> None:
    """Load new requisitions and apply usage reports."""
    options = {
        "kinds": args.kinds,
        "revisit": args.revisit,
        "matching": NAME_NORMALIZERS[args.matching],
    }
    _show_ledger_summary(run_sync(spark, args.input, args.target, args.now, **options))


def _sync_with_settings(spark: SparkSession, args: Arguments) -> None:
    """Sync with the folders and forms of a JSON settings file."""
    _show_ledger_summary(run_sync_with_settings(spark, args.settings, args.now))


def _sync_range(spark: SparkSession, args: Arguments) -> None:
    """Load the requisitions polled from the start until before the end."""
    _show_ledger_summary(
        load_range(spark, args.input, args.target, args.start, args.end, args.now)
    )


def _sync_database(spark: SparkSession, args: Arguments) -> None:
    """Sync into the database whose JDBC url and properties are in a JSON file."""
    erp = _load_database_target(spark, args)
    sync_into(
        Store(spark, args.input),
        erp,
        args.now,
        matching=NAME_NORMALIZERS[args.matching],
    )
    _show_ledger_summary(erp)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Ask the service for the activities from the start until before the end, and sync them."""
    target = Store(spark, args.target, base=args.input)
    erp = _load_database_target(spark, args) or target
    times = (args.start, args.end, args.now, args.request_length, args.zone)
    backfill(
        _load_service_client(spark, args),
        target,
        *times,
        erp=erp,
        matching=NAME_NORMALIZERS[args.matching],
    )
    _show_ledger_summary(erp)
    erp.read(FAILED_WINDOWS).orderBy("window_from").show()


def _retry_rejected(spark: SparkSession, args: Arguments) -> None:
    """Check quarantined activities on their newest payload, and sync the sound ones."""
    target = Store(spark, args.target, base=args.input)
    if args.service:
        refetch_quarantine(
            target, LiveResponses(_load_service_client(spark, args)), args.now
        )
    with scratch_scope(spark):
        recheck_quarantine(target)
    _show_ledger_summary(sync_released(spark, args.input, args.target, args.now))


def _onboard(spark: SparkSession, args: Arguments) -> None:
    """Add a form to the catalog and load its past activities."""
    form = Form(args.form, args.kind, args.items_slot, args.has_pay_type)
    _show_ledger_summary(onboard_form(spark, args.input, args.target, form, args.now))


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Mend one kind of problem in the ERP tables, and show what was changed."""
    with scratch_scope(spark):
        REPAIRS[args.problem](Store(spark, args.target, base=args.input)).show()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a target's tables into few files, without changing what readers and runs see."""
    compact_target(spark, args.target, args.input, args.with_inputs)


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive the payloads of the days from the start to the end, replacing those days."""
    days = truncate_to_day("fetched_at").between(args.start.date(), args.end.date())
    archive_payloads(Store(spark, args.input).read(PAYLOADS).filter(days), args.output)


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Copy the matching rows of a database table into one folder per month."""
    source = _load_database_target(spark, args).database
    columns = (args.split_on, args.time_column)
    extract_by_month(source, args.table, args.equal_to, args.output, *columns)


def _stage(spark: SparkSession, args: Arguments) -> None:
    """Flatten the activities created from the start to the end into the staging table."""
    inputs = Store(spark, args.target, base=args.input)
    target = _load_database_target(spark, args) or inputs
    if args.clear:
        clear_staging(target)
    stage_into(inputs.read(PAYLOADS), target, args.start, args.end)


def _report_events(spark: SparkSession, args: Arguments) -> None:
    """Write the service events delivered at one instant as text lines."""
    events = Store(spark, args.input).read(SERVICE_EVENTS)
    write_event_report(events, args.delivered_at, args.columns, args.output)


def _follow_feed(spark: SparkSession, args: Arguments) -> None:
    """Sync continuously from feed files that arrive in the source folder."""
    feed = read_parquet_stream(spark, args.source, FEED.ddl)
    start_sync(
        feed, _build_stream_job(args), **_build_sync_options(spark, args)
    ).awaitTermination()


def _follow_lists(spark: SparkSession, args: Arguments) -> None:
    """Stage continuously from list responses that arrive in the source folder."""
    responses = read_parquet_stream(spark, args.source, LIST_RESPONSES.ddl)
    start_staging(
        responses, _build_stream_job(args), _load_database_target(spark, args)
    ).awaitTermination()


def _poll(spark: SparkSession, args: Arguments) -> None:
    """Poll the service whose addresses and login are in a JSON file, and land what it returns."""
    timing = (args.period, args.lookback, args.zone)
    schedule = PollSchedule(
        args.start, None, *timing, polls_per_batch=args.polls_per_batch
    )
    then = {}
    if args.then == "sync":
        then = {"start": start_live_sync, **_build_sync_options(spark, args)}
    elif args.then == "stage":
        then = {
            "start": start_live_staging,
            "database": _load_database_target(spark, args),
        }
    job = _build_stream_job(args)
    if args.skip_halted:
        skip_halted_poll(job.open_target(spark))
    start_service_polling(
        spark, _load_service_client(spark, args), schedule, job, **then
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a report, a model or a trial of a job, and show or write its result."""
    with scratch_scope(spark):
        result = discover_queries()[args.name](spark, args.input)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


def _queries(spark: SparkSession, args: Arguments) -> None:
    """List what the query command can run."""
    for name, function in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _load_service_client(spark: SparkSession, args: Arguments) -> ServiceClient:
    return ServiceClient.from_json(files.read_text(spark, args.service))


def _load_database_target(
    spark: SparkSession, args: Arguments
) -> DatabaseTarget | None:
    if args.connection is None:
        return None
    return DatabaseTarget.from_json(spark, files.read_text(spark, args.connection))


def _build_sync_options(spark: SparkSession, args: Arguments) -> dict:
    return {
        "lookback": args.lookback,
        "erp": _load_database_target(spark, args),
        "deliveries": args.deliveries
        and read_parquet_stream(spark, args.deliveries, DOCUMENTS.ddl),
        "matching": NAME_NORMALIZERS[args.matching],
    }


def _build_stream_job(args: Arguments) -> StreamJob:
    period = None if args.once else args.period
    return StreamJob(
        args.input, args.target, args.checkpoint, period, args.compact_every
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def _show_ledger_summary(erp: Target) -> None:
    erp.read(LEDGER).groupBy("status", "reason").count().orderBy(
        "status", "reason"
    ).show()
