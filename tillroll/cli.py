"""Run, query and maintain the payment application from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import catalog
from tillroll.operators.routing import accepted
from tillroll.operators.unify import decode_feeds
from tillroll.plans.lookups.current import total_amount, tx_count
from tillroll.plans.routing.backfill import backfill
from tillroll.plans.upkeep.consistency import check_outputs
from tillroll.plans.upkeep.counts import repair_counts, roll_up_old_minutes
from tillroll.plans.upkeep.erasure import erase_inactive_users
from tillroll.plans.upkeep.redrive import redrive
from tillroll.schemas import RAW_FEED_SCHEMA
from tillroll.session import build_session
from tillroll.sources import inputs
from tillroll.sources.outputs import Outputs
from tillroll.sources.tables import SecondWriter, Table, TableNotReady
from tillroll.sources.topics import KafkaBroker
from tillroll.streaming.application.brokered import BrokeredApplication
from tillroll.streaming.application.counts import (
    ExpiringCountStrategy,
    RetainingCountStrategy,
)
from tillroll.streaming.application.handover import seed_from_archive
from tillroll.streaming.application.payments import PaymentApplication
from tillroll.workspace import scratch_space

# The conventional exit status for "try again later".
EXIT_NOT_READY = 75


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        options.command(options)
    except TableNotReady as error:
        print(json.dumps({"error": f"Table not ready: {error}"}))
        return EXIT_NOT_READY
    except SecondWriter as error:
        raise SystemExit(
            f"{error}. See the command's --help for how to say that it is."
        ) from None
    return 0


def _stream(options: argparse.Namespace) -> None:
    """Run the application on two folders that raw feed files arrive in."""
    spark = build_session()
    outputs = Outputs.under(spark, options.folder, sink_format=options.sink_format)
    if options.seed_from:
        seed_from_archive(outputs, inputs.archive(spark, options.seed_from))
    counting = RetainingCountStrategy(options.fold_after, options.shared_clock)
    if options.expire_after:
        if counting != RetainingCountStrategy():
            raise SystemExit(
                "--expire-after goes with neither --fold-after nor --shared-clock"
            )
        history = Table(
            spark, f"{options.folder}/history-{outputs.generation()}".rstrip("-")
        )
        counting = ExpiringCountStrategy(history, options.expire_after)
    job = PaymentApplication(spark, options.folder, outputs, options.strict, counting)
    job.start(*_read_feed_streams(options), every=options.every).awaitTermination()


def _follow(options: argparse.Namespace) -> None:
    """Keep a table of sessions, alerts, totals or states current from the raw feeds."""
    job = catalog.STREAM_JOBS[options.follower](build_session(), options.folder)
    job.start(
        *decode_feeds(*_read_feed_streams(options)), every=options.every
    ).awaitTermination()


def _kafka(options: argparse.Namespace) -> None:
    """Run the application between Kafka topics."""
    spark = build_session()
    broker = KafkaBroker(spark, options.bootstrap_servers, dict(options.source_option))
    job = BrokeredApplication(spark, options.folder, broker, options.strict)
    job.start(*job.feeds(), every=options.every).awaitTermination()


def _backfill(options: argparse.Namespace) -> None:
    """Rebuild the sinks, totals and counts from the two archives."""
    spark = build_session()
    outputs = Outputs.under(spark, options.folder, sink_format=options.sink_format)
    backfill(spark, options.card, options.gpay, outputs, options.reset)


def _total_amount(options: argparse.Namespace) -> None:
    """Print a method's all-time accepted total."""
    _print_json_result(total_amount(_build_outputs(options).totals, options.method))


def _tx_count(options: argparse.Namespace) -> None:
    """Print a method's counts per minute for the last ten minutes."""
    _print_json_result(
        tx_count(_build_outputs(options).counts, options.method, options.now)
    )


def _repair_counts(options: argparse.Namespace) -> None:
    """Merge the archive's late payments into the counts."""
    payments = accepted(inputs.archive(build_session(), options.data_dir))
    repair_counts(_build_outputs(options).counts, payments)


def _fold_counts(options: argparse.Namespace) -> None:
    """Fold the counts of minutes older than a day into hours."""
    roll_up_old_minutes(_build_outputs(options).counts)


def _redrive(options: argparse.Namespace) -> None:
    """Recover the quarantined payments whose only fault is an unreadable time."""
    redrive(
        _build_outputs(options), Table(build_session(), f"{options.folder}/recovered")
    )


def _erase_inactive(options: argparse.Namespace) -> None:
    """Erase inactive users from the sinks, and print the old folders that must then be removed."""
    print(
        *erase_inactive_users(_build_outputs(options).sinks, options.inactive_for),
        sep="\n",
    )


def _check(options: argparse.Namespace) -> None:
    """Print what the sinks, totals and counts hold per method, and fail if they disagree."""
    methods = sorted(check_outputs(_build_outputs(options)).collect())
    for method in methods:
        print(json.dumps(method.asDict()))
    if any(method.problems for method in methods):
        raise SystemExit(f"The outputs in {options.folder} disagree")


def _compact(options: argparse.Namespace) -> None:
    """Compact a table, and print the folders that it no longer uses."""
    table = Table.open(build_session(), options.table)
    (table.as_sole_writer() if options.stopped else table).compact()
    print(*table.unused_folders(), sep="\n")


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs that the run command knows."""
    for name, job in sorted(catalog.jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a job on a folder of input tables."""
    job = catalog.jobs()[options.job]
    if options.keep_in:
        if "folder" not in inspect.signature(job).parameters:
            raise SystemExit(
                f"{options.job} keeps no tables, so --keep-in does not apply"
            )
        job = partial(job, folder=options.keep_in)
    spark = build_session()
    with scratch_space(spark):
        result = job(spark, options.data_dir)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.set_defaults(sink_format="json", stopped=False)
    commands = parser.add_subparsers(required=True, metavar="command")
    arguments = {
        "method": dict(help="a payment method, in any case"),
        "follower": dict(choices=list(catalog.STREAM_JOBS)),
        "table": dict(help="the table's folder"),
        "job": dict(
            choices=sorted(catalog.jobs()), metavar="job", help="see the jobs command"
        ),
        "--folder": dict(
            required=True, help="where the outputs and the checkpoint lie"
        ),
        "--card": dict(required=True, help="the Parquet input of card payments"),
        "--gpay": dict(required=True, help="the Parquet input of GPay payments"),
        "--data-dir": dict(required=True, help="the folder of input tables"),
        "--bootstrap-servers": dict(
            required=True, help="host:port of one or more brokers"
        ),
        "--sink-format": dict(choices=["json", "parquet"], default="json"),
        "--every": dict(
            help="keep running with this batch interval, such as '10 seconds'"
        ),
        "--strict": dict(action="store_true", help="stop at a bad record"),
        "--source-option": dict(
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="an option of the streaming source, such as maxBytesPerTrigger",
        ),
        "--fold-after": _duration_arg_kwargs(
            "hours", "fold minutes that are this old into hours"
        ),
        "--expire-after": _duration_arg_kwargs(
            "minutes", "move minutes that are this old to a history instead"
        ),
        "--inactive-for": _duration_arg_kwargs(
            "days", "how long ago their last payment was"
        )
        | {"default": "7"},
        "--shared-clock": dict(
            action="store_true", help="one clock closes both methods' minutes"
        ),
        "--stopped": dict(
            action="store_true", help="the stream that fills the table is stopped"
        ),
        "--reset": dict(
            action="store_true", help="drop what a stopped stream has written"
        ),
        "--seed-from": dict(
            metavar="DATA_DIR", help="start the tables from this archive"
        ),
        "--now": dict(
            type=_instant, help="an ISO time to use instead of the wall clock"
        ),
        "--keep-in": dict(
            metavar="FOLDER", help="where a job that stores tables keeps them"
        ),
        "--output": dict(
            help="a new folder for the result; without it, the first rows are shown"
        ),
    }

    def add(command: Callable[[argparse.Namespace], None], *names: str) -> None:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in names:
            subparser.add_argument(argument, **arguments[argument])

    files = ("--card", "--gpay", "--folder", "--sink-format")
    streaming = ("--every", "--strict", "--source-option")
    counting = ("--fold-after", "--expire-after", "--shared-clock")
    add(_stream, *files, *streaming, *counting, "--seed-from")
    add(
        _follow,
        "follower",
        "--card",
        "--gpay",
        "--folder",
        "--every",
        "--source-option",
    )
    add(_kafka, "--bootstrap-servers", "--folder", *streaming)
    add(_backfill, *files, "--reset")
    add(_total_amount, "method", "--folder")
    add(_tx_count, "method", "--folder", "--now")
    add(_repair_counts, "--folder", "--data-dir", "--stopped")
    add(_fold_counts, "--folder", "--stopped")
    add(_redrive, "--folder", "--sink-format", "--stopped")
    add(_erase_inactive, "--folder", "--sink-format", "--stopped", "--inactive-for")
    add(_check, "--folder", "--sink-format")
    add(_compact, "table", "--stopped")
    add(_jobs)
    add(_run, "job", "--data-dir", "--keep-in", "--output")
    return parser


def _duration_arg_kwargs(unit: str, meaning: str) -> dict:
    def length(text: str) -> timedelta:
        return timedelta(**{unit: float(text)})

    return dict(type=length, metavar=unit.upper(), help=meaning)


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def _read_feed_streams(options: argparse.Namespace) -> list[DataFrame]:
    return [
        inputs.read_parquet_stream(
            build_session(), path, RAW_FEED_SCHEMA, **dict(options.source_option)
        )
        for path in (options.card, options.gpay)
    ]


def _build_outputs(options: argparse.Namespace) -> Outputs:
    layout = {"sink_format": options.sink_format, "sole_writer": options.stopped}
    return Outputs.under(build_session(), options.folder, **layout)


def _print_json_result(answer: DataFrame) -> None:
    print(answer.select(F.to_json(F.struct("*"))).first()[0])
