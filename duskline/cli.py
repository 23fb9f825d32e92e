"""Load streetlight logs into a readings store, keep it up to date, and generate reports."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation
from functools import reduce
from inspect import signature
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from duskline.functions.segment_names import PREFIX
from duskline.operators.filters import MeasureRange
from duskline.plans import (
    accounts,
    audits,
    comparison,
    csv_stores,
    loads,
    renames,
    summaries,
    workbook,
)
from duskline.plans.sheets import Filters
from duskline.queries.catalog import all_queries
from duskline.ranges import (
    LOOK_BACK,
    TimeRange,
    parse_timestamp_argument,
    resolve_load_request,
)
from duskline.schemas import CSV_NAMES, METRICS, resolve_measures
from duskline.session import build_session
from duskline.sources.csv_files import bad_lines, read_folder_lines, is_segment
from duskline.sources.log_service import (
    make_listing_fetcher,
    make_profile_fetcher,
    make_remote_transport,
)
from duskline.sources.tables import TABLE_SCHEMAS, read_table, read_tables, stream_table
from duskline.stores import extracts
from duskline.stores.log_archive import LogArchive
from duskline.stores.parquet import ParquetStore
from duskline.stores.quarantine import Quarantine
from duskline.stores.segments import SegmentStore
from duskline.stores.sql import SqlStore
from duskline.streaming import arrivals, dedup, ingest, live_tables
from duskline.streaming.running import StreamRunConfig
from duskline.streaming.silence import SilenceMonitor

_log = logging.getLogger(__name__)

_DATE_FORMAT = "'yyyy/MM/dd HH:mm:ss'"
_JDBC_LOGIN = {"user": "DUSKLINE_JDBC_USER", "password": "DUSKLINE_JDBC_PASSWORD"}
_PERIOD_ARG_KWARGS = {"nargs": 2, "metavar": ("FROM", "THROUGH")}
_LIVE_TABLES = {
    "averages": live_tables.ZoneHourlyAverages,
    "latest": live_tables.LatestValues,
    "arrivals": arrivals.HourlyArrivals,
}

# Argparse option definitions for all commands.
_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder of the input tables, each as <table>.parquet",
    },
    "--store": {
        "required": True,
        "help": "folder of a Parquet store, or the JDBC URL of a database",
    },
    "--table": {
        "default": "readings",
        "help": "the store's table, if it is a database",
    },
    "--header-names": {
        "action": "store_true",
        "help": "that table's columns are named as in the CSV header",
    },
    "--quarantine": {
        "required": True,
        "help": "folder for the rows that cannot be used",
    },
    "--output": {"required": True, "help": "folder to write"},
    "--files": {
        "required": True,
        "help": "folder of CSV files, searched at every depth",
    },
    "--prefix": {
        "default": PREFIX,
        "help": "what the names of those that are segments start with",
    },
    "--existing": {
        "help": "folder of further CSV segment files whose rows count as already stored"
    },
    "--averages": {
        "help": "folder of a table of hourly zone averages to bring up to date"
    },
    "--from": {"dest": "from_text", "help": f"start of the range, {_DATE_FORMAT}"},
    "--to": {"dest": "to_text", "help": f"end of the range, {_DATE_FORMAT}"},
    "--as-of": {
        "help": f"the clock from which missing dates are derived, {_DATE_FORMAT}; now by default"
    },
    "--look-back": {
        "type": int,
        "metavar": "HOURS",
        "help": "how far a load without dates reaches; 24 by default",
    },
    "--sender": {
        "required": True,
        "type": resolve_name,
        "help": "module:function that sends one log request",
    },
    "--profiles": {
        "type": resolve_name,
        "help": "module:function that asks for the profiles; needs --lister",
    },
    "--lister": {
        "type": resolve_name,
        "help": "module:function that lists one zone's devices, in place of a register",
    },
    "--metric": {
        "dest": "numbers",
        "action": "append",
        "help": "a numeric metric to load; the seven by default",
    },
    "--text-metric": {
        "dest": "texts",
        "action": "append",
        "default": [],
        "help": "a metric to load as text",
    },
    "--delivery": {
        "required": True,
        "help": "a name under which these rows are landed only once",
    },
    "--rows": {"required": True, "help": "Parquet file or folder of log values"},
    "--period": {
        **_PERIOD_ARG_KWARGS,
        "help": f"the overview's period, each end {_DATE_FORMAT} or '' for none",
    },
    "--earlier": {
        **_PERIOD_ARG_KWARGS,
        "required": True,
        "help": f"each end {_DATE_FORMAT} or '' for none",
    },
    "--later": {
        **_PERIOD_ARG_KWARGS,
        "required": True,
        "help": "the period to compare with the earlier one",
    },
    "--within": {
        "nargs": 3,
        "action": "append",
        "default": [],
        "metavar": ("MEASURE", "LOW", "HIGH"),
        "help": "bounds on a measure, such as: power_factor 0.9 1; repeat for several",
    },
    "--kind": {
        "required": True,
        "choices": _LIVE_TABLES,
        "help": "which stream writes the table",
    },
    "--connections": {
        "type": int,
        "default": 8,
        "help": "how many requests may be under way at a time",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "count what would change, and change nothing",
    },
    "--zone": {
        "dest": "zones",
        "action": "append",
        "help": "an exact zone path; repeat for several",
    },
    "--inbox": {
        "required": True,
        "help": "folder in which the stream's Parquet files land",
    },
    "--checkpoint": {"required": True, "help": "folder from which the stream resumes"},
    "--hourly": {
        "action": "store_true",
        "help": "run every hour, not just until the input is used up",
    },
    "--save": {
        "help": "a new folder for the result as Parquet; without it, the first rows are shown"
    },
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "one of those that 'list' prints",
    },
}
_STORE_OPTIONS = ("--store", "--table", "--header-names")
_RANGE_OPTIONS = ("--from", "--to", "--as-of", "--look-back")
_METRIC_OPTIONS = ("--metric", "--text-metric")
_SERVICE_OPTIONS = ("--sender", "--profiles", "--lister", "--connections")
_SHEET_OPTIONS = ("--zone", "--period", "--within")
_STREAM_OPTIONS = ("--inbox", "--output", "--checkpoint", "--hourly")

Command = Callable[[SparkSession, Namespace], StreamingQuery | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid dates, bounds and metrics are rejected before Spark starts."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    try:
        _validate_args(args)
        _convert_args(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duskline").setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    if stream := command(build_session(f"duskline {args.command}"), args):
        stream.awaitTermination()


def _validate_args(args: Namespace) -> None:
    if args.command == "rebuild" and not (args.from_text and args.to_text):
        raise ValueError(
            "rebuild discards stored rows, and so needs both --from and --to"
        )
    if args.command == "fetch" and bool(args.profiles) != bool(args.lister):
        raise ValueError(
            "To find its own devices, fetch needs both --profiles and --lister"
        )
    if args.command == "query":
        query_params = signature(all_queries()[args.name]).parameters
        if args.zones and "zones" not in query_params:
            raise ValueError(f"{args.name} takes no zone selection")
        if (args.period or args.within) and "filters" not in query_params:
            raise ValueError(f"{args.name} takes no period or bounds")


def _convert_args(args: Namespace) -> None:
    """Convert raw option values, in place, to the objects the jobs expect."""
    if "from_text" in args:
        as_of = (
            parse_timestamp_argument(args.as_of)
            if args.as_of
            else datetime.now().replace(microsecond=0)
        )
        look_back = (
            LOOK_BACK if args.look_back is None else timedelta(hours=args.look_back)
        )
        args.call = resolve_load_request(as_of, args.from_text, args.to_text, look_back)
    if "numbers" in args:
        args.measures = resolve_measures(args.numbers or METRICS, args.texts)
    if "within" in args:
        args.within = [_parse_measure_range(*raw_range) for raw_range in args.within]
    if "period" in args:
        args.filters = reduce(
            Filters.within,
            args.within,
            Filters(_period(*args.period)) if args.period else Filters(),
        )
    if "earlier" in args:
        args.earlier, args.later = _period(*args.earlier), _period(*args.later)
    if "checkpoint" in args:
        args.run = StreamRunConfig(args.checkpoint, args.hourly)


def _period(start: str, end: str) -> TimeRange:
    return TimeRange(
        parse_timestamp_argument(start) if start else datetime.min,
        parse_timestamp_argument(end) if end else datetime.max,
    )


def _parse_measure_range(measure: str, low: str, high: str) -> MeasureRange:
    try:
        return MeasureRange(measure, Decimal(low), Decimal(high))
    except InvalidOperation as error:
        raise ValueError(f"The bounds on {measure} must be numbers") from error


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="duskline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="Print the name and purpose of every ready-made query."
    )
    for name, (command, options) in _COMMANDS.items():
        command_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            command_parser.add_argument(option, **_OPTIONS[option])
    return parser


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, options)
        return command

    return register


def _open_store(spark: SparkSession, args: Namespace) -> ParquetStore | SqlStore:
    if not args.store.startswith("jdbc:"):
        return ParquetStore(spark, args.store)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _JDBC_LOGIN.items()
        if env_var in os.environ
    }
    return SqlStore(
        spark,
        args.store,
        args.table,
        credentials,
        column_names=CSV_NAMES if args.header_names else None,
    )


def _read_stored_readings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read all readings. Fail on an empty Parquet store so a mistyped path cannot replace reports with empty ones."""
    store = _open_store(spark, args)
    if isinstance(store, ParquetStore) and not store.table.partitions():
        raise FileNotFoundError(f"{args.store} holds no stored readings")
    return store.read()


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=False)


@_register_command("create-store", "--data", *_STORE_OPTIONS)
def _create_store(spark: SparkSession, args: Namespace) -> None:
    """Create a store or database table as a copy of the input readings table."""
    store = _open_store(spark, args)
    store.create(read_table(spark, args.data, "readings"))
    if isinstance(store, SqlStore):
        store.add_time_index()


@_register_command("land-log", "--rows", "--delivery", "--data")
def _land_log(spark: SparkSession, args: Namespace) -> None:
    """Append one delivery of log values to the input table, partitioned by event date. Retries are idempotent."""
    logs = spark.read.schema(TABLE_SCHEMAS["log_values"]).parquet(args.rows)
    LogArchive(spark, f"{args.data}/log_values.parquet").land(args.delivery, logs)


@_register_command(
    "load",
    "--data",
    *_STORE_OPTIONS,
    "--quarantine",
    *_RANGE_OPTIONS,
    *_METRIC_OPTIONS,
    "--averages",
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Merge device logs into a store: the last 24 complete hours, or a backfill if a date is given."""
    logs, devices = read_tables(spark, args.data, "log_values", "devices")
    store = _open_store(spark, args)
    _log.info(
        "%s",
        loads.run_load(
            logs,
            devices,
            store,
            Quarantine(spark, args.quarantine),
            args.call,
            args.measures,
        ),
    )
    if args.averages:
        summaries.refresh_averages(
            summaries.get_averages_table(spark, args.averages), store, args.call.span
        )


@_register_command(
    "fetch",
    *_SERVICE_OPTIONS,
    "--data",
    *_STORE_OPTIONS,
    "--quarantine",
    *_RANGE_OPTIONS,
    *_METRIC_OPTIONS,
)
def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Like 'load', but fetch logs from the service, for the registered streetlights or those it currently lists."""
    transport = make_remote_transport(args.sender, args.connections)
    load_args = (
        _open_store(spark, args),
        Quarantine(spark, args.quarantine),
        args.call,
        args.measures,
    )
    if args.lister:
        listing_fetcher = make_listing_fetcher(
            args.lister, args.call.as_of, args.connections
        )
        client = loads.ServiceClient(
            make_profile_fetcher(spark, args.profiles), listing_fetcher, transport
        )
        _log.info(
            "%s",
            loads.discover_and_load(
                client, read_table(spark, args.data, "zones"), *load_args
            ),
        )
    else:
        _log.info(
            "%s",
            loads.fetch_and_load(
                transport, read_table(spark, args.data, "devices"), *load_args
            ),
        )


@_register_command(
    "rebuild", "--data", *_STORE_OPTIONS, "--quarantine", *_RANGE_OPTIONS, "--dry-run"
)
def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Delete an inclusive time range from the store and rebuild it from the logs."""
    logs, devices = read_tables(spark, args.data, "log_values", "devices")
    store = _open_store(spark, args)
    time_range = args.call.span
    if args.dry_run:
        audits.preview_rebuild(
            logs, devices, store.read(time_range), time_range
        ).groupBy("change").count().show()
    else:
        _log.info(
            "%s",
            loads.rebuild_range(
                logs, devices, store, Quarantine(spark, args.quarantine), time_range
            ),
        )


@_register_command("follow-renames", "--data", "--store", "--quarantine")
def _apply_renames(spark: SparkSession, args: Namespace) -> None:
    """Migrate the history of renamed and relocated lamps in a Parquet store to their latest listed zone and name."""
    devices, listings = read_tables(spark, args.data, "devices", "device_listings")
    run_id = f"{datetime.now():%Y%m%d%H%M%S}"
    renames.follow_renames(
        ParquetStore(spark, args.store),
        devices,
        listings,
        Quarantine(spark, args.quarantine),
        run_id,
    )


@_register_command("compact-store", "--store", *_RANGE_OPTIONS)
def _compact_store(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by streams and imports in a date range of a Parquet store."""
    ParquetStore(spark, args.store).compact(args.call.span)


@_register_command("load-replies", "--data", *_STORE_OPTIONS, "--quarantine")
def _load_replies(spark: SparkSession, args: Namespace) -> None:
    """Merge landed JSON device listings and log responses into a store."""
    listings, responses = read_tables(
        spark, args.data, "device_listings", "log_responses"
    )
    _log.info(
        "%s",
        loads.load_replies(
            listings,
            responses,
            _open_store(spark, args),
            Quarantine(spark, args.quarantine),
        ),
    )


@_register_command(
    "load-accounts", "--data", "--output", "--quarantine", *_RANGE_OPTIONS
)
def _load_accounts(spark: SparkSession, args: Namespace) -> None:
    """For each account, write a separate copy of the readings under its root zone."""
    inputs = read_tables(spark, args.data, "profiles", "zones", "devices", "log_values")
    accounts.load_accounts(
        *inputs, args.output, Quarantine(spark, args.quarantine), args.call.span
    )


@_register_command(
    "load-csv", "--data", "--output", "--prefix", "--existing", *_RANGE_OPTIONS
)
def _load_csv(spark: SparkSession, args: Namespace) -> None:
    """Merge device logs into a CSV store: one segment per hour, or a single segment for a backfill."""
    logs, devices = read_tables(spark, args.data, "log_values", "devices")
    existing = (
        read_folder_lines(spark, args.existing, is_segment(args.call.span, args.prefix))
        if args.existing
        else None
    )
    row_count = csv_stores.run_csv_load(
        logs,
        devices,
        SegmentStore(spark, args.output, args.prefix),
        args.call,
        existing,
    )
    _log.info("%d readings built", row_count)


@_register_command(
    "load-csv-in-place", "--data", "--files", "--prefix", *_RANGE_OPTIONS
)
def _load_csv_in_place(spark: SparkSession, args: Namespace) -> None:
    """Update CSV segment directories in place, each with its own lamps and one plain file per hour."""
    logs, devices = read_tables(spark, args.data, "log_values", "devices")
    csv_stores.load_in_place(logs, devices, args.files, args.call.span, args.prefix)


@_register_command(
    "import-segments", "--files", "--prefix", *_STORE_OPTIONS, "--quarantine"
)
def _import_segments(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV segment files into a store, adding only missing data. Malformed lines are quarantined."""
    lines = read_folder_lines(spark, args.files, is_segment(prefix=args.prefix))
    quarantine = Quarantine(spark, args.quarantine)
    quarantine.report("bad_lines", "segments", bad_lines(lines))
    _log.info(
        "%s",
        loads.import_segments(
            lines, _open_store(spark, args), quarantine, prefix=args.prefix
        ),
    )


@_register_command("compact-segments", "--files", "--prefix", "--output")
def _compact_segments(spark: SparkSession, args: Namespace) -> None:
    """Compact each directory's overlapping CSV segment files into daily segments at a new location."""
    lines = read_folder_lines(spark, args.files, is_segment(prefix=args.prefix))
    csv_stores.compact_segments(lines, args.output, args.prefix)


@_register_command("workbook", *_STORE_OPTIONS, "--output", *_SHEET_OPTIONS)
def _write_workbook(spark: SparkSession, args: Namespace) -> None:
    """Write the tables for all sixteen report sheets from a consistent snapshot of the store."""
    workbook.refresh_workbook(
        _read_stored_readings(spark, args), args.output, args.zones, args.filters
    ).show(truncate=False)


@_register_command(
    "compare", *_STORE_OPTIONS, "--earlier", "--later", "--within", "--zone", "--save"
)
def _compare_periods(spark: SparkSession, args: Namespace) -> None:
    """Compare each lamp's mean gauge values between two periods."""
    readings = _read_stored_readings(spark, args)
    _save_or_show(
        comparison.compare_periods(
            readings, args.earlier, args.later, *args.within, zones=args.zones
        ),
        args,
    )


@_register_command("snapshot", *_STORE_OPTIONS, "--output")
def _write_snapshot(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a Parquet extract with a full snapshot of the store."""
    extracts.write_snapshot(_read_stored_readings(spark, args), args.output)


@_register_command("export", *_STORE_OPTIONS, "--output")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a CSV export with all stored readings, sorted by zone, lamp and time."""
    extracts.export_sorted(_read_stored_readings(spark, args), args.output)


@_register_command("stream-ingest", *_STREAM_OPTIONS, "--data", "--quarantine")
def _stream_ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest a stream of log values into a Parquet store."""
    logs = stream_table(spark, args.inbox, "log_values")
    devices = read_table(spark, args.data, "devices")
    rejected_table = ingest.get_rejected_readings_table(
        spark, f"{args.quarantine}/streamed_misfits"
    )
    return ingest.stream_ingest(
        logs, devices, ParquetStore(spark, args.output), rejected_table, args.run
    )


@_register_command(
    "stream-segments", *_STREAM_OPTIONS, "--data", "--prefix", "--quarantine"
)
def _stream_segments(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update hourly CSV segments from a stream of raw log responses."""
    responses = stream_table(spark, args.inbox, "log_responses")
    devices = read_table(spark, args.data, "devices")
    store = SegmentStore(spark, args.output, args.prefix)
    quarantine = Quarantine(spark, args.quarantine)
    return ingest.stream_hourly_segments(
        responses, devices, store, quarantine, args.run
    )


@_register_command("stream-dedup", *_STREAM_OPTIONS)
def _stream_dedup(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Deduplicate a stream of log values and append the samples to a table."""
    table = dedup.get_samples_table(spark, args.output)
    return dedup.stream_dedup(
        stream_table(spark, args.inbox, "log_values"), table, args.run
    )


@_register_command("stream-averages", *_STREAM_OPTIONS)
def _stream_averages(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain hourly zone averages from a stream of readings."""
    table = live_tables.ZoneHourlyAverages(spark, args.output)
    return table.follow(stream_table(spark, args.inbox, "readings"), args.run)


@_register_command("stream-latest", *_STREAM_OPTIONS)
def _stream_latest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain the latest value per device and metric from a stream of log values."""
    return live_tables.LatestValues(spark, args.output).follow(
        stream_table(spark, args.inbox, "log_values"), args.run
    )


@_register_command("stream-silence", *_STREAM_OPTIONS, "--data")
def _stream_silence(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Raise and resolve alerts for streetlights that send no data for more than 24 hours."""
    logs = stream_table(spark, args.inbox, "log_values")
    devices = read_table(spark, args.data, "devices")
    return SilenceMonitor(spark, args.output).watch(logs, devices, args.run)


@_register_command("stream-arrivals", *_STREAM_OPTIONS)
def _stream_arrivals(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track the count and arrival latency of values received by the server, per hour and metric."""
    return arrivals.HourlyArrivals(spark, args.output).follow(
        stream_table(spark, args.inbox, "log_values"), args.run
    )


@_register_command("read-live", "--kind", "--output", "--save")
def _read_live(spark: SparkSession, args: Namespace) -> None:
    """Show or save the current rows of the live table that a stream writes to --output."""
    _save_or_show(_LIVE_TABLES[args.kind](spark, args.output).read(), args)


@_register_command("compact-live", "--kind", "--output")
def _compact_live(spark: SparkSession, args: Namespace) -> None:
    """Compact the batches of a live table into one to speed up reads."""
    _LIVE_TABLES[args.kind](spark, args.output).compact()


@_register_command("query", "name", "--data", *_SHEET_OPTIONS, "--save")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report, audit or model on a directory of input tables."""
    query_kwargs = {"zones": args.zones} if args.zones else {}
    if args.period or args.within:
        query_kwargs["filters"] = args.filters
    _save_or_show(all_queries()[args.name](spark, args.data, **query_kwargs), args)
