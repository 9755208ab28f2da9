"""Command-line interface with one subcommand per job."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fenceline.functions.times import SECOND, utc_now
from fenceline.jobs.backlog import merge_backlog
from fenceline.jobs.clocks import correct_clocks
from fenceline.jobs.cold_start import start_from_capture
from fenceline.jobs.compact import FILE_ROWS, compact_days, compact_store
from fenceline.jobs.load import (
    load_anomalies,
    load_ranges,
    load_readings,
    summarize_tables,
)
from fenceline.jobs.publish import publish_export
from fenceline.jobs.refresh import latest_run_time, refresh_in_database, refresh_ranges
from fenceline.jobs.stress import run_load_test
from fenceline.operators.alerts import COOLDOWN, rebuild_cooldown_state
from fenceline.operators.ranges import REFRESH_PERIOD
from fenceline.operators.scoring import Scope
from fenceline.plans.catalog import (
    all_queries,
    parse_moment,
    parse_parameters,
    parse_seconds,
)
from fenceline.reports.panels import PANEL_SPAN
from fenceline.schemas import ANOMALIES, READINGS
from fenceline.session import build_session
from fenceline.sources.capture import read_capture
from fenceline.sources.database import (
    ANOMALIES_TABLE,
    READINGS_TABLE,
    get_configured_database,
)
from fenceline.sources.dataset import read_anomalies, read_ranges, read_readings
from fenceline.sources.files import Folder
from fenceline.sources.store import Store
from fenceline.sources.topics import open_topic
from fenceline.streaming.consumer import Consumer, ConsumerSettings
from fenceline.streaming.mirror import DatabaseMirror
from fenceline.streaming.panels import PanelChangeFeed
from fenceline.streaming.service import serve

_LOCATION_HELP = {
    "capture": "CSV export of a packet capture: a file or a folder",
    "topic": "kafka://host:port/name, or a folder that stands in for a topic",
    "store": "folder of the store",
    "new_store": "folder of the store to be made",
    "progress": "folder in which the job keeps what it needs to resume",
    "results": "new folder for the tables that the job writes",
    "data": "folder of Parquet tables, or a store",
    "statement": "Spark SQL over sensor_data, anomaly_range, anomaly_log, quarantine and alert_outbox",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.run is None:
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    try:
        options.run(build_session(f"fenceline {options.command}"), options)
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"fenceline {options.command}: {exc}") from exc


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the sensor frames of a capture as keyed messages."""
    is_new = publish_export(
        spark,
        options.capture,
        open_topic(spark, options.topic, create=True),
        options.machine,
    )
    print(
        "Published."
        if is_new
        else "These files were published before; nothing was added."
    )


def _consume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest a topic's messages, detect anomalies and emit alerts."""
    messages = open_topic(spark, options.topic).stream()
    _build_consumer(spark, options).start(messages, options.interval).awaitTermination()


def _serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Consume continuously and refresh the ranges every five minutes."""
    messages = open_topic(spark, options.topic).stream()
    serve(_build_consumer(spark, options), messages, options.interval, options.period)


def _update_panels(spark: SparkSession, options: argparse.Namespace) -> None:
    """Maintain a change feed table for each machine's live panel."""
    store = Store.existing(Folder(spark, options.store))
    job = PanelChangeFeed(
        Folder(spark, options.progress),
        store.ranges.read,
        options.span,
        scope=options.scope,
    )
    job.start(
        open_topic(spark, options.topic).stream(), options.interval
    ).awaitTermination()
    _deliver(job.changes.read(), options)


def _load_test(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay a capture through a dedicated consumer and report throughput."""
    report = run_load_test(
        options.capture, options.machine, Folder(spark, options.results)
    )
    _deliver(report.orderBy("machine_id", "outcome"), options)


def _correct_clocks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Estimate each sender's clock offset and store a topic's readings with corrected timestamps."""
    corrected = correct_clocks(
        open_topic(spark, options.topic).read(), Folder(spark, options.results)
    )
    corrected.groupBy("correction").count().show()


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refit a store's ranges on the trailing day."""
    run_time = options.run_time or latest_run_time(utc_now())
    store = Store.existing(Folder(spark, options.store))
    version = refresh_ranges(
        store, run_time, exact=options.exact, open_end=not options.closed_end
    )
    print(f"The ranges of {run_time} are version {version}.")


def _refresh_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refit the ranges in the database configured by spark.fenceline.jdbc.url."""
    refresh_in_database(
        get_configured_database(spark), options.run_time or latest_run_time(utc_now())
    )


def _mirror(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a store's new readings and anomalies to the database configured by spark.fenceline.jdbc.url."""
    database = get_configured_database(spark)
    store = Store.existing(Folder(spark, options.store))
    table_specs = (
        (store.readings, READINGS_TABLE, READINGS),
        (store.anomalies, ANOMALIES_TABLE, ANOMALIES),
    )
    for source, table, schema in table_specs:
        DatabaseMirror(
            database, table, schema, Folder(spark, options.progress) / table
        ).catch_up(source.stream())


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a store and load existing readings, ranges and anomalies into it."""
    store = Store(Folder(spark, options.store)).create()
    load_readings(store, read_readings(spark, options.data))
    load_ranges(store, read_ranges(spark, options.data))
    load_anomalies(store, read_anomalies(spark, options.data))
    _deliver(summarize_tables(store).orderBy("table_name", "row_date"), options)


def _merge_backlog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill a store's missing readings from a topic."""
    added = merge_backlog(
        Store.existing(Folder(spark, options.store)),
        open_topic(spark, options.topic).read(),
    )
    print(f"Added {added.count()} readings.")


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a store into a new one with fewer, larger files."""
    compact_store(
        Store.existing(Folder(spark, options.store)),
        Store(Folder(spark, options.new_store)).create(),
    )


def _compact_days(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the small files in a store's closed date partitions while it is in use."""
    store = Store.existing(Folder(spark, options.store))
    print(
        f"Merged {compact_days(store, options.run_time or utc_now(), options.file_rows)} days."
    )


def _cold_start(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish and consume a capture, fitting the initial ranges during the replay."""
    store = Store(Folder(spark, options.store)).create()
    start_from_capture(
        read_capture(spark, options.capture),
        store,
        Folder(spark, options.progress),
        options.first_fit,
    )
    print(f"The outbox holds {store.outbox.read().count()} alerts.")


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL statement against a store's tables."""
    Store.existing(Folder(spark, options.store)).register_views()
    _deliver(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query."""
    query = all_queries()[options.name]
    _deliver(
        query(spark, options.data, **parse_parameters(query, options.set)), options
    )


def _build_consumer(spark: SparkSession, options: argparse.Namespace) -> Consumer:
    settings = ConsumerSettings(
        scope=options.scope,
        cooldown=options.cooldown,
        noise_seed=options.noise_seed,
        wall_clock=options.wall_clock,
    )
    store = Store(Folder(spark, options.store)).create()
    consumer = Consumer(store, Folder(spark, options.progress), settings)
    if options.recall_alerts_at:
        last_alerts = rebuild_cooldown_state(
            store.anomalies.read(), options.recall_alerts_at, options.cooldown
        )
        consumer.throttle.memory.seed(last_alerts)
    return consumer


def _deliver(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fenceline", description="Anomaly detection for machine telemetry."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in positional_args:
            subparser.add_argument(arg_name, help=_LOCATION_HELP[arg_name])
        return subparser

    publish = add_command("publish", _publish, "capture", "topic")
    publish.add_argument(
        "--machine",
        action="append",
        default=[],
        help="send every frame as this machine, now",
    )
    load_test = _add_output_options(
        add_command("load-test", _load_test, "capture", "results")
    )
    load_test.add_argument(
        "machine", nargs="+", help="the names to send every frame under"
    )

    consume = _add_consumer_options(
        add_command("consume", _consume, "topic", "store", "progress")
    )
    panels = _add_output_options(
        add_command("feed-panels", _update_panels, "topic", "store", "progress")
    )
    panels.add_argument(
        "--span",
        type=parse_seconds,
        default=PANEL_SPAN,
        help="seconds before now that a panel shows",
    )
    panels.add_argument(
        "--scope",
        type=Scope,
        choices=list(Scope),
        default=Scope.MACHINE,
        help="whose ranges apply",
    )
    for subparser in (consume, panels):
        subparser.add_argument(
            "--interval",
            type=parse_seconds,
            help="keep running, with so many seconds per batch",
        )
    service = _add_consumer_options(
        add_command("serve", _serve, "topic", "store", "progress")
    )
    service.add_argument(
        "--interval",
        type=parse_seconds,
        default=10 * SECOND,
        help="seconds per micro-batch",
    )
    service.add_argument(
        "--period",
        type=parse_seconds,
        default=REFRESH_PERIOD,
        help="seconds between refreshes",
    )

    refresh = add_command("refresh", _refresh, "store")
    refresh.add_argument("--exact", action="store_true", help="use exact percentiles")
    refresh.add_argument(
        "--closed-end",
        action="store_true",
        help="leave out readings from the run time on",
    )
    for subparser in (refresh, add_command("refresh-database", _refresh_database)):
        subparser.add_argument(
            "--run-time",
            type=parse_moment,
            help="by default the latest five-minute mark in UTC",
        )

    add_command("mirror", _mirror, "store", "progress")
    _add_output_options(add_command("load", _load, "data", "store"))
    add_command("merge-backlog", _merge_backlog, "topic", "store")
    add_command("compact", _compact, "store", "new_store")
    compaction = add_command("compact-days", _compact_days, "store")
    compaction.add_argument(
        "--run-time",
        type=parse_moment,
        help="days that ended 24 hours before this are closed",
    )
    compaction.add_argument(
        "--file-rows",
        type=int,
        default=FILE_ROWS,
        help="the rows that a file should hold",
    )
    add_command("correct-clocks", _correct_clocks, "topic", "results")
    cold_start = add_command("cold-start", _cold_start, "capture", "store", "progress")
    cold_start.add_argument(
        "--first-fit",
        type=parse_moment,
        required=True,
        help="when to learn the first ranges",
    )

    _add_output_options(add_command("sql", _sql, "store", "statement"))
    query = _add_output_options(add_command("query", _query))
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of the names that `queries` lists",
    )
    query.add_argument("data", help=_LOCATION_HELP["data"])
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    commands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def _add_consumer_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--scope",
        type=Scope,
        choices=list(Scope),
        default=Scope.MACHINE,
        help="whose ranges apply",
    )
    parser.add_argument(
        "--cooldown",
        type=parse_seconds,
        default=COOLDOWN,
        help="seconds between a key's alerts",
    )
    parser.add_argument(
        "--noise-seed", type=int, help="add one percent of noise to every reading"
    )
    parser.add_argument(
        "--wall-clock",
        action="store_true",
        help="date anomalies by the time of processing",
    )
    parser.add_argument(
        "--recall-alerts-at",
        type=parse_moment,
        help="on a first start, take the cooldowns at this time from the log",
    )
    return parser


def _add_output_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise print so many rows"
    )
    return parser
