"""Run the jobs and queries from a shell or a scheduler. Options can be kept in a file and passed as @FILE."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import shlex
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from routelens.days import build_chain_days, days_before, days_between, utc_now
from routelens.functions.times import ALL_TIME
from routelens.jobs.deploy import deploy
from routelens.jobs.load import INITIAL_DAYS, MODES, Loader, LoadResult
from routelens.jobs.preflight import check_source
from routelens.jobs.quarantine import Quarantine
from routelens.jobs.report import DateViews, EmptyStoreError, Report
from routelens.models.forecast import HORIZON_DAYS
from routelens.operators.legs import SwapFilter
from routelens.operators.store_audits import get_load_status
from routelens.plans.scratch import materialize
from routelens.queries.catalog import get_all_queries, get_query_defaults
from routelens.queries.inputs import history
from routelens.queries.live import LiveDataset
from routelens.session import build_session
from routelens.sources.dataset import FolderDataset
from routelens.sources.exports import write_csv, write_json_records
from routelens.sources.swap_tree import JsonTree, ParquetTree, SwapTree
from routelens.store import TABLES, TOTALS, Store
from routelens.store.catalog import register_tables, unregister_tables
from routelens.streaming.ingest import IncrementalIngest
from routelens.streaming.job import MicroBatchJob
from routelens.streaming.landing import SwapDeduplication
from routelens.streaming.sessions import OrderSessions
from routelens.streaming.venues import NewVenueAlerts, SlidingVenueUsage

logger = logging.getLogger(__name__)

_STREAM_JOB_NAMES = ["new-venues", "venue-windows", "order-sessions", "clean-swaps"]
_MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, argparse.Namespace], bool]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 0 if it fully succeeded and 1 otherwise."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return 0 if options.command(build_session(), options) else 1
    except (EmptyStoreError, FileNotFoundError, ValueError) as error:
        logger.error("%s", error)
        return 1


def _init(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Create any missing store tables and optionally import historical data."""
    if options.history and not options.counted_through:
        raise ValueError(
            "--history needs --counted-through, or loading an imported day again would count it twice"
        )
    store = Store(spark, options.store).create()
    if options.history:
        store.import_history(
            history(FolderDataset(spark, options.history), TABLES),
            options.counted_through,
        )
    _show(store.row_counts())
    return True


def _load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load yesterday's data. In init mode, the first run on a store loads recent days instead."""
    return _summarize(
        _create_loader(spark, options).start(options.as_of, options.mode, options.days)
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load an inclusive range of dates."""
    return _summarize(
        _create_loader(spark, options).backfill(options.first, options.last)
    )


def _onboard(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Load recent days for a newly configured chain."""
    return _summarize(
        _create_loader(spark, options).onboard(
            options.new_chain, options.as_of, options.days
        )
    )


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Reload chain-days that were missed or have late-arriving files, and rebuild the totals."""
    return _summarize(_create_loader(spark, options).catch_up(options.as_of))


def _retry(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Reload a day for the chains marked as failed in the run log."""
    return _summarize(_create_loader(spark, options).retry_failed(options.day))


def _restate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Restate previously loaded days to remove swaps of newly excluded tokens."""
    return _summarize(_create_loader(spark, options).restate(options.earlier_tokens))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Stream new source files into the store, either once or continuously."""
    Store(spark, options.store).create()
    _create_stream_job(spark, options, "ingest").run(
        _source(spark, options).stream(options.max_files), options.interval
    )
    return True


def _watch(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a streaming job on the source: alerts, sliding windows, sessionization or deduplication."""
    job = _create_stream_job(spark, options, options.subject)
    job.run(_source(spark, options).stream(options.max_files), options.interval)
    return True


def _compact(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Compact the per-batch directories of a stopped stream."""
    for compaction in _create_stream_job(spark, options, options.subject).compact():
        print(compaction)
    return True


def _rebuild_totals(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Recompute the totals from the daily table."""
    Store(spark, options.store).rebuild_totals()
    return True


def _report(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Publish the dashboard's metrics and time series."""
    report_class = DateViews if options.by_date else Report
    report_class(spark, options.report).publish(
        Store(spark, options.store), options.chains, options.date
    )
    return True


def _deploy(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Create the store, load recent days and publish the report."""
    deployment = deploy(
        _create_loader(spark, options),
        Report(spark, options.report),
        options.as_of,
        options.days,
    )
    return _summarize(deployment.load) and deployment.report_error is None


def _check(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Show source file and store row counts for recent days. Fails only if a table is missing."""
    store = Store(spark, options.store)
    expected = build_chain_days(
        options.chains, days_before(options.as_of, options.days)
    )
    _show(
        check_source(_source(spark, options).listing(expected), expected).orderBy(
            "date", "chain_id"
        ),
        len(expected),
    )
    _show(store.row_counts())
    store.require()
    _show(
        get_load_status(*map(store.read, TABLES), expected).orderBy("date", "chain_id"),
        len(expected),
    )
    return True


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Quarantine recent swaps whose request can't be parsed."""
    swaps_df = _source(spark, options).read(
        options.chains, days_before(options.as_of, options.days)
    )
    for (date, chain), count in (
        Quarantine(spark, options.quarantine).screen(swaps_df).items()
    ):
        print(f"{date} {chain}: {count} bad requests")
    return True


def _sql(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run Spark SQL over the store's tables."""
    Store(spark, options.store).register_views()
    return _output(spark.sql(options.statement), options)


def _catalog(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Register the store's tables in the session catalog so that other SQL sessions can query them."""
    if options.remove:
        unregister_tables(spark, options.namespace)
    else:
        register_tables(spark, options.store, options.namespace)
    return True


def _query(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a predefined query over the store and the source, or over a dataset directory."""
    query = get_all_queries()[options.name]
    if options.folder:
        dataset, inferred_args = options.folder, {}
    elif options.store and options.source and options.chains:
        dataset = LiveDataset(
            _create_loader(spark, options),
            options.between and days_between(*options.between),
        )
        # Hold out the last complete week for model evaluation.
        trained_until = options.as_of - dt.timedelta(days=HORIZON_DAYS + 1)
        date_args = {
            "as_of": options.as_of,
            "days": options.days,
            "trained_until": trained_until,
            "date": None,
        }
        inferred_args = {
            name: value
            for name, value in date_args.items()
            if name in get_query_defaults(query)
        }
    else:
        raise ValueError(
            "a query needs either --folder, or --store, --source and --chains"
        )
    overrides = dict(
        _parse_argument(assignment, get_query_defaults(query))
        for assignment in options.set
    )
    return _output(query(spark, dataset, **{**inferred_args, **overrides}), options)


def _parse_argument(
    assignment: str, defaults: Mapping[str, object]
) -> tuple[str, object]:
    """Parse NAME=VALUE into a query keyword argument, inferring the type from its default."""
    name, _, text = assignment.partition("=")
    if name not in defaults:
        raise ValueError(
            f"the query has no argument {name!r}, only these: {', '.join(defaults) or 'none'}"
        )
    if name == "date" or isinstance(defaults[name], dt.date):
        return name, None if text == ALL_TIME else dt.date.fromisoformat(text)
    return name, {int: int, tuple: _parse_comma_list}.get(type(defaults[name]), str)(
        text
    )


def _describe_queries() -> str:
    lines = []
    for name, query in get_all_queries().items():
        lines += [
            " ".join(
                [name, *(f"[{argument}]" for argument in get_query_defaults(query))]
            ),
            f"    {query.__doc__}",
        ]
    return "\n".join(lines)


def _source(spark: SparkSession, options: argparse.Namespace) -> SwapTree:
    if options.source_format == "ndjson":
        return JsonTree(spark, options.source)
    return ParquetTree(spark, options.source, dict(options.source_types))


def _create_loader(spark: SparkSession, options: argparse.Namespace) -> Loader:
    return Loader(
        _source(spark, options),
        Store(spark, options.store),
        options.chains,
        options.excluded_tokens,
    )


def _create_stream_job(
    spark: SparkSession, options: argparse.Namespace, job_name: str
) -> MicroBatchJob:
    swap_filter = SwapFilter(options.chains, options.excluded_tokens)
    store = Store(spark, options.store)
    if job_name == "ingest":
        return IncrementalIngest(spark, options.state, store, swap_filter)
    if job_name == "new-venues":
        # Snapshot the totals table, because loads overwrite its files while the stream is running.
        return NewVenueAlerts(
            spark, options.state, swap_filter, materialize(store.read(TOTALS))
        )
    if job_name == "venue-windows":
        return SlidingVenueUsage(spark, options.state, swap_filter)
    return (OrderSessions if job_name == "order-sessions" else SwapDeduplication)(
        spark, options.state
    )


def _summarize(result: LoadResult) -> bool:
    for attempt in result.attempts:
        print(
            f"{attempt.run_date} {attempt.chain_id}: {attempt.status}, {attempt.records_processed} records"
        )
    print(f"Total records processed: {result.records_processed}")
    return not result.failures


def _show(df: DataFrame, limit: int = _MAX_DISPLAY_ROWS) -> None:
    df.show(limit, truncate=False)


def _output(df: DataFrame, options: argparse.Namespace) -> bool:
    if options.csv:
        write_csv(df, options.csv)
    elif options.json:
        write_json_records(df, options.json)
    else:
        _show(df)
    return True


class _ArgumentFileParser(argparse.ArgumentParser):
    """Argument parser that splits option files using shell syntax, including # comments."""

    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def _build_parser() -> argparse.ArgumentParser:
    parser = _ArgumentFileParser(
        prog="routelens", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *required_options: str
    ) -> argparse.ArgumentParser:
        """Add a subcommand that accepts all deployment options, so that commands can share one option file."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        add = subparser.add_argument
        add(
            "--store",
            required="store" in required_options,
            help="folder of the rollup tables and the run log",
        )
        add(
            "--source",
            required="source" in required_options,
            help="root of the chain=/date=/hour= tree",
        )
        add("--source-format", choices=["parquet", "ndjson"], default="parquet")
        add(
            "--source-types",
            type=_parse_field_types,
            action="append",
            default=[],
            help=_parse_field_types.__doc__,
        )
        add(
            "--report",
            required="report" in required_options,
            help="folder of the published report",
        )
        add(
            "--chains",
            required="chains" in required_options,
            type=_parse_comma_list,
            help="comma-separated chain ids",
        )
        add(
            "--excluded-tokens",
            type=_parse_comma_list,
            default=[],
            help="comma-separated token addresses",
        )
        add(
            "--as-of",
            type=dt.date.fromisoformat,
            default=utc_now().date(),
            help="today's UTC date",
        )
        add(
            "--days",
            type=int,
            default=INITIAL_DAYS,
            help="how many days count as the last days",
        )
        return subparser

    load_options = ("store", "source", "chains")
    init = add_command("init", _init, "store")
    init.add_argument(
        "--history", help="dataset folder with the stored tables and run log"
    )
    init.add_argument(
        "--counted-through",
        type=dt.date.fromisoformat,
        help="last day that its totals include",
    )
    add_command("load", _load, *load_options).add_argument(
        "--mode", choices=MODES, default="init"
    )
    backfill = add_command("backfill", _backfill, *load_options)
    backfill.add_argument("first", type=dt.date.fromisoformat)
    backfill.add_argument("last", type=dt.date.fromisoformat)
    add_command("onboard", _onboard, *load_options).add_argument("new_chain")
    add_command("catch-up", _catch_up, *load_options)
    add_command("retry", _retry, *load_options).add_argument(
        "day", type=dt.date.fromisoformat
    )
    restate = add_command("restate", _restate, *load_options)
    restate.add_argument(
        "--earlier-tokens",
        type=_parse_comma_list,
        default=[],
        help="those excluded when it was loaded",
    )
    ingest = add_command("ingest", _ingest, *load_options)
    watch = add_command("watch", _watch, *load_options)
    watch.add_argument("subject", choices=_STREAM_JOB_NAMES)
    compact = add_command("compact", _compact, "store", "chains")
    compact.add_argument("subject", choices=["ingest", *_STREAM_JOB_NAMES])
    for stream_parser in (ingest, watch, compact):
        stream_parser.add_argument(
            "--state",
            required=True,
            help="folder for this stream's progress and tables",
        )
    for stream_parser in (ingest, watch):
        stream_parser.add_argument(
            "--interval",
            help="keep running and look for files this often, such as '5 minutes'",
        )
        stream_parser.add_argument("--max-files", type=int, help="most files per batch")
    add_command("rebuild-totals", _rebuild_totals, "store")
    report = add_command("report", _report, "store", "report", "chains")
    report.add_argument(
        "--date", type=dt.date.fromisoformat, help="select this date instead of all"
    )
    report.add_argument(
        "--by-date", action="store_true", help="publish a view for each date instead"
    )
    catalog = add_command("catalog", _catalog, "store")
    catalog.add_argument("namespace")
    catalog.add_argument(
        "--remove",
        action="store_true",
        help="take the names away again; the data stays",
    )
    add_command("deploy", _deploy, "report", *load_options)
    add_command("check", _check, *load_options)
    add_command("quarantine", _quarantine, "source", "chains").add_argument(
        "quarantine", help="folder of the table"
    )

    sql = add_command("sql", _sql, "store")
    sql.add_argument("statement")
    query = add_command("query", _query)
    query.formatter_class, query.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _describe_queries(),
    )
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument(
        "--folder", help="read this dataset folder instead of the store and the source"
    )
    query.add_argument(
        "--between",
        nargs=2,
        type=dt.date.fromisoformat,
        help="read only these days of the source",
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="ARGUMENT=VALUE",
        help="change a default",
    )
    for subparser in (sql, query):
        output = subparser.add_mutually_exclusive_group()
        output.add_argument(
            "--csv",
            metavar="FOLDER",
            help="export the whole result instead of showing its first rows",
        )
        output.add_argument(
            "--json", metavar="FOLDER", help="the same, as JSON records"
        )
    return parser


def _parse_field_types(text: str) -> tuple[dt.date, dict[str, str]]:
    """[FIRST_DATE:]FIELD=TYPE,... for non-string Parquet fields; repeat it for each schema change"""
    start_date, _, assignments = text.rpartition(":")
    field_types = dict(
        assignment.split("=") for assignment in _parse_comma_list(assignments)
    )
    return dt.date.fromisoformat(start_date) if start_date else dt.date.min, field_types


def _parse_comma_list(text: str) -> list[str]:
    return [item for item in text.split(",") if item]
