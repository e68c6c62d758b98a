"""Loads, recommendations and reports for a web shop's logs and ratings."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartloom.plans import (
    appends,
    dashboards,
    feeds,
    merges,
    pair_counts,
    partner_lists,
    purge,
    retention,
)
from cartloom.plans.input_files import write_input_files
from cartloom.plans.loads import BOOTSTRAP, DAILY, InputFiles, Loader
from cartloom.queries import QUERIES
from cartloom.recommend.similarity import DEFAULT_THRESHOLDS, Thresholds
from cartloom.session import build_session
from cartloom.sources import action_log, files, ratings
from cartloom.sources.shop import Shop
from cartloom.storage.catalog import Catalog
from cartloom.storage.database import Database
from cartloom.storage.scratch import temporary_results
from cartloom.storage.table import Target
from cartloom.storage.warehouse import Warehouse
from cartloom.streaming import carts, events, live_ratings, sessions, windows
from cartloom.streaming.output import StreamOutput, wait_for

LOG_FEEDS = {"access-log": feeds.ACCESS_LOG, "action-log": feeds.ACTION_LOG}
FEEDS = {
    **LOG_FEEDS,
    "ratings": feeds.RATINGS,
    "users": feeds.USERS,
    "items": feeds.ITEMS,
}
MERGES = {"ratings": merges.RATINGS, "users": merges.USERS, "items": merges.ITEMS}
STREAMS = {
    "events": (files.stream_lines, events.ingest),
    "recommendations": (files.stream_lines, events.recommend),
    "distinct-lines": (files.stream_lines, events.drop_copies),
    "weighted-ratings": (files.stream_lines, live_ratings.keep_weighted_ratings),
    "item-averages": (files.stream_lines, live_ratings.keep_item_averages),
    "server-errors": (files.stream_lines, windows.watch_server_errors),
    "popular-items": (action_log.stream_files, windows.rank_popular_items),
    "sessions": (action_log.stream_files, sessions.keep_sessions),
    "carts": (action_log.stream_files, carts.match_carts),
}

_DAILY_FOLDERS_HELP = "a folder with subfolders named file_date=yyyy-MM-dd"


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, on the given session or on one that ``spark-submit`` configures."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    options = _build_parser().parse_args(arguments)
    spark = spark or build_session()
    with temporary_results(spark):
        options.run(spark, options)


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute recommendations from input files and replace the loaded tables."""
    inputs = InputFiles(
        options.log,
        options.ratings,
        options.users,
        options.items,
        LOG_FEEDS[options.log_format],
    )
    thresholds = Thresholds(options.min_score, options.min_pairs)
    job = Loader(
        spark,
        inputs,
        _get_target(spark, options),
        _get_warehouse(spark, options),
        thresholds,
    )
    if options.branch:
        job.run(options.branch)
    else:
        job.scheduled(options.retries, options.retry_delay)


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace one typed table with the good rows of some files, and quarantine the others."""
    feed = FEEDS[options.kind]
    feed.ingest(feed.read(spark, options.location), _get_warehouse(spark, options))


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge daily files into the current ratings, users or items, which start from the loaded table."""
    current = MERGES[options.kind]
    warehouse = _get_warehouse(spark, options)
    if warehouse.exists(current.feed.table):
        current.start(warehouse.read(current.feed.table), warehouse)
    current.merge(
        current.feed.read(spark, options.folder), warehouse
    ).changes().groupBy("change_type").count().show()


def append_log(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add daily raw log files to the log table that is organized by event day."""
    lines = files.read_named_lines(spark, options.folder)
    warehouse = _get_warehouse(spark, options)
    appends.append_log_files(lines, warehouse)
    if options.as_ratings:
        appends.initialize_ratings(warehouse.read(feeds.RATINGS.table), warehouse)
        appends.append_log_ratings(lines, warehouse)


def refresh_pairs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the stored counts of co-rated pairs up to date with daily rating files."""
    warehouse = _get_warehouse(spark, options)
    pair_counts.start(ratings.read_files(spark, options.ratings), warehouse)
    delivered = ratings.parse_valid_ratings(
        files.read_named_lines(spark, options.folder)
    )
    _save_or_show(pair_counts.refresh(delivered, warehouse), options)


def refresh_lists(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring the stored partner lists up to date with daily raw log files."""
    lines = files.read_named_lines(spark, options.folder)
    rated = ratings.read_files(spark, options.ratings)
    _save_or_show(
        partner_lists.refresh_partner_lists(
            lines, rated, _get_warehouse(spark, options)
        ),
        options,
    )


def expire_log(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move old days of the log table that append-log keeps into a summary per user, item and action."""
    retention.expire_events(_get_warehouse(spark, options), options.before)


def purge_dormant(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete dormant accounts from the five loaded tables, and rebuild the recommendations without them."""
    _save_or_show(
        purge.purge_dormant(_get_warehouse(spark, options), options.active_from),
        options,
    )


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current as daily files arrive."""
    source, job = STREAMS[options.job]
    limits = {"maxFilesPerTrigger": options.max_files} if options.max_files else None
    wait_for(
        job(
            source(spark, options.folder, limits),
            StreamOutput(_get_warehouse(spark, options), options.interval),
        )
    )


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    function = QUERIES[options.name]
    stores = "out_dir" in inspect.signature(function).parameters
    _save_or_show(
        function(
            spark, options.data, **({"out_dir": options.warehouse} if stores else {})
        ),
        options,
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL over all stored tables; SHOW VIEWS lists them."""
    views = dashboards.register_views(_get_warehouse(spark, options))
    if options.jdbc or options.catalog:
        views += dashboards.register_views(_get_target(spark, options))
    if not views:
        raise LookupError("No table is stored yet.")
    _save_or_show(spark.sql(options.statement), options)


def export_inputs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the shop's Parquet tables as input files for the loads."""
    write_input_files(Shop(spark, options.data), options.folder)


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse)


def _get_target(spark: SparkSession, options: argparse.Namespace) -> Target:
    if options.jdbc:
        return Database.from_settings(spark)
    return (
        Catalog(spark, options.catalog)
        if options.catalog
        else _get_warehouse(spark, options)
    )


def _save_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        rows.write.parquet(options.save)
    else:
        rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    stored, published, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    stored.add_argument(
        "--warehouse",
        required=True,
        help="the folder of the Parquet tables and quarantines",
    )
    elsewhere = published.add_mutually_exclusive_group()
    elsewhere.add_argument(
        "--jdbc",
        action="store_true",
        help="keep the five tables in spark.cartloom.jdbc.url",
    )
    elsewhere.add_argument(
        "--catalog",
        metavar="DATABASE",
        help="keep the five tables in the Spark catalog",
    )
    shown.add_argument(
        "--save",
        metavar="NEW_FOLDER",
        help="write all rows as Parquet instead of showing the first",
    )

    parser = argparse.ArgumentParser(prog="cartloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run, *parents: argparse.ArgumentParser, **layout
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__, **layout
        )
        added.set_defaults(run=run)
        return added

    added = command(load, stored, published)
    for name in ("log", "ratings", "users", "items"):
        added.add_argument(
            f"--{name}",
            required=name in ("log", "ratings"),
            help="a file, a folder or a glob",
        )
    added.add_argument("--log-format", choices=LOG_FEEDS, default="access-log")
    added.add_argument(
        "--branch",
        choices=(BOOTSTRAP, DAILY),
        help="run this load, without retries, even if not due",
    )
    added.add_argument("--min-score", type=float, default=DEFAULT_THRESHOLDS.min_score)
    added.add_argument("--min-pairs", type=int, default=DEFAULT_THRESHOLDS.min_pairs)
    added.add_argument("--retries", type=int, default=1)
    added.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")

    added = command(ingest, stored)
    added.add_argument("kind", choices=FEEDS)
    added.add_argument("location", help="a file, a folder or a glob")

    added = command(merge, stored)
    added.add_argument("kind", choices=MERGES)
    added.add_argument("folder", help=_DAILY_FOLDERS_HELP)

    added = command(append_log, stored)
    added.add_argument("folder", help=_DAILY_FOLDERS_HELP)
    added.add_argument(
        "--as-ratings",
        action="store_true",
        help="also add the events' preferences as ratings",
    )

    for run in (refresh_pairs, refresh_lists):
        added = command(run, stored, shown)
        added.add_argument("folder", help=_DAILY_FOLDERS_HELP)
        added.add_argument("--ratings", required=True, help="the full rating file")

    a_day = {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    command(expire_log, stored).add_argument(
        "--before", help="the first day that stays", **a_day
    )
    command(purge_dormant, stored, shown).add_argument(
        "--active-from", help="accounts idle since then go", **a_day
    )

    added = command(stream, stored)
    added.add_argument("job", choices=STREAMS)
    added.add_argument("folder", help=_DAILY_FOLDERS_HELP)
    added.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )
    added.add_argument("--max-files", type=int, help="the most files in one batch")

    listing = "\n".join(
        f"  {name}: {function.__doc__}" for name, function in QUERIES.items()
    )
    added = command(
        query,
        shown,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    added.add_argument("name", choices=QUERIES, metavar="NAME")
    added.add_argument(
        "--data", required=True, help="the folder of the shop's Parquet tables"
    )
    added.add_argument(
        "--warehouse", help="where a query that stores tables or models keeps them"
    )

    command(sql, stored, published, shown).add_argument("statement")

    added = command(export_inputs)
    added.add_argument("folder", help="a new folder for the files")
    added.add_argument("--data", required=True, help="the folder of the Parquet tables")
    return parser
