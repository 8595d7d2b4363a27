"""Command-line interface with one subcommand per job, for use with cron or any other scheduler."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockhouse.functions.run_keys import INITIAL_CURSOR
from stockhouse.functions.times import parse_utc
from stockhouse.jobs import database_loads, database_sync, history_upkeep, stock_upkeep
from stockhouse.jobs.deliveries import Delivery, load_or_notify, scan_deliveries
from stockhouse.jobs.failures import report_failure
from stockhouse.jobs.low_stock import check_low_stock, send_shortage_digests
from stockhouse.jobs.reconciliation import send_digest
from stockhouse.jobs.refresh import JOBS, Refresh
from stockhouse.jobs.search_sync import sync_search_index
from stockhouse.jobs.user_history import load_user_history
from stockhouse.plans.catalog import all_queries
from stockhouse.schemas import LOW_STOCK_THRESHOLD, TABLES
from stockhouse.search import keywords, semantic
from stockhouse.search.texts import build_term_index, product_texts
from stockhouse.session import build_session
from stockhouse.sources.csv_files import read_records
from stockhouse.sources.database import Database
from stockhouse.sources.feeds import FEEDS, LOAD, PRODUCT_FEED
from stockhouse.sources.outbox import Outbox, webhook_sender
from stockhouse.sources.warehouse import Warehouse
from stockhouse.streaming.backfill import NUM_MICRO_BATCHES
from stockhouse.streaming.catalog import STREAMS
from stockhouse.streaming.count_checks import flush_pending_counts
from stockhouse.streaming.feed_watch import (
    Load,
    follow_landing,
    poll_feed,
    replay_archive,
    watch_feed,
)
from stockhouse.streaming.profiles import poll_uploads
from stockhouse.streaming.runner import run_with_restarts

UPKEEP_JOBS = {
    "repair-products": history_upkeep.repair_products,
    "remap-keys": stock_upkeep.remap_dropped_keys,
    "rebuild-products": history_upkeep.rebuild_products,
    "backfill-users": history_upkeep.backfill_users,
    "compact-users": history_upkeep.compact_users,
    "rebuild-fact": stock_upkeep.rebuild_fact,
    "merge-changes": stock_upkeep.merge_changes,
    "repoint-keys": stock_upkeep.repoint_keys,
    "index-terms": build_term_index,
}

Options = argparse.Namespace
Job = Callable[[Warehouse, Options], dict | None]
AddJob = Callable[[str, Job], argparse.ArgumentParser]

_CSV_HELP = "a CSV file, or a folder of them"
_DATABASE_HELP = "work on the tables of the configured database; the warehouse keeps only reports and messages"
_EVERY_HELP = "such as '1 minute'; without it, handle what is there and stop"


def _make_loader(warehouse: Warehouse, options: Options) -> Load:
    if options.in_database:
        return partial(
            database_loads.publish_delivery,
            Database.from_session(warehouse.spark),
            warehouse,
        )
    return partial(load_or_notify, warehouse)


def _load_target_kwargs(warehouse: Warehouse, options: Options) -> dict:
    return {
        "load": _make_loader(warehouse, options),
        "purpose": "database" if options.in_database else "warehouse",
    }


def _run_stream(
    warehouse: Warehouse,
    options: Options,
    start: Callable[..., StreamingQuery],
    *arguments,
    **kwargs,
) -> None:
    """Run a streaming query once or, given a trigger interval, indefinitely with restarts on storage errors."""
    start = partial(start, warehouse, *arguments, every=options.every, **kwargs)
    if options.every:
        run_with_restarts(warehouse.spark, start)
    else:
        start().awaitTermination()


def _load(warehouse: Warehouse, options: Options) -> dict:
    """Load one CSV delivery into its staging and history tables."""
    delivery = Delivery.at(warehouse.spark, FEEDS[options.feed], options.path)
    report = _make_loader(warehouse, options)(delivery, clock=options.clock)
    return report | {"ok": report["verdict"] == LOAD}


def _watch_feed(warehouse: Warehouse, options: Options) -> dict | None:
    """Load a feed file whenever it is overwritten."""
    feed = FEEDS[options.feed]
    if options.every:
        return _run_stream(
            warehouse,
            options,
            watch_feed,
            feed,
            options.path,
            **_load_target_kwargs(warehouse, options),
        )
    return poll_feed(warehouse, feed, options.path, _make_loader(warehouse, options))


def _follow_deliveries(warehouse: Warehouse, options: Options) -> None:
    """Load each delivery that arrives in a landing directory."""
    _run_stream(
        warehouse,
        options,
        follow_landing,
        FEEDS[options.feed],
        options.landing,
        **_load_target_kwargs(warehouse, options),
    )


def _replay_deliveries(warehouse: Warehouse, options: Options) -> None:
    """Replay a feed's unprocessed deliveries from the archive."""
    replay_archive(warehouse, FEEDS[options.feed])


def _poll_users(warehouse: Warehouse, options: Options) -> dict:
    """Merge profile uploads newer than the stored cursor into the user history."""
    return poll_uploads(warehouse, options.first_cursor)


def _load_users(warehouse: Warehouse, options: Options) -> dict:
    """Merge a time range of profile uploads into the user history."""
    return load_user_history(warehouse, options.start_after, options.end_at)


def _sync_search(warehouse: Warehouse, options: Options) -> dict:
    """Sync the search index table."""
    return sync_search_index(
        warehouse, options.clock, set_conflicts_aside=options.set_conflicts_aside
    )


def _embed(warehouse: Warehouse, options: Options) -> dict:
    """Compute semantic search embeddings for new and changed products."""
    encoder = semantic.CatalogueEncoder.train(warehouse, options.model)
    texts = product_texts(warehouse.read("dim_products_history"))
    return semantic.refresh_embeddings(
        warehouse, texts, encoder, f"embed/{options.clock.isoformat()}"
    )


def _search(warehouse: Warehouse, options: Options) -> dict:
    """Find products by keyword, fuzzy or semantic search. Run embed before using semantic search."""
    if options.by == "meaning":
        encoder = semantic.CatalogueEncoder.train(warehouse, options.model)
        hits = semantic.semantic_search(
            warehouse.read("product_embeddings"),
            encoder,
            options.searches,
            options.hits,
        )
    else:
        search = (
            keywords.keyword_search if options.by == "words" else keywords.fuzzy_search
        )
        hits = search(
            product_texts(warehouse.read("dim_products_history")),
            options.searches,
            options.hits,
        )
    return {
        "hits": [hit.asDict() for hit in hits.orderBy("search", "position").collect()]
    }


def _check_stock(warehouse: Warehouse, options: Options) -> dict:
    """Queue and record low-stock alerts."""
    if options.in_database:
        database = Database.from_session(warehouse.spark)
        return database_sync.check_database_stock(
            database, warehouse, options.clock, options.threshold
        )
    check = send_shortage_digests if options.digest else check_low_stock
    return {
        "shortages_reported": check(warehouse, options.clock, options.threshold).count()
    }


def _reconcile(warehouse: Warehouse, options: Options) -> dict:
    """Queue the daily reconciliation digest."""
    counts = (
        send_digest(warehouse, options.clock)
        .select("total_count", "match_count", "error_count")
        .first()
    )
    return counts.asDict() if counts else {"error_count": 0}


def _refresh(warehouse: Warehouse, options: Options) -> dict:
    """Run all or selected loads and checks in dependency order."""
    refresh = Refresh(
        warehouse, options.clock, options.products, options.inventory, options.profiles
    )
    statuses = refresh.run(options.only)
    refresh.account().show(truncate=False)
    return statuses | {"ok": "FAILURE" not in statuses.values()}


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Stream Parquet files as they arrive in LANDING/TABLE."""
    _run_stream(
        warehouse,
        options,
        STREAMS[options.name].follow,
        options.landing,
        max_files=options.max_files,
    )


def _backfill(warehouse: Warehouse, options: Options) -> None:
    """Backfill a stream from the historical rows in PAST/TABLE.parquet before it processes new data."""
    STREAMS[options.name].backfill(warehouse, options.past, options.increments)


def _settle_counts(warehouse: Warehouse, options: Options) -> dict:
    """Flush pending stock counts after the change log has ended."""
    return flush_pending_counts(warehouse)


def _run_nightly_upkeep(warehouse: Warehouse, options: Options) -> dict:
    """Compact the change log before a cutoff, update the fact table and repoint its foreign keys."""
    return stock_upkeep.run_nightly_upkeep(
        warehouse, options.before, f"nightly/{options.clock.isoformat()}"
    )


def _run_upkeep(warehouse: Warehouse, options: Options) -> None:
    """Repair, rebuild or compact a stored table."""
    UPKEEP_JOBS[options.name](warehouse, f"{options.name}/{options.clock.isoformat()}")


def _expire_products(warehouse: Warehouse, options: Options) -> None:
    """Expire the current versions of products that appear in none of the given CSV files."""
    deliveries = scan_deliveries(
        warehouse, PRODUCT_FEED, options.path, f"expire/{options.clock.isoformat()}"
    )
    history_upkeep.expire_unlisted(warehouse, deliveries, options.clock)


def _compact_log(warehouse: Warehouse, options: Options) -> None:
    """Compact the change log before a cutoff."""
    stock_upkeep.compact_log(
        warehouse, options.before, f"compact-log/{options.clock.isoformat()}"
    )


def _compact_table(warehouse: Warehouse, options: Options) -> dict:
    """Compact a table's small files and list its unused directories."""
    table = warehouse.table(options.table)
    return table.compact(f"tidy/{options.clock.isoformat()}") | {
        "unused_folders": table.unused_folders()
    }


def _send_notifications(warehouse: Warehouse, options: Options) -> dict:
    """Post the pending notifications to a webhook."""
    return Outbox(warehouse).deliver(
        webhook_sender(options.url, os.environ[options.token_variable])
    )


def _fetch_table(warehouse: Warehouse, options: Options) -> dict:
    """Load a table from the configured database, either in full or incrementally from a stored cursor."""
    database = Database.from_session(warehouse.spark)
    table = warehouse.table(options.table)
    if options.cursor:
        return database_sync.fetch_new_rows(
            database, options.table, table, options.cursor
        )
    df = database_sync.as_declared(
        database.scan(options.table, options.split_by), options.table
    )
    return table.rewrite(df, f"fetch/{options.clock.isoformat()}")


def _publish(warehouse: Warehouse, options: Options) -> dict:
    """Upsert a stored table into the configured database, or append the rows written by one run."""
    database = Database.from_session(warehouse.spark)
    table = warehouse.table(options.table)
    if options.run:
        return database.append_once(
            table.written(options.run).select(*table.schema.names),
            options.table,
            options.run,
        )
    return database.upsert(table.read(), options.table, options.key)


def _publish_users(warehouse: Warehouse, options: Options) -> dict:
    """Merge a time range of profile uploads into the configured database's user history."""
    database = Database.from_session(warehouse.spark)
    bounds = map(parse_utc, (options.start_after, options.end_at))
    return database_sync.write_back_user_history(
        database, "dim_user_history", warehouse.read("stg_userprofile"), *bounds
    )


def _publish_products(warehouse: Warehouse, options: Options) -> dict:
    """Upsert product deliveries into the configured database's staging table."""
    database = Database.from_session(warehouse.spark)
    records = read_records(warehouse.spark, options.path)
    report = database_loads.upsert_deliveries(
        database, PRODUCT_FEED.staging, PRODUCT_FEED, records
    )
    return report | {"ok": not report["skipped_deliveries"]}


def _export(warehouse: Warehouse, options: Options) -> None:
    """Export a stored table to a new directory of plain Parquet files."""
    warehouse.read(options.table).write.parquet(options.output)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a directory of tables without modifying them."""
    result = all_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _add_load_commands(job: AddJob) -> None:
    load = job("load", _load)
    watch = job("watch", _watch_feed)
    follow = job("follow", _follow_deliveries)
    for command in (load, watch, follow, job("replay", _replay_deliveries)):
        command.add_argument("feed", choices=FEEDS)
    for command in (load, watch, job("publish-products", _publish_products)):
        command.add_argument("path", help=_CSV_HELP)
    for command in (load, watch, follow):
        command.add_argument("--in-database", action="store_true", help=_DATABASE_HELP)
    follow.add_argument(
        "landing", help="a folder in which each delivery has a name of its own"
    )
    for command in (watch, follow):
        command.add_argument("--every", metavar="INTERVAL", help=_EVERY_HELP)

    for user_command in (
        job("load-users", _load_users),
        job("publish-users", _publish_users),
    ):
        user_command.add_argument(
            "start_after", help="exclusive, such as 2024-01-10T07:00:00+07:00"
        )
        user_command.add_argument("end_at", help="inclusive")

    poll = job("poll-users", _poll_users)
    poll.add_argument(
        "--first-cursor",
        type=parse_utc,
        default=INITIAL_CURSOR,
        help="used until one is stored",
    )

    refresh = job("refresh", _refresh)
    refresh.add_argument("--products", metavar="PATH")
    refresh.add_argument("--inventory", metavar="PATH")
    refresh.add_argument("--profiles", nargs=2, metavar=("START_AFTER", "END_AT"))
    refresh.add_argument("--only", nargs="+", choices=JOBS, default=JOBS)


def _add_search_commands(job: AddJob) -> None:
    sync = job("sync-search", _sync_search)
    sync.add_argument(
        "--set-conflicts-aside",
        action="store_true",
        help="skip products with several current versions",
    )

    embed = job("embed", _embed)
    search = job("search", _search)
    for command in (embed, search):
        command.add_argument(
            "--model",
            default="catalogue",
            help="names the word vectors; a new name learns them anew",
        )
    search.add_argument("searches", nargs="+", metavar="TEXT")
    search.add_argument(
        "--by", choices=["words", "spelling", "meaning"], default="words"
    )
    search.add_argument(
        "--hits",
        type=int,
        default=keywords.MAX_HITS,
        help="the most products per search",
    )


def _add_check_commands(job: AddJob) -> None:
    check = job("check-stock", _check_stock)
    check.add_argument("--threshold", type=int, default=LOW_STOCK_THRESHOLD)
    mode_group = check.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--digest",
        action="store_true",
        help="one message per warehouse, not per product",
    )
    mode_group.add_argument("--in-database", action="store_true", help=_DATABASE_HELP)

    job("reconcile", _reconcile)


def _add_stream_commands(job: AddJob) -> None:
    stream = job("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("landing")
    stream.add_argument("--every", metavar="INTERVAL", help=_EVERY_HELP)
    stream.add_argument(
        "--max-files", type=int, help="the most files of a table in one increment"
    )

    backfill = job("backfill", _backfill)
    backfill.add_argument("name", choices=STREAMS)
    backfill.add_argument("past")
    backfill.add_argument("--increments", type=int, default=NUM_MICRO_BATCHES)

    job("settle-counts", _settle_counts)


def _add_upkeep_commands(job: AddJob) -> None:
    job("upkeep", _run_upkeep).add_argument("name", choices=UPKEEP_JOBS)
    job("expire", _expire_products).add_argument("path", help=_CSV_HELP)
    job("compact-log", _compact_log).add_argument("before", type=parse_utc)
    job("nightly", _run_nightly_upkeep).add_argument("before", type=parse_utc)
    job("tidy", _compact_table).add_argument("table", choices=TABLES, metavar="TABLE")


def _add_transfer_commands(job: AddJob) -> None:
    send = job("send", _send_notifications)
    send.add_argument("url")
    send.add_argument(
        "--token-variable",
        required=True,
        help="the environment variable with the bearer token",
    )

    fetch = job("fetch", _fetch_table)
    publish = job("publish", _publish)
    export = job("export", _export)
    for command in (fetch, publish, export):
        command.add_argument("table", choices=TABLES, metavar="TABLE")
    read_group, write_group = (
        command.add_mutually_exclusive_group(required=True)
        for command in (fetch, publish)
    )
    read_group.add_argument(
        "--split-by",
        help="replace the stored table, dividing the reading by this column",
    )
    read_group.add_argument(
        "--cursor", help="append the rows in which this time is past the last fetch's"
    )
    write_group.add_argument(
        "--key", nargs="+", help="upsert by these columns, which identify a row"
    )
    write_group.add_argument(
        "--run",
        help="append the rows of this run key once, such as low_stock/2024-02-01T00:00:00",
    )
    export.add_argument("output")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    now = datetime.now(UTC).isoformat()

    def add_job(name: str, handler: Job) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument(
            "--warehouse", required=True, help="the folder of the stored tables"
        )
        command.add_argument(
            "--source", help="a folder of NAME.parquet tables to start from; only read"
        )
        command.add_argument(
            "--recipient",
            default=Warehouse.recipient,
            help="who gets the notifications",
        )
        command.add_argument(
            "--clock",
            type=parse_utc,
            default=now,
            help="the run's time; repeat it to resume a run",
        )
        command.set_defaults(job=handler)
        return command

    for add_commands in (
        _add_load_commands,
        _add_search_commands,
        _add_check_commands,
        _add_stream_commands,
        _add_upkeep_commands,
        _add_transfer_commands,
    ):
        add_commands(add_job)

    query = subparsers.add_parser(
        "query", help=_query.__doc__, description=_query.__doc__
    )
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new folder for the result; without it, show the first rows"
    )
    return parser


def _run_job(spark: SparkSession, options: Options) -> dict:
    """Run the job and return its report. On error, queue a failure notification and re-raise."""
    warehouse = Warehouse(spark, options.warehouse, options.source, options.recipient)
    try:
        report = options.job(warehouse, options)
    except Exception as error:
        report_failure(warehouse, options.command, options.clock, error)
        raise
    return {"clock": options.clock.isoformat(), "ok": True, **(report or {})}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and print its report as JSON. Return 1 if the report's ``ok`` is false, otherwise 0."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stockhouse").setLevel(logging.INFO)
    spark = spark or build_session()
    if options.command == "query":
        _query(spark, options)
        return 0
    report = _run_job(spark, options)
    print(json.dumps(report, ensure_ascii=False))
    return 0 if report["ok"] else 1
