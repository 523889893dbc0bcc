"""Load credit-card statements into a warehouse and report on them."""

import argparse
import json
import logging
import time
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from cardmart.audits.constraints import require_sound
from cardmart.audits.validation import validate_load
from cardmart.catalog import all_queries
from cardmart.errors import LoadError
from cardmart.operators.charges import dedup_across_statements, uppercase_merchants
from cardmart.plans import load, reporting
from cardmart.plans.database import load_database, publish_star
from cardmart.plans.repair import merge_duplicate_members
from cardmart.plans.run_log import read_runs
from cardmart.session import get_session
from cardmart.sources.database import SCHEMA, Database
from cardmart.sources.statements import read_statements
from cardmart.sources.store import Store
from cardmart.sources.tables import read_star
from cardmart.sources.warehouse import (
    read_load_validation,
    open_warehouse,
    register_views,
)
from cardmart.streaming.loads import load_statement_files, summarize_loaded_files

MAX_DISPLAY_ROWS = 40

log = logging.getLogger("cardmart")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.run(args)
    except (LoadError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(args.rows, truncate=False)
    return 0


def _load(args: argparse.Namespace) -> DataFrame:
    """Overwrite a warehouse with a full load from a directory of statement files."""
    load.load_warehouse(
        get_session(), args.source, args.warehouse, args.strict, args.rules
    )
    return _sort_by_section(read_load_validation(_open_published_store(args)))


def _append(args: argparse.Namespace) -> DataFrame:
    """Incrementally load statement files that are not yet in the warehouse."""
    appended = load.append_files(args.source, _open_store(args.warehouse))
    _open_published_store(args)
    return appended.groupBy("source_file").count().orderBy("source_file")


def _repair(args: argparse.Namespace) -> DataFrame:
    """Merge duplicate dimension members in a warehouse."""
    store = _open_store(args.warehouse)
    remapped = merge_duplicate_members(open_warehouse(store), store)
    _open_published_store(args)
    return remapped


def _validate(args: argparse.Namespace) -> None:
    """Show a warehouse's control totals and fail on key or column constraint violations."""
    star = read_star(get_session(), args.warehouse)
    _sort_by_section(validate_load(star)).show(args.rows, truncate=False)
    require_sound(star)


def _write_reports(args: argparse.Namespace) -> DataFrame:
    """Write the fifteen standard reports."""
    star = read_star(get_session(), args.warehouse)
    return reporting.run_reports(star, args.output).orderBy("report_no")


def _export(args: argparse.Namespace) -> DataFrame:
    """Export a warehouse as one denormalized table, partitioned by purchase month."""
    star = read_star(get_session(), args.warehouse)
    return reporting.export_flat_transactions(star, _open_store(args.output))


def _load_database(args: argparse.Namespace) -> DataFrame:
    """Load a directory of statement files into a relational database over JDBC."""
    raw = read_statements(get_session(), args.source)
    return _sort_by_section(
        validate_load(load_database(raw, _open_database(args), _open_store(args.log)))
    )


def _publish(args: argparse.Namespace) -> DataFrame:
    """Publish a warehouse over JDBC to a relational database that enforces key constraints."""
    star = read_star(get_session(), args.warehouse)
    return publish_star(star, _open_database(args), _open_store(args.log))


def _list_runs(args: argparse.Namespace) -> DataFrame:
    """List a target's load runs with read, skipped, rejected and loaded counts, latest first."""
    return read_runs(_open_store(args.target)).orderBy("run_no", ascending=False)


def _watch(args: argparse.Namespace) -> DataFrame:
    """Watch a directory, cleaning and loading each new statement file once."""
    stream = load_statement_files(args.source, _open_store(args.target))
    stream.catch_up()
    while args.every:
        time.sleep(args.every)
        stream.catch_up()
    return summarize_loaded_files(stream.store).orderBy("source_file")


def _query(args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data directory, or on a warehouse if it only reads the star schema."""
    result = all_queries()[args.name](get_session(), args.data)
    return _open_store(args.output).save(args.name, result) if args.output else result


def _list(args: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{query.__doc__}")


def _open_store(root: str) -> Store:
    return Store(get_session(), root)


def _open_database(args: argparse.Namespace) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(get_session(), args.url, properties, args.schema)


def _open_published_store(args: argparse.Namespace) -> Store:
    store = _open_store(args.warehouse)
    if args.schema:
        register_views(store, args.schema)
    return store


def _sort_by_section(validation: DataFrame) -> DataFrame:
    return validation.orderBy(validation.section == "file", "section", "item")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardmart", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--rows", type=int, default=MAX_DISPLAY_ROWS, help="how many rows to print"
        )
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    load_parser = add_command("load", _load, "source", "warehouse")
    load_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unreadable line or a broken column limit",
    )
    for flag, rule, help_text in (
        (
            "--uppercase-merchants",
            uppercase_merchants,
            "store merchant names in upper case",
        ),
        (
            "--dedup",
            dedup_across_statements,
            "drop charges that an earlier statement has shown",
        ),
    ):
        load_parser.add_argument(
            flag,
            dest="rules",
            action="append_const",
            const=rule,
            default=[],
            help=help_text,
        )
    for warehouse_parser in (
        load_parser,
        add_command("append", _append, "source", "warehouse"),
        add_command("repair", _repair, "warehouse"),
    ):
        warehouse_parser.add_argument(
            "--schema", help="point this SQL schema's views at the result"
        )

    add_command("validate", _validate, "warehouse")
    add_command("reports", _write_reports, "warehouse", "output")
    add_command("export", _export, "warehouse", "output")
    add_command("runs", _list_runs, "target")
    for jdbc_parser in (
        add_command("database", _load_database, "source", "url", "log"),
        add_command("publish", _publish, "warehouse", "url", "log"),
    ):
        jdbc_parser.add_argument(
            "--schema", default=SCHEMA, help="the database schema to fill"
        )
        jdbc_parser.add_argument(
            "--properties",
            type=Path,
            help="a JSON file with user, password, driver and the like",
        )
    watch_parser = add_command("watch", _watch, "source", "target")
    watch_parser.add_argument(
        "--every", type=float, help="keep looking, with so many seconds between"
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data")
    query_parser.add_argument("--output", help="store the whole result in this folder")
    add_command("list", _list)
    return parser
