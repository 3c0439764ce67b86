"""CLI entry point: `python -m ordermill JOB --config job.toml`, with a flag for every setting."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import MISSING, Field, asdict, fields, is_dataclass
from datetime import UTC, datetime
from typing import Any, get_type_hints

from ordermill.errors import JobError
from ordermill.plans import (
    clean_and_upsert,
    current_orders,
    customer_changes,
    customer_orders,
    customer_spend,
    delivery_gate,
    export,
    full_refresh,
    held_deliveries,
    history_upkeep,
    ingest,
    order_summary,
    orders_by_day,
    quarantine_replay,
    registration,
    time_travel,
    upsert,
)
from ordermill.queries import runner
from ordermill.session import build_session
from ordermill.settings import build_settings, is_required, read_config
from ordermill.sources.catalog import Database
from ordermill.streaming import customer_changes as customer_change_stream
from ordermill.streaming import (
    daily_spend,
    distinct_orders,
    order_counts,
    order_files,
    reject_alarms,
    waiting_orders,
)

logger = logging.getLogger(__name__)

# Each job takes a SparkSession and `settings`, whose type annotation determines the CLI flags.
JOBS: dict[str, Callable] = {
    "customer-orders": customer_orders.run,
    "replay-quarantine": quarantine_replay.run,
    "delivery-gate": delivery_gate.run,
    "receive-deliveries": held_deliveries.receive,
    "release-deliveries": held_deliveries.release,
    "clean-and-upsert": clean_and_upsert.run,
    "upsert": upsert.run,
    "check-uploads": ingest.check_uploads,
    "ingest-uploads": ingest.ingest_uploads,
    "ingest-deliveries": ingest.ingest_deliveries,
    "order-summary": order_summary.run,
    "customer-changes": customer_changes.run,
    "customer-spend": customer_spend.run,
    "refresh-spend": customer_spend.run_refresh,
    "full-refresh": full_refresh.run,
    "entity-histories": history_upkeep.extend_entities,
    "adopt-history": history_upkeep.adopt,
    "backfill-history": history_upkeep.backfill,
    "repair-history": history_upkeep.repair,
    "roll-back-history": history_upkeep.roll_back,
    "as-of": time_travel.run,
    "compact-history": history_upkeep.compact,
    "current-orders": current_orders.run,
    "orders-by-day": orders_by_day.run,
    "register-tables": registration.run,
    "export": export.run,
    "stream-order-files": order_files.run,
    "stream-customer-changes": customer_change_stream.run,
    "stream-distinct-orders": distinct_orders.run,
    "stream-daily-spend": daily_spend.run,
    "stream-waiting-orders": waiting_orders.run,
    "close-waiting-orders": waiting_orders.close,
    "stream-order-counts": order_counts.run,
    "stream-reject-alarms": reject_alarms.run,
    "query": runner.run_query,
    "sql": runner.run_sql,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its report as JSON, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    job = JOBS[args.job]
    try:
        settings = _load_settings(_get_settings_class(job), args)
        logger.info("Running %s with %s", args.job, settings)
        app_name = getattr(settings, "job_name", args.job)
        spark = build_session(app_name, args.master, dict(args.conf))
        if database := getattr(settings, "database", None):
            _prepare_catalog(Database(spark, database), args)
        report = job(spark, settings)
    except JobError as error:
        logger.error("%s failed: %s", args.job, error)
        return 1
    if is_dataclass(report):
        print(json.dumps(asdict(report), default=str))
    return 0


def _prepare_catalog(database: Database, args: argparse.Namespace) -> None:
    """Apply --create-database and --register. Without a metastore, the catalog starts out empty."""
    if args.create_database:
        database.create(args.create_database)
    for table, path in args.register:
        registration.register(database, table, path)


def _get_settings_class(job: Callable) -> type:
    return get_type_hints(job)["settings"]


def _load_settings(settings_cls: type, args: argparse.Namespace) -> Any:
    """Build the job settings, with CLI flags overriding the config file.

    The current time is read once, so all outputs of a run share the same timestamp.
    """
    now = datetime.now(UTC)
    field_names = {field.name for field in fields(settings_cls)}
    time_defaults, overrides = (
        {
            name: value
            for name, value in source.items()
            if name in field_names and value is not None
        }
        for source in ({"run_time": now, "run_date": now.date()}, vars(args))
    )
    return build_settings(
        settings_cls,
        time_defaults | (read_config(args.config) if args.config else {}) | overrides,
    )


def _name_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--config", metavar="FILE", help="settings in TOML, JSON or YAML"
    )
    common.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    key_value_kwargs = {"type": _name_and_value, "action": "append", "default": []}
    common.add_argument(
        "--conf", metavar="NAME=VALUE", help="a Spark setting", **key_value_kwargs
    )
    common.add_argument(
        "--create-database",
        metavar="LOCATION",
        help="create the job's database if it is missing",
    )
    common.add_argument(
        "--register",
        metavar="TABLE=PATH",
        help="register a table first",
        **key_value_kwargs,
    )

    parser = argparse.ArgumentParser(
        prog="ordermill", description="Customer and order jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        summary = job.__doc__.partition("\n")[0]
        settings_cls = _get_settings_class(job)
        subparser = subparsers.add_parser(
            name,
            parents=[common],
            help=summary,
            description=job.__doc__,
            epilog=_get_settings_docs(settings_cls),
        )
        for field in fields(settings_cls):
            subparser.add_argument(
                f"--{field.name.replace('_', '-')}",
                metavar="VALUE",
                help=_format_field_help(field),
            )
    return parser


def _get_settings_docs(settings_cls: type) -> str:
    """Join the docstrings of a settings class and its bases, skipping those generated by dataclass."""
    bases = filter(is_dataclass, settings_cls.__mro__)
    return " ".join(
        base.__doc__
        for base in bases
        if not base.__doc__.startswith(f"{base.__name__}(")
    )


def _format_field_help(field: Field) -> str:
    if field.name in ("run_time", "run_date"):
        return "default: now, in UTC"
    if is_required(field):
        return "required, here or in the file"
    if field.default in (None, MISSING, ()):
        return "optional"
    return f"default: {','.join(field.default) if isinstance(field.default, tuple) else field.default}"
