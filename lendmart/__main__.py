"""Run a query or job by name: ``python -m lendmart run build_marts --data in/ --warehouse out/``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from lendmart.catalog import PLANS
from lendmart.jobs.loading import load_manifest
from lendmart.operators.quality import QualityError
from lendmart.session import session_builder
from lendmart.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendmart").setLevel(logging.INFO)
    try:
        args.command(args)
    except (FileNotFoundError, QualityError, ValueError) as error:
        parser.exit(1, f"lendmart: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendmart", description="A lending warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the queries and jobs").set_defaults(
        command=_list_plans
    )

    run_parser = subparsers.add_parser(
        "run", help="run a query or job and show its result"
    )
    run_parser.add_argument("name", choices=PLANS, metavar="name")
    run_parser.add_argument(
        "--data", required=True, help="the folder of input tables and deliveries"
    )
    run_parser.add_argument("--warehouse", help="where a job keeps its tables")
    run_parser.add_argument(
        "--restart",
        action="store_true",
        help="rebuild every layer instead of resuming a stopped run",
    )
    run_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    run_parser.set_defaults(command=_run_plan)

    load_parser = subparsers.add_parser(
        "load", help="replace raw tables with bulk CSV files"
    )
    load_parser.add_argument("entries", nargs="+", metavar="table=path")
    load_parser.add_argument("--warehouse", required=True)
    load_parser.set_defaults(command=_load)

    show_parser = subparsers.add_parser("show", help="show a stored table or report")
    show_parser.add_argument("table")
    show_parser.add_argument("--warehouse", required=True)
    show_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    show_parser.set_defaults(command=_show_table)

    superseded_parser = subparsers.add_parser(
        "superseded", help="list the folders that a stored table no longer uses"
    )
    superseded_parser.add_argument("table")
    superseded_parser.add_argument("--warehouse", required=True)
    superseded_parser.set_defaults(command=_list_superseded)
    return parser


def _list_plans(_: argparse.Namespace) -> None:
    for name, plan in PLANS.items():
        print(f"{name:32} {inspect.getdoc(plan)}")


def _run_plan(args: argparse.Namespace) -> None:
    plan, options = PLANS[args.name], {}
    plan_params = inspect.signature(plan).parameters
    for flag, parameter, value in (
        ("warehouse", "warehouse_dir", args.warehouse),
        ("restart", "resume", False),
    ):
        if getattr(args, flag):
            if parameter not in plan_params:
                raise ValueError(f"{args.name} takes no --{flag}.")
            options[parameter] = value
    spark = session_builder().getOrCreate()
    result = plan(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.parquet(args.output)
    result.show(args.rows, truncate=40)


def _load(args: argparse.Namespace) -> None:
    if not all("=" in entry for entry in args.entries):
        raise ValueError("Give each file as table=path.")
    manifest = [
        (path, table) for table, path in (entry.split("=", 1) for entry in args.entries)
    ]
    load_manifest(
        Warehouse(session_builder().getOrCreate(), args.warehouse), manifest
    ).show(truncate=False)


def _show_table(args: argparse.Namespace) -> None:
    Warehouse(session_builder().getOrCreate(), args.warehouse).read(args.table).show(
        args.rows, truncate=40
    )


def _list_superseded(args: argparse.Namespace) -> None:
    for folder in Warehouse(session_builder().getOrCreate(), args.warehouse).superseded(
        args.table
    ):
        print(folder)


if __name__ == "__main__":
    main()
