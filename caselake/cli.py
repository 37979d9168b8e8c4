"""Run one job from the command line."""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Sequence

from pyspark.sql import SparkSession

from caselake.jobs import JOBS, JOBS_BY_SUBJECT, Job
from caselake.plans.exchange.migration import import_sql_dump
from caselake.plans.exchange.snapshots import snapshot_table
from caselake.plans.upkeep.corrections import correct_events_and_staff
from caselake.session import build_session
from caselake.sources.formats import FORMATS, write_files
from caselake.sources.store import TableStore
from caselake.sources.tables import open_layered_tables
from caselake.streaming.runner import Pace

# Jobs whose source is not a directory of tables, mapped to the help text for that source.
EXTERNAL_SOURCE_JOBS = {
    snapshot_table: "JDBC URL",
    import_sql_dump: "file or folder with a SQL dump",
}
COMMANDS = {
    **JOBS,
    **{job.__name__: job for job in (*EXTERNAL_SOURCE_JOBS, correct_events_and_staff)},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job, and write its result to ``--output`` or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name, output_path, file_format = (
        options.pop(key) for key in ("job", "output", "format")
    )
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    spark = build_session(f"caselake {job_name}")
    if overlay := options.pop("overlay", None):
        options["source"] = open_layered_tables(
            spark, _open_published_store(spark, overlay), options["source"]
        )
    result_df = COMMANDS[job_name](spark, **options)
    if output_path:
        write_files(result_df, output_path, file_format)
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each scalar job parameter."""
    parser = argparse.ArgumentParser(prog="caselake", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument(
            "source", help=EXTERNAL_SOURCE_JOBS.get(job, "folder of <table>.parquet")
        )
        subparser.add_argument(
            "--output", help="new folder to write the job's result to"
        )
        subparser.add_argument(
            "--format", choices=FORMATS, default="parquet", help="of the output"
        )
        if job not in EXTERNAL_SOURCE_JOBS and job not in JOBS_BY_SUBJECT["streaming"]:
            subparser.add_argument(
                "--overlay", help="an earlier target whose tables to read instead"
            )
        _add_job_arguments(subparser, job)
    return parser


def _open_published_store(spark: SparkSession, path: str) -> TableStore:
    store = TableStore(spark, path)
    if not store.version:
        raise SystemExit(f"nothing has been published in {path}")
    return store


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        allowed_types = typing.get_args(type_hints[name]) or (type_hints[name],)
        scalar_types = [
            scalar_type
            for scalar_type in (int, float, str)
            if scalar_type in allowed_types
        ]
        flag = "--" + name.replace("_", "-")
        if Pace in allowed_types:
            _add_job_arguments(parser, Pace)
        elif name == "target":
            parser.add_argument(
                flag, required=True, help="folder that tables are published to"
            )
        elif bool in allowed_types:
            parser.add_argument(flag, action="store_true")
        elif scalar_types and parameter.default is not parameter.empty:
            default = parameter.default
            parser.add_argument(
                flag, type=scalar_types[0], default=default, help="default: %(default)r"
            )
        elif scalar_types and name != "source":
            parser.add_argument(flag, type=scalar_types[0], required=True)
