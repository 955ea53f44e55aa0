"""Audit a data migration: reconcile what the origin held with what the destination holds."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tieout.errors import AuditError
from tieout.plans.index import get_all_jobs, describe_job, writes_files
from tieout.runs.audit import AuditRun
from tieout.runs.catalogue import Mode, setup_problems
from tieout.runs.comparison import compare_runs
from tieout.runs.project import open_project
from tieout.runs.publishing import DEFAULT_BATCH, DEFAULT_ENVIRONMENT
from tieout.runs.record import RunRecord
from tieout.session import build_session
from tieout.sources.control import collect_control_rows
from tieout.sources.csv_files import COMMON_NULL_MARKERS
from tieout.storage.scratch import store
from tieout.workforce.runs import open_run
from tieout.workforce.tables import Tables

TABLES_HELP = "a folder with the workforce tables as Parquet"

log = logging.getLogger("tieout")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 1 on error, otherwise 0 even if there are mismatches."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(options)
    except AuditError as error:
        log.error("%s", error)
        return 1


def _audit(options: argparse.Namespace) -> int:
    run = _open_run(options)
    if options.dry_run:
        if config_errors := setup_problems(run.sheets, run.mode):
            raise AuditError(
                "\n  ".join(["These datasets cannot run:", *config_errors])
            )
        log.info(
            "The mappings and connection settings of all enabled datasets are usable"
        )
        return 0
    if options.resume and not run.attempts():
        raise AuditError(f"There is no run to resume in {run.folder}")
    log.info(
        "Run %s; if it stops, start it again with --resume %s", run.stamp, run.stamp
    )
    publisher = (
        None
        if options.skip_publish
        else run.publisher(options.batch, options.environment)
    )
    run.execute(publisher, faults_only=options.faults_only)
    return run.conclude()


def _open_run(options: argparse.Namespace) -> AuditRun:
    spark = _get_or_create_session()
    mode = Mode.LOCAL if options.local else Mode.LIVE
    null_markers = (
        COMMON_NULL_MARKERS
        if options.null_markers == []
        else options.null_markers or ()
    )
    if options.project:
        read_options = {"infer_types": options.typed, "null_markers": null_markers}
        return open_project(
            spark, options.project, mode, options.output, options.resume, **read_options
        )
    if options.typed:
        raise AuditError("--typed applies only to the CSV files of a --project")
    return open_run(
        Tables(spark, options.tables),
        mode,
        options.output,
        options.resume,
        null_markers=null_markers,
    )


def _run_compare(options: argparse.Namespace) -> int:
    runs = [
        RunRecord(_get_or_create_session(), run_dir)
        for run_dir in (options.before, options.after)
    ]
    if empty_run_dirs := [run.folder for run in runs if not run.results.batches()]:
        raise AuditError(f"There are no results of a run in {empty_run_dirs[0]}")
    trends_df = store(
        compare_runs(*runs, f"{options.output}/changed_keys"),
        f"{options.output}/result",
    )
    for row in sorted(collect_control_rows(trends_df)):
        log.info(
            "%s: %s (%s keys fixed, %s broken)",
            row.dataset_name,
            row.trend,
            row.keys_fixed,
            row.keys_broken,
        )
    return 0


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in get_all_jobs().items():
        print(f"{name}\n    {describe_job(job)}")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    job = get_all_jobs().get(options.name)
    if job is None:
        raise AuditError(
            f"There is no job {options.name!r}; the command 'jobs' lists them"
        )
    job_kwargs = {"output": f"{options.output}/files"} if writes_files(job) else {}
    job(_get_or_create_session(), options.tables, **job_kwargs).write.parquet(
        f"{options.output}/result"
    )
    log.info("The result of %s is in %s/result", options.name, options.output)
    return 0


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tieout", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    audit = subparsers.add_parser(
        "audit", help="reconcile, report and score every enabled dataset of a catalogue"
    )
    audit.set_defaults(command=_audit)
    source_group = audit.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--project",
        metavar="FOLDER",
        help="a folder with catalogue.csv, mappings and inputs",
    )
    source_group.add_argument("--tables", metavar="FOLDER", help=TABLES_HELP)
    audit.add_argument(
        "--output", metavar="FOLDER", required=True, help="where reports and results go"
    )
    audit.add_argument(
        "--local",
        action="store_true",
        help="audit the CSV exports instead of the databases",
    )
    audit.add_argument(
        "--dry-run",
        action="store_true",
        help="only check the mappings and connection settings",
    )
    audit.add_argument(
        "--typed",
        action="store_true",
        help="infer CSV column types, so that 007 equals 7",
    )
    audit.add_argument(
        "--null-markers",
        nargs="*",
        metavar="TEXT",
        help="CSV cells that count as missing; alone, the common ones",
    )
    audit.add_argument(
        "--faults-only",
        action="store_true",
        help="count matching rows, but do not list them",
    )
    audit.add_argument(
        "--resume", metavar="STAMP", help="finish the stopped run that has this stamp"
    )
    audit.add_argument(
        "--skip-publish", action="store_true", help="write reports, but no test results"
    )
    audit.add_argument(
        "--batch", default=DEFAULT_BATCH, help="first part of the published run's name"
    )
    audit.add_argument(
        "--environment",
        default=DEFAULT_ENVIRONMENT,
        help="second part of the published run's name",
    )

    compare = subparsers.add_parser(
        "compare", help="show which keys were fixed and broken between two runs"
    )
    compare.set_defaults(command=_run_compare)
    compare.add_argument(
        "before", help="the earlier run's folder, such as OUT/runs/live_20260601_120000"
    )
    compare.add_argument("after", help="the later run's folder")
    compare.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="a new folder for the result and the keys",
    )

    subparsers.add_parser(
        "jobs", help="list the ready-made jobs and what each is for"
    ).set_defaults(command=_list_jobs)

    job = subparsers.add_parser(
        "job", help="run one ready-made job and store its result as Parquet"
    )
    job.set_defaults(command=_run_job)
    job.add_argument("name", help="such as findings.mismatch_cells")
    job.add_argument("--tables", metavar="FOLDER", required=True, help=TABLES_HELP)
    job.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="a new folder for the result and any reports",
    )
    return parser
