"""Turn landed crop bulletins into saved sections, a monthly panel and checked annual figures."""

import argparse
import inspect
import uuid
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cropledger.domain import CROPS
from cropledger.jobs import JOBS
from cropledger.operators.corrections import EDIT_SCHEMA
from cropledger.operators.outcomes import count_task_statuses
from cropledger.operators.panel import PANEL_SCHEMA
from cropledger.operators.reconcile import score
from cropledger.plans.compare.verification import (
    compare_corrected_panel,
    compare_exported_panels,
    compare_refreshed_panel,
    compare_with_published,
)
from cropledger.plans.crawl.chain import crawl_to_reconciliation
from cropledger.plans.download.harvest import harvest_reports
from cropledger.plans.panel.checks import read_latest_rows
from cropledger.plans.panel.corrections import apply_corrections
from cropledger.plans.panel.imports import audit_panel_edits
from cropledger.plans.parse.build import (
    build_monthly_panel,
    parse_raw_folder,
    parse_store,
)
from cropledger.plans.parse.refresh import RawFolderStore, refresh_raw_folder
from cropledger.scope import RunScope
from cropledger.session import build_session
from cropledger.sources.output import Output


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print the first rows of its result."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    if (
        "from_folder" in arguments
        and arguments.series_id is not None
        and not arguments.from_folder
    ):
        parser.error(
            "--series-id says whose folder --from-folder is, and needs that option"
        )
    if "start" in arguments:
        try:
            arguments.scope = RunScope(arguments.crops, arguments.start, arguments.end)
        except ValueError as error:
            parser.error(str(error))
    if "run_id" in arguments:
        print(
            f"If this run is stopped, repeat the command with --run-id {arguments.run_id}"
        )
    arguments.run(build_session(), arguments).show(arguments.show, truncate=60)


def _download(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    scope = arguments.scope
    outcomes = harvest_reports(
        spark,
        arguments.data_dir,
        arguments.out_dir,
        scope.crops,
        scope.start,
        scope.end,
        arguments.run_id,
    )
    return count_task_statuses(outcomes).orderBy("crop", "report_year", "status")


def _run_parse(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    data_dir = arguments.data_dir
    out_dir = arguments.out_dir
    crops = arguments.crops
    if arguments.from_folder:
        panel = parse_raw_folder(
            spark, data_dir, arguments.from_folder, out_dir, crops, arguments.series_id
        )
    else:
        panel = (parse_store if arguments.from_output else build_monthly_panel)(
            spark, data_dir, out_dir, crops
        )
    return panel.groupBy("crop", "origin").count().orderBy("crop", "origin")


def _run_refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    file_changes = refresh_raw_folder(
        spark,
        arguments.data_dir,
        arguments.folder,
        arguments.out_dir,
        arguments.scope,
        arguments.series_id,
    )
    return (
        file_changes.groupBy("crop", "change_kind")
        .count()
        .orderBy("crop", "change_kind")
    )


def _load_panel(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.from_output:
        return Output(spark, arguments.out_dir).read("monthly_panel", PANEL_SCHEMA)
    if arguments.from_refresh:
        return RawFolderStore(Output(spark, arguments.out_dir)).panel()
    return read_latest_rows(spark, arguments.data_dir)


def _run_audit(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    stored_panel = _load_panel(spark, arguments)
    return audit_panel_edits(
        stored_panel,
        arguments.folder,
        arguments.out_dir,
        arguments.crops,
        arguments.series_id,
    )


def _run_correct(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    panel = _load_panel(spark, arguments)
    edits = Output(spark, arguments.out_dir).read("panel_edits", EDIT_SCHEMA)
    outcomes = apply_corrections(
        panel, edits, arguments.out_dir, arguments.crops, arguments.edits_win
    )
    return outcomes.groupBy("crop", "outcome").count().orderBy("crop", "outcome")


def _run_compare(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    data_dir = arguments.data_dir
    out_dir = arguments.out_dir
    crops = arguments.crops
    if arguments.from_folder:
        results = compare_exported_panels(
            spark, data_dir, arguments.from_folder, out_dir, crops, arguments.series_id
        )
    elif arguments.from_refresh:
        results = compare_refreshed_panel(spark, data_dir, out_dir, crops)
    elif arguments.from_corrected:
        results = compare_corrected_panel(spark, data_dir, out_dir, crops)
    else:
        results = compare_with_published(
            spark, data_dir, out_dir, crops, arguments.from_output
        )
    return score(results).orderBy("crop", "statistic")


def _run_crawl(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return crawl_to_reconciliation(
        spark, arguments.data_dir, arguments.out_dir, arguments.scope, arguments.run_id
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.job]
    job_kwargs = (
        {"out_dir": arguments.out_dir}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, arguments.data_dir, **job_kwargs)
    return Output(spark, arguments.out_dir).write(f"results/{arguments.job}", result)


def month(text: str) -> date:
    """Parse a ``YYYY-MM`` string into the first day of that month."""
    return datetime.strptime(text, "%Y-%m").date()


def _create_parent_parser() -> argparse.ArgumentParser:
    return argparse.ArgumentParser(add_help=False)


def _add_source_arguments(
    parser: argparse.ArgumentParser, folder_help: str, of_panels: bool = False
) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--from-output",
        action="store_true",
        help="start from what the step before wrote to out_dir",
    )
    group.add_argument("--from-folder", metavar="DIR", help=folder_help)
    if of_panels:
        group.add_argument(
            "--from-refresh",
            action="store_true",
            help="start from what refresh keeps in out_dir",
        )
        group.add_argument(
            "--from-corrected",
            action="store_true",
            help="start from what correct wrote to out_dir",
        )


def _build_parser() -> argparse.ArgumentParser:
    job, common, crops, period, resume, series, folder, panel, conflicts = (
        _create_parent_parser() for _ in range(9)
    )
    job.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that the list command shows"
    )
    common.add_argument("data_dir", help="the folder of the input tables")
    common.add_argument(
        "out_dir", help="the folder for the tables and files that are written"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how much of the result to print",
    )
    crops.add_argument("--crops", nargs="+", choices=CROPS, default=CROPS)
    period.add_argument(
        "--start", type=month, metavar="YYYY-MM", help="leave out earlier months"
    )
    period.add_argument(
        "--end", type=month, metavar="YYYY-MM", help="leave out later months"
    )
    resume.add_argument(
        "--run-id",
        default=uuid.uuid4().hex,
        help="the id of a stopped run to go on with",
    )
    series.add_argument(
        "--series-id",
        type=int,
        help="the folder holds just this series, and has no level for it",
    )
    folder.add_argument(
        "folder", help="the folder of the raw files, or of the edited panels"
    )
    panel_group = panel.add_mutually_exclusive_group()
    panel_group.add_argument(
        "--from-output",
        action="store_true",
        help="use the panel that parse wrote to out_dir",
    )
    panel_group.add_argument(
        "--from-refresh",
        action="store_true",
        help="use the panel that refresh keeps in out_dir",
    )
    conflicts.add_argument(
        "--edits-win",
        action="store_true",
        help="keep an edit even if its cell was parsed anew",
    )
    raw_source = _create_parent_parser()
    panel_source = _create_parent_parser()
    _add_source_arguments(raw_source, "parse the raw files found there")
    _add_source_arguments(
        panel_source, "compare the exported panels found there", of_panels=True
    )

    parser = argparse.ArgumentParser(prog="cropledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, handler, parents, help_text in (
        (
            "download",
            _download,
            [common, crops, period, resume],
            "save each crop's sections and worksheets",
        ),
        (
            "parse",
            _run_parse,
            [common, crops, raw_source, series],
            "build the monthly panel from saved files",
        ),
        (
            "refresh",
            _run_refresh,
            [common, folder, crops, period, series],
            "parse only what changed in a raw folder",
        ),
        (
            "audit",
            _run_audit,
            [common, folder, crops, panel, series],
            "list the cells edited in exported panels",
        ),
        (
            "correct",
            _run_correct,
            [common, crops, panel, conflicts],
            "carry the audited edits over to the present panel",
        ),
        (
            "compare",
            _run_compare,
            [common, crops, panel_source, series],
            "check annual figures against published ones",
        ),
        (
            "crawl",
            _run_crawl,
            [common, crops, period, resume],
            "download, parse and compare in one restartable run",
        ),
        ("run", _run_job, [job, common], "run any job and write its result"),
    ):
        subparsers.add_parser(name, parents=parents, help=help_text).set_defaults(
            run=handler
        )
    subparsers.add_parser("list", help="name and describe all jobs")
    return parser
