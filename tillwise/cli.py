"""Command-line interface to run the full analysis or a single job and inspect published tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from types import UnionType
from typing import get_args

from tillwise.operators.classifiers import KINDS, ModelSettings
from tillwise.plans.analysis import Analysis, AnalysisSettings
from tillwise.plans.catalog import JOBS
from tillwise.plans.common import JobOutputs, log
from tillwise.session import get_session
from tillwise.sources.tables import Table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    options.command(options)


def _analyse(options: argparse.Namespace) -> None:
    settings = AnalysisSettings(
        segments=options.segments,
        sweep=options.sweep,
        as_of=options.as_of,
        features=options.features,
        churn_days=options.churn_days,
        test_share=options.test_share,
        folds=options.folds,
        scoring_model=options.scoring_model,
        time_format=options.time_format,
        models=ModelSettings(seed=options.seed),
    )
    Analysis(get_session(), options.exports, options.output, settings).run().show()


def _run(options: argparse.Namespace) -> None:
    spark, job = get_session(), JOBS[options.job]
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_options(job)
    }
    result_df = job(spark, options.data_dir, **job_kwargs)
    if options.output:
        result_df = JobOutputs(spark, options.output, options.job).publish(
            "result", result_df
        )
    result_df.show()


def _list(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:{max(map(len, JOBS))}}  {inspect.getdoc(job).splitlines()[0]}")


def _show(options: argparse.Namespace) -> None:
    Table(get_session(), options.table).read().show(options.rows, truncate=False)


def _unused(options: argparse.Namespace) -> None:
    for folder in Table(get_session(), options.table).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Retail customer analytics."
    )
    subparsers = parser.add_subparsers(required=True)
    defaults = AnalysisSettings()

    analyse_parser = subparsers.add_parser(
        "analyse", help="go from CSV exports to scored customers"
    )
    analyse_parser.set_defaults(command=_analyse)
    analyse_parser.add_argument("exports", help="a CSV file, or a folder of them")
    analyse_parser.add_argument(
        "output", help="folder for all stages; a stopped run resumes from it"
    )
    analyse_parser.add_argument("--segments", type=int, default=defaults.segments)
    analyse_parser.add_argument(
        "--sweep", action="store_true", help="also assess 2 to 10 segments"
    )
    analyse_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the reference time"
    )
    analyse_parser.add_argument("--features", nargs="+", default=defaults.features)
    analyse_parser.add_argument("--churn-days", type=int, default=defaults.churn_days)
    analyse_parser.add_argument("--test-share", type=float, default=defaults.test_share)
    analyse_parser.add_argument("--folds", type=int, default=defaults.folds)
    analyse_parser.add_argument(
        "--scoring-model", choices=KINDS, default=defaults.scoring_model
    )
    analyse_parser.add_argument(
        "--time-format", help="Spark datetime pattern of the invoice dates"
    )
    analyse_parser.add_argument("--seed", type=int, default=defaults.models.seed)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of input tables"
    )
    run_parser.set_defaults(command=_run)
    job_subparsers = run_parser.add_subparsers(
        dest="job", required=True, metavar="job", help="see the list command"
    )
    for name, job in JOBS.items():
        _add_job_arguments(
            job_subparsers.add_parser(name, description=inspect.getdoc(job)), job
        )

    subparsers.add_parser("list", help="describe the jobs").set_defaults(command=_list)

    show_parser = subparsers.add_parser("show", help="print rows of a published table")
    show_parser.set_defaults(command=_show)
    show_parser.add_argument("table")
    show_parser.add_argument("--rows", type=int, default=20)

    unused_parser = subparsers.add_parser(
        "unused", help="list a table's folders that may be deleted"
    )
    unused_parser.set_defaults(command=_unused)
    unused_parser.add_argument("table")
    return parser


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each optional job parameter, using its annotated type."""
    parser.add_argument(
        "data_dir", help="folder of input tables, another job's output, or a CSV"
    )
    parser.add_argument(
        "--output", help="folder for the result and the job's other outputs"
    )
    for parameter in _get_job_options(job):
        if parameter.name != "output":
            arg_type = parameter.annotation
            if isinstance(arg_type, UnionType):
                arg_type = get_args(arg_type)[0]
            element_types = get_args(arg_type)
            arg_type = element_types[0] if element_types else arg_type
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=getattr(arg_type, "fromisoformat", arg_type),
                nargs="+" if element_types else None,
                default=parameter.default,
                help="default: %(default)s",
            )
