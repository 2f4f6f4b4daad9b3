"""Run an end-to-end job on raw text files, or a query on a directory of Parquet tables."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyfit.plans.exams import jobs as exam_jobs
from tallyfit.plans.exams.winner import keep_best_classifier
from tallyfit.plans.ratings import jobs as rating_jobs
from tallyfit.session import session_builder
from tallyfit.sources.commits import CommitFolder
from tallyfit.sources.text_files import read_lines

_QUERY_PACKAGES = (
    "tallyfit.plans.ratings",
    "tallyfit.plans.exams",
    "tallyfit.streaming",
)


class Job(NamedTuple):
    """A job's entry point, its ordered text inputs, and the output table to display."""

    run: Callable[..., dict[str, DataFrame]]
    inputs: Sequence[str]
    shown: str


JOBS = {
    "ingest-ratings": Job(rating_jobs.ingest_ratings, ["ratings", "movies"], "ratings"),
    "rating-model": Job(
        rating_jobs.train_rating_model, ["ratings", "movies"], "results"
    ),
    "rating-report": Job(
        rating_jobs.write_rating_report, ["ratings", "movies"], "results"
    ),
    "ingest-exams": Job(exam_jobs.ingest_exams, ["exams"], "cases"),
    "diagnosis-models": Job(exam_jobs.train_diagnosis_models, ["exams"], "results"),
    "diagnosis-report": Job(exam_jobs.write_diagnosis_report, ["exams"], "results"),
    "diagnosis-selection": Job(exam_jobs.select_diagnosis_model, ["exams"], "tuning"),
    "diagnosis-winner": Job(keep_best_classifier, ["exams"], "tuning"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and show the first rows of its main output table."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in find_queries().items():
            print(f"{name:30}{_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyfit").setLevel(logging.INFO)
    spark = session_builder(f"tallyfit {arguments.command}").getOrCreate()
    execute = _run_query if arguments.command == "query" else _run_job
    execute(spark, arguments).show(truncate=False)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    queries = {}
    for package in map(import_module, _QUERY_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(inspect.getmembers(import_module(module.name), is_query))
    return dict(sorted(queries.items()))


def is_query(member: object) -> bool:
    """Return whether ``member`` is a public ``(spark, data_dir) -> DataFrame`` function."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.command]
    input_dfs = [read_lines(spark, getattr(arguments, name)) for name in job.inputs]
    return job.run(*input_dfs, arguments.output)[job.shown]


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    query = find_queries()[arguments.name]
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, arguments.data, output_dir=arguments.output)
    result = query(spark, arguments.data)
    if arguments.output is None:
        return result
    return CommitFolder(spark, arguments.output).commit({arguments.name: result})[
        arguments.name
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyfit", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        job_parser = commands.add_parser(name, help=_docstring_summary(job.run))
        for source in job.inputs:
            job_parser.add_argument(
                f"--{source}", required=True, help="text file or folder of them"
            )
        job_parser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
    commands.add_parser("list", help="List the queries.")
    query_parser = commands.add_parser(
        "query", help="Run an analysis, merge or stream by name."
    )
    query_parser.add_argument(
        "name", choices=find_queries(), metavar="NAME", help="as shown by 'list'"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="folder to keep the result in, and to resume from"
    )
    return parser


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("`", "")
