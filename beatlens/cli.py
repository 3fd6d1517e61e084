"""Command-line interface for listing and running batch and streaming jobs."""

import argparse
import inspect
from collections.abc import Sequence

from beatlens.plans.catalogue import JOBS
from beatlens.plans.reports import report_from_tables
from beatlens.plans.study import StoredStudy, Study
from beatlens.runtime import get_session
from beatlens.sources.inputs import Inputs
from beatlens.sources.tables import write_table
from beatlens.streaming import jobs as streams

RECORD_STREAMS = {
    "searches": streams.follow_searches,
    "monthly_hit_rates": streams.follow_monthly_hit_rates,
    "weekly_borough_counts": streams.follow_weekly_borough_counts,
}
JOB_OPTIONS = ("output", "regions", "editions", "strict", "force")


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")


def run_jobs(options: argparse.Namespace) -> None:
    """Run the jobs on one study, saving each result by job name unless the job writes it itself."""
    spark = get_session(options.master)
    study = _create_study(Inputs(spark, options.input), options)
    for name in options.jobs:
        job_params = inspect.signature(JOBS[name]).parameters
        kwargs = {
            key: getattr(options, key) for key in JOB_OPTIONS if key in job_params
        }
        result = JOBS[name](spark, study, **kwargs)
        if "output" not in job_params:
            result = write_table(result, f"{options.output}/{name}")
        print(name)
        result.show(options.show, truncate=40)


def run_reports(options: argparse.Namespace) -> None:
    spark = get_session(options.master)
    report_from_tables(spark, options.input, options.output, options.regions).show(
        truncate=40
    )


def run_stream(options: argparse.Namespace) -> None:
    spark = get_session(options.master)
    if options.stream == "releases":
        archives_df = streams.read_input_stream(
            spark, options.landing, "release_archives"
        )
        query = streams.follow_releases(archives_df, options.output, options.interval)
    else:
        raw_df = streams.read_input_stream(spark, options.landing, "search_records")
        study = Study.open(spark, options.input)
        query = RECORD_STREAMS[options.stream](
            raw_df, study, options.output, options.interval
        )
    query.awaitTermination()


def _create_study(inputs: Inputs, options: argparse.Namespace) -> Study:
    if options.stored:
        return StoredStudy.read(inputs, options.stored)
    if options.streamed:
        return streams.load_streamed_study(inputs, options.streamed)
    return Study(inputs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "beatlens", description="Reports on police searches."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="describe the batch jobs").set_defaults(
        command=list_jobs
    )

    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--input", required=True, help="the folder of input tables")
    shared.add_argument("--output", required=True, help="the folder for results")
    shared.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    run = commands.add_parser("run", parents=[shared], help="run batch jobs")
    run.add_argument("jobs", nargs="+", choices=JOBS, metavar="job")
    source = run.add_mutually_exclusive_group()
    source.add_argument(
        "--stored", help="use the searches that a job stored in this folder"
    )
    source.add_argument(
        "--streamed", help="use the searches that a stream keeps in this folder"
    )
    run.add_argument(
        "--region", dest="regions", action="append", help="report on this region only"
    )
    run.add_argument(
        "--edition", dest="editions", action="append", help="like 2022_q1 or 2022_03"
    )
    run.add_argument(
        "--strict", action="store_true", help="let validation fail on any violation"
    )
    run.add_argument(
        "--force", action="store_true", help="refresh tables that are up to date too"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    run.set_defaults(command=run_jobs)

    report_help = "write the annual reports from the output of build_report_tables"
    report = commands.add_parser("report", parents=[shared], help=report_help)
    report.add_argument(
        "--region", dest="regions", action="append", help="this region only"
    )
    report.set_defaults(command=run_reports)

    stream = commands.add_parser(
        "stream", parents=[shared], help="follow a landing folder"
    )
    stream.add_argument("stream", choices=[*RECORD_STREAMS, "releases"])
    stream.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--interval", help="keep running, and look for files this often"
    )
    stream.set_defaults(command=run_stream)
    return parser
