"""Command-line interface. Spark settings come from ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pedalflow.loads import feeds
from pedalflow.plans import catalog
from pedalflow.sources import files
from pedalflow.storage.workspace import disposable_workspace
from pedalflow.streaming.ingest import TripIngest


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _parser().parse_args(argv)
    arguments.command(arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pedalflow", description="Bike-share analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    commands.add_parser("list", help="list the named jobs").set_defaults(
        command=_list_jobs
    )

    run = commands.add_parser(
        "run", help="run a named job on a folder of Parquet tables"
    )
    run.add_argument("job", choices=catalog.jobs(), metavar="JOB")
    run.add_argument("data_dir")
    run.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting that list shows",
    )
    run.set_defaults(command=_run_job)

    study = commands.add_parser(
        "study", help="load a year of trip files and write its reports"
    )
    study.add_argument("input_dir")
    study.add_argument("year", type=int)
    study.add_argument("output_dir")
    study.add_argument(
        "--pattern", default=files.TRIP_FILE_PATTERN, help="default: %(default)s"
    )
    study.add_argument(
        "--stations", metavar="DIR", help="station files, to name and rate stations"
    )
    study.add_argument(
        "--top", type=int, default=10, help="how many stations to name per role"
    )
    study.set_defaults(command=_run_study)

    ingest = commands.add_parser(
        "ingest", help="append the trip files that land in a folder"
    )
    ingest.add_argument("inbox_dir")
    ingest.add_argument("output_dir")
    ingest.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    ingest.add_argument("--files-per-batch", type=int)
    ingest.set_defaults(command=_run_ingest)
    return parser


def _session() -> SparkSession:
    # Recording the call site of every expression makes the larger plans slow to build.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return builder.appName("pedalflow").getOrCreate()


def _get_default_settings(job: catalog.Job) -> dict[str, int | str]:
    """Return a job's parameter defaults, excluding the session and the data directory."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _parse_settings(
    job: catalog.Job, assignments: Sequence[str]
) -> dict[str, int | str]:
    defaults = _get_default_settings(job)
    settings = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        try:
            settings[name] = type(defaults[name])(value)
        except (KeyError, ValueError):
            raise SystemExit(
                f"cannot set {name} to {value!r}; this job has {defaults}"
            ) from None
    return settings


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in catalog.jobs().items():
        settings = "".join(
            f" [{key}={value}]" for key, value in _get_default_settings(job).items()
        )
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}{settings}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = catalog.jobs()[arguments.job]
    settings = _parse_settings(job, arguments.set)
    spark = _session()
    with disposable_workspace(spark):
        result = job(spark, arguments.data_dir, **settings)
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show(50, truncate=40)


def _run_study(arguments: argparse.Namespace) -> None:
    spark = _session()
    year = arguments.year
    output = arguments.output_dir
    report = feeds.run_yearly_report(
        spark, arguments.input_dir, year, output, arguments.pattern
    )
    report.orderBy("report", "daypart", "item").show(200)
    if arguments.stations:
        trips = feeds.read_loaded_trips(spark, f"{output}/trips").loaded
        top = feeds.report_stations(
            trips, arguments.stations, year, arguments.top, output
        ).top
        top.orderBy("role", "rank").show(2 * arguments.top, truncate=40)


def _run_ingest(arguments: argparse.Namespace) -> None:
    spark = _session()
    job = TripIngest(spark, arguments.output_dir)
    lines = files.stream_lines(spark, arguments.inbox_dir, arguments.files_per_batch)
    job.start(lines, every=arguments.every).awaitTermination()
    job.result().orderBy("period", "outcome").show(200)
