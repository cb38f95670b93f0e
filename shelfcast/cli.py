"""Forecast next month's units per shop and item from daily sales."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from shelfcast.config import DEFAULT_CONFIG, ForecastConfig, read_config
from shelfcast.errors import InputError
from shelfcast.folders import Location
from shelfcast.jobs import BATCH_JOBS, STREAM_JOBS
from shelfcast.plans.forecast.run import run_forecast
from shelfcast.plans.forecast.serving import score_with_saved_models, train_models
from shelfcast.session import build_session
from shelfcast.sinks.outputs import OutputStore
from shelfcast.sinks.scratch import temporary_scratch
from shelfcast.streaming.job import read_landing_stream

Command = Callable[[argparse.Namespace, ForecastConfig], DataFrame | None]

DIRECTORY_ARGS = {
    "csv_dir": "folder of the six CSV files",
    "data_dir": "folder of the Parquet input tables",
    "landing_dir": "folder in which new Parquet files arrive",
    "model_dir": "folder of the saved models",
    "output_dir": "folder to write to; give it again to resume",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        config = read_config(args.config) if args.config else DEFAULT_CONFIG
        with temporary_scratch():
            if (result := args.command(args, config)) is not None:
                result.show(args.show, truncate=40)
    except (InputError, AnalysisException) as error:
        print(f"shelfcast: {str(error).splitlines()[0]}", file=sys.stderr)
        return 2
    return 0


def _list_jobs(args: argparse.Namespace, config: ForecastConfig) -> None:
    """Describe the batch and streaming jobs."""
    for command, jobs in (("job", BATCH_JOBS), ("stream", STREAM_JOBS)):
        for name, job in jobs.items():
            print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace, config: ForecastConfig) -> DataFrame:
    """Run the full monthly pipeline and show the error metrics of its three models."""
    spark = build_session()
    run_forecast(spark, args.csv_dir, args.output_dir, config)
    return spark.read.parquet(f"{args.output_dir}/model_errors")


def _train(args: argparse.Namespace, config: ForecastConfig) -> None:
    """Fit and save the three models."""
    train_models(build_session(), args.data_dir, args.model_dir, config)


def _score(args: argparse.Namespace, config: ForecastConfig) -> DataFrame:
    """Score every request with saved models."""
    directories = (args.data_dir, args.model_dir, args.output_dir)
    return score_with_saved_models(build_session(), *directories, config)


def _run_batch_job(args: argparse.Namespace, config: ForecastConfig) -> DataFrame:
    """Run one batch job."""
    spark = build_session()
    job = BATCH_JOBS[args.name]
    job_params = inspect.signature(job).parameters
    job_kwargs = {"config": config} if "config" in job_params else {}
    if "output_dir" in job_params:
        return job(spark, args.data_dir, args.output_dir, **job_kwargs)
    outputs = OutputStore.open(spark, args.data_dir, args.output_dir, config)
    return outputs.table(args.name, lambda: job(spark, args.data_dir, **job_kwargs))


def _run_stream_job(args: argparse.Namespace, config: ForecastConfig) -> DataFrame:
    """Run one streaming job until all available data is processed, or on a trigger interval."""
    spark = build_session()
    job = STREAM_JOBS[args.name].create(
        Location(spark, args.output_dir), args.data_dir, config
    )
    stream_df = read_landing_stream(
        spark, args.landing_dir, job.source_table, args.files_per_batch
    )
    job.start(stream_df, args.every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *dir_args: str, jobs: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        if jobs:
            sub.add_argument(
                "name", choices=jobs, metavar="name", help="see the list command"
            )
        for dir_arg in dir_args:
            sub.add_argument(dir_arg, help=DIRECTORY_ARGS[dir_arg])
        sub.add_argument("--config", type=Path, help="TOML file of settings to change")
        sub.add_argument(
            "--show", type=int, default=20, metavar="N", help="result rows to print"
        )
        return sub

    add_command("list", _list_jobs)
    add_command("run", _run, "csv_dir", "output_dir")
    add_command("train", _train, "data_dir", "model_dir")
    add_command("score", _score, "data_dir", "model_dir", "output_dir")
    job_parser = add_command("job", _run_batch_job, "data_dir", jobs=list(BATCH_JOBS))
    job_parser.add_argument("output_dir", nargs="?", help=DIRECTORY_ARGS["output_dir"])
    stream_parser = add_command(
        "stream",
        _run_stream_job,
        "data_dir",
        "landing_dir",
        "output_dir",
        jobs=list(STREAM_JOBS),
    )
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000, metavar="N")
    return parser
