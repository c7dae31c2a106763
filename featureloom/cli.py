"""Command-line interface: ``python -m featureloom JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import SparkSession

from featureloom.catalog import get_all_jobs
from featureloom.session import build_session
from featureloom.sources.outputs import Outputs

# argparse settings for a job's extra parameters, keyed by the first type name in the annotation.
OPTION_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int, "metavar": "N"},
    "bool": {"action": "store_true"},
    "timedelta": {
        "type": lambda text: timedelta(seconds=float(text)),
        "metavar": "SECONDS",
    },
}

OPTION_HELP = {
    "checkpoint": "a checkpoint folder that image_finetune_checkpoints wrote",
    "directions": "how many directions to learn",
    "epochs": "the last epoch to train",
    "every": "keep running, with a batch at this interval",
    "files_per_batch": "the most new files in one batch",
    "image_network": "an ONNX file that takes normalised, channel-first images",
    "image_output": "the name of that network's output which is the embedding",
    "max_candidates": "stop after scoring this many of the open candidates",
    "max_pieces": "how many positions the text network has",
    "model": "the folder 'model' that the training job wrote",
    "onnx": "an ONNX file to embed with instead of the stored network",
    "replicas": "how many tasks share each batch; unlike the cluster's size, this changes the weights",
    "strict": "fail on a group that training didn't see",
    "text_network": "an ONNX file that takes padded piece ids and attention masks",
    "text_output": "the name of that network's output which is the embedding",
    "vocabulary": "the text network's pieces, one on each line, or as a JSON object of their ids",
}


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if not location:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, not {text}")
    return name, location


def _get_job_options(job_fn: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job_fn).parameters.values())[2:]


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, generated from the job's docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="featureloom", description="Run a feature or model job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_fn in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        input_group = subparser.add_mutually_exclusive_group(required=True)
        input_group.add_argument(
            "--data",
            metavar="FOLDER",
            help="the folder that holds the input tables by name",
        )
        input_group.add_argument(
            "--table",
            type=_parse_table_location,
            action="append",
            metavar="NAME=PATH",
            help="where one input table is",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="where to write; nothing there is overwritten",
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for option in _get_job_options(job_fn):
            if option.name != "output":
                type_kwargs = OPTION_KWARGS_BY_TYPE[option.annotation.split()[0]]
                default_kwargs = (
                    {"required": True}
                    if option.default is option.empty
                    else {"default": option.default}
                )
                flag = "--" + option.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    help=OPTION_HELP.get(option.name),
                    **type_kwargs,
                    **default_kwargs,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run a job and show its first rows. Jobs that don't write their own output are saved to ``<output>/result``."""
    jobs = jobs or get_all_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("featureloom").setLevel(logging.INFO)

    job_fn = jobs[args["job"]]
    options = {option.name: args[option.name] for option in _get_job_options(job_fn)}
    active_session = SparkSession.getActiveSession()
    with (
        nullcontext(active_session)
        if active_session
        else build_session(args["job"], args["master"])
    ) as spark:
        result_df = job_fn(spark, args["data"] or dict(args["table"]), **options)
        if args["output"] and "output" not in options:
            result_df = Outputs.of(spark, args["output"]).write("result", result_df)
        result_df.show(truncate=40)
