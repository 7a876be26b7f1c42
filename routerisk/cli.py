"""Command-line interface: `python -m routerisk JOB INPUT [options]`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from routerisk.config import StressSettings
from routerisk.ml.training import TrainingSettings
from routerisk.plans import (
    dashboard,
    enrichment,
    evaluation,
    features,
    forecasting,
    incremental,
    intake,
    monitoring,
    stages,
    training,
)
from routerisk.session import build_session

_MODULES = (
    stages,
    intake,
    enrichment,
    features,
    training,
    evaluation,
    forecasting,
    dashboard,
    monitoring,
    incremental,
)

# CLI options, each exposed only for jobs whose function has a parameter of the same name.
_OPTIONS = {
    "output_dir": {"help": "where the job keeps its tables and reports"},
    "training_dir": {
        "help": "the output folder of a training run, whose models to use instead of training"
    },
    "max_training_rows": {
        "type": int,
        "help": "about the most labelled rows that a classifier is fitted on",
    },
    "stress_settings": {
        "type": lambda text: StressSettings(**json.loads(text)),
        "help": 'the stress settings that differ from the default, such as {"first_peak_hour": 16}',
    },
    "compared": {
        "type": lambda text: {
            name: StressSettings(**overrides)
            for name, overrides in json.loads(text).items()
        },
        "help": 'named stress settings, such as {"default": {}, "strict": {"high_quantile": 0.7}}',
    },
    "seed": {"type": int, "help": "the seed of all random draws"},
    "cutoff_step": {"type": int, "help": "the first step that is not history"},
    "redo_days": {"type": int, "nargs": "+", "help": "finished days to score again"},
    "generate_ids": {
        "action": "store_true",
        "help": "number the payments of exports without a txn_id column",
    },
    "risks": {"nargs": "*", "help": "the risk levels to show"},
    "routes": {"nargs": "*", "help": "the routes to show"},
    "channels": {"nargs": "*", "help": "the channels to show"},
    "windows": {"nargs": "*", "help": "the time windows to show, such as 18-20"},
}

# Maps CLI options to `TrainingSettings` fields, for jobs that take a `settings` parameter.
_TRAINING_OPTIONS = {
    "seed": "seed",
    "stress_settings": "stress",
    "max_training_rows": "max_training_rows",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `routerisk.plans` whose first parameter is `spark`, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and either write its result to Parquet or show the first rows."""
    args = vars(_build_parser().parse_args(argv))
    job = discover_jobs()[args.pop("job")]
    input_path, master, result_dir = (
        args.pop(name, None) for name in ("input", "master", "result_dir")
    )
    if "settings" in inspect.signature(job).parameters:
        overrides = {
            field: args.pop(option)
            for option, field in _TRAINING_OPTIONS.items()
            if option in args
        }
        args["settings"] = TrainingSettings(**overrides)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("routerisk").setLevel(logging.INFO)
    result_df = job(spark or build_session(master), input_path, **args)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="routerisk", description="Failure-risk analytics for payment routes."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        parameters = inspect.signature(job).parameters
        _, input_param, *required = (
            name for name, param in parameters.items() if param.default is param.empty
        )
        subparser.add_argument("input", metavar=input_param.upper())
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result-dir", help="a new folder to save the result in, as Parquet"
        )
        for option, kwargs in _OPTIONS.items():
            if option in parameters or (
                option in _TRAINING_OPTIONS and "settings" in parameters
            ):
                subparser.add_argument(
                    f"--{option.replace('_', '-')}",
                    required=option in required,
                    **kwargs,
                )
    return parser
