"""Command-line interface: ``python -m newsvane JOB --data FOLDER [--out FOLDER] [settings]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from newsvane.errors import (
    MissingColumnsError,
    MissingInputError,
    NotConvergedError,
    NotEnoughDataError,
    StageFailedError,
)
from newsvane.session import build_session
from newsvane.settings import ForestSettings, LabelSettings, SignalThresholds
from newsvane.storage.tables import write_table

log = logging.getLogger("newsvane")

_JOB_MODULES = (
    "runs news sentiment prices features datasets training signals evaluation updates streams"
).split()
# A job with a parameter of one of these names gets a CLI option for each field of that class.
_SETTINGS = {
    "labels": LabelSettings,
    "forest": ForestSettings,
    "thresholds": SignalThresholds,
}
_SETTING_OPTIONS = {
    "use_threshold": {
        "action": "store_true",
        "help": "label only moves beyond the threshold",
    },
    "horizon": {
        "type": int,
        "help": "trading days ahead for threshold labels (%(default)s)",
    },
    "threshold": {
        "type": float,
        "help": "return that a labeled move must exceed (%(default)s)",
    },
    "n_trees": {"type": int, "help": "trees in the forest (%(default)s)"},
    "max_depth": {"type": int, "help": "greatest depth of a tree (unlimited)"},
    "min_leaf": {"type": int, "help": "fewest rows in a leaf (%(default)s)"},
    "seed": {"type": int, "help": "seed of all random draws (%(default)s)"},
    "max_rows_per_tree": {
        "type": int,
        "help": "rows that a tree is grown from (%(default)s)",
    },
    "n_groves": {
        "type": int,
        "help": "separate samples that the trees share (%(default)s)",
    },
    "n_bins": {"type": int, "help": "quantile bins per numeric feature (%(default)s)"},
    "buy": {"type": float, "help": "BUY from this probability up (%(default)s)"},
    "sell": {"type": float, "help": "SELL from this probability down (%(default)s)"},
}
_OPTIONS = {
    "start": {"type": date.fromisoformat, "help": "first date, YYYY-MM-DD"},
    "end": {"type": date.fromisoformat, "help": "last date, YYYY-MM-DD"},
    "cut": {
        "type": date.fromisoformat,
        "help": "first arrival day of the second delivery",
    },
    "train_before": {
        "type": date.fromisoformat,
        "help": "first date that is not trained on",
    },
    "tune": {"action": "store_true", "help": "search forest settings before training"},
    "by_publication": {
        "action": "store_true",
        "help": "date articles by publication, not fetch",
    },
    "merged_table": {"help": "stored merged table to start from, Parquet or CSV"},
    "feature_table": {"help": "stored feature table to start from, Parquet or CSV"},
    "model_dir": {"help": "folder of a stored model"},
    "tone_model_dir": {
        "help": "folder of an ONNX transformer to classify the tone with"
    },
    "label_table": {"help": "table of your own labels, Parquet or CSV"},
    "folder": {"help": "folder of CSV price files"},
    "cost_bp": {"type": float, "help": "cost of trading, in basis points"},
    "k": {"type": int, "help": "rows to keep per group"},
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public job functions, keyed by name."""
    modules = (import_module(f"newsvane.plans.{name}") for name in _JOB_MODULES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    requires_out_dir = (
        "out_dir" in parameters and parameters["out_dir"].default is not None
    )
    subparser.add_argument("--data", required=True, help="folder of the input tables")
    subparser.add_argument(
        "--out", required=requires_out_dir, help="folder to keep the results in"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="rows to print (default 20)"
    )
    for name, parameter in parameters.items():
        if name in _OPTIONS:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                _to_cli_flag(name),
                default=parameter.default,
                required=required,
                **_OPTIONS[name],
            )
        elif name in _SETTINGS:
            for field, default in asdict(parameter.default).items():
                subparser.add_argument(
                    _to_cli_flag(field), default=default, **_SETTING_OPTIONS[field]
                )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "newsvane", description="Trading signals from news and prices."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs().items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=docstring), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its first rows. Return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    job, out_dir = jobs()[args["job"]], args["out"]
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: args[name] for name in _OPTIONS if name in parameters}
    for name, settings_cls in _SETTINGS.items():
        if name in parameters:
            job_kwargs[name] = settings_cls(
                **{field.name: args[field.name] for field in fields(settings_cls)}
            )
    if "out_dir" in parameters:
        job_kwargs["out_dir"] = out_dir
    try:
        result_df = job(build_session(), args["data"], **job_kwargs)
    except (
        MissingInputError,
        MissingColumnsError,
        NotConvergedError,
        NotEnoughDataError,
        StageFailedError,
    ) as error:
        log.error("%s", error)
        return 1
    if out_dir and "out_dir" not in parameters:
        result_df = write_table(result_df, f"{out_dir}/{args['job']}")
    result_df.show(args["show"], truncate=60)
    return 0
