"""Command-line interface for running jobs on input files and queries on input tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from textsignal import plans
from textsignal.core.outputs import publish
from textsignal.core.session import build_session
from textsignal.core.word_lists import WordList
from textsignal.jobs.backtest import run_backtest
from textsignal.jobs.collection_report import run_collection_report
from textsignal.jobs.experiment import run_classifier_experiment
from textsignal.jobs.forum_dataset import run_forum_dataset
from textsignal.jobs.headline_predictors import run_nearest_day, run_word_score
from textsignal.jobs.text_classifier import run_text_classifier
from textsignal.operators.tuning import ModelSettings
from textsignal.streaming.forum import land_post_files

Commands = Mapping[str, Callable[..., DataFrame]]

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 60

JOBS = {
    "word-score": run_word_score,
    "nearest-day": run_nearest_day,
    "text-classifier": run_text_classifier,
    "classifier-experiment": run_classifier_experiment,
    "backtest": run_backtest,
    "forum-dataset": run_forum_dataset,
    "collection-report": run_collection_report,
    "land-posts": land_post_files,
}

# argparse options for each job or query parameter.
_OPTIONS = {
    "data_dir": {"help": "folder of input tables"},
    "input_dir": {"help": "a landed file, or a folder of them"},
    "output_dir": {"help": "folder for the tables that are written"},
    "threads": {"help": "Parquet table of forum thread fetches"},
    "comments": {"help": "Parquet table of forum comment fetches"},
    "prices": {"help": "Parquet table of price fetches"},
    "predictions": {"help": "Parquet table of symbol, day and prediction"},
    "cut": {"type": date.fromisoformat, "help": "first test day, as yyyy-mm-dd"},
    "day": {"type": date.fromisoformat, "help": "the day to look up, as yyyy-mm-dd"},
    "keywords": {
        "nargs": "+",
        "help": "a thread is relevant if its title has one of these",
    },
    "repeat_first": {
        "action": argparse.BooleanOptionalAction,
        "help": "count Top1 twice",
    },
    "keep_ties": {
        "action": argparse.BooleanOptionalAction,
        "help": "keep all tied nearest days",
    },
    "bloom_filter": {
        "action": "store_true",
        "help": "select threads by a Bloom filter",
    },
    "separator": {"choices": ["", " "], "help": "what is put between a day's comments"},
    "min_total": {
        "type": int,
        "help": "a word is scored if it occurs more often than this",
    },
    "score_bound": {"type": float, "help": "the largest size of a word's score"},
    "min_count": {
        "type": int,
        "help": "occurrences on up days that put a word into the sets",
    },
    "seed": {
        "type": int,
        "help": "seed of a random split into training and test documents",
    },
    "train_share": {
        "type": float,
        "help": "share of the documents that a random split trains on",
    },
    "models": {
        "type": lambda text: ModelSettings.with_changes(json.loads(text)),
        "help": 'changed settings and grids, such as {"linear_svc": {"candidates": [0.1, 1]}}',
    },
    "band_rows": {
        "type": int,
        "help": "MinHash values per band; more suit larger tables",
    },
    "files_per_batch": {"type": int, "help": "most files in one batch of the stream"},
    "stop_words": {
        "type": lambda path: WordList(Path(path).read_text(encoding="utf-8").split()),
        "help": "text file of stop words, in place of Spark ML's English ones",
    },
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries exported by the ``textsignal.plans`` modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.name.endswith("_sql"):
            module = importlib.import_module(module_info.name)
            queries.update(
                {name: getattr(module, name) for name in getattr(module, "__all__", ())}
            )
    return queries


def build_parser(runs: Commands | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in ``runs`` and one option per parameter.

    ``runs`` defaults to all jobs and queries.
    """
    parser = argparse.ArgumentParser(prog="textsignal", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, handler in (runs or {**JOBS, **discover_queries()}).items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--save", metavar="DIR", help="also store the result in this folder"
        )
        _, *parameters = inspect.signature(handler).parameters.values()
        for parameter in parameters:
            flag = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag, required=required, **_OPTIONS.get(parameter.name, {})
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    runs: Commands | None = None,
) -> None:
    """Run one command and print the first rows of its result."""
    args = vars(build_parser(runs).parse_args(argv))
    name = args.pop("command")
    handler = args.pop("run")
    save_dir = args.pop("save", None)
    result = handler(spark or build_session(), **args)
    if save_dir:
        result = publish(result, save_dir, name)
    result.show(PREVIEW_ROWS, truncate=PREVIEW_WIDTH)
