"""Command-line interface: ``shelfscore JOB DATA_DIR [options]``.

Every public function in the job modules that takes ``(spark, data_dir, ...)`` is exposed as a job, and its
scalar parameters become that job's options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from shelfscore.models.forest import ForestSettings
from shelfscore.models.tuning import Candidate, param_grid
from shelfscore.plans import (
    catalog,
    classic,
    evaluation,
    features,
    ingest,
    profiling,
    rankers,
    ratings,
    scoring,
    search,
    steps,
    vocabulary,
)
from shelfscore.runtime.scratch import temporary_scratch
from shelfscore.runtime.session import build_session
from shelfscore.sources.outputs import write_table
from shelfscore.streaming import jobs as streams

JOB_MODULES = (
    classic,
    ingest,
    features,
    scoring,
    evaluation,
    rankers,
    search,
    ratings,
    vocabulary,
    catalog,
    profiling,
    streams,
    steps,
)

_OPTION_TYPES = {"int": int, "float": float, "str": str}


def find_jobs() -> dict[str, Callable]:
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfscore", description="Product-search relevance on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result",
            help="store the returned rows as Parquet here, instead of showing a few",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = _flag(parameter.name)
    type_name = parameter.annotation.removesuffix(" | None")
    if type_name == "bool":
        parser.add_argument(flag, action="store_true")
    elif isinstance(parameter.default, ForestSettings):
        for name, default in asdict(parameter.default).items():
            parser.add_argument(
                _flag(name),
                type=int,
                default=default,
                help="of the forest; default: %(default)s",
            )
    elif parameter.name == "grid":
        _add_grid_search_options(parser, parameter.default)
    elif parameter.default is parameter.empty or parameter.name == "output_dir":
        parser.add_argument(flag, required=True)
    elif type_name in _OPTION_TYPES:
        parser.add_argument(
            flag,
            type=_OPTION_TYPES[type_name],
            default=parameter.default,
            help="default: %(default)s",
        )


def _add_grid_search_options(
    parser: argparse.ArgumentParser, grid: Sequence[Candidate]
) -> None:
    depths, tree_counts = (
        sorted({getattr(candidate, name) for candidate in grid})
        for name in ("max_depth", "num_trees")
    )
    feature_lists = list(
        dict.fromkeys(
            f"{candidate.feature_set}={','.join(candidate.features)}"
            for candidate in grid
        )
    )
    parser.add_argument(
        "--depths",
        type=int,
        nargs="+",
        default=depths,
        help="to try; default: %(default)s",
    )
    parser.add_argument(
        "--trees",
        type=int,
        nargs="+",
        default=tree_counts,
        help="to try; default: %(default)s",
    )
    parser.add_argument(
        "--feature-lists",
        nargs="+",
        default=feature_lists,
        metavar="NAME=COLUMN,...",
        help="to try; default: %(default)s",
    )


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = ForestSettings(
            *[options.pop(field.name) for field in fields(ForestSettings)]
        )
    if "grid" in inspect.signature(job).parameters:
        feature_lists = {
            name: columns.split(",")
            for name, columns in _parse_key_value_pairs(
                options.pop("feature_lists")
            ).items()
        }
        options["grid"] = param_grid(
            options.pop("depths"), options.pop("trees"), feature_lists
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfscore").setLevel(logging.INFO)

    spark = build_session(
        f"shelfscore {job.__name__}", _parse_key_value_pairs(options.pop("conf"))
    )
    with temporary_scratch(spark):
        result = job(spark, **options)
        if result is not None and result_path:
            write_table(result, result_path)
        elif result is not None:
            result.show(truncate=40)
