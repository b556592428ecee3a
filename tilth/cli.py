"""Command-line interface: ``python -m tilth JOB --data-dir DIR [--out-dir DIR] [job options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tilth.operators.shortlists import SHORTLISTS
from tilth.plans import (
    advice,
    clustering,
    dashboard,
    evaluation,
    exploration,
    features,
    feedback,
    ingest,
    preferences,
    requirements,
    training,
)
from tilth.session import build_session
from tilth.sources.sinks import write_csv, write_table
from tilth.sources.storage import exists
from tilth.streaming import jobs as streams

_JOB_MODULES = (
    ingest,
    exploration,
    requirements,
    features,
    training,
    evaluation,
    clustering,
    preferences,
    advice,
    feedback,
    dashboard,
    streams,
)

_OPTION_HELP = {
    "out_dir": "folder for the tables, reports and models; by default a new one, whose path is logged",
    "model": "path of a saved classifier to use instead of training one",
    "neighbor_model": "path of a saved neighbour model to answer from",
    "rating_model": "path of a saved factor model to take the ratings from",
    "user_id": "only this farmer",
    "shortlist": f"only this list: {', '.join(SHORTLISTS)}",
    "count": "how many of the best to keep",
    "crops": "how many crops to take",
    "bins": "number of bins",
    "test_share": "share of each crop's samples that is set aside",
    "neighbors": "number of samples that vote",
    "draws": "number of settings to try",
    "clusters": "number of clusters",
    "most": "largest number of clusters to try",
    "radius": "standardised distance up to which two points are neighbours",
    "reach": "share of the search radius within which other cells are visited; 1 is exact",
    "error": "error that an estimate may have; a smaller one takes more work",
    "database": "folder that build_crop_database wrote; --data-dir is then not needed",
    "sql": "text of the query",
    "batch": "name of this delivery; one that was taken in before is not counted again",
    "tokenizer_dir": "folder of the vocabulary files; by default the one that TOKENIZER_DIR names",
    "warming": "degrees Celsius added to the temperature",
    "rainfall_change": "millimetres added to the rainfall",
    "batches": "number of periods that the log is applied in",
    "interval": "keep watching for files at this interval, such as '1 minute'",
    "files_per_batch": "most files in one batch",
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a command-line option for each job-specific keyword parameter."""
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if name == "strict":
            parser.set_defaults(strict=True)
        else:
            option_type = (typing.get_args(hints[name]) or (hints[name],))[0]
            help_text = _OPTION_HELP[name] + (
                "" if parameter.default is None else " (default: %(default)s)"
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=option_type,
                default=parameter.default,
                help=help_text,
            )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tilth", description="Soil, climate and crop analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        requires_data_dir = "database" not in inspect.signature(job).parameters
        subparser.add_argument(
            "--data-dir", required=requires_data_dir, help="folder of the input tables"
        )
        subparser.add_argument(
            "--result",
            help="new folder for the result: CSV if it ends in .csv, else Parquet",
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run a job from ``modules``, then preview its result or write it to ``--result``. Return the exit status."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tilth").setLevel(logging.INFO)
    try:
        spark = build_session()
        if result_path and exists(spark, result_path):
            raise FileExistsError(f"{result_path} exists already.")
        result = job(spark, **options)
    except (ValueError, OSError) as exc:
        print(f"{job.__name__} failed: {exc}", file=sys.stderr)
        return 1
    if result_path is None:
        result.show(truncate=40)
    elif result_path.endswith(".csv"):
        write_csv(result, result_path)
    else:
        write_table(result, result_path)
    return 0
