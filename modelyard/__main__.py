"""Command line for all jobs: ``python -m modelyard JOB DATA_DIR [--output-dir DIR] [options]``.

A job is a public function that takes a Spark session and ``data_dir``. Its further parameters
become options, and its docstring becomes the help text.
"""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

import modelyard

JOB_PACKAGES = ("modelyard.plans", "modelyard.sources", "modelyard.streaming")


def find_jobs(packages: Sequence[str] = JOB_PACKAGES) -> dict[str, Callable]:
    """Discover the job functions in ``packages`` and return them keyed by name."""
    jobs = {}
    module_names = [
        info.name
        for package in packages
        for info in pkgutil.iter_modules(
            importlib.import_module(package).__path__, f"{package}."
        )
    ]
    for module_name in module_names:
        for name, member in inspect.getmembers(importlib.import_module(module_name)):
            if inspect.isfunction(member) and not name.startswith("_"):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = member
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None, packages: Sequence[str] = JOB_PACKAGES) -> None:
    """Run the selected job and write or display the resulting DataFrame."""
    jobs = find_jobs(packages)
    parser = argparse.ArgumentParser(prog="modelyard", description=modelyard.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                # Numeric and list options are parsed as JSON.
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=(
                        str if parameter.annotation in (str, str | None) else json.loads
                    ),
                    default=parameter.default,
                )
        subparser.add_argument(
            "--result", help="new folder for the returned table, as Parquet"
        )

    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    result_path = options.pop("result")
    spark = SparkSession.builder.appName(name).getOrCreate()
    result_df = jobs[name](spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
