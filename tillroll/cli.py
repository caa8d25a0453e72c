"""Command-line interface: `python -m tillroll JOB --source FOLDER [--target FOLDER] ...`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from tillroll.catalog import JOBS
from tillroll.quality.warehouse_tests import failed_tests
from tillroll.session import build_session
from tillroll.sources.tables import Sources
from tillroll.storage.warehouse import Warehouse

DATA_TEST_JOBS = {
    "daily_refresh",
    "monthly_full_build",
    "monthly_product_release",
    "run_data_tests",
}

# argparse settings per job parameter. Each job exposes only the options in its signature.
OPTIONS = {
    "source": {"required": True, "help": "folder of the input tables"},
    "target": {"required": True, "help": "folder under which the job keeps its tables"},
    "built": {"help": "target of a finished build, whose stored tables are read"},
    "as_of": {
        "type": date.fromisoformat,
        "help": "the job's 'today' (default: the real one)",
    },
    "append": {
        "action": "store_true",
        "help": "add to the raw tables instead of replacing them",
    },
    "jdbc_url": {
        "help": "read the app's tables from this database instead of from the source"
    },
    "categories": {"nargs": "+", "help": "parent categories to include (default: all)"},
    "stores": {"nargs": "+", "help": "stores to include (default: all)"},
    "year_months": {
        "nargs": "+",
        "help": "months to include, such as 2026-03 (default: all)",
    },
    "interval": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "batch_bytes": {
        "type": int,
        "help": "the most input that one batch of a stream takes",
    },
    "recheck": {
        "action": "store_true",
        "help": "drop lines whose receipt or panelist has lapsed",
    },
    "learned": {
        "help": "target whose stored aliases, categories and brand reviews count too"
    },
    "decisions": {
        "help": "CSV file or folder with input_brand, decision and master_brand"
    },
    "waivers": {
        "help": "CSV file or folder with test, max_failures, valid_until and reason"
    },
    "run_starts": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "days on which a run begins",
    },
    "overrule": {
        "action": "store_true",
        "help": "let hand-kept entries replace learned ones",
    },
    "threshold": {
        "type": float,
        "help": "the cosine from which a match needs no review",
    },
    "brands": {"type": int, "help": "how many of the nearest brands to rerank"},
    "lookbacks": {
        "type": int,
        "help": "on how many earlier days to observe each panelist",
    },
    "request": {
        "nargs": 3,
        "metavar": ("CLIENT", "CATEGORY", "MONTH"),
        "help": "write just this report, and leave the delivery alone",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Consumer-panel jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(job).parameters:
            if parameter in OPTIONS:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **OPTIONS[parameter]
                )
        subparser.add_argument(
            "--output", help="new folder for the result as Parquet; else it is shown"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Return exit code 1 if it ran data tests and any failed, otherwise 0."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    if "as_of" in options:
        options["as_of"] = options["as_of"] or date.today()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)

    spark = build_session(f"tillroll {job_name}")
    sources = Sources(spark, options["source"])
    sources.require(sources.stored_tables())
    job_kwargs = {
        option: value for option, value in options.items() if value is not None
    }
    result = JOBS[job_name](spark, **job_kwargs)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n=100, truncate=40)
    return (
        1
        if job_name in DATA_TEST_JOBS
        and failed_tests(Warehouse(spark, options["target"]))
        else 0
    )
