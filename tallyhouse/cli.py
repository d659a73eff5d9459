"""Run one job from the command line, for example from a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallyhouse.catalogue import Jobs, jobs
from tallyhouse.session import build_session

# Additional parameters that jobs may accept, mapped to their argparse settings.
OPTIONS = {
    "target_dir": {
        "help": "folder of the stored tables; without it the run is a trial that keeps nothing"
    },
    "strict": {
        "action": "store_true",
        "help": "fail on rows that would otherwise be quarantined or reported",
    },
    "run_id": {
        "help": "name of this run, such as its date; repeat it to resume after a stop"
    },
    "every": {"help": "keep running with this trigger interval, such as '30 minutes'"},
    "copied_through": {
        "help": "last log sequence number whose changes the order tables hold"
    },
    "position": {
        "nargs": 2,
        "metavar": ("START_LSN", "SEQ_VAL"),
        "help": "a position in the change logs",
    },
    "extracted_at": {
        "help": "stamp of tonight's extract (yyyy-mm-dd hh:mm:ss); repeat it to resume after a stop"
    },
    "staging_url": {"required": True, "help": "JDBC URL of the staging database"},
    "warehouse_url": {"required": True, "help": "JDBC URL of the warehouse database"},
    "train_before": {"help": "learn only from orders before this day (yyyy-mm-dd)"},
}


def build_parser(available: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run one job on a folder of source tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (available or jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source_dir",
            help="folder of the source tables; loads and cycles also take a JDBC URL",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the job's result as Parquet; without it, show a few rows",
        )
        for parameter, settings in OPTIONS.items():
            if parameter in inspect.signature(job).parameters:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **settings,
                )
    return parser


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> None:
    """Run one of the `available` jobs, which default to the sales warehouse jobs."""
    args = vars(build_parser(available).parse_args(argv))
    job, output = args.pop("job"), args.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = job(build_session(f"tallyhouse {job.__name__}"), **args)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
