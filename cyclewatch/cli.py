"""Find faults in cyclic sensor signals."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from cyclewatch.operators.prepare import counter_column
from cyclewatch.operators.validation import ValidationError, require_valid
from cyclewatch.plans import jobs
from cyclewatch.session import local_session
from cyclewatch.settings import DEFAULTS, Settings
from cyclewatch.sources import files
from cyclewatch.streaming.jobs import LIVE_JOBS, open_job
from cyclewatch.workspace import temporary_workspace

_CSV_OPTIONS = {
    "delimiter": {"help": "if not a comma"},
    "quote": {"help": "if not a double quote"},
    "encoding": {"help": "if not UTF-8"},
    "decimal": {"help": "the decimal mark, if not a point"},
    "time_format": {
        "help": "Spark datetime pattern, if not yyyy-MM-dd HH:mm:ss[.SSSSSS]"
    },
    "null_markers": {"nargs": "+", "help": "fields that mean null"},
    "skip_lines": {"type": int, "help": "lines before the header"},
    "multi_line": {
        "action": "store_const",
        "const": True,
        "help": "quoted fields may span lines",
    },
    "escape": {"help": "the character that makes the next one plain data"},
    "comment": {"help": "what a comment line starts with"},
    "column_names": {"nargs": "+", "help": "for files without a header"},
    "infer_times": {
        "action": "store_const",
        "const": True,
        "help": "find each file's time format from its content",
    },
    "manifests": {"help": "folder of the manifests of exports in parts"},
    "name_pattern": {
        "help": "regular expression whose first group finds a signal's name in its path"
    },
}


def _print_paths(paths: Mapping[str, str]) -> None:
    for name, path in paths.items():
        print(f"{name}: {path}")


def _get_csv_options(arguments: argparse.Namespace) -> dict[str, Any]:
    """Return the CSV reader options and extra columns specified on the command line."""
    options = {
        name: value
        for name in _CSV_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    if column_specs := [column.partition(":") for column in arguments.extra_columns]:
        options["extra_columns"] = {
            name: data_type or "string" for name, _, data_type in column_specs
        }
    return options


def _detect(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> None:
    """Run all four detectors over a Parquet table of readings and save the reports."""
    reports = jobs.run_detection(
        spark.read.parquet(arguments.readings),
        arguments.output,
        settings,
        statistics=(),
    )
    _print_paths(reports.paths)


def _detect_exports(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> None:
    """Run all four detectors over CSV exports, each a signal of its own, and save the reports."""
    options = _get_csv_options(arguments)
    reports = jobs.run_detection_on_exports(
        spark, arguments.exports, arguments.output, settings, **options
    )
    _print_paths(reports.paths)


def _preprocess(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> None:
    """Audit CSV exports and save them as a Parquet table of segmented readings."""
    readings_df = jobs.preprocess_exports(
        spark,
        arguments.exports,
        arguments.output,
        settings,
        **_get_csv_options(arguments),
    )
    path = files.archive_existing(spark, arguments.output, "readings")
    readings_df.write.parquet(path)
    _print_paths({"readings": path})


def _convert(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> None:
    """Save CSV exports of any dialect as standard CSV, in record order."""
    options = {"cycle_column": counter_column(settings), **_get_csv_options(arguments)}
    jobs.convert_exports(spark, arguments.exports, arguments.output, **options)
    _print_paths({"converted": f"{arguments.output.rstrip('/')}/converted"})


def _validate(spark: SparkSession, arguments: argparse.Namespace, _: Settings) -> None:
    """Check a Parquet table of readings, list every failure, and exit with 1 if there is any."""
    motor_settings_df = (
        spark.read.parquet(arguments.motor_settings)
        if arguments.motor_settings
        else None
    )
    try:
        require_valid(spark.read.parquet(arguments.readings), motor_settings_df)
    except ValidationError as error:
        for failure in error.remaining_failures():
            print(failure, file=sys.stderr)
        raise
    print("All checks passed.")


def _watch(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> None:
    """Run a live job on the files that land in a folder, resuming where it last stopped."""
    job = open_job(
        spark,
        arguments.job,
        arguments.inbox,
        arguments.output,
        settings,
        **_get_csv_options(arguments),
    )
    if arguments.once:
        job.catch_up()
    else:
        job.start(arguments.interval).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cyclewatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--settings",
            type=Path,
            help="JSON file with the settings that differ from the defaults",
        )
        subparser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run on this machine, without spark-submit",
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command("detect", _detect, "readings", "output")
    export_parsers = [
        add_command("detect-exports", _detect_exports, "exports", "output"),
        add_command("preprocess", _preprocess, "exports", "output"),
        add_command("convert", _convert, "exports", "output"),
    ]
    add_command("validate", _validate, "readings").add_argument(
        "--motor-settings", help="Parquet table to check as well"
    )
    watch_parser = add_command("watch", _watch, "inbox", "output")
    watch_parser.add_argument("--job", choices=LIVE_JOBS, required=True)
    watch_parser.add_argument(
        "--once", action="store_true", help="stop when all that has landed is processed"
    )
    watch_parser.add_argument(
        "--interval", default="10 seconds", help="how often to look for new files"
    )
    for csv_subparser in (*export_parsers, watch_parser):
        for name, option_kwargs in _CSV_OPTIONS.items():
            csv_subparser.add_argument(f"--{name.replace('_', '-')}", **option_kwargs)
        csv_subparser.add_argument(
            "--extra-columns", nargs="+", default=[], metavar="NAME[:TYPE]"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        settings = (
            DEFAULTS.updated(json.loads(arguments.settings.read_text()))
            if arguments.settings
            else DEFAULTS
        )
        if arguments.local:
            spark = local_session(arguments.local)
        else:
            spark = (
                SparkSession.builder.appName("cyclewatch")
                .config("spark.ui.enabled", False)
                .getOrCreate()
            )
        with temporary_workspace(spark):
            arguments.run(spark, arguments, settings)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
