"""Command-line interface with one subcommand per job and one option per job setting."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from mailyield.jobs import JOBS
from mailyield.plans.reviews.publishing import latest_reports
from mailyield.session import build_session
from mailyield.settings import LossRules, TrendRules, get_default_as_of
from mailyield.sources import files
from mailyield.sources.readers import Folder
from mailyield.sources.writers import write_table
from mailyield.streaming.runner import Pace

# Jobs read a directory of input tables; latest_reports reads a directory of published reports.
COMMANDS = {**JOBS, latest_reports.__name__: latest_reports}
FORMATS = ("parquet", "csv", "json", "orc")


def _json(text: str) -> dict:
    """Parse an inline JSON object, or load one from a file path."""
    return json.loads(
        text if text.lstrip().startswith("{") else Path(text).read_text("utf-8")
    )


def _loss_rules(text: str) -> LossRules:
    fields = _json(text)
    if "cost_limits" in fields:
        fields["cost_limits"] = {
            int(days): limit for days, limit in fields["cost_limits"].items()
        }
    return LossRules(**fields)


def _trend_rules(text: str) -> TrendRules:
    fields = _json(text)
    if "since" in fields:
        fields["since"] = date.fromisoformat(fields["since"])
    return TrendRules(**fields)


# Keyed by the type of a setting's default. Other types are parsed by their own constructor.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    type(None): {"type": _json, "metavar": "JSON"},
    LossRules: {"type": _loss_rules, "metavar": "JSON"},
    TrendRules: {"type": _trend_rules, "metavar": "JSON"},
    Pace: {"type": lambda text: Pace(**_json(text)), "metavar": "JSON"},
}


def _get_argparse_kwargs(default: object) -> dict:
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "+"}
    return _ARGPARSE_KWARGS_BY_TYPE.get(type(default), {"type": type(default)})


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Return the job's default settings, with ``as_of`` pinned for the whole run."""
    defaults = dict(job.__kwdefaults__ or {})
    if "as_of" in defaults:
        defaults["as_of"] = get_default_as_of()
    return defaults


def _has_output_param(job: Callable) -> bool:
    return "output" in inspect.signature(job).parameters


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    add = parser.add_argument
    add("input", help="folder that holds the input tables")
    add(
        "--output",
        required=_has_output_param(job),
        help="folder for the job's tables and its result",
    )
    add(
        "--format",
        choices=FORMATS,
        default="parquet",
        help="format of the input tables",
    )
    add(
        "--output-format",
        choices=FORMATS,
        default="parquet",
        help="format of the reports",
    )
    add("--timestamp-format", help="Spark pattern of timestamps that are not ISO")
    json_opts = {"type": _json, "default": {}, "metavar": "JSON"}
    add(
        "--headers",
        **json_opts,
        help="per table, a map from source headers to column names",
    )
    add(
        "--paths",
        **json_opts,
        help="per table, a path other than <input>/<table>.<format>",
    )
    add("--reader-options", **json_opts, help="options for Spark's reader")
    for name, default in _get_job_defaults(job).items():
        if name != "output_format":
            opts = _get_argparse_kwargs(default)
            add(
                "--" + name.replace("_", "-"),
                default=default,
                help=f"default: {default}",
                **opts,
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        "mailyield", description="E-mail marketing analytics."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(COMMANDS.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows. With ``--output``, write to ``<output>/results/<job>``."""
    args = build_parser().parse_args(argv)
    job = COMMANDS[args.job]
    source = Folder(
        args.input,
        format=args.format,
        headers=args.headers,
        paths=args.paths,
        options=args.reader_options,
        timestamp_format=args.timestamp_format,
    )
    settings = {name: getattr(args, name) for name in _get_job_defaults(job)}
    if _has_output_param(job):
        settings["output"] = args.output

    result_df = job(build_session(), source, **settings)
    if args.output:
        path = files.join(args.output, "results", args.job)
        result_df = write_table(result_df, path, args.output_format)
    result_df.show()
