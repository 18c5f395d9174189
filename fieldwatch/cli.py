"""Command-line interface: `python -m fieldwatch <command>`.

Each public function in `commands` is a subcommand. Its required parameters become positional
arguments and its optional ones become flags, so new commands are registered automatically.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from fieldwatch import catalog, commands
from fieldwatch.schemas import SOURCES
from fieldwatch.session import start_session

_HELP = {
    "feeds": "stored Atom feeds: a Parquet table of responses or, for a batch, a folder of files",
    "pages": "stored search responses: a Parquet table or, for a batch, a folder of files",
    "archive": "an archive that ingestion wrote",
    "source": " or ".join(SOURCES),
    "raw_papers": "the raw paper table",
    "raw_repos": "the raw repository table",
    "raw_table": "the raw table of that source",
    "table": "the Parquet table to work on",
    "tables_dir": "a folder of input tables, each stored as <name>.parquet",
    "terms": "a table of term_id, topic and keyword",
    "batch": "a table of newly built documents",
    "data_dir": "the corpus's data folder, which holds raw/ and silver/",
    "output": "the table to write; an existing one is replaced",
    "output_dir": "the folder for everything that the command writes",
    "set_aside": "the table that collects rows without an id",
    "first": "the first month to rebuild, as YYYY-MM",
    "last": "the last month to rebuild, as YYYY-MM",
    "name": "one of the queries listed below",
    "query": 'groups of terms with OR between them, such as "llm evaluation OR cat:cs.AI"',
    "max_results": "keep only this many of the newest hits",
    "every": 'keep running at this interval, such as "5 minutes", instead of ending',
    "partitions": "tasks per shuffle; a new stream splits its state into as many parts for good",
}


def _format_query_list() -> str:
    lines = [
        f"  {name}: {query.__doc__}"
        for name, query in catalog.discover_queries().items()
    ]
    return "\n".join(["queries:", *sorted(lines)])


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    choices = {"source": SOURCES, "name": list(catalog.discover_queries())}
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        name = parameter.name
        help_text = _HELP[parameter.name]
        if parameter.default is parameter.empty:
            parser.add_argument(
                name, choices=choices.get(name), metavar=name.upper(), help=help_text
            )
        else:
            arg_type, _ = typing.get_args(parameter.annotation)
            parser.add_argument(
                f"--{name.replace('_', '-')}", type=arg_type, help=help_text
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldwatch")
    parser.add_argument("--partitions", type=int, help=_HELP["partitions"])
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in catalog.get_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_query_list() if command is commands.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = start_session()
    if partitions := arguments.pop("partitions"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    arguments.pop("command")(spark, **arguments)
