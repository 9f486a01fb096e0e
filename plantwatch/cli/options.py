"""Shared CLI options, and helpers that build objects from the parsed arguments."""

import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence

from plantwatch.sources.database import JdbcSource
from plantwatch.sources.topics import FolderTopic, KafkaTopic, open_topic

type Option = tuple[str, dict[str, object]]
type Command = tuple[Callable, Sequence[Option]]

_BOOLEAN_VALUES = {"true": True, "false": False}
_TYPE_CONVERTERS = {int: int, float: float, bool: _BOOLEAN_VALUES.__getitem__}


class UsageError(Exception):
    """Raised when arguments parse individually but are invalid in combination."""


def register(commands: list[Command], *options: Option) -> Callable:
    """Return a decorator that adds a `(spark, args)` handler and its options to `commands`."""

    def decorator(handler: Callable) -> Callable:
        commands.append((handler, options))
        return handler

    return decorator


def option(name: str, description: str, **kwargs) -> Option:
    """Define a command argument. `kwargs` are passed to `ArgumentParser.add_argument`."""
    return name, {"help": description, **kwargs}


def location(name: str, description: str) -> Option:
    """Define a required file or directory path, on any file system that Spark can access."""
    return option(name, description, required=True, metavar="LOCATION")


def key_value_option(name: str, description: str) -> Option:
    """Define a repeatable NAME=VALUE option."""
    return option(
        name,
        description,
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


WAREHOUSE = location(
    "--warehouse", "the folder that holds the tables and the jobs' state"
)
POLLS = location("--polls", "the poll export: quoted CSV with a header")
TOPOLOGY = location("--topology", "the topology export: CSV with a header")
OUTPUT = location("--output", "a new folder for the output")
ONE_LINE = option(
    "--one-line",
    "no CSV field holds a line break, so a large file can be read by many tasks",
    dest="line_breaks",
    action="store_false",
)
SETTINGS = key_value_option(
    "--set", "override a default of the job, such as row_limit=20"
)
TOPIC = (
    option("--brokers", "Kafka brokers, as host:port with commas between them"),
    option("--topics", "Kafka topics, with commas between them"),
    option("--folder", "a folder of messages, in place of Kafka"),
)
DATABASE = (
    option("--jdbc-url", "an outside database to use"),
    key_value_option("--jdbc-option", "an option for Spark's JDBC source"),
)


def topic_from_args(args: Namespace, **kwargs) -> KafkaTopic | FolderTopic:
    """Open the topic specified by the `TOPIC` options."""
    try:
        return open_topic(
            brokers=args.brokers, topics=args.topics, folder=args.folder, **kwargs
        )
    except ValueError as error:
        raise UsageError(error) from error


def database_from_args(args: Namespace) -> JdbcSource | None:
    """Return the JDBC source specified by the `DATABASE` options, or None if no URL is set."""
    return JdbcSource(args.jdbc_url, dict(args.jdbc_option)) if args.jdbc_url else None


def parse_settings(
    target: Callable, overrides: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Parse `SETTINGS` overrides into kwargs for the parameters of `target` that have defaults."""
    param_types = {
        name: parameter.annotation
        for name, parameter in inspect.signature(target).parameters.items()
        if parameter.default is not parameter.empty
    }
    settings = {}
    for name, raw_value in overrides:
        if name not in param_types:
            raise UsageError(
                f"no setting {name}; there is {', '.join(param_types) or 'none'}"
            )
        try:
            settings[name] = _TYPE_CONVERTERS.get(param_types[name], str)(raw_value)
        except (KeyError, ValueError) as error:
            raise UsageError(f"{name} cannot be {raw_value!r}") from error
    return settings
