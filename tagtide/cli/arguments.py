"""The commands' arguments. Each small function adds one group of them that several commands share."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import UTC, date, datetime

from tagtide.cli import commands
from tagtide.jobs.monitors import WATCHED_PHRASES
from tagtide.plans.catalog import all_plans
from tagtide.sinks.console import TABLE_ROWS
from tagtide.sources.topics import EARLIEST, LATEST, StartPosition
from tagtide.streaming.runner import LIVE_TRIGGER_INTERVAL
from tagtide.streaming.windows import SLIDING_WINDOWS, WATERMARK_DELAY

_DESCRIPTION = """Track, publish, count and index streams of social posts.
A TOPIC is kafka://host:port/name or a folder. An INDEX is es://host:port/name or a folder of bulk-load files."""


def build_parser() -> ArgumentParser:
    """The parser of the whole command line. A streaming command leaves its function in ``job``."""
    parser = ArgumentParser("tagtide", description=_DESCRIPTION)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(job: Callable, *groups: Callable[[ArgumentParser], None]) -> ArgumentParser:
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for add_group in (*groups, _stream, _session):
            add_group(command)
        return command

    command = add(commands.publish, _feed, _keywords, _target)
    command.add_argument(
        "--format", choices=["raw", *commands.STATUS_PRODUCERS], default="raw"
    )

    add(commands.migrate, _source, _target, _quarantine)
    add(commands.language_windows, _source, _windows, _sink)
    add(commands.keyword_windows, _source, _keywords, _windows, _sink)
    add(commands.consume, _source, _sink).add_argument(
        "consumer", choices=commands.CONSUMERS
    )
    add(commands.unite, _source, _delimited_source, _sink)
    add(commands.compare, _source, _delimited_source, _sink)

    command = add(commands.reply_pairs, _feed, _output)
    command.add_argument(
        "--delay-minutes",
        type=int,
        default=60,
        help="how long a delivery may take to be joined live",
    )
    command.add_argument(
        "--viral-posts",
        type=int,
        nargs="+",
        default=[],
        metavar="ID",
        help="spread their replies over tasks",
    )

    command = add(commands.monitor, _source, _output)
    command.add_argument("--streams", type=int, default=1)
    command.add_argument("--phrases", nargs="+", default=WATCHED_PHRASES)

    add(commands.dump, _topic_list, _output)
    add(commands.archive_raw, _topic_list, _output)

    command = add(commands.tail, _topic_list)
    command.add_argument(
        "--contains", metavar="TEXT", help="show only the messages that hold this text"
    )

    add(commands.watch, _source, _output).add_argument(
        "subject", choices=commands.MONITORS
    )
    add(commands.top_hashtags, _source, _output).add_argument(
        "span", choices=commands.TRENDS
    )

    command = add(commands.index, _source, _index, _quarantine)
    command.add_argument("--format", choices=commands.INDEXERS, default="json")

    command = add(commands.replay, _source, _output)
    command.add_argument(
        "--resume", action="store_true", help="start at the stored offsets"
    )

    add(commands.archive_topic, _source, _output)
    add(commands.language_flow, _feed, _keywords, _target, _sink)
    add(commands.index_flow, _feed, _keywords, _target, _index, _quarantine)

    command = subparsers.add_parser(
        "maintain-archive", help="Expire, erase and merge the files of a raw archive."
    )
    command.add_argument("--archive", required=True, metavar="FOLDER")
    command.add_argument("--notices", required=True, nargs="+", metavar="TABLE")
    command.add_argument(
        "--keep-from", required=True, type=date.fromisoformat, metavar="DATE"
    )
    _session(command)

    subparsers.add_parser("plans", help="List the ready-made runs over stored tables.")

    command = subparsers.add_parser(
        "run", help="Run a plan over a folder of stored tables."
    )
    command.add_argument("plan", choices=all_plans(), metavar="PLAN")
    command.add_argument("--data", required=True, metavar="FOLDER")
    command.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result (default: show its first rows)",
    )
    _session(command)
    return parser


def start_position(text: str) -> StartPosition:
    """Either end of a topic, or an ISO time, which is in UTC unless it says otherwise."""
    if text in (EARLIEST, LATEST):
        return text
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """The two sides of ``KEY=VALUE``."""
    key, value = text.split("=", 1)
    return key, value


def _session(command: ArgumentParser) -> None:
    command.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    command.add_argument(
        "--conf", type=setting, action="append", default=[], metavar="KEY=VALUE"
    )


def _stream(command: ArgumentParser) -> None:
    command.add_argument(
        "--checkpoint", metavar="FOLDER", help="give the same again to resume"
    )
    command.add_argument(
        "--interval", default=LIVE_TRIGGER_INTERVAL, help="default: %(default)s"
    )
    command.add_argument(
        "--once", action="store_true", help="process what is there and stop"
    )
    command.add_argument(
        "--progress", metavar="FOLDER", help="keep each batch's figures here"
    )


def _add_subscription_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--start",
        type=start_position,
        help="earliest, latest or a time (default: latest, or earliest with --once)",
    )
    command.add_argument("--group", help="the prefix of the Kafka consumer group")
    command.add_argument("--partitions", type=int, help="how many the Kafka topic has")


def _topic_list(command: ArgumentParser) -> None:
    command.add_argument("topics", nargs="+", metavar="TOPIC")
    _add_subscription_args(command)


def _source(command: ArgumentParser) -> None:
    command.add_argument("--source", required=True, metavar="TOPIC")
    _add_subscription_args(command)


def _delimited_source(command: ArgumentParser) -> None:
    command.add_argument("--delimited", required=True, metavar="TOPIC")


def _target(command: ArgumentParser) -> None:
    command.add_argument("--topic", required=True, metavar="TOPIC")
    command.add_argument(
        "--batch-size", type=int, help="the Kafka producers' batch.size, in bytes"
    )
    command.add_argument("--linger-ms", type=int, help="the Kafka producers' linger.ms")


def _feed(command: ArgumentParser) -> None:
    command.add_argument(
        "--feed",
        required=True,
        metavar="FOLDER",
        help="statuses as Parquet, or JSON lines to publish raw",
    )


def _keywords(command: ArgumentParser) -> None:
    command.add_argument("--keywords", required=True, nargs="+", metavar="FILE")


def _windows(command: ArgumentParser) -> None:
    command.add_argument(
        "--mode", choices=["complete", "append", "update"], default="complete"
    )
    command.add_argument(
        "--window", default=SLIDING_WINDOWS.size, help="default: %(default)s"
    )
    command.add_argument(
        "--slide", default=SLIDING_WINDOWS.slide, help="default: %(default)s"
    )
    command.add_argument(
        "--watermark", default=WATERMARK_DELAY, help="default: %(default)s"
    )


def _sink(command: ArgumentParser) -> None:
    command.add_argument(
        "--sink",
        default=commands.CONSOLE,
        help="a table's folder (default: %(default)s)",
    )
    command.add_argument(
        "--rows", type=int, default=TABLE_ROWS, help="how many rows the console shows"
    )
    command.add_argument(
        "--full-cells", action="store_true", help="do not cut long cells on the console"
    )


def _output(command: ArgumentParser) -> None:
    command.add_argument("--output", required=True, metavar="FOLDER")


def _index(command: ArgumentParser) -> None:
    command.add_argument("--index", required=True, metavar="INDEX")


def _quarantine(command: ArgumentParser) -> None:
    command.add_argument("--quarantine", required=True, metavar="FOLDER")
