"""Run, watch, audit and query the customer layers, or run one of the ready-made jobs."""

import argparse
import inspect
import logging
import signal
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from rollcall.catalog import Job, discover_jobs, get_job_summary
from rollcall.model import PROFILE_TOPIC, RESPONSE_COLUMNS, build_ddl_schema
from rollcall.session import get_session
from rollcall.sources import versioned
from rollcall.sources.tables import stream_files
from rollcall.sources.topics import FolderTopic, KafkaTopic, Topic
from rollcall.streaming import publisher
from rollcall.streaming.freshness import FreshnessMonitor
from rollcall.streaming.layers import Layers


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    return args.command(args) or 0


def publish(args: argparse.Namespace) -> None:
    """Publish the profiles in saved service responses to the topic."""
    responses = stream_files(
        get_session(), args.responses, build_ddl_schema(RESPONSE_COLUMNS)
    )
    with _graceful_shutdown(is_endless=bool(args.interval)):
        publisher.publish(responses, _create_topic(args), args.progress, args.interval)


def run(args: argparse.Namespace) -> None:
    """Take the topic through Bronze and Silver to the Gold tables."""
    layers = Layers(get_session(), args.namespace, schema=args.schema)
    with _graceful_shutdown(is_endless=bool(args.interval)):
        if args.interval:
            layers.run_forever(_create_topic(args), args.interval)
        else:
            layers.run(_create_topic(args))


def audit(args: argparse.Namespace) -> int:
    """Audit the drained layers against the topic. The exit status is 1 if a check fails."""
    sizes, checks = Layers(get_session(), args.namespace).audit(_create_topic(args))
    sizes.orderBy("table_name").show(truncate=False)
    checks.orderBy("check_name").show(truncate=False)
    return 0 if checks.filter("status = 'FAIL'").isEmpty() else 1


def watch(args: argparse.Namespace) -> None:
    """Report each layer's backlog and its delay behind the topic."""
    monitor = FreshnessMonitor(
        Layers(get_session(), args.namespace), _create_topic(args)
    )
    monitor.measure().show(truncate=False)
    with _graceful_shutdown(is_endless=True):
        while args.every:
            time.sleep(args.every)
            monitor.measure().show(truncate=False)


def sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the nine tables of the layers."""
    spark = get_session()
    Layers(spark, args.namespace).register_views()
    _write_or_show(spark.sql(args.query), args.output)


def job(args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs over a folder of input tables."""
    function = discover_jobs()[args.name]
    settings = _parse_job_settings(function, dict(args.set))
    if args.target:
        if "target" not in inspect.signature(function).parameters:
            raise SystemExit(
                f"{args.name} stores no tables of its own; use --output to keep its result."
            )
        settings["target"] = args.target
    _write_or_show(function(get_session(), args.data_dir, **settings), args.output)


def jobs(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, function in discover_jobs().items():
        print(f"{name:26} {get_job_summary(function)}")


def leftovers(args: argparse.Namespace) -> None:
    """List the folders that no table of a job needs any more."""
    for folder in versioned.leftovers(get_session(), args.root):
        print(folder)


def _create_topic(args: argparse.Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(args.kafka, args.topic, dict(args.option))
    return FolderTopic(args.folder, args.topic)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _parse_job_settings(function: Job, texts: Mapping[str, str]) -> dict[str, object]:
    """Read each setting as the type of the job's default for it."""
    parsers = {int: int, float: float, str: str, datetime: _instant}
    known = {
        name: parsers[type(parameter.default)]
        for name, parameter in inspect.signature(function).parameters.items()
        if type(parameter.default) in parsers
    }
    if unknown := texts.keys() - known.keys():
        raise SystemExit(
            f"Unknown settings: {', '.join(sorted(unknown))}. This job has: {', '.join(known) or 'none'}."
        )
    try:
        return {name: known[name](text) for name, text in texts.items()}
    except ValueError as error:
        raise SystemExit(f"Cannot read a setting: {error}") from error


def _instant(text: str) -> datetime:
    """An ISO 8601 time, which is UTC unless it says otherwise."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _key_value(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


@contextmanager
def _graceful_shutdown(is_endless: bool) -> Iterator[None]:
    """Let SIGINT or SIGTERM stop the block's streams in good order. Only for an endless block is that a success."""
    earlier = {
        number: signal.signal(number, signal.default_int_handler)
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    except KeyboardInterrupt:
        if not is_endless:
            raise
    finally:
        for number, handler in earlier.items():
            signal.signal(number, handler)


def _build_parser() -> argparse.ArgumentParser:
    pairs = {
        "action": "append",
        "default": [],
        "type": _key_value,
        "metavar": "KEY=VALUE",
    }
    topic = argparse.ArgumentParser(add_help=False)
    where = topic.add_mutually_exclusive_group(required=True)
    where.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers that hold the topic"
    )
    where.add_argument(
        "--folder", metavar="PATH", help="Parquet files that stand in for the topic"
    )
    topic.add_argument(
        "--topic", default=PROFILE_TOPIC, help="the topic's name (default: %(default)s)"
    )
    topic.add_argument("--option", **pairs, help="an option of the Kafka connector")
    namespace = argparse.ArgumentParser(add_help=False)
    namespace.add_argument(
        "--namespace", required=True, metavar="PATH", help="the folder of the layers"
    )
    endless = argparse.ArgumentParser(add_help=False)
    endless.add_argument(
        "--interval",
        help="run until stopped, starting a batch this often, such as '10 seconds'",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )

    parser = argparse.ArgumentParser(prog="rollcall", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__,
            parents=shared,
            help=command.__doc__,
            description=command.__doc__,
        )
        added.set_defaults(command=command)
        return added

    publishing = add(publish, topic, endless)
    publishing.add_argument(
        "--responses", required=True, metavar="PATH", help="the saved responses"
    )
    publishing.add_argument(
        "--progress",
        required=True,
        metavar="PATH",
        help="where to note what has been sent",
    )
    add(run, topic, namespace, endless).add_argument(
        "--schema", help="keep the tables in the catalog under this name"
    )
    add(audit, topic, namespace)
    add(watch, topic, namespace).add_argument(
        "--every", type=float, metavar="SECONDS", help="repeat until stopped"
    )
    add(sql, namespace, output).add_argument("query", metavar="QUERY")
    one_job = add(job, output)
    one_job.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="NAME",
        help="as listed by the command jobs",
    )
    one_job.add_argument(
        "--data-dir",
        required=True,
        metavar="PATH",
        help="the folder of the input tables",
    )
    one_job.add_argument(
        "--target", metavar="PATH", help="where the job keeps its own tables"
    )
    one_job.add_argument(
        "--set", **pairs, help="a parameter of the job, such as limit=10"
    )
    add(jobs)
    add(leftovers).add_argument(
        "root", metavar="PATH", help="a job's target, or a flow's folder in a namespace"
    )
    return parser
