"""Profile files, count their words, report on devices, and keep the results in a store folder."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fieldtally.jobs import column_profile, device_report, word_count
from fieldtally.jobs.current_devices import CurrentDevices
from fieldtally.jobs.device_load import DeviceTable
from fieldtally.jobs.device_sketches import DeviceSketches
from fieldtally.jobs.extraction import Extracts
from fieldtally.jobs.quality_gate import QualityGate
from fieldtally.jobs.refresh import ProfileStore, WordTotals
from fieldtally.jobs.requests import run_requests
from fieldtally.jobs.status_table import StatusTable
from fieldtally.jobs.typed_extraction import TypedExtracts
from fieldtally.operators.frequencies import row_to_json
from fieldtally.operators.status import FAILED_STATUS, resolve_status
from fieldtally.plans.catalog import all_queries
from fieldtally.session import get_session
from fieldtally.sinks.results import check_run_id
from fieldtally.sources.tables import read_line_tables, read_table
from fieldtally.sources.text_files import hadoop_location
from fieldtally.streaming.devices import DeviceReportStream, MissingRateStream
from fieldtally.streaming.files import ColumnProfileStream, WordCountStream
from fieldtally.streaming.tasks import StatusStream, TurnaroundStream

_TRACKED_JOBS = {
    "profile": (
        column_profile.run_file,
        "count the lines and each column's distinct values",
    ),
    "word-count": (word_count.run_file, "count each space-separated token"),
    "device-report": (
        device_report.run_file,
        "compute the six figures of a device file",
    ),
}
_LOADS = {
    "extract": (Extracts, "load CSV files of any layout as tables"),
    "extract-typed": (
        TypedExtracts,
        "write delimited files as Parquet tables of inferred types",
    ),
    "load-devices": (DeviceTable, "load raw device files into one table"),
}
# Incrementally updated tables and the input tables each one requires.
_UPDATES = {
    "status": (StatusTable, ["status_updates"]),
    "devices": (CurrentDevices, ["device_records"]),
    "device-sketches": (DeviceSketches, ["device_records"]),
    "profiles": (ProfileStore, ["uploads", "csv_lines"]),
    "checked-lines": (QualityGate, ["uploads", "csv_lines"]),
    "word-totals": (WordTotals, ["uploads", "txt_lines"]),
}
_STREAMS = {
    "status": StatusStream,
    "turnarounds": TurnaroundStream,
    "word-counts": WordCountStream,
    "profiles": ColumnProfileStream,
    "device-report": DeviceReportStream,
    "missing-rates": MissingRateStream,
}
_ARGUMENT_SPECS = {
    "location": {
        "type": hadoop_location,
        "help": "file, folder, glob or object-store address",
    },
    "task_id": {"type": check_run_id, "help": "id of the task"},
    "data_dir": {"help": "folder with a NAME.parquet per table"},
    "inbox": {"help": "folder with a subfolder of Parquet files per input table"},
    "destination": {
        "type": hadoop_location,
        "help": "new folder for the counts, as JSON lines",
    },
    "table": {"choices": _UPDATES},
    "stream": {"choices": _STREAMS},
    "query": {"choices": all_queries(), "metavar": "query"},
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--queue": {"help": "data folder whose task_states are merged into the answer"},
    "--every": {"help": "keep running, at an interval such as '1 minute'"},
    "--output": {"help": "new folder for the whole result, as Parquet"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 for success, 1 for failure and 2 for bad arguments."""
    args = _build_parser().parse_args(argv)
    try:
        return args.handler(args)
    except (PySparkException, ValueError) as error:
        print(f"{args.command} failed: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add(
        name: str, summary: str, handler: Callable, *arguments: str, **defaults
    ) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler, **defaults)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENT_SPECS[argument])

    for name, (job, summary) in _TRACKED_JOBS.items():
        add(name, summary, _run_task, "location", "task_id", "--store", job=job)
    for name, (table_cls, summary) in _LOADS.items():
        add(name, summary, _load_files, "location", "--store", table=table_cls)
    add(
        "status",
        "show a task's status record",
        _show_status,
        "task_id",
        "--store",
        "--queue",
    )
    add(
        "export-counts",
        "copy a task's word counts",
        _export,
        "task_id",
        "destination",
        "--store",
    )
    add(
        "run-requests",
        "run all requested tasks in bulk",
        _run_requests,
        "data_dir",
        "--store",
    )
    add(
        "update",
        "apply a batch to a stored table",
        _update_table,
        "table",
        "data_dir",
        "--store",
    )
    add(
        "stream",
        "keep a table current",
        _run_stream,
        "stream",
        "inbox",
        "--store",
        "--every",
    )
    add("queries", "list the ready-made queries", _list_queries)
    add("query", "run a ready-made query", _run_query, "query", "data_dir", "--output")
    return parser


def _run_task(args: argparse.Namespace) -> int:
    return _print_record(
        args.job(get_session(), args.location, args.task_id, args.store)
    )


def _show_status(args: argparse.Namespace) -> int:
    record = _read_status_record(args)
    if args.queue:
        states = read_table(get_session(), args.queue, "task_states")
        state = states.where(col("task_id") == args.task_id)
        record = resolve_status(
            state.join(record.select("task_id"), "task_id", "full"), record
        )
    return _print_record(record)


def _export(args: argparse.Namespace) -> int:
    word_count.export_counts(_read_status_record(args), args.store, args.destination)
    return 0


def _read_status_record(args: argparse.Namespace) -> DataFrame:
    task = (
        get_session()
        .range(1, numPartitions=1)
        .select(lit(args.task_id).alias("task_id"))
    )
    return StatusTable(get_session(), args.store).read_for(task)


def _print_record(record: DataFrame) -> int:
    row = record.first()
    if row is None:
        print("no such task", file=sys.stderr)
        return 1
    crashed = "state" in row and row.state == "FAILURE"
    hidden_columns = ["start_time", "result"] if crashed else []
    print(row_to_json(record.drop("last_seq", *hidden_columns)).first().result)
    return int(crashed or row.status == FAILED_STATUS)


def _load_files(args: argparse.Namespace) -> int:
    args.table(get_session(), args.store).load_location(args.location).show(
        truncate=False
    )
    return 0


def _run_requests(args: argparse.Namespace) -> int:
    spark, data_dir = get_session(), args.data_dir
    requests, uploads = (
        read_table(spark, data_dir, name) for name in ("task_requests", "uploads")
    )
    run_requests(requests, uploads, read_line_tables(spark, data_dir), args.store)
    return 0


def _update_table(args: argparse.Namespace) -> int:
    spark = get_session()
    table_cls, inputs = _UPDATES[args.table]
    table_cls(spark, args.store).apply(
        *(read_table(spark, args.data_dir, name) for name in inputs)
    )
    return 0


def _run_stream(args: argparse.Namespace) -> int:
    stream = _STREAMS[args.stream](get_session(), args.inbox, args.store)
    if args.every:
        stream.start(processingTime=args.every).awaitTermination()
    else:
        stream.catch_up()
    return 0


def _list_queries(args: argparse.Namespace) -> int:
    for name, query in all_queries().items():
        print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _run_query(args: argparse.Namespace) -> int:
    result = all_queries()[args.query](get_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
    return 0
