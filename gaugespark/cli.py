"""Query environmental telemetry and run the jobs that maintain its tables."""

from __future__ import annotations

import csv
import datetime as dt
import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from gaugespark.functions.clock import STEP_CODES, Period
from gaugespark.jobs import archive
from gaugespark.jobs.climate import export_evapotranspiration
from gaugespark.jobs.mirror import mirror_samples
from gaugespark.jobs.registration import DatabaseRegistry, add_series
from gaugespark.jobs.sample_store import BucketLayout, SampleStore
from gaugespark.jobs.tiers import SummaryTiers
from gaugespark.operators.catalog import mtype_counts, series_catalog
from gaugespark.operators.read_requests import serve_reads
from gaugespark.operators.resample import DEFAULT_DECIMALS, read_series
from gaugespark.plans.index import discover_plans
from gaugespark.session import create_session
from gaugespark.sources.csv_files import read_csv, write_csv
from gaugespark.sources.database import Database
from gaugespark.sources.schemas import SCHEMAS
from gaugespark.sources.tables import Telemetry, read_table
from gaugespark.streaming.job import StreamingJob, read_feed
from gaugespark.streaming.launch import STREAMING_JOBS, create_job


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list(options: Namespace) -> None:
    """List the built-in plans and their descriptions."""
    for name, plan in discover_plans().items():
        print(f"{name:<26}{inspect.getdoc(plan)}")


def _run(options: Namespace) -> None:
    """Run a built-in plan."""
    _output_result(
        discover_plans()[options.plan](_get_or_create_session(), options.tables),
        options,
    )


def _mtypes(options: Namespace) -> None:
    """List all measurement types, the most frequent first."""
    counts = mtype_counts(_table(options.source, "objects"))
    if options.output is None:
        csv.writer(sys.stdout, lineterminator="\n").writerows(
            chain([counts.columns], counts.toLocalIterator())
        )
    else:
        _output_result(counts, options)


def _catalog(options: Namespace) -> None:
    """List series with their periods of record."""
    _output_result(
        series_catalog(
            _load_configured_telemetry(options), options.mtypes, options.sites
        ),
        options,
    )


def _read(options: Namespace) -> None:
    """Read series resampled to a time step."""
    accepted_params = inspect.signature(read_series).parameters
    kwargs = {
        name: value for name, value in vars(options).items() if name in accepted_params
    }
    _output_result(read_series(_load_configured_telemetry(options), **kwargs), options)


def _batch(options: Namespace) -> None:
    """Serve a table of read requests in long format, and report invalid requests."""
    requests = (
        _get_or_create_session()
        .read.schema(SCHEMAS["read_requests"])
        .parquet(options.reads)
    )
    _output_result(
        serve_reads(_load_configured_telemetry(options), requests)
        .report_rejected()
        .rows,
        options,
    )


def _sql(options: Namespace) -> None:
    """Query sites, objects, points and samples in Spark SQL."""
    _output_result(_load_configured_telemetry(options).sql(options.statement), options)


def _register(options: Namespace) -> None:
    """Add new series to a telemetry database, and report the requests that were rejected."""
    spark = _get_or_create_session()
    requests = read_csv(spark, options.requests, SCHEMAS["add_requests"])
    _output_result(
        add_series(DatabaseRegistry(Database(spark, options.url)), requests).rejected,
        options,
    )


def _archive(options: Namespace) -> None:
    """Add missing samples to an archive, including late-arriving ones."""
    samples = _load_telemetry(options.source).samples
    for month in archive.archive_samples(
        samples, options.archive, options.max_months, options.before
    ):
        print(f"archived {month:%Y-%m}")


def _store(options: Namespace) -> None:
    """Upsert samples into a sample store by point and time, optionally limited to a date range."""
    telemetry = _load_telemetry(options.source)
    store = SampleStore(
        _get_or_create_session(),
        options.folder,
        telemetry,
        BucketLayout(options.shards),
    )
    samples = telemetry.source.scan(
        period=Period.between(options.from_date, options.to_date)
    )
    print(f"stored as version {store.upsert(samples, options.label)}")
    store.compact_newest(options.compact_every)


def _mirror(options: Namespace) -> None:
    """Sync a sample store with the source, including deletes, fetching only the days that differ."""
    telemetry = _load_telemetry(options.source)
    store = SampleStore(
        _get_or_create_session(),
        options.folder,
        telemetry,
        BucketLayout(options.shards),
    )
    result = mirror_samples(telemetry, store, options.from_date, options.to_date)
    counts = dict(result.changes.groupBy("change").count().collect())
    summary = ", ".join(
        f"{counts.get(change, 0)} {change}"
        for change in ("inserted", "updated", "removed")
    )
    print(f"version {result.version}: {summary}")
    store.compact_newest(options.compact_every)


def _summarise(options: Namespace) -> None:
    """Refresh the hourly, daily and monthly tiers. The refresh is incremental when reading from a sample store."""
    telemetry = _load_telemetry(options.source)
    tiers = SummaryTiers(_get_or_create_session(), options.folder)
    if options.store:
        print(
            f"summarised version {tiers.catch_up(SampleStore(_get_or_create_session(), options.store, telemetry))}"
        )
    else:
        tiers.build(telemetry.samples)


def _weather(options: Namespace) -> None:
    """Export the weather table and both evapotranspiration estimates as CSV."""
    tables = (_table(options.source, name) for name in ("daily_values", "stations"))
    export_evapotranspiration(
        *tables, options.folder, options.from_date, options.to_date, options.stations
    )


def _follow(options: Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that arrive in a folder."""
    job = create_job(
        _get_or_create_session(), options.job, options.folder, options.tables
    )
    job.compact_every = options.compact_every
    job.start(
        read_feed(job.spark, options.inbox, job.source, options.max_files),
        options.every,
    ).awaitTermination()


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _load_telemetry(source: str) -> Telemetry:
    spark = _get_or_create_session()
    return (
        Database(spark, source).telemetry()
        if source.startswith("jdbc:")
        else Telemetry.from_folder(spark, source)
    )


def _load_configured_telemetry(options: Namespace) -> Telemetry:
    """Load the source's telemetry, backed by the sample store and summary tiers if they are specified."""
    telemetry = _load_telemetry(options.source)
    store = options.store and SampleStore(
        _get_or_create_session(), options.store, telemetry
    )
    if options.tiers:
        return SummaryTiers(_get_or_create_session(), options.tiers).telemetry(
            store or telemetry
        )
    return store.telemetry() if store else telemetry


def _table(source: str, name: str) -> DataFrame:
    spark = _get_or_create_session()
    return (
        Database(spark, source).read(name)
        if source.startswith("jdbc:")
        else read_table(spark, source, name)
    )


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output is None:
        result.show(truncate=False)
    elif options.format == "csv":
        write_csv(result, options.output)
    else:
        result.write.parquet(options.output)


_ARGUMENTS = {
    "source": {"help": "a folder of Parquet tables, or a JDBC URL"},
    "tables": {"help": "a folder of Parquet tables"},
    "url": {"help": "the JDBC URL of the database"},
    "requests": {
        "help": "a CSV file of request_id, ext_site_id, ref_point_id and new_mtype"
    },
    "reads": {"help": "a Parquet table of read requests"},
    "folder": {"help": "where the job keeps what it writes"},
    "job": {"choices": STREAMING_JOBS},
    "--output": {"help": "a new folder for the result (default: show its first rows)"},
    "--format": {"choices": ("parquet", "csv"), "default": "parquet"},
    "--store": {
        "help": "a sample store to take the samples from (default: the source)"
    },
    "--tiers": {
        "help": "a folder that the command summarise keeps, to answer from where possible"
    },
    "--shards": {
        "type": int,
        "default": BucketLayout.shards,
        "help": "buckets for each measurement type",
    },
    "--label": {"help": "a name for this load, so that running it again does nothing"},
    "--mtypes": {"nargs": "+", "help": "measurement types in any case (default: all)"},
    "--sites": {"nargs": "+", "help": "external site ids (default: all)"},
    "--stations": {
        "nargs": "+",
        "type": int,
        "help": "climate station ids (default: all)",
    },
    "--resample-code": {"choices": STEP_CODES, "default": "D"},
    "--n-periods": {"type": int, "default": 1, "help": "units per time step"},
    "--val-round": {
        "type": int,
        "default": DEFAULT_DECIMALS,
        "help": "decimals of the result",
    },
    "--min-count": {"type": int, "help": "leave out series with fewer values"},
    "--wide": {"action": "store_true", "help": "a column per series"},
    "--max-months": {"type": int, "help": "stop after this many months"},
    "--before": {
        "type": dt.date.fromisoformat,
        "help": "leave out the month of this date and later ones",
    },
    "--max-files": {"type": int, "help": "most files per batch"},
    "--compact-every": {
        "type": int,
        "default": StreamingJob.compact_every,
        "help": "most folders that a read takes",
    },
    "--every": {
        "help": 'time between batches, such as "1 minute" (default: catch up and stop)'
    },
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gaugespark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    argument_specs = _ARGUMENTS | {
        "plan": {"choices": discover_plans(), "metavar": "plan"}
    }

    def add_command(
        name: str, command: Callable[[Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **argument_specs.get(argument, {}))

    output_args = ("--output", "--format")
    filter_args = ("--mtypes", "--sites")
    date_args = ("--from-date", "--to-date")
    resample_args = (
        "--resample-code",
        "--n-periods",
        "--val-round",
        "--min-count",
        "--wide",
    )
    storage_args = ("--store", "--tiers")
    add_command("list", _list)
    add_command("run", _run, "plan", "tables", *output_args)
    add_command("mtypes", _mtypes, "source", *output_args)
    add_command(
        "catalog", _catalog, "source", *storage_args, *filter_args, *output_args
    )
    add_command(
        "read",
        _read,
        "source",
        *storage_args,
        *filter_args,
        *date_args,
        *resample_args,
        *output_args,
    )
    add_command("batch", _batch, "source", "reads", *storage_args, *output_args)
    add_command("sql", _sql, "source", "statement", *storage_args, *output_args)
    add_command("register", _register, "url", "requests", *output_args)
    add_command("archive", _archive, "source", "archive", "--max-months", "--before")
    add_command(
        "store",
        _store,
        "source",
        "folder",
        *date_args,
        "--shards",
        "--label",
        "--compact-every",
    )
    add_command(
        "mirror", _mirror, "source", "folder", *date_args, "--shards", "--compact-every"
    )
    add_command("summarise", _summarise, "source", "folder", "--store")
    add_command("weather", _weather, "source", "folder", "--stations", *date_args)
    add_command(
        "follow",
        _follow,
        "job",
        "tables",
        "inbox",
        "folder",
        "--every",
        "--max-files",
        "--compact-every",
    )
    return parser
