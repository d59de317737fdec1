"""Command line: the day-to-day steps on a warehouse, and any batch job by name."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from wingweather import jobs, schemas
from wingweather.functions.distance import GREAT_CIRCLE_KM
from wingweather.functions.names import ARCHIVE_URL
from wingweather.plans import enrichment, links, loading, lookups, matching, relinking
from wingweather.plans.manifests import write_manifest
from wingweather.plans.refresh import refresh_from_csv
from wingweather.plans.requests import build_weather_requests
from wingweather.plans.status import total_duration
from wingweather.session import build_session
from wingweather.sources import csv_files, service
from wingweather.sources.scratch import CHECKPOINT_SETTING
from wingweather.sources.warehouse import Warehouse
from wingweather.streaming import inbox, reports, weather
from wingweather.streaming.progress import run_available_now, compact_stream_batches

Command = Callable[[Warehouse, Namespace], DataFrame | None]

LINK_STRATEGIES = {
    "nearest": links.nearest_links,
    "banded": links.banded_links,
    "great-circle": partial(links.nearest_links, metric=GREAT_CIRCLE_KM),
}
RESUME_STRATEGIES = {
    "mark": enrichment.after_mark,
    "missing": enrichment.not_yet_stored,
}
MATCH_STRATEGIES = {
    "earliest": matching.with_earliest_observation,
    "nearest": matching.with_nearest_observation,
}


def init(warehouse: Warehouse, _: Namespace) -> None:
    """Create the layers and their typed tables."""
    warehouse.create()


def refresh(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Reload the station catalogue and the report export from CSV."""
    profile = refresh_from_csv(args.catalog, args.reports, warehouse, args.date_formats)
    return profile.select("table_name", "row_count").distinct()


def link(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Link new airports to their nearest station, or all airports afresh by some rule."""
    sources = warehouse.reports.read(), warehouse.stations.read()
    if args.replace:
        return links.overwrite_links(LINK_STRATEGIES[args.replace](*sources), warehouse)
    return links.append_new_links(*sources, warehouse)


def stations(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """List the stations that serve an airport."""
    return links.get_linked_stations(warehouse.links.read()).orderBy("meteostation_id")


def manifest(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Write one year's download list for the linked stations."""
    linked = links.get_linked_stations(warehouse.links.read())
    return write_manifest(linked, args.year, warehouse, args.archive_url)


def load(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load downloaded archive files: those not yet loaded, those on a list, or whole years."""
    files = csv_files.load_whole_files(warehouse.spark, args.folder)
    if args.years:
        linked = warehouse.links.read()
        return loading.backfill(linked, files, warehouse, args.years, args.archive_url)
    if args.manifest:
        listed = csv_files.read_manifest(warehouse.spark, args.manifest)
        return loading.load_listed_files(
            listed, files, warehouse, base_url=args.archive_url
        )
    return loading.load_new_files(files, warehouse)


def enrich(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Link new airports, then give the incidents still to do their weather from observations."""
    observations = _read_observations(warehouse, args)
    resume = RESUME_STRATEGIES[args.resume]
    pick = MATCH_STRATEGIES[args.pick]
    return enrichment.enrich_stored_reports(observations, warehouse, resume, pick)


def fetch(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Link new airports, then ask the weather service about the incidents still to do."""
    stored = warehouse.reports.read()
    linked = links.append_new_links(stored, warehouse.stations.read(), warehouse)
    lookup = service.calling(service.http_fetch(args.service_url))
    return lookups.enrich_by_lookup(
        build_weather_requests(stored, linked),
        lookup,
        warehouse,
        RESUME_STRATEGIES[args.resume],
        args.calls,
    )


def retry(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Ask the weather service again about the failed requests, and show those that still fail."""
    lookup = service.calling(service.http_fetch(args.service_url))
    attempts = range(args.up_to - service.MAX_ATTEMPTS + 1, args.up_to + 1)
    lookups.retry_failures(lookup, warehouse, attempts, args.calls)
    return warehouse.failed_requests.read()


def relink(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Take a newer station catalogue, and correct the links and weather that it makes wrong."""
    files = csv_files.load_whole_files(warehouse.spark, args.folder)
    return relinking.relink(files, _read_observations(warehouse, args), warehouse)


def compact(warehouse: Warehouse, _: Namespace) -> None:
    """Fold the small batches that stopped streams have written into large ones."""
    compact_stream_batches(warehouse)


def watch(warehouse: Warehouse, args: Namespace) -> None:
    """Process CSV files as they arrive: `ingest` archive files, `validate` or `enrich` reports."""
    spark = warehouse.spark
    if args.job == "ingest":
        writer = weather.build_archive_ingest_writer(
            inbox.read_whole_file_stream(spark, args.folder, args.max_files), warehouse
        )
    else:
        arriving = inbox.read_csv_stream(
            spark, args.folder, csv_files.REPORT_CSV, args.max_files
        )
        if args.job == "validate":
            writer = reports.build_validation_writer(arriving, warehouse)
        else:
            known = warehouse.links.read(), _read_observations(warehouse, args)
            writer = reports.build_enrichment_writer(arriving, *known, warehouse)
    if args.once:
        run_available_now(writer)
    else:
        writer.start().awaitTermination()


def status(warehouse: Warehouse, _: Namespace) -> DataFrame:
    """Show the minutes from the first recorded load to the last."""
    return total_duration(warehouse.load_audit.read())


def sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run SQL in which {links} names a table and :name is a parameter."""
    return warehouse.sql(args.query, **dict(pair.split("=", 1) for pair in args.param))


def run(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a batch job over a folder of input tables."""
    job = jobs.discover_jobs()[args.job]
    storage = {"warehouse": warehouse} if jobs.requires_warehouse(job) else {}
    return job(warehouse.spark, args.data_dir, **storage)


def _read_observations(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.observations:
        return warehouse.spark.read.schema(schemas.OBSERVATIONS).parquet(
            args.observations
        )
    return warehouse.observations.read()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wingweather", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> ArgumentParser:
        sub = commands.add_parser(command.__name__, help=jobs.get_doc_summary(command))
        sub.set_defaults(command=command)
        sub.add_argument(
            "-w", "--warehouse", required=command is not run, help="its root folder"
        )
        sub.add_argument("--out", help="write the result to this new Parquet folder")
        sub.add_argument(
            "--show", type=int, default=20, metavar="N", help="else print N rows"
        )
        return sub

    subs = {
        command: add(command)
        for command in (
            init,
            refresh,
            link,
            stations,
            manifest,
            load,
            enrich,
            fetch,
            retry,
        )
        + (relink, watch, compact, status, sql, run)
    }
    commands.add_parser("jobs", help="List the batch jobs.").set_defaults(command=None)

    subs[refresh].add_argument("--catalog", required=True, help="CSV file or folder")
    subs[refresh].add_argument("--reports", required=True, help="CSV file or folder")
    subs[refresh].add_argument(
        "--date-formats",
        nargs="+",
        default=csv_files.US_DATE_FORMATS,
        help="besides ISO dates",
    )
    subs[link].add_argument("--replace", choices=LINK_STRATEGIES)
    subs[manifest].add_argument("year", type=int)
    subs[load].add_argument("folder", help="holds files named <year>-<station>.csv")
    selection = subs[load].add_mutually_exclusive_group()
    selection.add_argument("--manifest", help="a download list")
    selection.add_argument("--years", type=int, nargs="+")
    subs[enrich].add_argument("--pick", choices=MATCH_STRATEGIES, default="earliest")
    subs[retry].add_argument(
        "--up-to",
        type=int,
        default=lookups.RETRY_ATTEMPTS[-1],
        help="the last of three attempts",
    )
    subs[relink].add_argument("folder", help="holds the catalogue's CSV files")
    subs[watch].add_argument("job", choices=["ingest", "validate", "enrich"])
    subs[watch].add_argument("folder")
    subs[watch].add_argument("--max-files", type=int, help="per batch")
    subs[watch].add_argument("--once", action="store_true", help="stop when caught up")
    subs[sql].add_argument("query")
    subs[sql].add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    subs[run].add_argument("job", choices=jobs.discover_jobs(), metavar="JOB")
    subs[run].add_argument("data_dir")
    for command in (manifest, load):
        subs[command].add_argument("--archive-url", default=ARCHIVE_URL)
    for command in (enrich, fetch):
        subs[command].add_argument(
            "--resume", choices=RESUME_STRATEGIES, default="mark"
        )
    for command in (fetch, retry):
        subs[command].add_argument("service_url")
        subs[command].add_argument(
            "--calls",
            type=int,
            default=lookups.MAX_CONCURRENT_CALLS,
            help="at the same time",
        )
    for command in (enrich, relink, watch):
        subs[command].add_argument(
            "--observations", help="Parquet, in place of the loaded ones"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, job in jobs.discover_jobs().items():
            print(f"{name:34}{jobs.get_doc_summary(job)}")
        return

    spark = build_session()
    if args.warehouse and not spark.conf.get(CHECKPOINT_SETTING, None):
        spark.sparkContext.setCheckpointDir(f"{args.warehouse}/_scratch")
    warehouse = (
        Warehouse(spark, args.warehouse) if args.warehouse else Warehouse.scratch(spark)
    )
    result = args.command(warehouse, args)
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(args.show, truncate=80)
