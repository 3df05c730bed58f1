"""Collect, clean and analyse public notices about stray animals in shelters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pawledger import registry
from pawledger.cleaning.backfill import backfill
from pawledger.cleaning.clean import clean
from pawledger.cleaning.quarantine import get_rejected_rows
from pawledger.cleaning.yearly import (
    overwrite_year_partition,
    write_partitioned_by_year,
)
from pawledger.ingest import deliveries, page_log
from pawledger.ingest.collector import collect_to_csv
from pawledger.ingest.raw_table import RawTable
from pawledger.marts import publishing
from pawledger.marts.definitions import TABLE_PREFIX
from pawledger.plans.runs import OutputLayout, RunFailed, run_from_csv, run_from_pages
from pawledger.session import build_session, defaults
from pawledger.sources.csv_folder import read_csv_folder, read_csv_records
from pawledger.sources.page_files import read_page_files
from pawledger.sources.tables import table_path
from pawledger.storage.outputs import overwrite_parquet
from pawledger.storage.workspace import OUTPUT_FOLDER_SETTING, scratch_scope
from pawledger.streaming.jobs import JOBS

log = logging.getLogger(__name__)

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit code: 0 on success, 1 if the job failed."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pawledger").setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    try:
        with scratch_scope():
            options.command(spark, options)
    except (RunFailed, ValueError, FileExistsError, PySparkException) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, options: Options) -> None:
    """Clean raw CSV files and publish the six marts."""
    _print_row_counts(
        run_from_csv(spark, options.raw, options.output, options.database)
    )


def _run_pages(spark: SparkSession, options: Options) -> None:
    """Build and publish the six marts from landed pages, or resume an interrupted run."""
    run_from_pages(_read_pages(spark, options), options.output).show(truncate=False)
    publishing.register(spark, OutputLayout(options.output).marts, options.database)


def _collect(spark: SparkSession, options: Options) -> None:
    """Convert landed pages to raw CSV with one record per notice."""
    print(
        collect_to_csv(
            _read_pages(spark, options),
            options.raw,
            options.target_mb,
            options.byte_order_mark,
        )
    )


def _append(spark: SparkSession, options: Options) -> None:
    """Append notices from newly landed pages that are not already in the raw table."""
    table = RawTable(spark, options.table)
    if options.start_with:
        table.load(spark.read.parquet(options.start_with))
    print(f"{table.append_new(_read_pages(spark, options)).count():,} notices added")


def _audit(spark: SparkSession, options: Options) -> None:
    """Report the completeness of landed pages per run and year."""
    _deliver(
        page_log.year_completeness(_read_pages(spark, options)).orderBy(
            "is_complete", *page_log.RUN_YEAR_KEYS
        ),
        options,
    )


def _audit_files(spark: SparkSession, options: Options) -> None:
    """Report which raw files are read, and which have headers or records that don't match the schema."""
    _deliver(
        deliveries.audit_folder(spark, options.raw).orderBy("is_read", "file_name"),
        options,
    )


def _profile(spark: SparkSession, options: Options) -> None:
    """Profile raw CSV files: data volume, columns, and ids that type inference would corrupt."""
    records = read_csv_records(spark, options.raw)
    deliveries.check_volume(
        deliveries.file_sizes_from_records(records), options.target_mb
    ).show()
    _deliver(deliveries.profile_records(records).orderBy("column_name"), options)


def _clean(spark: SparkSession, options: Options) -> None:
    """Clean raw CSV files and write the typed table, partitioned by year."""
    notices = read_csv_folder(spark, options.raw)
    if options.backfill:
        notices = backfill(notices).drop("was_changed")
    if options.quarantine:
        print(
            f"{overwrite_parquet(get_rejected_rows(notices), options.quarantine).count():,} rows quarantined"
        )
    if options.year is None:
        print(
            f"{write_partitioned_by_year(clean(notices), options.cleaned).count():,} rows cleaned"
        )
    else:
        counts = overwrite_year_partition(clean(notices), options.cleaned, options.year)
        counts.filter(counts.happenyear == options.year).orderBy("happenmonth").show()


def _publish(spark: SparkSession, options: Options) -> None:
    """Build the six marts from the typed table and register them in the catalog."""
    cleaned = spark.read.parquet(options.cleaned)
    _print_row_counts(
        publishing.publish(
            cleaned, options.marts, options.database, options.unknown_ages_apart
        )
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query against a data directory."""
    query = registry.all_queries()[options.name]
    with defaults(
        spark,
        {
            OUTPUT_FOLDER_SETTING: options.output
            or spark.conf.get("spark.sql.warehouse.dir")
        },
    ):
        _deliver(
            query(
                spark,
                options.data,
                **registry.parse_parameters(query, dict(options.set)),
            ),
            options,
        )


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on unprocessed input files."""
    job = JOBS[options.name](spark, options.state, options.data)
    source_path = table_path(options.data, job.source_table)
    job.start(source_path, options.files_per_batch, options.every).awaitTermination()
    _deliver(job.result(), options)


def _list_queries() -> None:
    for package in registry.PACKAGES:
        print(package)
        for name, query in registry.get_package_queries(package).items():
            print(f"  {name:27}{inspect.getdoc(query)}")
            for parameter, default in registry.parameters(query).items():
                print(f"  {'':27}--set {parameter}={default}")


def _read_pages(spark: SparkSession, options: Options) -> DataFrame:
    if options.json_page_size:
        return read_page_files(spark, options.pages, options.json_page_size)
    return spark.read.parquet(options.pages)


def _deliver(result: DataFrame, options: Options) -> None:
    output = overwrite_parquet(result, options.save) if options.save else result
    output.show(options.show, truncate=60)


def _print_row_counts(tables: Mapping[str, DataFrame]) -> None:
    for name, table in tables.items():
        print(f"{TABLE_PREFIX}{name}: {table.count():,} rows")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pawledger", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    raw_args, pages_args, data_args, catalog_args, volume_args, result_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    raw_args.add_argument("raw", help="folder whose *.csv files to read, or a glob")
    pages_args.add_argument("pages", help="Parquet table of landed pages")
    pages_args.add_argument(
        "--json-page-size",
        type=int,
        metavar="N",
        help="read <year>_<page>.json files of N records",
    )
    data_args.add_argument("data", help="folder with the input tables")
    catalog_args.add_argument(
        "--database", help="database for the tables; by default the current one"
    )
    volume_args.add_argument(
        "--target-mb",
        type=float,
        default=deliveries.VOLUME_TARGET_MB,
        help="volume to report against",
    )
    result_args.add_argument(
        "--save", metavar="FOLDER", help="store the whole result as Parquet"
    )
    result_args.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    query_name_args, job_name_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(2)
    )
    query_name_args.add_argument(
        "name",
        choices=registry.all_queries(),
        metavar="name",
        help="see the command `list`",
    )
    job_name_args.add_argument(
        "name", choices=JOBS, metavar="name", help=", ".join(JOBS)
    )

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("run", _run, raw_args, catalog_args).add_argument(
        "output", help="folder for the cleaned table and the marts"
    )
    add_command("run-pages", _run_pages, pages_args, catalog_args).add_argument(
        "output", help="folder for all outputs of this run"
    )

    collect_parser = add_command("collect", _collect, pages_args, raw_args, volume_args)
    collect_parser.add_argument(
        "--byte-order-mark", action="store_true", help="for spreadsheet programs"
    )
    append_parser = add_command("append", _append, pages_args)
    append_parser.add_argument("table", help="folder of the stored raw table")
    append_parser.add_argument(
        "--start-with",
        metavar="NOTICES",
        help="Parquet notices to begin a new table with",
    )
    add_command("audit", _audit, pages_args, result_args)
    add_command("files", _audit_files, result_args).add_argument(
        "raw", help="folder of raw files"
    )
    add_command("profile", _profile, raw_args, volume_args, result_args)

    clean_parser = add_command("clean", _clean, raw_args)
    clean_parser.add_argument("cleaned", help="folder for the typed table")
    clean_parser.add_argument(
        "--year", type=int, help="replace only this year of the stored table"
    )
    clean_parser.add_argument(
        "--backfill",
        action="store_true",
        help="derive year and species for the old layout",
    )
    clean_parser.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="keep the dropped rows here, with their reasons",
    )

    publish_parser = add_command("publish", _publish, catalog_args)
    publish_parser.add_argument("cleaned", help="folder of the typed table")
    publish_parser.add_argument("marts", help="folder for the marts")
    publish_parser.add_argument(
        "--unknown-ages-apart",
        action="store_true",
        help="give unknown ages a band of their own",
    )

    stream_parser = add_command(
        "stream", _stream, job_name_args, data_args, result_args
    )
    stream_parser.add_argument(
        "state",
        help="folder for the job's checkpoint and tables; give the same one to resume",
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=1_000,
        metavar="N",
        help="most files in one batch",
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, and look for files this often: '5 minutes'",
    )

    query_parser = add_command("query", _query, query_name_args, data_args, result_args)
    query_parser.add_argument(
        "--set",
        **key_value_kwargs,
        help="a parameter of the query; times without a zone are UTC",
    )
    query_parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="for tables and models; by default Spark's warehouse",
    )
    subparsers.add_parser(
        "list", help="List the named queries and what each is for."
    ).set_defaults(command=None)
    return parser
