"""Run the study, its reports and its maintenance jobs from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame

from wagebasket import streaming
from wagebasket.plans.catalogue import discover_jobs
from wagebasket.plans.current_quotes import CurrentQuotes
from wagebasket.plans.inputs import Inputs
from wagebasket.plans.price_files import PriceFileLoad
from wagebasket.plans.store import StudyStore, control_totals
from wagebasket.session import build_session
from wagebasket.settings import Settings
from wagebasket.sources.layout import Layout
from wagebasket.sources.readers import read_source
from wagebasket.sources.tables import StoredTable

FEEDS = {
    "annual_prices": streaming.AnnualPrices,
    "wage_price_levels": streaming.WagePriceLevels,
    "payroll_ingest": streaming.PayrollIngest,
    "latest_prices": streaming.LatestPrices,
    "price_alerts": streaming.PriceAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(options)


def _list(options: argparse.Namespace) -> None:
    """List the available reports and streaming feeds."""
    for heading, entries in (("Reports", discover_jobs()), ("Feeds", FEEDS)):
        print(heading)
        for name, entry in entries.items():
            print(f"  {name:28}{inspect.getdoc(entry).splitlines()[0]}")


def _describe(options: argparse.Namespace) -> None:
    """Show a report's description and its report-specific parameters."""
    job = discover_jobs()[options.name]
    print(inspect.getdoc(job))
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in ("spark", "location", "settings"):
            print(f"  --set {name}={json.dumps(parameter.default)}")


def _report(options: argparse.Namespace) -> None:
    """Run one report."""
    job = discover_jobs()[options.name]
    job_kwargs = dict(options.extras)
    report_df = job(
        build_session(), options.sources, _build_settings(options), **job_kwargs
    )
    _output_result(options.name, report_df, options.output)


def _study(options: argparse.Namespace) -> None:
    """Rebuild both stored tables, run the five study queries and show control totals."""
    inputs, store = _open_study(options)
    store.rebuild(inputs, options.build_id)
    results = store.answers(inputs.settings)
    for name, result_df in results.items():
        _output_result(name, result_df, options.output and f"{options.output}/{name}")
    control_totals(store.tables() | results).show(truncate=False)


def _refresh(options: argparse.Namespace) -> None:
    """Incrementally refresh both stored tables with newly loaded rows."""
    inputs, store = _open_study(options)
    print("Refreshed years:", *store.refresh(inputs, options.since))


def _merge(options: argparse.Namespace) -> None:
    """Merge a batch of price rows into the table of current quotes."""
    spark = build_session()
    batch_df = read_source(spark, {"prices": options.batch}, "prices")
    CurrentQuotes(spark, options.table, options.ids_per_bucket).merge(batch_df)


def _load(options: argparse.Namespace) -> None:
    """Load price quote CSV files into a typed table and quarantine invalid rows."""
    loader = PriceFileLoad(build_session(), options.table, options.quarantine)
    loader.load(options.delivery)
    _output_result("rows", loader.summary().orderBy("delivery_year", "status"), None)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming feed on files arriving in an input directory."""
    feed = FEEDS[options.name](
        build_session(), options.sources, options.folder, _build_settings(options)
    )
    query = feed.follow(
        options.inbox, options.interval, options.partitions, options.files
    )
    query.awaitTermination()
    _output_result(options.name, feed.result(), None)


def _output_result(name: str, df: DataFrame, table: str | None) -> None:
    if table:
        StoredTable(df.sparkSession, table, dict(df.dtypes)).replace(df)
        print(f"{name}: stored in {table}")
    else:
        print(f"{name}:")
        df.show(truncate=50)


def _open_study(options: argparse.Namespace) -> tuple[Inputs, StudyStore]:
    spark = build_session()
    store = StudyStore(spark, options.primary, options.secondary)
    return Inputs(spark, options.sources, _build_settings(options)), store


def _build_settings(options: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(options, field.name, None) for field in fields(Settings)
    }
    mappings = (assignment.partition("=") for assignment in options.columns)
    overrides["layout"] = Layout(
        {name: source_col or None for name, _, source_col in mappings},
        options.decimal_places,
    )
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _parse_assignment(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_source_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--sources", required=True, help="folder or database of the source tables"
    )
    settings = parser.add_argument_group("settings", "see wagebasket.Settings")
    settings.add_argument("--wage-type-code", type=int)
    settings.add_argument("--staff-type-code", type=int)
    settings.add_argument("--calculation-code", type=int)
    settings.add_argument("--home-country")
    settings.add_argument("--continent")
    settings.add_argument("--basket-terms", type=lambda terms: tuple(terms.split(",")))
    settings.add_argument("--gap-threshold", type=float)
    settings.add_argument("--loaded-before", type=datetime.fromisoformat)
    settings.add_argument(
        "--decimal-places", type=int, default=2, help="of wages and prices"
    )
    settings.add_argument(
        "--column",
        dest="columns",
        action="append",
        default=[],
        metavar="TABLE.COLUMN=NAME",
        help="a column's name in your table; no name if it is absent",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wagebasket",
        description=__doc__,
        epilog="A name with a slash is a path; any other is looked up in the catalog.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    source_parser = _build_source_parser()
    table_parser = argparse.ArgumentParser(add_help=False)
    table_parser.add_argument(
        "--primary", required=True, help="table of wages and prices"
    )
    table_parser.add_argument(
        "--secondary", required=True, help="table of country indicators"
    )

    add_command("list", _list)
    add_command("describe", _describe).add_argument(
        "name", choices=discover_jobs(), metavar="REPORT"
    )

    report = add_command("report", _report, source_parser)
    report.add_argument("name", choices=discover_jobs(), metavar="REPORT")
    report.add_argument(
        "--output", help="table to replace; without it the first rows are shown"
    )
    report.add_argument(
        "--set",
        dest="extras",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one of the report's own parameters",
    )

    study = add_command("study", _study, source_parser, table_parser)
    study.add_argument(
        "--build-id", help="give the same id again to finish a stopped run"
    )
    study.add_argument(
        "--output", help="folder for the answers; without it first rows are shown"
    )

    refresh = add_command("refresh", _refresh, source_parser, table_parser)
    refresh.add_argument(
        "--since", type=datetime.fromisoformat, required=True, help="load time"
    )

    merge = add_command("merge", _merge)
    merge.add_argument("--batch", required=True, help="price rows to merge in")
    merge.add_argument("--table", required=True, help="table of current quotes")
    merge.add_argument(
        "--ids-per-bucket",
        type=int,
        help="the same for every merge into a table; by default ranges widen as the ids grow",
    )

    load = add_command("load", _load)
    load.add_argument(
        "--delivery", required=True, help="folder of CSV files with headers"
    )
    load.add_argument("--table", required=True, help="table of prices to replace")
    load.add_argument(
        "--quarantine", required=True, help="table of unreadable rows to replace"
    )

    stream = add_command("stream", _stream, source_parser)
    stream.add_argument("name", choices=FEEDS, metavar="FEED")
    stream.add_argument(
        "--inbox", required=True, help="holds a folder per streamed table"
    )
    stream.add_argument(
        "--folder", required=True, help="for the feed's tables and progress"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    stream.add_argument(
        "--partitions", type=int, help="tasks per batch; fixed at the first start"
    )
    stream.add_argument("--files", type=int, help="most files to take into one batch")
    return parser
