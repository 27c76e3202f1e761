"""The command line: ``python -m shelflens <command> …``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from shelflens import plans
from shelflens.jobs import clean
from shelflens.jobs.advice import save_scorecard_inputs, build_scorecard
from shelflens.jobs.analysis import collect_and_analyze, run_full_analysis
from shelflens.jobs.catalog import build_catalog
from shelflens.jobs.charts import read_chart_data
from shelflens.jobs.collect import collect_run_snapshot
from shelflens.jobs.explore import explore
from shelflens.jobs.model import model
from shelflens.jobs.refresh import IncrementalExploration
from shelflens.jobs.report import report
from shelflens.jobs.restore import restore_tables
from shelflens.jobs.resume import IncrementalCleaning
from shelflens.jobs.run_feeds import publish_run_feeds, read_run_feeds, diff_run_feeds
from shelflens.jobs.salvage import salvage_feed_files
from shelflens.jobs.standing_audit import IncrementalAudit
from shelflens.jobs.structure import analyze_market_structure
from shelflens.operators.cleaning import union_sources
from shelflens.schemas import DATASETS_BY_TABLE
from shelflens.session import build_session
from shelflens.sources.audit import profile_json_feeds
from shelflens.sources.landing import LandingZone, stream_landing
from shelflens.sources.listings import get_listings_path, read_listings
from shelflens.sources.product_table import write_by_product
from shelflens.sources.publications import Publications
from shelflens.sources.reconciliation import reconcile_listings
from shelflens.sources.tables import read_table, read_tables, stream_table
from shelflens.streaming import monitors

# For each stream of rows: the table whose rows arrive, and the job that follows them.
STREAMING_QUERIES = {
    "listings": ("raw_listings", monitors.follow_clean_listings),
    "daily-prices": ("raw_listings", monitors.follow_daily_prices),
    "sentiment": ("reviews", monitors.follow_review_sentiment),
    "concentration": ("listing_archive", monitors.follow_market_concentration),
}
DIRECTORY_ARG_HELP = {
    "data": "folder of input tables",
    "landing": "folder in which the files arrive",
    "published": "folder of published feeds, documents or bundles",
    "output": "folder that the job's stages write to",
}


def get_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made analyses in `shelflens.plans`, by name."""
    names = (
        found.name
        for found in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in (
            import_module(name) for name in names if not name.endswith("_sql")
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _collect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """extract each run's feeds, analyses and bundle from stored pages"""
    return collect_run_snapshot(
        read_table(spark, args.data, "stored_pages"), args.output
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """collect stored pages, then clean, explore, model and report"""
    return collect_and_analyze(
        read_table(spark, args.data, "stored_pages"), args.output
    )


def _catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """join listings, details, reviews and searches into one table of products"""
    tables = read_tables(
        spark, args.data, "raw_listings", "product_details", "reviews", "search_results"
    )
    return build_catalog(*tables, args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """publish each run's cards, details and reviews as JSON Lines, all or nothing"""
    publish_run_feeds(
        {name: read_table(spark, args.data, name) for name in DATASETS_BY_TABLE},
        args.output,
    )
    return _count_records_by_dataset(read_run_feeds(spark, args.output))


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """show the records that were added, removed or changed between two versions of the published feeds"""
    return diff_run_feeds(spark, args.output, args.since, args.until)


def _versions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """list the versions of a published folder, or go back to one"""
    published = Publications(spark, args.published)
    if not published.exist():
        raise FileNotFoundError(f"Nothing was published to {args.published}.")
    if args.back_to is not None:
        published.roll_back(
            args.back_to,
            args.runs and spark.createDataFrame(zip(args.runs), "run_id long"),
        )
    return published.history().orderBy("version", ascending=False)


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """restore the tables of cards, details and reviews from combined JSON documents"""
    return _count_records_by_dataset(
        restore_tables(LandingZone(spark, args.landing).files(), args.output)
    )


def _count_records_by_dataset(tables: Mapping[str, DataFrame]) -> DataFrame:
    return (
        union_sources(*(table.select("dataset") for table in tables.values()))
        .groupBy("dataset")
        .count()
    )


def _reviews(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """clean the scraped reviews into one typed row per review"""
    return clean.clean_review_records(
        read_table(spark, args.data, "reviews"), args.output
    )


def _combine(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """combine listings tables whose files differ in columns, types or line ends"""
    clean.combine_clean_tables(spark, args.tables, args.output)
    return clean.SUMMARY.load(spark, args.output)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """show which columns and values of listings tables would be lost in loading them"""
    return reconcile_listings(spark, *args.tables).orderBy(
        "lost_count", ascending=False
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """update the saved statistics for runs that are delivered or withdrawn"""
    job = IncrementalExploration(spark, f"{args.output}/exploration")
    if args.deliver:
        job.deliver(read_listings(spark, args.deliver), args.origin)
    if args.withdraw:
        job.withdraw(
            spark.createDataFrame(zip(args.withdraw), "run_id long"), args.origin
        )
    return job.summary()


def _structure(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """save the market's size, concentration and overlap from listings laid out by product"""
    table = args.table or get_listings_path(args.output)
    if args.arrange:
        write_by_product(read_listings(spark, table), table)
    return analyze_market_structure(spark, table, args.output)


def _advise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """save a scorecard with the advice that applies to each category"""
    save_scorecard_inputs(
        read_listings(spark, args.table or get_listings_path(args.output)), args.output
    )
    return build_scorecard(spark, args.output)


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """check which landed files are sound, empty or broken"""
    if args.keep:
        return IncrementalAudit(spark, args.keep).refresh(args.landing)
    return profile_json_feeds(LandingZone(spark, args.landing).files())


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """clean, explore, model and report in one run"""
    return run_full_analysis(LandingZone(spark, args.landing).files(), args.output)


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """clean the landed feeds into the listings table"""
    clean.clean_feed_files(LandingZone(spark, args.landing).files(), args.output)
    return clean.SUMMARY.load(spark, args.output)


def _salvage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """find where broken feeds fail, and clean the records that they hold before that"""
    return salvage_feed_files(LandingZone(spark, args.landing).files(), args.output)


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """save the descriptive statistics of the listings table"""
    return explore(spark, args.table or get_listings_path(args.output), args.output)


def _model(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """save price tiers, elasticity, concentration and the source comparison"""
    return model(spark, args.table or get_listings_path(args.output), args.output)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """derive the headline figures from the saved results"""
    return report(spark, args.output)


def _charts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """show the saved numbers behind the charts as one table"""
    return read_chart_data(spark, args.output)


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """clean only the files that earlier runs haven't"""
    job = IncrementalCleaning(spark, args.output)
    job.run(args.landing)
    return job.ledger()


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """keep a stored table current as files arrive"""
    if args.what == "feeds":
        return monitors.start_feed_ingestion(
            stream_landing(spark, args.landing), args.output, args.every
        ).drain()
    table, follow = STREAMING_QUERIES[args.what]
    return follow(
        stream_table(spark, args.landing, table), args.output, args.every
    ).drain()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run one of the ready-made analyses"""
    return get_analyses()[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelflens", description="Market analytics for scraped shop listings."
    )
    commands = parser.add_subparsers(required=True, dest="command")

    def command(
        run: Callable, *folders: str, **choices: Sequence[str]
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        for name, options in choices.items():
            added.add_argument(
                name, choices=options, metavar=name, help="one of: %(choices)s"
            )
        for folder in folders:
            added.add_argument(folder, help=DIRECTORY_ARG_HELP[folder])
        added.add_argument(
            "--save", metavar="PATH", help="write the whole result there as Parquet"
        )
        added.set_defaults(run=run)
        return added

    for job in (_run, _collect, _catalog, _reviews, _publish):
        command(job, "data", "output")
    command(_audit, "landing").add_argument(
        "--keep",
        metavar="OUTPUT",
        help="store the verdicts there, and open and show only the files that changed",
    )
    for job in (_analyze, _clean, _salvage, _restore):
        command(job, "landing", "output")
    for loader in (command(_combine, "output"), command(_reconcile)):
        loader.add_argument(
            "tables", nargs="+", help="listings tables, as paths without extensions"
        )
    stages = {
        stage: command(stage, "output")
        for stage in (_explore, _model, _advise, _structure)
    }
    for stage in stages.values():
        stage.add_argument(
            "--table", help="another listings table, as a path without its extension"
        )
    stages[_structure].add_argument(
        "--arrange", action="store_true", help="first lay the table out by product"
    )
    refresh = command(_refresh, "output")
    refresh.add_argument(
        "--deliver",
        metavar="TABLE",
        help="a listings table whose runs are added or replaced",
    )
    refresh.add_argument(
        "--withdraw", metavar="RUN", type=int, nargs="+", help="ids of runs to remove"
    )
    refresh.add_argument(
        "--origin", default="", help="tells apart senders whose run ids may be equal"
    )
    changes = command(_changes, "output")
    changes.add_argument(
        "--since",
        metavar="VERSION",
        type=int,
        required=True,
        help="the version already read",
    )
    changes.add_argument(
        "--until", metavar="VERSION", type=int, help="default: the latest"
    )
    versions = command(_versions, "published")
    versions.add_argument(
        "--back-to",
        metavar="VERSION",
        type=int,
        help="commit a new version that equals this one",
    )
    versions.add_argument(
        "--runs", metavar="RUN", type=int, nargs="+", help="take only these runs back"
    )
    command(_report, "output")
    command(_charts, "output")
    command(_resume, "landing", "output")
    command(
        _follow, "landing", "output", what=["feeds", *STREAMING_QUERIES]
    ).add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, such as every "5 minutes"; default: catch up and stop',
    )
    command(_query, "data", name=sorted(get_analyses()))
    commands.add_parser("list", help="describe the ready-made analyses")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, analysis in sorted(get_analyses().items()):
            print(f"{name:30} {analysis.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except FileNotFoundError as missing:
        raise SystemExit(str(missing)) from missing
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)
