"""The command line: one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardcast.config import CohortRules, FeatureRules, SplitRules, StudyConfig
from wardcast.functions.lengths import CLASS_THRESHOLDS, ClassEdges
from wardcast.models.presets import N_SEARCH_SAMPLES, Lineup, standard_lineup
from wardcast.operators.cohort import open_stays
from wardcast.operators.timeline import stay_timeline
from wardcast.plans.classification import run_classification
from wardcast.plans.daily import run_remaining_length
from wardcast.plans.full import run_full_study
from wardcast.plans.phenotypes import run_phenotypes
from wardcast.plans.preparation import run_preparation
from wardcast.plans.regression import run_regression
from wardcast.plans.scoring import Scorer
from wardcast.plans.study import Study
from wardcast.plans.temporal import run_feature_drift, run_temporal_validation
from wardcast.queries import available_queries
from wardcast.runtime import build_session
from wardcast.sources.catalog import Catalog
from wardcast.sources.concepts import VITALS
from wardcast.sources.csv_files import load_tables
from wardcast.sources.csv_records import ingest_delivery
from wardcast.sources.reports import Reports
from wardcast.sources.schemas import schema_of
from wardcast.streaming.aggregates import (
    live_aggregates,
    live_intensity,
    build_prediction_job,
)
from wardcast.streaming.deliveries import IncrementalStatistics
from wardcast.streaming.ingest import StreamingIngestJob
from wardcast.streaming.sources import read_table_stream

STUDIES = {
    "full": run_full_study,
    "regression": run_regression,
    "classification": run_classification,
    "phenotypes": run_phenotypes,
    "prepare": run_preparation,
    "remaining": run_remaining_length,
    "temporal": run_temporal_validation,
    "drift": run_feature_drift,
}
MAX_DISPLAY_ROWS = 40

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def load(spark: SparkSession, args: Namespace) -> None:
    """Load source tables from CSV files, skipping those that are loaded already."""
    for table, status, n_rows in load_tables(
        spark, args.csv_dir, args.data_dir, args.tables, args.force
    ):
        print(
            f"{table}: {status}"
            if n_rows is None
            else f"{table}: {status}, {n_rows} rows"
        )


def check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Judge the files in the csv_records table and add the accepted ones to the typed tables."""
    return ingest_delivery(
        Catalog(spark, args.data_dir)["csv_records"], args.target_dir, args.force
    )


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a cohort with its demographics and aggregates, reusing what an earlier run finished."""
    extracts = _build_study(spark, args).extracts
    extracts.load()
    for tag, reused in sorted(extracts.reused.items()):
        print(f"{tag}: {'reused' if reused else 'computed'}")
    return extracts.overview()


def study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a study and write its tables to a new folder under WORK_DIR/reports."""
    reports = Reports(
        spark, f"{args.work_dir}/reports/{args.part}-{datetime.now(UTC):%Y%m%dT%H%M%S}"
    )
    print(f"reports: {reports.folder}")
    lineup = standard_lineup(args.seed, args.draws)
    return STUDIES[args.part](
        _build_study(spark, args, SplitRules(args.test_share, args.folds), lineup),
        reports,
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the model for scoring on all cohort stays and store it in WORK_DIR/model."""
    Scorer.fit(_build_study(spark, args)).save(spark, f"{args.work_dir}/model")


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict the length of the stays that have not ended, with the stored model."""
    catalog = Catalog(spark, args.data_dir)
    return Scorer.load(spark, f"{args.work_dir}/model").score_stays(
        catalog, open_stays(catalog["icustays"])
    )


def explain(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the days that each feature adds to the stored model's prediction for each stay that has not ended."""
    catalog = Catalog(spark, args.data_dir)
    scorer = Scorer.load(spark, f"{args.work_dir}/model")
    stays = scorer.features_of(catalog, open_stays(catalog["icustays"]))
    return scorer.explain(stays.select("icustay_id", "subject_id", "features"))


def timeline(spark: SparkSession, args: Namespace) -> DataFrame:
    """List one stay's vital signs in time order."""
    catalog = Catalog(spark, args.data_dir)
    events = catalog["chartevents"]
    stays = catalog["icustays"]
    concepts = catalog.concepts(VITALS)
    return stay_timeline(events, stays, concepts, args.hours, args.icustay_id).orderBy(
        "seq"
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a table under WORK_DIR/live current as files arrive, resuming where an earlier run stopped."""
    catalog = Catalog(spark, args.data_dir)
    folder = f"{args.work_dir}/live/{args.job}"
    pace = args.files_per_batch
    match args.job:
        case "ingest":
            job = StreamingIngestJob(
                read_table_stream(catalog, "csv_records", pace), folder
            )
        case "aggregates":
            job = live_aggregates(catalog, folder, files_per_batch=pace)
        case "intensity":
            job = live_intensity(catalog, folder, files_per_batch=pace)
        case _:
            job = build_prediction_job(
                catalog, folder, Scorer.load(spark, f"{args.work_dir}/model"), pace
            )
    job.start(args.interval).awaitTermination()


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge Parquet deliveries of bedside entries into the statistics in WORK_DIR/delivered, each only once."""
    extracts = Study(spark, args.data_dir).extracts
    statistics = IncrementalStatistics(
        f"{args.work_dir}/delivered",
        extracts.cohort(),
        extracts.catalog.concepts(VITALS),
    )
    for path in args.deliveries:
        merged = statistics.merge(
            path.rstrip("/"),
            spark.read.schema(schema_of(VITALS.events_table)).parquet(path),
        )
        print(f"{path}: {'merged' if merged else 'skipped'}")


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query with the standard settings."""
    return available_queries()[args.name](spark, args.data_dir)


def _build_study(
    spark: SparkSession,
    args: Namespace,
    split: SplitRules = SplitRules(),
    lineup: Lineup | None = None,
) -> Study:
    cohort = CohortRules(
        args.window_hours if args.min_hours is None else args.min_hours,
        args.max_days,
        args.limit,
    )
    config = StudyConfig(
        window_hours=args.window_hours,
        include_labs=not args.no_labs,
        seed=args.seed,
        cohort=cohort,
        features=FeatureRules(statistics=tuple(args.statistics)),
        split=split,
        class_edges=ClassEdges(*args.class_edges),
        use_cache=not args.no_cache,
    )
    return Study(
        spark, args.data_dir, config, lineup, cache_dir=f"{args.work_dir}/extracts"
    )


def build_parser() -> ArgumentParser:
    """The parser of all subcommands. Each one's help is its function's docstring."""
    parser = ArgumentParser(
        "wardcast", description="Length-of-stay studies on intensive-care records."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *folders: str, returns_rows: bool = True
    ) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        for folder in folders:
            own.add_argument(folder, metavar=folder.upper())
        if returns_rows:
            own.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
        return own

    def add_cohort_options(own: ArgumentParser) -> ArgumentParser:
        own.add_argument(
            "--window-hours",
            type=int,
            default=StudyConfig.window_hours,
            help="hours of events to use",
        )
        own.add_argument(
            "--min-hours",
            type=int,
            help="shortest stay to study; by default the window",
        )
        own.add_argument(
            "--max-days",
            type=int,
            default=CohortRules.max_days,
            help="longest stay to study",
        )
        own.add_argument(
            "--limit",
            type=int,
            help="study only this many stays, those with the lowest ids",
        )
        own.add_argument(
            "--no-labs", action="store_true", help="leave the laboratory results out"
        )
        own.add_argument("--seed", type=int, default=StudyConfig.seed)
        own.add_argument(
            "--statistics",
            nargs="+",
            choices=FeatureRules.statistics,
            default=FeatureRules.statistics,
        )
        own.add_argument(
            "--class-edges",
            nargs=2,
            type=float,
            default=CLASS_THRESHOLDS,
            metavar=("SHORT", "MEDIUM"),
        )
        own.add_argument(
            "--no-cache", action="store_true", help="neither read nor store extracts"
        )
        return own

    own = add(load, "csv_dir", "data_dir", returns_rows=False)
    own.add_argument("tables", nargs="*", metavar="TABLE", help="by default all seven")
    own.add_argument(
        "--force", action="store_true", help="replace tables that hold rows"
    )

    own = add(check, "data_dir", "target_dir")
    own.add_argument(
        "--force",
        action="store_true",
        help="replace the tables instead of adding to them",
    )

    add_cohort_options(add(extract, "data_dir", "work_dir"))

    own = add_cohort_options(add(study, "data_dir", "work_dir"))
    own.add_argument("--part", choices=STUDIES, default="full")
    own.add_argument(
        "--test-share",
        type=float,
        default=SplitRules.test_share,
        help="share of patients to hold out",
    )
    own.add_argument("--folds", type=int, default=SplitRules.folds)
    own.add_argument(
        "--draws",
        type=int,
        default=N_SEARCH_SAMPLES,
        help="settings that the search tries",
    )

    add_cohort_options(add(train, "data_dir", "work_dir", returns_rows=False))
    add(score, "data_dir", "work_dir")
    add(explain, "data_dir", "work_dir")

    own = add(timeline, "data_dir")
    own.add_argument("icustay_id", type=int, metavar="ICUSTAY_ID")
    own.add_argument(
        "--hours", type=int, help="stop this long after entry; by default never"
    )

    own = add(follow, "data_dir", "work_dir", returns_rows=False)
    own.add_argument(
        "job", choices=("ingest", "aggregates", "intensity", "predictions")
    )
    own.add_argument(
        "--interval",
        help="keep running, such as '1 minute'; by default stop once caught up",
    )
    own.add_argument("--files-per-batch", type=int)

    add(merge, "data_dir", "work_dir", returns_rows=False).add_argument(
        "deliveries", nargs="+", metavar="DELIVERY"
    )
    add(query, "data_dir").add_argument(
        "name", choices=available_queries(), metavar="NAME", help="%(choices)s"
    )
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command, and write its result or show the first rows."""
    result = args.command(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start a session and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardcast").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run(spark, args)
