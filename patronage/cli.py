"""The command line. ``python -m patronage --help`` lists the commands."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from patronage.operators.baskets import build_transaction_log
from patronage.plans import end_to_end
from patronage.plans.backtest import clv_backtest
from patronage.plans.incremental import BasketStore, ProfileStore
from patronage.plans.ingest import load_log
from patronage.plans.job_config import JobConfig
from patronage.plans.new_export import score_export
from patronage.plans.scoring import publish_scores
from patronage.plans.training import train_boosted_churn
from patronage.queries.catalog import discover_queries, get_docstring_summary
from patronage.session import get_session
from patronage.sources.store import Snapshot, read_table
from patronage.sources.tables import SCHEMAS
from patronage.streaming.launch import STREAM_JOBS, start_stream

JOBS = {
    "ingest": "Load the export into a typed log and a quarantine.",
    "datasets": "Load the export and store the model matrices.",
    "train-pointwise": "Train and save the logistic churn scorer.",
    "train-pairwise": "Train and save the pairwise ranker. This is the default.",
    "train-clv": "Train and save the spend regressor.",
    "train-boosted-churn": "Train and save a churn classifier of boosted trees.",
    "report": "Report the saved models' results on the test split.",
    "score": "Publish the scores of the current customers.",
    "backtest-clv": "Test the spend regressor on the last horizon of the log.",
    "all": "Run datasets, the three trainers and the report, resuming after a stop.",
}


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a batch job."""
    config = options.config
    if options.job == "ingest":
        print(f"loaded {load_log(spark, config).count()} lines")
    elif options.job == "score":
        bundle = end_to_end.load_stored_bundle(spark, config)
        models = end_to_end.load_stored_models(spark, config)
        print(
            f"scored {publish_scores(bundle, models, config.path('scores')).count()} customers"
        )
    elif options.job == "train-boosted-churn":
        bundle = end_to_end.load_stored_bundle(spark, config)
        path = config.path("models", "boosted")
        train_boosted_churn(bundle, path, config.release, config.churn_boosting)
    elif options.job == "backtest-clv":
        setting = replace(config.setting, keep_idle=True)
        customers, report = clv_backtest(
            load_log(spark, config), setting, config.boosting
        )
        Snapshot(spark, config.path("backtest")).replace(customers, note=report)
        print(
            f"mean squared error {report['mse']}, against {report['baseline_mse']} for the mean"
        )
    elif options.job == "all":
        end_to_end.run_all(spark, config)
    else:
        end_to_end.run_stage(spark, config, options.job)

    if options.job in ("report", "all"):
        read_table(spark, config.path("report")).show(truncate=False)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score a new export with the saved models of another run."""
    scores = score_export(spark, options.config, options.saved_run)
    scores.groupBy("status").count().orderBy("status").show()


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge loads of till lines into the stored basket totals, each load once."""
    reader = spark.read.schema(SCHEMAS["transaction_lines"])
    store = BasketStore(spark, options.config.path("baskets"))
    merged = store.apply_loads({path: reader.parquet(path) for path in options.loads})
    print(f"merged {len(merged)} of {len(options.loads)} loads")


def _profiles(spark: SparkSession, options: Namespace) -> None:
    """Store the customers' basket profiles, or refresh those that new lines affect."""
    config = options.config
    store = ProfileStore(spark, config.path("profiles"))
    log = load_log(spark, config)
    if options.arrivals:
        store.refresh(
            log,
            build_transaction_log(
                read_table(spark, options.arrivals), config.layout.roles
            ),
        )
    else:
        store.build(log)
    print(f"stored {store.read().count()} profiles")


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from the files that land in a folder."""
    start_stream(
        spark,
        options.config,
        options.job,
        options.landing,
        options.every,
        options.files_per_batch,
    ).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "patronage", description="Churn and lifetime value from a till log."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, choices: Mapping[str, str] | None = None
    ) -> ArgumentParser:
        own = commands.add_parser(
            action.__name__.lstrip("_"),
            help=get_docstring_summary(action),
            description=get_docstring_summary(action),
            epilog="\n".join(
                f"  {name:28}{text}" for name, text in (choices or {}).items()
            ),
            formatter_class=RawDescriptionHelpFormatter,
        )
        own.set_defaults(action=action)
        if action is not _query:
            own.add_argument(
                "config", help="a YAML or JSON file with the job configuration"
            )
        return own

    run = command(_run, JOBS)
    run.add_argument(
        "job", nargs="?", choices=JOBS, default="train-pairwise", metavar="job"
    )

    command(_score).add_argument(
        "saved_run", help="the output_path of the run that trained them"
    )

    merge = command(_merge)
    merge.add_argument(
        "loads", nargs="+", help="Parquet files or folders, in order of arrival"
    )

    profiles = command(_profiles)
    profiles.add_argument(
        "--arrivals", help="Parquet with the lines that are new in the input"
    )

    stream = command(
        _stream, {name: get_docstring_summary(job) for name, job in STREAM_JOBS.items()}
    )
    stream.add_argument("job", choices=STREAM_JOBS, metavar="job")
    stream.add_argument("landing", help="the folder to watch")
    stream.add_argument(
        "--every", help="such as '10 minutes'; without it, catch up and stop"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files to take at a time"
    )

    queries = {
        name: get_docstring_summary(query) for name, query in discover_queries().items()
    }
    query = command(_query, queries)
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("data_dir", help="the folder with the tables")
    query.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if "config" in options:
        try:
            options.config = JobConfig.from_file(options.config)
        except (OSError, TypeError, ValueError) as error:
            parser.error(f"cannot use the configuration {options.config}: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)
    options.action(get_session(), options)
