"""Command-line interface: ``python -m tallygrove <job> ...`` runs one job and shows its first result rows."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallygrove.jobs import (
    audit,
    classification,
    comparison,
    complaints,
    experiments,
    features,
    full_vocabulary,
    imports,
    restaurants,
    sodium,
    workflows,
)
from tallygrove.models.forest import ForestSettings
from tallygrove.models.tree import TreeSettings
from tallygrove.session import build_session
from tallygrove.streaming.ingest import ingest_deliveries

JOBS = {
    "load-deliveries": complaints.load_deliveries,
    "ingest-deliveries": ingest_deliveries,
    "analyse-deliveries": complaints.analyse_deliveries,
    "store-typed-feed": complaints.store_typed_feed,
    "store-count-pivot": complaints.store_count_pivot,
    "merge-exports": complaints.merge_export_files,
    "chart-restaurants": restaurants.write_chart_tables,
    "report-sampling": experiments.report_sampling_distribution,
    "import-csv-inputs": imports.import_csv_inputs,
    "validate-inputs": features.validate_inputs,
    "store-training-features": features.store_training_features,
    "store-scoring-features": features.store_scoring_features,
    "train": classification.train_classifier,
    "train-tree": classification.train_tree,
    "score": classification.score_complaints,
    "tune-and-classify": classification.tune_and_classify,
    "classify-deliveries": classification.classify_deliveries,
    "estimate-scoring-error": classification.estimate_scoring_error,
    "compare-models": comparison.compare_models,
    "audit-feed": audit.audit_feed,
    "store-current-feed": audit.store_current_feed,
    "store-feed-keywords": audit.store_feed_keywords,
    "audit-stored-feed": audit.audit_stored_feed,
    "store-sparse-matrices": full_vocabulary.store_sparse_matrices,
    "classify-sparse-matrices": full_vocabulary.classify_sparse_matrices,
    "correlate-terms": full_vocabulary.correlate_terms,
    "find-unseen-terms": full_vocabulary.find_unseen_terms,
    "predict-high-sodium": sodium.predict_high_sodium,
    "tune-tree-workflow": workflows.tune_tree_workflow,
    "fit-forest-workflow": workflows.fit_forest_workflow,
    "tune-forest-workflow": workflows.tune_forest_workflow,
    "ablate-columns": workflows.ablate_columns,
    "apply-workflow": workflows.apply_workflow,
}


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="tallygrove", description="Run one job and show its first rows."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is ForestSettings:
                subparser.add_argument(
                    "--trees", type=int, default=parameter.default.trees
                )
            elif parameter.annotation is TreeSettings:
                subparser.add_argument(
                    "--max-depth", type=int, default=parameter.default.max_depth
                )
                subparser.add_argument(
                    "--cost-complexity",
                    type=float,
                    default=parameter.default.cost_complexity,
                )
            elif parameter.annotation is bool:
                subparser.add_argument(
                    option,
                    action=argparse.BooleanOptionalAction,
                    default=parameter.default,
                )
            elif parameter.default is not parameter.empty:
                arg_type = (
                    parameter.annotation
                    if parameter.annotation in (int, float)
                    else str
                )
                subparser.add_argument(option, type=arg_type, default=parameter.default)
            else:
                nargs = "+" if parameter.annotation == list[str] else None
                metavar = "COLUMN" if parameter.name in ("key", "label") else "PATH"
                subparser.add_argument(
                    option, required=True, nargs=nargs, metavar=metavar
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    if "trees" in options:
        options["settings"] = ForestSettings(trees=options.pop("trees"))
    if "max_depth" in options:
        options["settings"] = TreeSettings(
            options.pop("max_depth"), options.pop("cost_complexity")
        )
    job = JOBS[options.pop("job")]
    spark = build_session(options.pop("master"))
    result = job(spark, **options)
    if isinstance(result, DataFrame):
        result.show()
    elif isinstance(result, StreamingQuery):
        result.awaitTermination()
