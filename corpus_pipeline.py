"""Convert raw documents to training token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output and the input table directory. All but the last
return documents with every column unchanged, regardless of column names. Text is never truncated, and empty
input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygrove.cluster import new_scratch_path, spread
from tallygrove.jobs.output import ResumableStages
from tallygrove.llm.corpus import read_corpus_table
from tallygrove.llm.decontamination import decontaminate
from tallygrove.llm.near_duplicates import drop_near_duplicates
from tallygrove.llm.queries import (
    fit_quality_classifier,
    plan_source_mixture,
    round_trip_token_files,
)
from tallygrove.llm.token_files import (
    index_shards,
    is_missing_only_shards,
    write_tokens,
)
from tallygrove.session import build_session
from tallygrove.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Only the text is scored, with null treated as empty, so duplicate rows are kept or dropped together.
    If there are no labels, all documents are kept.
    """
    return fit_quality_classifier(spark, sf_dir).keep_good(spread(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (similarity threshold 0.8 on five-word shingles), keeping the lowest id per cluster.

    Rows with no words or a null id are kept without clustering. Rows with the same id and text are kept once.
    """
    return drop_near_duplicates(spread(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item from ``sf_dir``, even if its id is null or duplicated.

    Rows with null or empty text are kept. Items under five words are ignored because they can match by chance.
    """
    return decontaminate(spread(docs), read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights. Copies keep their id.

    A null source is its own group, null or empty text has zero weight, and duplicate rows get the same copy count.
    """
    return plan_source_mixture(docs).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files and read them back as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    Copies are adjacent, null ids sort last, and null or empty text yields only the end-of-document token.
    """
    return round_trip_token_files(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def build_corpus(
    spark: SparkSession,
    tables: str,
    work: str,
    output: str,
    tokenizer: str,
    end_id: int,
) -> None:
    """Write token files for the documents in ``tables``, with language and source, to the new directory ``output``.

    Stage outputs are checkpointed in ``work``, so a rerun on the same input resumes after the last completed stage.
    """
    checkpoints = ResumableStages(
        spark,
        work,
        [table_path(tables, name) for name in ("documents", "labels", "benchmark")],
    )
    if all(
        checkpoints.is_finished(name) for name, _ in STAGES[:-1]
    ) and is_missing_only_shards(spark, output):
        index_shards(spark, output)
        return
    docs = read_corpus_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = checkpoints.table(name, partial(stage, spark, docs, tables))
    write_tokens(docs, output, tokenizer, end_id, ["lang", "source"])


def main() -> None:
    parser = argparse.ArgumentParser(description=build_corpus.__doc__.replace("``", ""))
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    for flag in ("--tables", "--work", "--output", "--tokenizer"):
        parser.add_argument(flag, required=True, metavar="PATH")
    parser.add_argument(
        "--end-id", required=True, type=int, help="the id that ends each document"
    )
    options = vars(parser.parse_args())
    build_corpus(build_session(options.pop("master")), **options)


if __name__ == "__main__":
    main()
