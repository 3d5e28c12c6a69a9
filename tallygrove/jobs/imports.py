"""Jobs that ingest CSV files into typed tables. Reruns overwrite the previous output."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygrove.cluster import run_concurrently, materialize
from tallygrove.jobs.output import write_table, write_tables
from tallygrove.operators.profiling import profile_types
from tallygrove.operators.ranking import number_rows
from tallygrove.sources.csv_files import read_csv
from tallygrove.sources.tables import SCHEMAS

_DETAIL_COLUMNS_DDL = "Consumer_complaint_narrative string, Company string, State string, ZIP_code string, Submitted_via string"


def import_csv_inputs(
    spark: SparkSession,
    training_csv: str,
    scoring_csv: str,
    output: str,
    multi_line: bool = True,
) -> None:
    """Store the classifier's two CSV inputs as ``training_complaints`` and ``scoring_complaints``.

    Training records come without an id, and are numbered from 1 by file name and place in the file. The
    other jobs take the two tables' folders as their inputs.
    """
    labelled_df = materialize(
        read_csv(
            spark,
            training_csv,
            f"Product string, {_DETAIL_COLUMNS_DDL}",
            multi_line,
            order="order",
        )
    )
    tables = {
        "training_complaints": number_rows(labelled_df, ["order"], "id")
        .select("id", *labelled_df.columns)
        .drop("order"),
        "scoring_complaints": read_csv(
            spark, scoring_csv, f"problem_id bigint, {_DETAIL_COLUMNS_DDL}", multi_line
        ),
    }
    write_tables(
        output,
        **{
            name: df.toDF(*StructType.fromDDL(SCHEMAS[name]).names)
            for name, df in tables.items()
        },
    )


def load_with_inferred_schema(
    spark: SparkSession,
    csv_dirs: Mapping[str, str],
    output: str,
    multi_line: bool = True,
) -> DataFrame:
    """Ingest each named CSV folder as a table with an inferred schema, and return a profile of the columns."""

    def ingest_table(name: str) -> DataFrame:
        return write_table(
            output, name, read_csv(spark, csv_dirs[name], multi_line=multi_line)
        )

    return profile_types(
        dict(
            zip(
                csv_dirs,
                run_concurrently(
                    spark, *[partial(ingest_table, name) for name in csv_dirs]
                ),
            )
        )
    )
