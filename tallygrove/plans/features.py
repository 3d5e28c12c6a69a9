"""Feature engineering, input validation and categorical encoding for the complaint classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode

from tallygrove.cluster import new_scratch_path
from tallygrove.functions.literals import lookup_by_index
from tallygrove.jobs import features as jobs
from tallygrove.jobs.full_vocabulary import store_sparse_matrices
from tallygrove.models.features import TERM, TrainingSet
from tallygrove.models.sparse_features import to_cells
from tallygrove.operators.columns import stack_tables
from tallygrove.plans import sql_parts as sql
from tallygrove.sources.tables import read_table, table_path
from tallygrove.sources.versioned import read_output


def get_input_paths(data_dir: str) -> Sequence[str]:
    """Return the paths of the training complaints, scoring complaints and stop words tables."""
    return [
        table_path(data_dir, name)
        for name in ("training_complaints", "scoring_complaints", "stop_words")
    ]


def load_training_set(spark: SparkSession, data_dir: str, **options) -> TrainingSet:
    training_path, _, stop_words_path = get_input_paths(data_dir)
    return jobs.read_training_set(spark, training_path, stop_words_path, **options)


def _with_counts_as_array(wide_df: DataFrame) -> DataFrame:
    """Combine the keyword count columns into one array so that the schema does not depend on the data."""
    count_cols = [name for name in wide_df.columns if name.startswith(f"{TERM}_")]
    return wide_df.withColumn(
        "keyword_counts", array(*count_cols).cast("array<bigint>")
    ).drop(*count_cols)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build keyword count features for the labelled complaints, with label, company, state and ZIP code."""
    training_path, _, stop_words_path = get_input_paths(data_dir)
    wide_df = jobs.store_training_features(
        spark, training_path, stop_words_path, new_scratch_path(spark, "features")
    )
    return _with_counts_as_array(wide_df)


TRAINING_FEATURES_SQL = f"""WITH {sql.KEYWORD_COUNTS_CTE}
    SELECT id AS record_id, product, company, state, zip_code, keyword_counts FROM counted WHERE dataset = 'training'"""


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build keyword count features for the unlabelled complaints using the training vocabulary."""
    _, scoring_path, stop_words_path = get_input_paths(data_dir)
    output_dir = new_scratch_path(spark, "features")
    jobs.write_vocabulary(load_training_set(spark, data_dir), output_dir)
    return _with_counts_as_array(
        jobs.store_scoring_features(spark, scoring_path, stop_words_path, output_dir)
    )


SCORING_FEATURES_SQL = f"""WITH {sql.KEYWORD_COUNTS_CTE}
    SELECT id AS problem_id, company, keyword_counts FROM counted WHERE dataset = 'scoring'"""


def keyword_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between keyword counts in the labelled complaints."""
    return load_training_set(spark, data_dir).keyword_correlations()


KEYWORD_CORRELATIONS_SQL = f"""WITH {sql.KEYWORD_COUNTS_CTE},
    cells AS (SELECT id, unnest(terms) AS stem, unnest(keyword_counts) AS n FROM counted WHERE dataset = 'training')
    SELECT x.stem AS stem_x, y.stem AS stem_y, {sql.finite("corr(x.n, y.n)")} AS r
    FROM cells x JOIN cells y USING (id) GROUP BY x.stem, y.stem"""

# ``valued`` holds every candidate predictor's value per document; ``verdicts`` holds the near-zero variance results.
_VARIANCE_FLAGS_CTE = f"""{sql.KEYWORD_COUNTS_CTE},
    tagged AS (SELECT *, ['company=' || company, 'state=' || state, 'zip_code=' || zip_code] AS tags FROM counted),
    valued AS MATERIALIZED (
        SELECT dataset, id, 'term=' || unnest(terms) AS predictor, unnest(keyword_counts) AS value FROM counted
        UNION ALL SELECT dataset, id, tag, list_contains(tags, tag)::BIGINT FROM (
            SELECT *, unnest((SELECT list_distinct(flatten(list(tags))) FROM tagged WHERE dataset = 'training')) AS tag
            FROM tagged)),
    verdicts AS (
        SELECT predictor, {sql.NEAR_ZERO_VARIANCE_EXPRS}
        FROM (SELECT predictor, value, count(*) AS n FROM valued WHERE dataset = 'training' GROUP BY ALL)
        GROUP BY predictor)"""


def near_zero_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the keyword counts and category indicators that have near-zero variance."""
    return load_training_set(spark, data_dir).variance_report()


NEAR_ZERO_VARIANCE_SQL = f"WITH {_VARIANCE_FLAGS_CTE} SELECT * FROM verdicts"


def feature_recipe_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature recipe on the labelled complaints and return its predictor values for each unlabelled one."""
    recipe = load_training_set(spark, data_dir).recipe()
    features_df = recipe.apply(
        read_table(spark, data_dir, "scoring_complaints"), "problem_id"
    )
    return features_df.select("problem_id", posexplode("features")).select(
        "problem_id",
        lookup_by_index(recipe.predictors, col("pos")).alias("predictor"),
        col("col").cast("long").alias("feature_value"),
    )


FEATURE_RECIPE_REPLAY_SQL = f"""WITH {_VARIANCE_FLAGS_CTE}
    SELECT id AS problem_id, predictor, value AS feature_value
    FROM valued JOIN verdicts USING (predictor) WHERE dataset = 'scoring' AND NOT dropped"""


def model_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each validation rule in the classifier's training and scoring inputs."""
    training_path, scoring_path, _ = get_input_paths(data_dir)
    return jobs.validate_inputs(
        spark, training_path, scoring_path, new_scratch_path(spark, "validation")
    )


_VIOLATION_CONDITIONS = {
    f"missing_{column}": f"regexp_full_match(coalesce({column}, ''), '[{sql.WHITE_SPACE}]*')"
    for column in ("narrative", "company", "state", "zip_code")
} | {"not_web": "submitted_via IS DISTINCT FROM 'Web'"}
_LABEL_VIOLATION_CONDITIONS = {
    "unknown_product": f"coalesce(product, '') NOT IN ({sql.PRODUCT_LIST})"
}
MODEL_INPUT_VALIDATION_SQL = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{rule}' AS rule, count(*) AS checked_rows,
               count(*) FILTER ({condition}) AS failed_rows, failed_rows = 0 AS passed FROM {dataset}_complaints"""
    for dataset, rules in (
        ("training", _VIOLATION_CONDITIONS | _LABEL_VIOLATION_CONDITIONS),
        ("scoring", _VIOLATION_CONDITIONS),
    )
    for rule, condition in rules.items()
)


def factor_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each training complaint's label, company, state and ZIP code in sorted level order."""
    return jobs.encode_factors(
        spark,
        table_path(data_dir, "training_complaints"),
        new_scratch_path(spark, "levels"),
    )


FACTOR_ENCODE_SQL = "SELECT record_id, {} FROM training_complaints".format(
    ", ".join(
        f"if({column} IS NULL, NULL, dense_rank() OVER (ORDER BY {column} NULLS LAST))::INT AS {alias}"
        for column, alias in jobs.CODE_COLUMNS.items()
    )
)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode company, state and ZIP code in both datasets as sparse indicators of the training levels."""
    training_path, scoring_path, _ = get_input_paths(data_dir)
    return jobs.encode_indicators(
        spark, training_path, scoring_path, new_scratch_path(spark, "indicators")
    )


ONE_HOT_ENCODE_SQL = f"""WITH {sql.DOCUMENTS_CTE},
    cells AS (SELECT dataset, id, unnest([1, 2, 3]) AS turn, unnest([company, state, zip_code]) AS level
              FROM documents),
    levels AS (SELECT turn, level, (row_number() OVER (ORDER BY turn, level) - 1)::INT AS indicator
               FROM cells WHERE dataset = 'training' AND level IS NOT NULL GROUP BY turn, level)
    SELECT dataset, id, (SELECT count(*) FROM levels)::INT AS width,
           coalesce(list(indicator ORDER BY indicator) FILTER (indicator IS NOT NULL), []) AS hot_indices
    FROM cells LEFT JOIN levels USING (turn, level) GROUP BY dataset, id"""


def sparse_vector_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both datasets' stem counts and indicators as MLlib vectors, then read them back in long format."""
    output_dir = new_scratch_path(spark, "vectors")
    store_sparse_matrices(spark, *get_input_paths(data_dir), output_dir)
    predictors_df = read_output(spark, output_dir, "predictors")
    matrices = {
        dataset: read_output(spark, output_dir, f"{dataset}_matrix").withColumnRenamed(
            id_col, "id"
        )
        for dataset, id_col in (("training", "record_id"), ("scoring", "problem_id"))
    }
    return stack_tables(
        {
            dataset: to_cells(df, "id", predictors_df)
            for dataset, df in matrices.items()
        },
        "dataset",
    )


SPARSE_VECTOR_CELLS_SQL = f"""WITH {sql.STEMS_CTE}, {sql.DOCUMENTS_CTE},
    cells AS (
        SELECT dataset, id, 'term' AS source, stem AS level FROM stems SEMI JOIN documents USING (dataset, id)
        UNION ALL SELECT dataset, id, source, level
        FROM documents UNPIVOT (level FOR source IN (company, state, zip_code)))
    SELECT dataset, id, source, level, count(*)::DOUBLE AS value
    FROM cells SEMI JOIN (FROM cells WHERE dataset = 'training') USING (source, level) GROUP BY ALL"""
