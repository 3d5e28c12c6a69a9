"""Query plans that derive tokens, stems, keywords and document-term matrices from complaint narratives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallygrove.analyses.complaints import WORD_COUNT_LEXICON
from tallygrove.cluster import materialize, new_scratch_path, spread
from tallygrove.functions.text import apply_transforms, build_cleaning_transforms
from tallygrove.jobs.features import write_term_matrix, explode_term_matrix
from tallygrove.jobs.full_vocabulary import correlate_terms, find_unseen_terms
from tallygrove.models.features import FOLDS
from tallygrove.operators import terms
from tallygrove.operators.columns import stack_tables
from tallygrove.operators.joins import Lookup
from tallygrove.operators.keywords import (
    merge_keywords,
    top_keywords,
    out_of_fold_totals,
)
from tallygrove.operators.ranking import number_rows
from tallygrove.plans import sql_parts as sql
from tallygrove.sources.tables import read_table, load_default_stop_words, table_path


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_complaints").select(
        "record_id", "product", "narrative"
    )


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _training(spark, data_dir).filter(col("product").isNotNull())


def _union_training_and_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and scoring complaints as ``(dataset, product, narrative)``."""
    scoring_df = read_table(spark, data_dir, "scoring_complaints").withColumn(
        "product", lit(None).cast("string")
    )
    tables = {"training": _training(spark, data_dir), "scoring": scoring_df}
    return stack_tables(
        {name: df.select("product", "narrative") for name, df in tables.items()},
        "dataset",
    )


def _corpus(spark: SparkSession, data_dir: str, table_name: str) -> terms.StemmedCorpus:
    return terms.StemmedCorpus(
        read_table(spark, data_dir, table_name),
        "narrative",
        load_default_stop_words(spark, data_dir),
    )


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each narrative in the feed and remove ASCII punctuation and stop words."""
    narratives_df = spread(
        read_table(spark, data_dir, "complaints").filter(col("narrative").isNotNull())
    )
    cleaned_text = apply_transforms(
        col("narrative"),
        build_cleaning_transforms(
            load_default_stop_words(spark, data_dir, WORD_COUNT_LEXICON)
        ),
    )
    return narratives_df.select(
        "complaint_id", "exported_at", cleaned_text.alias("cleaned")
    )


CLEAN_CORPUS_SQL = f"WITH {sql.cleaned('complaints')} SELECT complaint_id, exported_at, cleaned FROM cleaned"


def tokenize_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per lowercased token, with its position and its complaint's ID and label."""
    return terms.tokenize(_training(spark, data_dir), "narrative").select(
        "record_id", "position", "product", "word"
    )


TOKENIZE_NARRATIVES_SQL = f"""
    SELECT record_id, generate_subscripts(words, 1)::INT AS position, product, unnest(words) AS word
    FROM (SELECT *, {sql.TOKENS_EXPR} AS words FROM training_complaints)"""


def clean_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and filtering outcome of each distinct token in the training narratives."""
    token_summary_df = terms.summarize_token_filtering(
        _training(spark, data_dir),
        "narrative",
        load_default_stop_words(spark, data_dir),
    )
    return token_summary_df.withColumnRenamed("documents", "narratives")


CLEAN_TOKEN_COUNTS_SQL = rf"""
    SELECT word, CASE WHEN word IN (SELECT word FROM stop_words) THEN 'stop_word'
                      WHEN contains(word, 'xx') THEN 'redacted'
                      WHEN regexp_matches(word, '\p{{Nd}}') THEN 'digit' ELSE 'kept' END AS fate,
           count(*) AS occurrences, count(DISTINCT record_id) AS narratives
    FROM (SELECT record_id, unnest({sql.TOKENS_EXPR}) AS word FROM training_complaints) GROUP BY word"""


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word that passes filtering in the training and scoring narratives to its stem."""
    return terms.word_stems(
        _union_training_and_scoring(spark, data_dir),
        "narrative",
        load_default_stop_words(spark, data_dir),
    )


STEM_DICTIONARY_SQL = f"WITH {sql.STEMS_CTE} SELECT word, stem, count(*) AS occurrences FROM stems GROUP BY ALL"


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each stem in each training narrative."""
    return _corpus(spark, data_dir, "training_complaints").term_counts("record_id")


TERM_COUNTS_SQL = f"""WITH {sql.STEMS_CTE}
    SELECT id AS record_id, stem, count(*) AS occurrences FROM stems WHERE dataset = 'training' GROUP BY ALL"""


def _build_term_matrix_cte(dataset: str) -> str:
    return f"""{sql.STEMS_CTE}, cells AS (
        SELECT id, stem, (dense_rank() OVER (ORDER BY stem) - 1)::INT AS term_index, count(*) AS occurrences
        FROM stems WHERE dataset = '{dataset}' GROUP BY id, stem)"""


def sparse_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse document-term matrix over the full vocabulary of the training narratives."""
    corpus = _corpus(spark, data_dir, "training_complaints")
    return write_term_matrix(
        corpus, "record_id", new_scratch_path(spark, "term-matrix")
    )


SPARSE_TERM_MATRIX_SQL = f"""WITH {_build_term_matrix_cte("training")}
    SELECT record_id, (SELECT count(DISTINCT stem) FROM cells)::INT AS width,
           coalesce(list(term_index ORDER BY stem) FILTER (id IS NOT NULL), []) AS term_indices,
           coalesce(list(occurrences ORDER BY stem) FILTER (id IS NOT NULL), []) AS counts
    FROM training_complaints LEFT JOIN cells ON record_id = id GROUP BY record_id"""


def term_matrix_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scoring narratives as a sparse matrix, then explode it into one row per non-zero cell."""
    matrix_path = new_scratch_path(spark, "term-matrix")
    write_term_matrix(
        _corpus(spark, data_dir, "scoring_complaints"), "problem_id", matrix_path
    )
    return explode_term_matrix(spark, "problem_id", matrix_path)


TERM_MATRIX_TIDY_SQL = f"WITH {_build_term_matrix_cte('scoring')} SELECT * RENAME (id AS problem_id) FROM cells"


def class_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent stems for each product after filtering."""
    stem_counts_df = terms.count_stems(
        _labelled(spark, data_dir),
        "narrative",
        load_default_stop_words(spark, data_dir),
        ["product"],
    )
    return top_keywords(stem_counts_df, ["product"])


CLASS_KEYWORDS_SQL = f"WITH {sql.KEYWORDS_CTE} SELECT * FROM keywords"


def keyword_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the per-product keywords into one indexed vocabulary."""
    return merge_keywords(class_keywords(spark, data_dir)).withColumnRenamed(
        "classes", "products"
    )


KEYWORD_VOCABULARY_SQL = f"WITH {sql.KEYWORDS_CTE} SELECT * FROM vocabulary"


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stem in the training and scoring text to find missing keywords and out-of-vocabulary terms."""
    documents_df = _union_training_and_scoring(spark, data_dir)
    stop_words = load_default_stop_words(spark, data_dir)
    stem_counts_df = materialize(
        terms.count_stems(documents_df, "narrative", stop_words, ["dataset", "product"])
    )
    keywords_df = top_keywords(
        stem_counts_df.filter(col("product").isNotNull()), ["product"]
    ).select("stem", "rank")
    return (
        stem_counts_df.unionByName(keywords_df, allowMissingColumns=True)
        .groupBy("stem")
        .agg(
            *[
                F.sum(
                    when(col("dataset") == name, col("occurrences")).otherwise(0)
                ).alias(f"{name}_occurrences")
                for name in ("training", "scoring")
            ],
            (count("rank") > 0).alias("is_keyword"),
        )
    )


VOCABULARY_COVERAGE_SQL = f"""WITH {sql.KEYWORDS_CTE}
    SELECT stem, count(*) FILTER (dataset = 'training') AS training_occurrences,
           count(*) FILTER (dataset = 'scoring') AS scoring_occurrences,
           stem IN (SELECT stem FROM vocabulary) AS is_keyword
    FROM stems GROUP BY stem"""


def fold_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each product's out-of-fold keywords for ten folds, assigned round-robin in record ID order."""
    labelled_df = _labelled(spark, data_dir)
    numbered_df = number_rows(
        labelled_df.select("record_id"), ["record_id"], "turn", start=0
    )
    fold_lookup = Lookup(
        numbered_df.select("record_id", (col("turn") % FOLDS + 1).alias("fold")),
        ["record_id"],
    )
    corpus = terms.StemmedCorpus(
        fold_lookup.attach(labelled_df),
        "narrative",
        load_default_stop_words(spark, data_dir),
        ["fold", "product"],
    )
    out_of_fold_df = out_of_fold_totals(
        corpus.totals(), ["product", "stem"], "occurrences", range(1, FOLDS + 1)
    )
    return top_keywords(out_of_fold_df, ["fold", "product"])


FOLD_KEYWORDS_SQL = f"""WITH {sql.STEMS_CTE},
    dealt AS (SELECT record_id AS id, (row_number() OVER (ORDER BY record_id) - 1) % 10 + 1 AS own_fold
              FROM training_complaints WHERE product IS NOT NULL)
    SELECT fold::INT AS fold, product, stem, count(*) AS occurrences,
           row_number() OVER (PARTITION BY fold, product ORDER BY count(*) DESC, stem) AS rank
    FROM (SELECT *, unnest(range(1, 11)) AS fold FROM stems JOIN dealt USING (id) WHERE dataset = 'training')
    WHERE fold <> own_fold GROUP BY fold, product, stem QUALIFY rank <= 15"""


def term_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stem pairs whose counts in the training narratives have an absolute correlation of at least 0.5."""
    input_paths = [
        table_path(data_dir, name) for name in ("training_complaints", "stop_words")
    ]
    return correlate_terms(
        spark, *input_paths, new_scratch_path(spark, "term-correlations")
    )


# Two stems that never co-occur can have a strong negative correlation only if one is in at least a third of the rows.
TERM_CORRELATIONS_SQL = f"""WITH {sql.STEMS_CTE},
    cells AS MATERIALIZED (SELECT id, stem, count(*) AS c FROM stems WHERE dataset = 'training' GROUP BY ALL),
    sums AS (SELECT stem, count(*) AS holders, sum(c) AS total, (SELECT count(*) FROM training_complaints) AS n,
                    sum(c * c) AS squares FROM cells GROUP BY stem),
    terms AS MATERIALIZED (SELECT *, sqrt(n * squares - total * total) AS norm FROM sums WHERE norm > 0),
    gram AS (
        SELECT stem_x, stem_y, sum(product) AS products, count(*) FILTER (product > 0) AS shared_rows FROM (
            SELECT x.stem AS stem_x, y.stem AS stem_y, x.c * y.c AS product FROM cells x JOIN cells y USING (id)
            UNION ALL SELECT least(x.stem, y.stem), greatest(x.stem, y.stem), 0
            FROM terms x, terms y WHERE 4 * x.holders > x.n)
        WHERE stem_x < stem_y GROUP BY ALL)
    SELECT stem_x, stem_y, (x.n * products - x.total * y.total) / (x.norm * y.norm) AS r, shared_rows
    FROM gram JOIN terms x ON x.stem = stem_x JOIN terms y ON y.stem = stem_y WHERE round(abs(r), 9) >= 0.5"""


def unseen_terms_by_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each current narrative's tokens by whether their stem is in the training vocabulary."""
    input_paths = [
        table_path(data_dir, name)
        for name in ("complaints", "training_complaints", "stop_words")
    ]
    return find_unseen_terms(
        spark, *input_paths, new_scratch_path(spark, "unseen-terms")
    )


UNSEEN_TERMS_BY_COMPLAINT_SQL = f"""WITH {sql.FEED_STEMS_CTE},
    judged AS (SELECT id, stem, stem IN (SELECT stem FROM stems WHERE dataset = 'training') AS known
               FROM stems WHERE dataset = 'feed')
    SELECT complaint_id, count(*) FILTER (known) AS known_tokens, count(*) FILTER (NOT known) AS unseen_tokens,
           coalesce(list(DISTINCT stem ORDER BY stem) FILTER (NOT known), []) AS unseen_stems
    FROM newest LEFT JOIN judged ON complaint_id = id WHERE narrative IS NOT NULL GROUP BY complaint_id"""
