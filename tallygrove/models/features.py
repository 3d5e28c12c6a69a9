"""Feature extraction for labelled documents: keyword counts, category indicators and near-zero-variance filtering.

A predictor is named ``term=<stem>`` or ``<column>=<value>``. All predictors are non-negative counts.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    posexplode,
    transform,
)

from tallygrove.cluster import collect_bounded, materialize
from tallygrove.functions.literals import array_literal, lookup_by_index
from tallygrove.functions.vectors import with_feature_names
from tallygrove.operators.correlation import correlation_matrix
from tallygrove.operators.keywords import NO_FOLD, top_keywords, out_of_fold_totals
from tallygrove.operators.sampling import SEED, fold_number
from tallygrove.operators.terms import StemmedCorpus
from tallygrove.operators.variance import near_zero_variance

TERM = "term"
FOLDS = 10
ALL_CATEGORIES = ("company", "state", "zip_code")
COMPANY_ONLY = ("company",)

# Keywords, labels and selected predictors scale with the number of classes, not with the number of rows.
MAX_MODEL_ROWS = 100_000
_MIN_ROWS_PER_TASK = 2_000


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the document key (a unique integer), label, text and categorical columns."""

    key: str = "record_id"
    label: str = "product"
    text: str = "narrative"
    categories: tuple[str, ...] = ALL_CATEGORIES


@dataclass(frozen=True)
class FeatureRecipe:
    """Fitted feature definitions that can be applied to new data without refitting."""

    text: str
    stop_words: Sequence[str]
    vocabulary: Sequence[str]
    predictors: Sequence[str]

    @property
    def categories(self) -> list[str]:
        """The categorical columns used by at least one predictor."""
        return sorted(
            {predictor.partition("=")[0] for predictor in self.predictors} - {TERM}
        )

    def count_keywords(self, documents: DataFrame, key_col: str) -> DataFrame:
        """Replace the text column with a ``keyword_counts`` array in vocabulary order."""
        return StemmedCorpus(documents, self.text, self.stop_words).keyword_counts(
            key_col, self.vocabulary
        )

    def features(self) -> Column:
        """Build a row's feature array from its ``keyword_counts`` and categorical columns."""
        return _feature_vector(self.predictors, self.vocabulary)

    def apply(self, documents: DataFrame, key_col: str, *extra_cols: str) -> DataFrame:
        """Return ``(key_col, *extra_cols, features)`` with one value per predictor. Null and unseen values map to 0."""
        input_df = documents.select(
            *dict.fromkeys([key_col, *extra_cols, self.text, *self.categories])
        )
        return self.count_keywords(input_df, key_col).select(
            key_col, *extra_cols, self.features().alias("features")
        )


def _select_stem_counts(stems: Sequence[str], vocabulary: Sequence[str]) -> Column:
    """Select the counts for ``stems`` from ``keyword_counts``. Every stem must be in ``vocabulary``."""
    # Avoid a lambda here, as Spark would rebuild the whole counts array for every stem.
    counts_sql = ", ".join(
        f"get(keyword_counts, {vocabulary.index(stem)})" for stem in stems
    )
    return expr(f"array({counts_sql})").cast("array<bigint>")


def _feature_vector(predictors: Sequence[str], vocabulary: Sequence[str]) -> Column:
    def encode_source(source: str, levels: list[str]) -> Column:
        if source == TERM:
            return _select_stem_counts(levels, vocabulary)
        return transform(
            array_literal(levels),
            lambda level: col(source).eqNullSafe(level).cast("long"),
        )

    by_source = groupby(
        (predictor.split("=", 1) for predictor in predictors), key=itemgetter(0)
    )
    feature_arrays = [
        encode_source(source, [level for _, level in group])
        for source, group in by_source
    ]
    return concat(array(), *feature_arrays).cast("array<int>")


def keyword_columns(vocabulary: Sequence[str]) -> list[str]:
    """Return keyword column names, numbered to avoid collisions with each other and with other columns."""
    return [
        f"{TERM}_{index:03d}_{re.sub(r'\W', '_', stem)}"
        for index, stem in enumerate(vocabulary)
    ]


def expand_keyword_counts(counts_df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Replace the ``keyword_counts`` array with one column per keyword."""
    columns = {
        name: get("keyword_counts", index)
        for index, name in enumerate(keyword_columns(vocabulary))
    }
    return counts_df.withColumns(columns).drop("keyword_counts")


class TrainingSet:
    """The labelled rows of a table and the predictors learned from them, computed lazily.

    With ``folds``, the vocabulary and predictors are also learned with each fold held out, which prevents label
    leakage during cross-validation. This needs no extra scan of the text: one table holds the predictors for
    all folds, and each fold's models use only their own columns.
    """

    def __init__(
        self,
        documents: DataFrame,
        stop_words: Sequence[str],
        roles: ColumnRoles = ColumnRoles(),
        folds: int | None = None,
        seed: int = SEED,
    ):
        if TERM in roles.categories:
            raise ValueError(f"a category column may not be called {TERM!r}")
        self.spark = documents.sparkSession
        self.roles = roles
        self.stop_words = tuple(stop_words)
        self.folds = list(range(1, (folds or 0) + 1))
        self._seed = seed
        input_df = documents.select(
            roles.key, roles.label, roles.text, *roles.categories
        )
        self._labelled = input_df.filter(col(roles.label).isNotNull())

    @property
    def vocabulary(self) -> list[str]:
        """The keywords of all classes in code-point order, learned from all rows."""
        return self._vocabularies[NO_FOLD]

    @cached_property
    def labels(self) -> list[str]:
        """The class labels in code-point order."""
        return sorted({label for _, label in self._class_rows})

    def class_rows(self, held_out_fold: int = NO_FOLD) -> Counter[str]:
        """Return the row count per class, excluding the held-out fold."""
        class_counts: Counter[str] = Counter()
        for (fold, label), count in self._class_rows.items():
            class_counts[label] += count if fold != held_out_fold else 0
        return class_counts

    def keyword_counts(self) -> DataFrame:
        """Return each row's key, label and categories, with its ``keyword_counts`` in vocabulary order."""
        vocabulary_counts = _select_stem_counts(self.vocabulary, self._all_keywords)
        return self._counts.withColumn("keyword_counts", vocabulary_counts).drop("fold")

    def keyword_correlations(self) -> DataFrame:
        """Return the correlation ``(stem_x, stem_y, r)`` for every ordered pair of keywords."""
        count_cols = {
            stem: get("keyword_counts", self._all_keywords.index(stem))
            for stem in self.vocabulary
        }
        return correlation_matrix(self._counts, count_cols).toDF(
            "stem_x", "stem_y", "r"
        )

    def variance_report(self) -> DataFrame:
        """Return the near-zero-variance result for every candidate predictor, computed over all rows."""
        fold_only_terms = [
            f"{TERM}={stem}"
            for stem in self._all_keywords
            if stem not in self.vocabulary
        ]
        is_candidate = (col("fold") == NO_FOLD) & ~col("predictor").isin(
            fold_only_terms
        )
        return self._variance_without_each_fold().filter(is_candidate).drop("fold")

    @cached_property
    def predictors(self) -> list[str]:
        """The predictors selected for any fold, in the order of the ``features`` array in ``examples``."""
        return sorted(set().union(*self._kept.values()))

    def usable(
        self, held_out_fold: int = NO_FOLD, categories: Sequence[str] | None = None
    ) -> tuple[int, ...]:
        """Return the indices of predictors selected with a fold held out, limited to keywords and ``categories``."""
        sources = {TERM, *(self.roles.categories if categories is None else categories)}
        return tuple(
            index
            for index, predictor in enumerate(self.predictors)
            if predictor in self._kept[held_out_fold]
            and predictor.partition("=")[0] in sources
        )

    def recipe(self, categories: Sequence[str] | None = None) -> FeatureRecipe:
        predictors = [
            self.predictors[index] for index in self.usable(NO_FOLD, categories)
        ]
        return FeatureRecipe(
            self.roles.text, list(self.stop_words), self.vocabulary, predictors
        )

    def features(self, categories: Sequence[str] | None = None) -> DataFrame:
        """Return each row's key, label and ``features`` as defined by ``recipe``, without rescanning the text."""
        predictors = self.recipe(categories).predictors
        features = with_feature_names(
            _feature_vector(predictors, self._all_keywords), "features", predictors
        )
        return self._counts.select(self.roles.key, self.roles.label, features)

    @cached_property
    def examples(self) -> DataFrame:
        """The ``(key, fold, label, features)`` rows, with each label encoded as its index in ``labels``."""
        df = self._counts.select(
            col(self.roles.key).cast("long").alias("key"),
            "fold",
            (array_position(array_literal(self.labels), col(self.roles.label)) - 1)
            .cast("int")
            .alias("label"),
            _feature_vector(self.predictors, self._all_keywords).alias("features"),
        )
        # These rows are small but each is used by many trees, so even a modest table is worth repartitioning.
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            self.class_rows().total() // _MIN_ROWS_PER_TASK,
        )
        return materialize(
            df.repartition(num_partitions)
            if num_partitions > self._counts.rdd.getNumPartitions()
            else df
        )

    @cached_property
    def _corpus(self) -> StemmedCorpus:
        fold = (
            fold_number(self._labelled, self.roles.key, len(self.folds), self._seed)
            if self.folds
            else lit(1)
        )
        documents = self._labelled.withColumn("fold", fold)
        return StemmedCorpus(
            documents, self.roles.text, self.stop_words, ["fold", self.roles.label]
        )

    @cached_property
    def _vocabularies(self) -> dict[int, list[str]]:
        out_of_fold_df = self._outside_each_fold(
            self._corpus.totals(), [self.roles.label, "stem"], "occurrences"
        )
        keywords_df = top_keywords(out_of_fold_df, ["fold", self.roles.label])
        keyword_rows = collect_bounded(
            keywords_df.select("fold", "stem"), MAX_MODEL_ROWS, "keywords"
        )
        return {
            fold: sorted({row.stem for row in keyword_rows if row.fold == fold})
            for fold in (NO_FOLD, *self.folds)
        }

    @cached_property
    def _all_keywords(self) -> list[str]:
        return sorted(set().union(*self._vocabularies.values()))

    @cached_property
    def _counts(self) -> DataFrame:
        return materialize(
            self._corpus.keyword_counts(self.roles.key, self._all_keywords)
        )

    @cached_property
    def _class_rows(self) -> dict[tuple[int, str], int]:
        counts = collect_bounded(
            self._counts.groupBy("fold", self.roles.label).count(),
            MAX_MODEL_ROWS,
            "classes",
        )
        return {(fold, label): count for fold, label, count in counts}

    @cached_property
    def _kept(self) -> dict[int, set[str]]:
        selected_df = (
            self._variance_without_each_fold()
            .filter(~col("dropped"))
            .select("fold", "predictor")
        )
        predictors_by_fold: dict[int, set[str]] = {
            fold: set() for fold in self._vocabularies
        }
        for fold, predictor in collect_bounded(
            selected_df, MAX_MODEL_ROWS, "predictors"
        ):
            source, _, level = predictor.partition("=")
            if source != TERM or level in self._vocabularies[fold]:
                predictors_by_fold[fold].add(predictor)
        return predictors_by_fold

    def _variance_without_each_fold(self) -> DataFrame:
        def count_values(values: Column, condition: Column) -> DataFrame:
            exploded_df = self._counts.select("fold", posexplode(values)).filter(
                condition
            )
            return exploded_df.groupBy("fold", "pos", "col").agg(
                F.count("*").alias("rows")
            )

        index = col("pos")
        value = col("col")
        categories = self.roles.categories
        terms_df = count_values(col("keyword_counts"), value > 0).withColumns(
            {
                "predictor": lookup_by_index(
                    [f"{TERM}={stem}" for stem in self._all_keywords], index
                ),
                "value": value,
            }
        )
        indicators_df = count_values(
            array(*categories).cast("array<string>"), value.isNotNull()
        ).withColumns(
            {
                "predictor": concat_ws("=", lookup_by_index(categories, index), value),
                "value": lit(1),
            }
        )
        per_fold_df = terms_df.drop("col").unionByName(indicators_df.drop("col"))
        out_of_fold_df = self._outside_each_fold(
            per_fold_df, ["predictor", "value"], "rows"
        )
        total_rows = lookup_by_index(
            [self.class_rows(fold).total() for fold in (NO_FOLD, *self.folds)],
            col("fold"),
            "bigint",
        )
        return near_zero_variance(out_of_fold_df, ["fold", "predictor"], total_rows)

    def _outside_each_fold(
        self, per_fold_df: DataFrame, key_cols: Sequence[str], count_col: str
    ) -> DataFrame:
        if not self.folds:
            return per_fold_df.withColumn("fold", lit(NO_FOLD))
        return out_of_fold_totals(
            per_fold_df, key_cols, count_col, [NO_FOLD, *self.folds]
        )
