"""Classifier features: TF-IDF weights, two durations, the funding goal and two category codes."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.concurrency import run_concurrently
from pledgecast.functions.vectors import get_entries_at, get_sparse_indices
from pledgecast.operators import vocabulary
from pledgecast.operators.categories import encode_categories, fit_codes
from pledgecast.operators.cleaning import NUMERIC_FEATURES, fill_missing_numbers
from pledgecast.operators.lookup import LookupTable
from pledgecast.operators.tokens import add_tokens
from pledgecast.sources.tables import create_small_dataframe
from pledgecast.workspace import materialize

# Maps each categorical column to its indexed output column.
CATEGORY_FEATURES = {"country2": "country_indexed", "currency2": "currency_indexed"}
NON_TEXT_FEATURES = (*NUMERIC_FEATURES, *CATEGORY_FEATURES.values())
INPUT_COLUMNS = ("text", *NUMERIC_FEATURES, *CATEGORY_FEATURES)
TERM_PREFIX = "term:"

# Minimum document frequency (campaigns containing a term) used when it is not tuned.
DEFAULT_MIN_DF = 55


@dataclass(frozen=True)
class TermRule:
    """Selects the vocabulary: the most frequent terms occurring in at least ``min_df`` campaigns.

    ``excluded`` is a table of terms to leave out, such as stop words.
    """

    min_df: int = DEFAULT_MIN_DF
    excluded: DataFrame | None = None
    max_terms: int = vocabulary.MAX_TERMS


ALL_COMMON_TERMS = TermRule()
NO_TERMS = TermRule(max_terms=0)


@dataclass(frozen=True)
class FeatureSpace:
    """Vocabulary and category codes fitted on ``n_campaigns`` campaigns, used to build vectors.

    ``terms`` maps each vocabulary term, in vector order, to its document frequency.
    """

    n_campaigns: int
    terms: Mapping[str, int]
    codes: Sequence[LookupTable]

    @property
    def names(self) -> list[str]:
        """Feature names in vector order."""
        return [*(TERM_PREFIX + term for term in self.terms), *NON_TEXT_FEATURES]

    @property
    def n_entries(self) -> int:
        """Total number of stored entries across the training vectors."""
        return sum(self.terms.values()) + len(NON_TEXT_FEATURES) * self.n_campaigns

    @cached_property
    def stages(self) -> list[Transformer]:
        """MLlib stages that build ``features`` from ``tokens`` and the ``NON_TEXT_FEATURES``."""
        if not self.terms:
            return [VectorAssembler(inputCols=NON_TEXT_FEATURES, outputCol="features")]
        doc_freq = np.fromiter(self.terms.values(), float)
        idf = Vectors.dense(np.log((self.n_campaigns + 1) / (doc_freq + 1)))
        return [
            CountVectorizerModel.from_vocabulary(
                list(self.terms), "tokens", "term_counts"
            ),
            ElementwiseProduct(
                scalingVec=idf, inputCol="term_counts", outputCol="tfidf"
            ),
            VectorAssembler(
                inputCols=["tfidf", *NON_TEXT_FEATURES], outputCol="features"
            ),
        ]

    def transform(self, campaigns: DataFrame) -> DataFrame:
        """Add the ``features`` vector and its intermediate columns.

        Unknown terms are ignored, missing numbers become -1 and unknown categories share one code.
        """
        prepared_df = add_tokens(
            index_categories(fill_missing_numbers(campaigns), self.codes)
        )
        return PipelineModel(self.stages).transform(prepared_df)

    def list_features(self, campaigns: DataFrame, key: str) -> DataFrame:
        """Explode each campaign's vector into ``feature``/``value`` rows, omitting absent terms."""
        # The vocabulary size limit keeps this lookup table small.
        indexed = enumerate(self.names)
        names = create_small_dataframe(
            campaigns.sparkSession, "position int, feature string", indexed
        )
        return (
            self.transform(campaigns)
            .select(key, self._listed_entries().alias("entries"))
            .select(key, F.inline_outer("entries"))
            .join(F.broadcast(names), "position")
            .select(key, "feature", F.zeroifnull("value").alias("value"))
        )

    def _listed_entries(self) -> Column:
        non_text_start = len(self.terms)
        indices = F.lit(
            list(range(non_text_start, non_text_start + len(NON_TEXT_FEATURES)))
        )
        if self.terms:
            indices = F.concat(get_sparse_indices(F.col("tfidf")), indices)
        return get_entries_at(F.col("features"), indices)


def fit_categories(campaigns: DataFrame) -> list[LookupTable]:
    """Fit the category codes for country and currency."""
    tasks = [partial(fit_codes, campaigns, column) for column in CATEGORY_FEATURES]
    return run_concurrently(campaigns.sparkSession, tasks)


def index_categories(campaigns: DataFrame, codes: Sequence[LookupTable]) -> DataFrame:
    """Add ``country_indexed`` and ``currency_indexed``."""
    for column_codes in codes:
        campaigns = encode_categories(
            campaigns, column_codes, CATEGORY_FEATURES[column_codes.key]
        )
    return campaigns


def fit_features(
    campaigns: DataFrame, rule: TermRule = ALL_COMMON_TERMS
) -> FeatureSpace:
    """Fit the vocabulary, its document frequencies and the category codes."""
    return fit_feature_spaces(campaigns, [rule])[rule]


def fit_feature_spaces(
    campaigns: DataFrame,
    rules: Iterable[TermRule],
    count_rows: Callable[[], int] | None = None,
) -> dict[TermRule, FeatureSpace]:
    """Fit one feature space per rule in a single pass over the text.

    Callers that already count the campaigns can pass ``count_rows`` to avoid an extra scan.
    """
    vocabularies, codes, n_campaigns = run_concurrently(
        campaigns.sparkSession,
        [
            partial(_fit_vocabularies, campaigns, list(dict.fromkeys(rules))),
            partial(fit_categories, campaigns),
            count_rows or campaigns.count,
        ],
    )
    return {
        rule: FeatureSpace(n_campaigns, terms, codes)
        for rule, terms in vocabularies.items()
    }


def merge_feature_spaces(spaces: Sequence[FeatureSpace]) -> FeatureSpace:
    """Merge the vocabularies of ``spaces``, which must have been fitted on the same campaigns."""
    terms = {
        term: doc_freq for space in spaces for term, doc_freq in space.terms.items()
    }
    return replace(spaces[0], terms=terms)


def _fit_vocabularies(
    campaigns: DataFrame, rules: Sequence[TermRule]
) -> dict[TermRule, dict[str, int]]:
    min_doc_freqs = [rule.min_df for rule in rules if rule.max_terms]
    if not min_doc_freqs:
        return {rule: {} for rule in rules}
    term_stats = materialize(
        vocabulary.term_statistics(campaigns, min_df=min(min_doc_freqs))
    )

    def select_terms(rule: TermRule) -> dict[str, int]:
        if not rule.max_terms:
            return {}
        frequent_terms = term_stats.filter(F.col("df") >= rule.min_df)
        candidates = vocabulary.exclude_terms(frequent_terms, rule.excluded)
        # Collects at most max_terms rows, which also bounds the model size.
        top_terms = candidates.filter(
            vocabulary.is_top_term(candidates, rule.max_terms)
        ).toArrow()
        sorted_terms = top_terms.sort_by(
            [("tf", "descending"), ("term", "ascending")]
        ).to_pydict()
        return dict(zip(sorted_terms["term"], sorted_terms["df"]))

    tasks = [partial(select_terms, rule) for rule in rules]
    return dict(zip(rules, run_concurrently(campaigns.sparkSession, tasks)))
