"""Tests that queries match their reference SQL, including on edge-case and empty tables."""

import pytest

from pledgecast.plans import (
    cleaning,
    cleaning_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    profiles,
    profiles_sql,
    scores,
    scores_sql,
    terms,
    terms_sql,
    words,
    words_sql,
)
from pledgecast.sources.tables import read_table, table_path
from tests.support.compare import assert_matches_sql

QUERIES = {
    words.preview_files: words_sql.FILE_PREVIEWS,
    words.word_count: words_sql.WORD_COUNTS,
    words.word_count_lower: words_sql.LOWER_WORD_COUNTS,
    words.top_words_per_file: words_sql.TOP_WORDS_PER_FILE,
    exports.scan_csv: exports_sql.PARSED_LINES,
    exports.scan_csv_doubled_quotes: exports_sql.PARSED_DOUBLED_QUOTES,
    exports.csv_file_audit: exports_sql.FILE_AUDIT,
    exports.scrub_quote_runs: exports_sql.SCRUBBED_LINES,
    profiles.table_shape: profiles_sql.TABLE_SHAPE,
    profiles.preview_campaigns: profiles_sql.CAMPAIGN_PREVIEWS,
    profiles.schema_profile: profiles_sql.SCHEMA_PROFILE,
    profiles.describe_numeric: profiles_sql.NUMBER_SUMMARY,
    profiles.communication_flag_counts: profiles_sql.COMMUNICATION_FLAGS,
    profiles.currency_where_country_missing: profiles_sql.CURRENCIES_WITHOUT_COUNTRY,
    profiles.country_currency_pairs: profiles_sql.CODE_PAIRS,
    profiles.preparation_hours_counts: profiles_sql.PREPARATION_HOURS,
    profiles.class_balance: profiles_sql.CLASS_BALANCE,
    profiles.column_top_values: profiles_sql.TOP_VALUES_PER_COLUMN,
    profiles.success_by_country_month: profiles_sql.SUCCESS_BY_COUNTRY_MONTH,
    cleaning.cast_lenient_int: cleaning_sql.TYPED_NUMBERS,
    cleaning.repair_country_currency: cleaning_sql.REPAIRED_CODES,
    cleaning.campaign_durations: cleaning_sql.DURATIONS,
    cleaning.fill_missing_numbers: cleaning_sql.FILLED_NUMBERS,
    cleaning.clean_loaded_campaigns: cleaning_sql.CLEANED_RECORDS,
    cleaning.clean_scrubbed_campaigns: cleaning_sql.CLEANED_SCRUBBED_LINES,
    cleaning.clean_campaigns_by_header: cleaning_sql.CLEANED_PARTNER_LINES,
    cleaning.cleaning_funnel: cleaning_sql.FUNNEL,
    cleaning.rejected_campaigns: cleaning_sql.REJECTED_RECORDS,
    terms.tokenize_text: terms_sql.TOKENS,
    terms.remove_stop_words: terms_sql.TOKENS_WITHOUT_STOP_WORDS,
    terms.hapax_terms: terms_sql.HAPAXES,
    terms.remove_hapax: terms_sql.TOKENS_WITHOUT_HAPAXES,
    terms.remove_stop_and_hapax: terms_sql.TOKENS_WITHOUT_EITHER,
    terms.term_success_rates: terms_sql.TERM_SUCCESS_RATES,
    terms.fit_vocabulary: terms_sql.INDEXED_VOCABULARY,
    terms.vocabulary_by_min_df: terms_sql.VOCABULARY_COVERAGE,
    terms.count_vectorize: terms_sql.TERM_COUNTS,
    terms.fit_idf: terms_sql.IDF,
    terms.tfidf: terms_sql.WEIGHTS_WITHOUT_HAPAXES,
    terms.tfidf_without_stop_words: terms_sql.WEIGHTS_WITHOUT_STOP_WORDS,
    terms.top_terms_per_document: terms_sql.TOP_TERMS,
    features.index_categories: features_sql.CATEGORY_CODES,
    features.assemble_features: features_sql.TRAINING_FEATURES,
    features.featurize_live_campaigns: features_sql.LIVE_FEATURES,
    features.unseen_live_values: features_sql.UNSEEN_VALUES,
    features.live_feature_drift: features_sql.FEATURE_DRIFT,
    scores.confusion_matrix: scores_sql.CONFUSION_MATRICES,
    scores.weighted_f1: scores_sql.F1_SCORES,
    scores.class_scores_by_country: scores_sql.CLASS_SCORES,
    scores.threshold_sweep: scores_sql.THRESHOLD_SWEEP,
    scores.best_threshold: scores_sql.BEST_THRESHOLDS,
    scores.roc_auc: scores_sql.ROC_AUC,
    scores.score_calibration: scores_sql.CALIBRATION,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, any_dir, query):
    assert_matches_sql(query(spark, any_dir), QUERIES[query], any_dir)


# These queries use global ranking or lookup joins, which switch strategy for large tables.
SIZE_DEPENDENT = [
    cleaning.clean_campaigns_by_header,
    profiles.communication_flag_counts,
    scores.best_threshold,
    scores.roc_auc,
    *(
        query
        for query in QUERIES
        if query.__module__ in (terms.__name__, features.__name__)
    ),
]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", SIZE_DEPENDENT, ids=lambda query: query.__name__)
def test_large_table_strategy_matches_reference_sql(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), QUERIES[query], odd_dir)


def test_table_shape_counts_stored_columns(spark, tiny_dir, tmp_path):
    df = read_table(spark, tiny_dir, "raw_campaigns")
    df.withColumn("category", df.name).write.parquet(
        table_path(str(tmp_path), "raw_campaigns")
    )
    assert profiles.table_shape(spark, str(tmp_path)).collect() == [(df.count(), 17)]
