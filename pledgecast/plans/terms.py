"""Tokenization, vocabularies and TF-IDF weights for campaign text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.modeling.features import DEFAULT_MIN_DF
from pledgecast.modeling.tuning import MIN_DFS
from pledgecast.operators import signals, tokens, vocabulary
from pledgecast.operators.lookup import LookupTable
from pledgecast.sources.tables import read_table, read_text_table


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each campaign's text, preserving token order."""
    return _format_token_lists(_read_tokenized_campaigns(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each campaign's tokens."""
    stop_terms = english_stop_terms(spark, data_dir)
    filtered = tokens.remove_terms(
        _read_tokenized_campaigns(spark, data_dir), stop_terms, "row_id"
    )
    return _format_token_lists(filtered, "n_removed")


def hapax_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hapax (a term that occurs once in the corpus) with its campaign's row ID."""
    return tokens.hapax_terms(_campaigns(spark, data_dir), "row_id").select(
        "term", "row_id"
    )


def remove_hapax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove terms that occur only once in the corpus from each campaign's tokens."""
    return _format_token_lists(
        tokens.remove_hapax(_campaigns(spark, data_dir), "row_id"), "n_removed"
    )


def remove_stop_and_hapax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words and hapaxes from each campaign's tokens."""
    stop_terms = english_stop_terms(spark, data_dir)
    without_hapaxes = tokens.remove_hapax(
        _campaigns(spark, data_dir), "row_id", "n_hapax", stop_terms
    )
    return _format_token_lists(
        tokens.remove_terms(without_hapaxes, stop_terms, "row_id", "n_stop"),
        "n_stop",
        "n_hapax",
    )


def term_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the campaign success rate for each common term to identify predictive terms."""
    return signals.term_success_rates(_campaigns(spark, data_dir), DEFAULT_MIN_DF)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indexed vocabulary with term and document frequencies, excluding hapaxes."""
    indexed_terms = vocabulary.add_term_index(
        _fit_vocabulary_without_hapaxes(_campaigns(spark, data_dir)).table
    )
    return indexed_terms.withColumn("term_index", F.col("term_index").cast("int"))


def vocabulary_by_min_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vocabulary size and coverage with no frequency cutoff and at each of ``MIN_DFS``."""
    return vocabulary.vocabulary_coverage(
        _campaigns(spark, data_dir), "row_id", (1, *MIN_DFS)
    )


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vocabulary term per campaign."""
    campaigns = _campaigns(spark, data_dir)
    return vocabulary.count_vectorize(
        campaigns, "row_id", _fit_vocabulary_without_hapaxes(campaigns)
    )


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of each vocabulary term."""
    campaigns = _campaigns(spark, data_dir)
    terms = _fit_vocabulary_without_hapaxes(campaigns).table
    return terms.select("term", "df", vocabulary.idf(campaigns).alias("idf"))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's TF-IDF weights, excluding hapaxes."""
    campaigns = _campaigns(spark, data_dir)
    return vocabulary.tfidf(
        campaigns, "row_id", _fit_vocabulary_without_hapaxes(campaigns)
    )


def tfidf_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's TF-IDF weights, excluding English stop words but keeping hapaxes."""
    campaigns = _campaigns(spark, data_dir)
    stop_terms = english_stop_terms(spark, data_dir)
    terms = vocabulary.fit_vocabulary(campaigns, excluded=stop_terms)
    return vocabulary.tfidf(campaigns, "row_id", terms, stop_terms)


def top_terms_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by TF-IDF weight for each long free-text document."""
    return vocabulary.top_terms(
        read_text_table(spark, data_dir, "documents"), "doc_id", 5
    )


def english_stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the English stop words from the data directory."""
    return tokens.stop_terms(read_table(spark, data_dir, "stop_words"))


def _campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "training_campaigns")


def _read_tokenized_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.add_tokens(_campaigns(spark, data_dir))


def _fit_vocabulary_without_hapaxes(campaigns: DataFrame) -> LookupTable:
    return vocabulary.fit_vocabulary(campaigns, min_tf=2)


def _format_token_lists(tokenized: DataFrame, *count_columns: str) -> DataFrame:
    joined_tokens = F.concat_ws(" ", "tokens")
    n_tokens = F.size("tokens")
    return tokenized.select(
        "row_id",
        joined_tokens.alias("tokens"),
        n_tokens.alias("n_tokens"),
        *count_columns
    )
