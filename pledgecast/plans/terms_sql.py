"""DuckDB SQL for tokenization, vocabularies and TF-IDF weights."""

from pledgecast.plans.text_sql import lower, tokenize_sql


def corpus(table: str = "training_campaigns", key: str = "row_id") -> str:
    """Build the ``occurrences``, ``counts``, ``terms`` and ``stop_terms`` CTEs."""
    return f"""
        occurrences AS (
            SELECT {key}, unnest(tokens) AS term, generate_subscripts(tokens, 1) AS position
            FROM (SELECT {key}, {tokenize_sql("text")} AS tokens FROM {table})
        ),
        counts AS (SELECT {key}, term, count(*) AS count FROM occurrences GROUP BY {key}, term),
        terms AS (
            SELECT term, sum(count)::BIGINT AS tf, count(*) AS df,
                ln(((SELECT count(*) FROM {table}) + 1) / (count(*) + 1)) AS idf
            FROM counts
            GROUP BY term
        ),
        stop_terms AS (
            SELECT {lower("word")} FROM stop_words WHERE lang = 'english' AND word IS NOT NULL
        )
    """


def build_vocabulary_sql(condition: str) -> str:
    """Build a subquery selecting the most frequent ``terms`` that satisfy ``condition``."""
    return (
        f"(SELECT * FROM terms WHERE {condition} ORDER BY tf DESC, term LIMIT 262144)"
    )


def _token_lists_sql(keep_condition: str, **removal_conditions: str) -> str:
    removed_counts_sql = "".join(
        f", count(term) FILTER ({condition})::INTEGER AS {name}"
        for name, condition in removal_conditions.items()
    )
    return f"""
        WITH {corpus()},
        marked AS (
            SELECT *, tf = 1 AS is_hapax, term IN (FROM stop_terms) AS is_stop
            FROM occurrences JOIN terms USING (term)
        )
        SELECT row_id,
            coalesce(string_agg(term, ' ' ORDER BY position) FILTER ({keep_condition}), '') AS tokens,
            count(term) FILTER ({keep_condition})::INTEGER AS n_tokens {removed_counts_sql}
        FROM training_campaigns LEFT JOIN marked USING (row_id)
        GROUP BY row_id
    """


def _tfidf_sql(condition: str) -> str:
    return f"""
        WITH {corpus()}
        SELECT row_id, term, count * idf AS weight
        FROM counts JOIN {build_vocabulary_sql(condition)} USING (term)
    """


TOKENS = _token_lists_sql("true")

TOKENS_WITHOUT_STOP_WORDS = _token_lists_sql("NOT is_stop", n_removed="is_stop")

TOKENS_WITHOUT_HAPAXES = _token_lists_sql("NOT is_hapax", n_removed="is_hapax")

TOKENS_WITHOUT_EITHER = _token_lists_sql(
    "NOT is_stop AND NOT is_hapax", n_stop="is_stop", n_hapax="is_hapax AND NOT is_stop"
)

HAPAXES = f"""
    WITH {corpus()} SELECT term, row_id FROM counts JOIN terms USING (term) WHERE tf = 1
"""

TERM_SUCCESS_RATES = f"""
    WITH {corpus()}
    SELECT term, count(*) AS n_rows, count(*) FILTER (final_status = 1) AS n_funded,
        n_funded / n_rows AS success_rate,
        success_rate / (SELECT nullif(avg(final_status), 0) FROM training_campaigns) AS lift
    FROM counts JOIN training_campaigns USING (row_id)
    GROUP BY term
    HAVING n_rows >= 55
"""

INDEXED_VOCABULARY = f"""
    WITH {corpus()}
    SELECT term, tf, df, (row_number() OVER (ORDER BY tf DESC, term) - 1)::INTEGER AS term_index
    FROM {build_vocabulary_sql("tf > 1")}
"""

VOCABULARY_COVERAGE = f"WITH {corpus()}" + " UNION ALL ".join(f"""
    SELECT {min_df} AS min_df, count(DISTINCT term) AS n_terms,
        coalesce(sum(count), 0)::BIGINT AS n_occurrences,
        (SELECT count(*) FROM training_campaigns) - count(DISTINCT row_id) AS n_uncovered
    FROM counts JOIN {build_vocabulary_sql(f"df >= {min_df}")} USING (term)
    """ for min_df in (1, 55, 75, 85, 95))

TERM_COUNTS = f"""
    WITH {corpus()} SELECT row_id, term, count FROM counts JOIN {build_vocabulary_sql("tf > 1")} USING (term)
"""

IDF = f"WITH {corpus()} SELECT term, df, idf FROM {build_vocabulary_sql('tf > 1')}"

WEIGHTS_WITHOUT_HAPAXES = _tfidf_sql("tf > 1")

WEIGHTS_WITHOUT_STOP_WORDS = _tfidf_sql("term NOT IN (FROM stop_terms)")

TOP_TERMS = f"""
    WITH {corpus("documents", "doc_id")}
    SELECT doc_id, term, count * idf AS weight,
        row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, term)::INTEGER AS term_rank
    FROM counts JOIN terms USING (term)
    QUALIFY term_rank <= 5
"""
