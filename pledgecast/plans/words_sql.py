"""DuckDB SQL for word frequencies."""

from pledgecast.plans.text_sql import lower

_WORDS = """
    SELECT file_id, unnest(string_split(regexp_replace(line, ' +$', ''), ' ')) AS word
    FROM text_lines
    WHERE NOT regexp_full_match(line, ' +')
"""
_LOWER_WORDS = f"SELECT file_id, {lower('word')} AS word FROM ({_WORDS})"

FILE_PREVIEWS = """
    SELECT file_id, line_no, line, count(*) OVER (PARTITION BY file_id) AS n_lines
    FROM text_lines
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) <= 5
"""

WORD_COUNTS = f"SELECT word, count(*) AS count FROM ({_WORDS}) GROUP BY word"

LOWER_WORD_COUNTS = (
    f"SELECT word, count(*) AS count FROM ({_LOWER_WORDS}) GROUP BY word"
)

TOP_WORDS_PER_FILE = f"""
    SELECT file_id, word, count(*) AS count,
        row_number() OVER (PARTITION BY file_id ORDER BY count(*) DESC, word)::INTEGER AS word_rank
    FROM ({_LOWER_WORDS})
    GROUP BY file_id, word
    QUALIFY word_rank <= 20
"""

# Exact distinct word counts used to validate the estimates.
EXACT_DISTINCT_WORDS = f"""
    SELECT file_id, count(word) AS n_words, count(DISTINCT word) AS n_distinct
    FROM (SELECT DISTINCT file_id FROM text_lines) LEFT JOIN ({_WORDS}) USING (file_id)
    GROUP BY ROLLUP (file_id)
"""
