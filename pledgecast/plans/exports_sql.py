"""DuckDB reference queries for parsing and validating CSV export lines."""

from pledgecast.schemas import CAMPAIGN_FIELDS

# Regexes for each CSV dialect: a field with its leading comma, and escapes inside a quoted field.
_BACKSLASH_FIELD = r',("(?:[^"\\]|\\.)*"|[^",][^,]*|)'
_BACKSLASH_ESCAPE = r'\\(["\\])'
_DOUBLED_FIELD = r',("(?:[^"]|"")*"|[^",][^,]*|)'
_DOUBLED_ESCAPE = r'"(")'


def _fields(field_pattern: str, escape_pattern: str) -> str:
    return rf"""[
        nullif(
            CASE WHEN f[1] = '"' THEN regexp_replace(f[2:-2], '{escape_pattern}', '\1', 'g')
            ELSE nullif(f, '') END,
            'false'
        )
        FOR f IN regexp_extract_all(',' || line, '{field_pattern}', 1)
    ]"""


def _parse_lines_sql(lines_table: str, field_pattern: str, escape_pattern: str) -> str:
    columns = ", ".join(
        f"fields[{i}] AS {name}" for i, name in enumerate(CAMPAIGN_FIELDS, 1)
    )
    return f"""
        SELECT file_id, line_no, {columns}
        FROM (
            SELECT file_id, line_no, {_fields(field_pattern, escape_pattern)} AS fields
            FROM {lines_table}
            WHERE NOT regexp_matches(line, '^( *$|project_id,)')
                AND regexp_full_match(',' || line, '({field_pattern})+')
        )
    """


SCRUBBED_LINES = """
    SELECT file_id, line_no, line, regexp_replace(line, '""+', ' ', 'g') AS replaced
    FROM campaign_csv_lines
"""

PARSED_LINES = _parse_lines_sql(
    "campaign_csv_lines", _BACKSLASH_FIELD, _BACKSLASH_ESCAPE
)

PARSED_DOUBLED_QUOTES = _parse_lines_sql(
    "campaign_csv_lines", _DOUBLED_FIELD, _DOUBLED_ESCAPE
)

PARSED_SCRUBBED_LINES = _parse_lines_sql(
    f"(SELECT file_id, line_no, replaced AS line FROM ({SCRUBBED_LINES}))",
    _BACKSLASH_FIELD,
    _BACKSLASH_ESCAPE,
)

PARTNER_LINES_BY_HEADER = f"""
    WITH split AS (
        SELECT file_id, line_no, {_fields(_BACKSLASH_FIELD, _BACKSLASH_ESCAPE)} AS fields
        FROM partner_csv_lines
        WHERE NOT regexp_full_match(line, ' *')
            AND regexp_full_match(',' || line, '({_BACKSLASH_FIELD})+')
    ),
    headers AS (
        SELECT file_id, [if(lower(f) = 'desc', 'description', lower(f)) FOR f IN fields] AS names
        FROM split
        WHERE line_no = 1
    )
    SELECT file_id, line_no,
        {", ".join(f"fields[list_position(names, '{n}')] AS {n}" for n in CAMPAIGN_FIELDS)},
        coalesce(list_aggregate(
            [
                n || '=' || fields[list_position(names, n)]
                FOR n IN list_sort(names) IF n NOT IN {CAMPAIGN_FIELDS}
            ],
            'string_agg', '|'
        ), '') AS extra_fields
    FROM split JOIN headers USING (file_id)
    WHERE line_no > 1
"""

FILE_AUDIT = f"""
    WITH kinds AS (
        SELECT file_id, len(regexp_extract_all(',' || line, '{_BACKSLASH_FIELD}')) AS n_fields,
            CASE
                WHEN regexp_full_match(line, ' *') THEN 'blank'
                WHEN starts_with(line, 'project_id,') THEN 'header'
                WHEN NOT regexp_full_match(',' || line, '({_BACKSLASH_FIELD})+') THEN 'ill_quoted'
                WHEN n_fields < 14 THEN 'short'
                WHEN n_fields > 14 THEN 'long'
                ELSE 'complete'
            END AS kind
        FROM campaign_csv_lines
    )
    SELECT file_id, count(*) AS n_lines,
        count(*) FILTER (kind = 'blank') AS n_blank,
        count(*) FILTER (kind = 'header') AS n_header,
        count(*) FILTER (kind = 'ill_quoted') AS n_ill_quoted,
        count(*) FILTER (kind = 'short') AS n_short,
        count(*) FILTER (kind = 'long') AS n_long,
        count(*) FILTER (kind = 'complete') AS n_complete
    FROM kinds
    GROUP BY file_id
"""
