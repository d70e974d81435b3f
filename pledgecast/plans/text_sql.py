"""DuckDB text expressions shared by the SQL modules."""


def lower(text: str) -> str:
    """Build SQL for default Unicode lowercasing; DuckDB mishandles dotted I and final sigma."""
    final_sigma = r"([\p{Lu}\p{Ll}\p{Lt}])Σ([^\p{Lu}\p{Ll}\p{Lt}]|$)"
    with_sigma = rf"regexp_replace({text}, '{final_sigma}', '\1ς\2', 'g')"
    return f"lower(replace({with_sigma}, 'İ', 'i\N{COMBINING DOT ABOVE}'))"


def tokenize_sql(text: str) -> str:
    """Build SQL that splits text into a list of lowercase tokens."""
    return f"regexp_extract_all(coalesce({lower(text)}, ''), '[a-z0-9_]+')"


def parse_integer_sql(text: str, data_type: str = "INTEGER") -> str:
    """Build SQL to parse a plain decimal's integer part; invalid input or overflow yields null."""
    whitespace = r"[\t-\r ]*"
    return f"""
        CASE WHEN regexp_full_match({text}, '{whitespace}[+-]?([0-9]+|[0-9]*[.][0-9]*){whitespace}')
        THEN try_cast(
            regexp_extract({text}, '-') || '0' || regexp_extract({text}, '^[^.0-9]*([0-9]*)', 1)
            AS {data_type}
        ) END"""
