"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect)."""

#: clean(k) in SQL: text before the first tab, keep letters, digits, ' and ", lower, strip spaces.
CLEAN_KEYWORD_SQL = (
    "trim(lower(regexp_replace(split_part({k}, chr(9), 1), '[^A-Za-z0-9\"'']', ' ', 'g')), ' ')"
)


def clean_sql(expr: str) -> str:
    """SQL expression cleaning keyword ``expr`` into its tactic."""
    return CLEAN_KEYWORD_SQL.format(k=expr)


#: Distinct non-null raw keyword elements of the keyword setups.
DISTINCT_KEYWORDS_SQL = (
    "SELECT DISTINCT k AS keyword FROM (SELECT unnest(keywords) AS k FROM kw_targeting) "
    "WHERE k IS NOT NULL"
)

#: Split mark of a text key: md5 of '42|' || key, first 8 hex digits, modulo 100, held out from 80.
def is_test_sql(key_expr: str) -> str:
    return f"(('0x' || substr(md5('42|' || {key_expr}), 1, 8))::BIGINT % 100 >= 80)"
