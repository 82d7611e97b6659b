"""Snippets for the plain-SQL statements of the reports (DuckDB dialect).

They spell out the same cleaning rules as ``tessera.functions`` so that each report
has an independent statement to be checked against.
"""


def none_sql(x: str) -> str:
    """True when a text is NULL or a spelling of "no value"."""
    return f"({x} IS NULL OR lower(trim({x})) IN ('', 'null', 'nan'))"


def clean_text_sql(x: str) -> str:
    return f"(CASE WHEN NOT {none_sql(x)} THEN trim({x}) END)"


def leading_decimal_sql(x: str) -> str:
    return (f"(CASE WHEN NOT {none_sql(x)} THEN TRY_CAST(NULLIF(regexp_extract(trim({x}), "
            f"'^[0-9]+([.][0-9]+)?', 0), '') AS DECIMAL(9,2)) END)")


def leading_int_sql(x: str) -> str:
    return (f"(CASE WHEN NOT {none_sql(x)} THEN TRY_CAST(NULLIF(regexp_extract(trim({x}), "
            f"'^[0-9]+', 0), '') AS INTEGER) END)")


def id_list_sql(x: str) -> str:
    return (f"(CASE WHEN {none_sql(x)} THEN CAST([] AS INTEGER[]) ELSE "
            f"list_transform(list_filter(list_transform(string_split({x}, ','), lambda t: trim(t)), "
            f"lambda t: regexp_matches(t, '^[+-]?[0-9]+$')), lambda t: CAST(t AS INTEGER)) END)")


def ratio_half_up_sql(num: str, den: str, scale: int = 0, factor: int = 1, out: str | None = None) -> str:
    """factor * num / den rounded half away from zero, in exact integer arithmetic."""
    m = 2 * factor * 10 ** scale
    k = (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * "
         f"((abs(CAST({num} AS HUGEINT)) * {m} + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT))) END)")
    if scale == 0:
        return f"CAST({k} AS {out or 'BIGINT'})"
    return f"CAST(CAST({k} AS DECIMAL(38,0)) * {1 / 10 ** scale:.{scale}f} AS {out or f'DECIMAL(20,{scale})'})"
