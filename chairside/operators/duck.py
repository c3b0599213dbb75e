"""DuckDB spellings of the parsing rules, used to write the reference SQL of each job.

The reference SQL constants in the operator modules state what each job returns,
independently of the Spark code, over views named after the export tables. These
helpers return SQL expression text for one column.
"""

from __future__ import annotations


def ts_sql(col: str) -> str:
    return (
        f"CAST(coalesce(try_strptime({col}, '%Y-%m-%d %H:%M:%S'), "
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
        f"THEN try_strptime({col}, '%m/%d/%Y %I:%M %p') END, "
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%m/%d/%Y %H:%M') END) AS TIMESTAMP)"
    )


def key_sql(col: str) -> str:
    k = f"lower(trim(regexp_replace({col}, '[\\s\\x{{85}}\\pZ]+', ' ', 'g')))"
    return f"(CASE WHEN {k} NOT IN ('', 'nan', 'none') THEN {k} END)"


def file_year_sql(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, 'L[0-9]{{5}}[^0-9]*([0-9]{{4}})', 1), '') AS INTEGER)"


def weekday_sql(d: str) -> str:
    return f"(['Mon','Tue','Wed','Thu','Fri','Sat','Sun'])[isodow({d})]"
