"""DuckDB expressions shared by the SQL statements that describe each job's result.

Each job module keeps, beside its Spark plan, a SQL statement that states
what the job returns; tests run it in DuckDB over the same tables and compare.
These are the parsing rules of :mod:`precinct.functions.parsing`, in DuckDB.
"""

# Hour 0-23 of an H:mm or HH:mm time_text, else NULL.
HOUR = ("CASE WHEN regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]') "
        "THEN CAST(split_part(time_text, ':', 1) AS INTEGER) END")

# Date of a month/day/4-digit-year date_text, else NULL.
DATE = ("CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
        "THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) END")

# Minutes after midnight of a valid time_text, else NULL.
MINUTES = ("CASE WHEN regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]') "
           "THEN CAST(split_part(time_text, ':', 1) AS INTEGER) * 60 "
           "+ CAST(split_part(time_text, ':', 2) AS INTEGER) END")

# Both coordinates present and not NaN.
USABLE_POINT = "(x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y))"
