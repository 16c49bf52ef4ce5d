"""DuckDB SQL fragments shared by the reference SQL of the reports.

The reference SQL states, independently of the Spark plans, what each report
returns; the tests run it in DuckDB over the same tables and compare. These
fragments spell the cleaning rules and the default period once.
"""

# Default reporting period, inclusive, as midnight timestamps.
DEFAULT_START = "TIMESTAMP '2017-01-01 00:00:00'"
DEFAULT_END = "TIMESTAMP '2020-12-31 00:00:00'"
DEFAULT_DAYS = 1461

IN_PERIOD = f"admission_ts BETWEEN {DEFAULT_START} AND {DEFAULT_END}"

_SPACE = "[ \\t\\n\\r\\f\\x0B]"


def stripped(col: str) -> str:
    """The column with outer white space removed."""
    return f"regexp_replace({col}, '\\A{_SPACE}+|{_SPACE}+\\z', '', 'g')"


# Charge: a plain decimal number, rounded half up to cents; otherwise null.
CHARGE = (
    f"CASE WHEN regexp_full_match({stripped('charges')}, "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    f"THEN TRY_CAST({stripped('charges')} AS DECIMAL(18,2)) END"
)

# Readmission flag: digits as their integer, yes 1, no 0, else null.
READMISSION_FLAG = (
    "CASE WHEN regexp_full_match(readmission, '[0-9]+') THEN TRY_CAST(readmission AS BIGINT) "
    f"WHEN lower({stripped('readmission')}) = 'yes' THEN 1 "
    f"WHEN lower({stripped('readmission')}) = 'no' THEN 0 END"
)

# Normalized satisfaction answer.
ANSWER = f"lower({stripped('satisfaction')})"

# The encounter table with its cleaned columns, as a CTE body.
CLEAN_ENCOUNTERS = f"""
SELECT *,
       {CHARGE} AS charge,
       {READMISSION_FLAG} AS flag,
       {ANSWER} AS answer,
       CAST(year(admission_ts) AS INTEGER) AS y,
       CAST(month(admission_ts) AS INTEGER) AS m
FROM encounters
"""

# In-period rows with cleaned columns.
PERIOD_ROWS = f"{CLEAN_ENCOUNTERS} WHERE {IN_PERIOD}"
