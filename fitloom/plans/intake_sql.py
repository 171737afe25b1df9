"""DuckDB SQL equivalents of the queries in `fitloom.plans.intake`."""

from fitloom.plans.inputs_sql import parse_horsepower, number, union_all
from fitloom.sources.datasets import TRAINING_INPUTS, Dataset, Field

_FIELD_PATTERN = r'(?:"(?:[^"\\]|\\.)*"|[^",][^,]*|)'


def _parse_fields(line_expr: str) -> str:
    """Build SQL that splits a CSV line into unquoted fields, or yields null if the line is malformed."""
    unquote_expr = (
        r"""if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), f)"""
    )
    return f"""CASE WHEN regexp_full_match({line_expr}, '(?s){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*')
        THEN [nullif({unquote_expr}, '') FOR f IN regexp_extract_all({line_expr} || ',', '(?s)({_FIELD_PATTERN}),', 1)] END"""


def data_lines_cte(dataset_name: str) -> str:
    return f"""lines AS (
        SELECT file_id, line_no, {_parse_fields("line_text")} AS fields
        FROM csv_lines
        WHERE dataset = '{dataset_name}' AND line_no <> 1 AND trim(line_text, ' ') <> ''
    )"""


def _is_invalid(field: Field) -> str:
    if not field.numeric:
        return f"{field.column} IS NULL"
    return f"{parse_horsepower(field.column) if field.fill else number(field.column)} IS NULL"


def _error_counts_sql(dataset: Dataset, field: Field) -> str:
    return f"""
        SELECT '{dataset.name}' AS source_table, '{field.column}' AS column_name, count(*) AS n_rows,
               count(*) - count({field.column}) AS n_null,
               count(*) FILTER ({field.column} = '?' AND {field.fill is not None}) AS n_sentinel,
               count({field.column}) FILTER ({_is_invalid(field)}) AS n_malformed,
               n_null + n_malformed = 0 AS passed
        FROM {dataset.name}"""


def _rejected_rows_sql(dataset: Dataset) -> str:
    checks = ", ".join(
        f"{{name: '{f.column}', raw: {f.column}, bad: {_is_invalid(f)}}}"
        for f in dataset.fields
    )
    return f"""
        SELECT '{dataset.name}' AS source_table, record_id, len(faults)::INT AS n_faults,
               faults[1].name AS column_name, if(faults[1].raw IS NULL, 'null', 'malformed') AS reason,
               faults[1].raw AS raw_value
        FROM (SELECT {dataset.key} AS record_id, [c FOR c IN [{checks}] IF c.bad] AS faults FROM {dataset.name})
        WHERE len(faults) > 0"""


MESSAGE_LINES = f"""
WITH {data_lines_cte("tweets")}
SELECT file_id, line_no, fields IS NULL AS is_broken,
       fields[1] AS raw_id, fields[2] AS sentiment, fields[3] AS tweet
FROM lines"""

LOADED_FUEL_TESTS = f"""
WITH {data_lines_cte("auto_mpg")}
SELECT * FROM (
    SELECT file_id, line_no, {number("fields[1]")} AS mpg, {number("fields[2]")} AS cylinders,
           {number("fields[3]")} AS displacement, {parse_horsepower("fields[4]")} AS hp,
           {number("fields[5]")} AS weight, {number("fields[6]")} AS acceleration,
           {number("fields[7]")} AS modelyear, fields[8] AS car_name
    FROM lines
)
WHERE COLUMNS(*) IS NOT NULL"""

_EXPECTED_HEADER_CASES = " ".join(
    f"WHEN '{ds.name}' THEN {list(ds.csv_header)}" for ds in TRAINING_INPUTS
)

HEADER_VALIDATION = f"""
WITH headers AS (
    SELECT file_id, dataset, nullif(regexp_replace(line_text, '^' || chr(65279), ''), '') AS header
    FROM csv_lines WHERE line_no = 1
), lists AS (
    SELECT file_id, dataset, CASE dataset {_EXPECTED_HEADER_CASES} ELSE [] END AS expected,
           coalesce({_parse_fields("header")}, []) AS found
    FROM headers
)
SELECT file_id, field_no::INT AS field_no, dataset,
       expected[field_no] AS expected_name, found[field_no] AS found_name,
       CASE WHEN field_no > len(found) THEN 'missing'
            WHEN field_no > len(expected) THEN 'extra'
            WHEN upper(trim(found_name, ' ')) = expected_name AND strlen(found_name) = length(found_name)
                THEN 'match'
            ELSE 'differs' END AS verdict
FROM (SELECT *, unnest(generate_series(1, greatest(len(expected), len(found)))) AS field_no FROM lists)"""

VALIDATION_ERROR_COUNTS = union_all(
    [_error_counts_sql(ds, field) for ds in TRAINING_INPUTS for field in ds.fields]
)

REJECTED_ROWS = union_all([_rejected_rows_sql(ds) for ds in TRAINING_INPUTS])
