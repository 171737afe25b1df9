"""DuckDB SQL for the cleaned inputs, shared by the other ``*_sql`` modules."""

from collections.abc import Sequence

_NUMBER_PATTERN = r"[\x00-\x20]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?[\x00-\x20]*"


def number(column: str) -> str:
    """Build SQL that parses a string column as a double, yielding null unless it is a finite number."""
    parsed = f"try_cast(regexp_extract({column}, '^{_NUMBER_PATTERN}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END"


def parse_horsepower(column: str) -> str:
    return f"CASE WHEN {column} = '?' THEN 80 ELSE {number(column)} END"


def encode_binary_category(column: str, first: str) -> str:
    return f"(2 - ({column} = '{first}')::INT)::DOUBLE"


def key_percentile(key: str) -> str:
    return f"('0x' || substr(md5({key}::VARCHAR), 1, 8))::BIGINT % 100"


def tokenize(column: str) -> str:
    tokens = rf"string_split_regex(regexp_replace(lower({column}), '[\t-\r ]+$', ''), '[\t-\r ]')"
    return (
        rf"CASE WHEN regexp_full_match({column}, '[\t-\r ]+') THEN [] ELSE {tokens} END"
    )


def sample_stddev(column: str) -> str:
    """Build SQL for the sample standard deviation: 0 for a constant column, null for empty input."""
    return (
        f"CASE WHEN min({column}) = max({column}) THEN 0 ELSE stddev_samp({column}) END"
    )


def standardize(column: str, fit_table: str) -> str:
    mean = f"(SELECT avg({column}) FROM {fit_table})"
    std = f"(SELECT {sample_stddev(column)} FROM {fit_table})"
    return f"CASE WHEN {std} = 0 THEN 0 ELSE ({column} - {mean}) / {std} END"


def correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def union_all(queries: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(queries)


MESSAGES_CTE = f"""messages AS (
    SELECT tweet_id, contains(sentiment, '1')::DOUBLE AS label, tweet, author_id, {tokenize("tweet")} AS words
    FROM tweets
    WHERE sentiment IS NOT NULL AND tweet IS NOT NULL
)"""

LISTINGS_CTE = f"""listings AS (
    SELECT * FROM (
        SELECT spec_id, make, fueltype, aspire, drive,
               {encode_binary_category("doors", "two")} AS doors, {encode_binary_category("body", "sedan")} AS body,
               {number("hp")} AS hp, {number("rpm")} AS rpm, {number("mpg_city")} AS mpg
        FROM auto_specs
    )
    WHERE COLUMNS(['doors', 'body', 'hp', 'rpm', 'mpg']) IS NOT NULL
)"""

FUEL_TESTS_CTE = f"""fuel_tests AS (
    SELECT *, if(percentile < 80, 'train', 'test') AS split_name, percentile % 2 AS fold FROM (
        SELECT car_id, {number("mpg")} AS mpg, {number("cylinders")} AS cylinders,
               {number("displacement")} AS displacement, {parse_horsepower("horsepower")} AS hp,
               {number("weight")} AS weight, {number("acceleration")} AS acceleration,
               {number("modelyear")} AS modelyear, car_name, {key_percentile("car_id")} AS percentile
        FROM auto_mpg
    )
    WHERE COLUMNS(*) IS NOT NULL
)"""

SCORES_CTE = """scores AS (
    SELECT score_id, model_name, scored_at, score, true_label AS label, (score > 0.5)::DOUBLE AS prediction
    FROM score_log
    WHERE true_label IN (0, 1) AND NOT isnan(score) AND score BETWEEN 0 AND 1
)"""
