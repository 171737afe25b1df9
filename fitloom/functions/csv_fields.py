r"""Split individual CSV lines into fields and detect malformed quoting.

Spark's CSV parser silently tolerates bad quotes, but a loader needs to detect them. Fields are
comma-separated. A field that starts with a quote ends at the next unescaped quote; inside it, ``\"`` is
a quote and ``\\`` a backslash. A line is malformed if a quoted field is unterminated or is followed by
anything other than a comma.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking, so matching is linear in the line length for any input.
_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|(?!")[^,]*+)'
_LINE_PATTERN = rf"(?s)\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_AND_COMMA_PATTERN = rf"(?s)({_FIELD_PATTERN}),"
_ESCAPE_PATTERN = r'\\(["\\])'


def split_fields(line: str) -> Column:
    """Split ``line`` into unquoted, unescaped fields, or return null if it is malformed."""
    fields = f"regexp_extract_all({line} || ',', r'{_FIELD_AND_COMMA_PATTERN}')"
    unquoted = (
        f"regexp_replace(substr(f, 2, length(f) - 2), r'{_ESCAPE_PATTERN}', '$1')"
    )
    return F.expr(f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'{_LINE_PATTERN}' THEN transform({fields}, f -> if(startswith(f, '"'), {unquoted}, f))
        END""")


def field_value(field: str) -> Column:
    """Return a field from `split_fields`, converting an empty value (quoted or not) to null."""
    return F.expr(f"if({field} = '', NULL, {field})")


def named_fields(fields: str, names: Sequence[str]) -> dict[str, Column]:
    """Map ``names`` to `split_fields` output by position. Extra fields are ignored; missing or empty ones are null."""
    return {
        name: field_value(f"get({fields}, {position})")
        for position, name in enumerate(names)
    }


def is_non_blank(line: str) -> Column:
    """Check whether a line contains anything other than spaces."""
    return F.trim(line) != ""
