"""Input dataset definitions: storage schemas, required columns and type conversions."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.encoding import binary_code, contains_flag
from fitloom.functions.numbers import to_number

# The placeholder that suppliers use for an unknown value, and the horsepower imputed for it.
UNKNOWN_MARKER = "?"
DEFAULT_HORSEPOWER = 80.0

EMBEDDING_DIM = 64

# The column that holds the raw text of a CSV line with malformed quoting.
MALFORMED_LINE_COLUMN = "broken_line"


@dataclass(frozen=True)
class Field:
    """A required raw string column and its conversion rules.

    A ``numeric`` field must contain a number, or `UNKNOWN_MARKER` if it has a ``fill`` value. Any other
    field is passed through ``encode``, if given. ``alias`` renames the converted column.
    """

    column: str
    numeric: bool = False
    fill: float | None = None
    encode: Callable[[str], Column] | None = None
    alias: str | None = None

    @property
    def name(self) -> str:
        return self.alias or self.column

    def is_unknown(self) -> Column:
        """Return whether the raw value is an `UNKNOWN_MARKER` to be imputed with ``fill``."""
        return (
            F.lit(False)
            if self.fill is None
            else F.equal_null(self.column, F.lit(UNKNOWN_MARKER))
        )

    def is_usable(self) -> Column:
        """Return whether the raw value can be converted. The result is never null."""
        return F.isnotnull(self.value() if self.numeric else self.column)

    def value(self) -> Column:
        """Return the converted value, or null if the raw value is invalid."""
        if not self.numeric:
            return self.encode(self.column) if self.encode else F.col(self.column)
        number = to_number(self.column)
        return (
            number
            if self.fill is None
            else F.when(self.is_unknown(), self.fill).otherwise(number)
        )


@dataclass(frozen=True)
class Dataset:
    """An input table definition. The first entry in ``columns`` is the record key.

    ``csv_header`` maps the expected CSV header names, in order, to column names.
    """

    name: str
    columns: dict[str, str]
    fields: tuple[Field, ...] = ()
    csv_header: dict[str, str] | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def csv_columns(self) -> list[str]:
        if self.csv_header is None:
            raise ValueError(f"{self.name} is not delivered as CSV")
        return list(self.csv_header.values())

    def with_field(self, column: str, **overrides: object) -> "Dataset":
        """Return a copy that overrides settings of one required ``column``, such as ``fill`` or ``encode``."""
        fields = {field.column: field for field in self.fields}
        fields[column] = replace(fields[column], **overrides)
        return replace(self, fields=tuple(fields.values()))


# Header-to-column mappings for the three CSV inputs, in field order.
_TWEETS_HEADER = {"TWEET_ID": "raw_id", "SENTIMENT": "sentiment", "TWEET": "tweet"}
_AUTO_SPECS_HEADER = {
    "MAKE": "make",
    "FUELTYPE": "fueltype",
    "ASPIRE": "aspire",
    "DOORS": "doors",
    "BODY": "body",
    "DRIVE": "drive",
    "CYLINDERS": "cylinders",
    "HP": "hp",
    "RPM": "rpm",
    "MPG-CITY": "mpg_city",
    "MPG-HWY": "mpg_hwy",
    "PRICE": "price",
}
_AUTO_MPG_HEADER = {
    "MPG": "mpg",
    "CYLINDERS": "cylinders",
    "DISPLACEMENT": "displacement",
    "HORSEPOWER": "horsepower",
    "WEIGHT": "weight",
    "ACCELERATION": "acceleration",
    "MODELYEAR": "modelyear",
    "NAME": "car_name",
}

TWEETS = Dataset(
    name="tweets",
    columns={
        "tweet_id": "bigint",
        "sentiment": "string",
        "tweet": "string",
        "author_id": "bigint",
        "posted_at": "timestamp_ntz",
    },
    fields=(
        Field("sentiment", encode=partial(contains_flag, needle="1"), alias="label"),
        Field("tweet"),
    ),
    csv_header=_TWEETS_HEADER,
)

AUTO_SPECS = Dataset(
    name="auto_specs",
    columns={
        "spec_id": "bigint",
        **dict.fromkeys(_AUTO_SPECS_HEADER.values(), "string"),
    },
    fields=(
        Field("doors", encode=partial(binary_code, first="two")),
        Field("body", encode=partial(binary_code, first="sedan")),
        Field("hp", numeric=True),
        Field("rpm", numeric=True),
        Field("mpg_city", numeric=True, alias="mpg"),
    ),
    csv_header=_AUTO_SPECS_HEADER,
)

AUTO_MPG = Dataset(
    name="auto_mpg",
    columns={"car_id": "bigint", **dict.fromkeys(_AUTO_MPG_HEADER.values(), "string")},
    fields=(
        Field("mpg", numeric=True),
        Field("cylinders", numeric=True),
        Field("displacement", numeric=True),
        Field("horsepower", numeric=True, fill=DEFAULT_HORSEPOWER, alias="hp"),
        Field("weight", numeric=True),
        Field("acceleration", numeric=True),
        Field("modelyear", numeric=True),
        Field("car_name"),
    ),
    csv_header=_AUTO_MPG_HEADER,
)

TRAINING_INPUTS = (TWEETS, AUTO_SPECS, AUTO_MPG)

TWEET_FEED = Dataset(
    name="tweet_feed",
    columns={
        "tweet_id": "bigint",
        "tweet": "string",
        "author_id": "bigint",
        "posted_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
)

CSV_LINES = Dataset(
    name="csv_lines",
    columns={
        "file_id": "bigint",
        "line_no": "bigint",
        "dataset": "string",
        "line_text": "string",
    },
)

SCORE_LOG = Dataset(
    name="score_log",
    columns={
        "score_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp_ntz",
        "score": "double",
        "true_label": "double",
    },
)

EMBEDDINGS = Dataset(
    name="embeddings", columns={"vec_id": "bigint", "embedding": "array<float>"}
)
