"""Small tables dominated by edge-case values. All content, including the corrupted text, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.sources import datasets

DATASETS = {
    dataset.name: dataset
    for dataset in vars(datasets).values()
    if isinstance(dataset, datasets.Dataset)
}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

EDGE_CASE_NUMBERS = [
    " 12 ",
    "+12",
    "012",
    "1e2",
    "1d",
    "25F",
    ".5",
    "5.",
    "-0",
    "7\t",
    "\x0133\n",
    "120E-1",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "?",
    " ?",
    "??",
    "NaN",
    "Infinity",
    "12,5",
    "0x1p3",
    "1e999",
    "１２",
    "12\xa0",
]
SENTIMENTS = ["0", "1"] * 5 + ["10", "-1", "2", " 1", "0.0", "neutral", "１", "", None]
WORDS = [
    "good",
    "Good",
    "bad",
    "so",
    "so",
    "so",
    "ÉTÉ",
    "été",
    "мир",
    "😀",
    "～",
    "a\xa0b",
    '"x",',
    "no!",
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "\t\n",
    " so",
    "so  bad ",
    "so\x0bbad\x0cso\r\n",
    "so \u2028",
    "so bad " * 1500,
    None,
]
EDGE_CASE_LINES = [
    None,
    "",
    "   ",
    "\t",
    ",,,",
    '1,"0","a, b"',
    r'2,1,"say \"hi\" \\ \n"',
    '3,1,"never closed',
    '4,1,"closed"early',
    '5,1,"doubled "" quote"',
    '6,"",mid"dle',
    r'7,1,"ends in \"',
    '8,1,fine,"but not this',
    '9,1, "padded"',
    '10,1,"line\nbreak"',
]
EDGE_CASE_HEADERS = [
    None,
    "",
    "\ufeff",
    '"open',
    "tweet_id, Sentiment ,,x",
    '\ufeff"MPG",cylinders',
    "ſentiment,ſentiment",
]

# Daylight saving time starts in New York on this night: clocks skip from 2:00 to 3:00.
START_TIME = datetime(2024, 3, 9, 22)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    columns = DATASETS[name].columns
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input dataset to ``output_dir`` as Parquet; datasets missing from ``tables`` are written empty."""
    for name in DATASETS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)

    def make_timestamp():
        return (
            None
            if rng.random() < 0.1
            else START_TIME + timedelta(minutes=rng.randrange(420))
        )

    def make_number(low, high):
        return (
            rng.choice(EDGE_CASE_NUMBERS + INVALID_NUMBERS)
            if rng.random() < 0.12
            else str(rng.randint(low, high))
        )

    def make_text(words=WORDS):
        return (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.25
            else " ".join(rng.choices(words, k=rng.randint(1, 7)))
        )

    def make_listing():
        make = rng.choice(["big"] * 12 + ["Big", "big ", "", None, "small"])
        doors = rng.choice(["two", "four"] * 4 + ["Two", "?", "", None])
        body = rng.choice(["sedan", "wagon"] * 4 + ["sedan ", "", None])
        measures = [
            make_number(50, 200),
            make_number(4000, 6500),
            make_number(12, 50),
            make_number(15, 55),
            "9000",
        ]
        return (
            make,
            rng.choice(["gas", None]),
            "std",
            doors,
            body,
            rng.choice(["fwd", "rwd"]),
            "four",
            *measures,
        )

    def make_fuel_test():
        name = rng.choice(
            ["big one"] * 8 + ["  BIG two", "small", "", " ", "a\tb c", None]
        )
        horsepower = "?" if rng.random() < 0.1 else make_number(50, 200)
        measures = [
            make_number(3, 8),
            make_number(70, 450),
            horsepower,
            make_number(1600, 5000),
            make_number(8, 24),
        ]
        return (
            make_number(10, 45),
            *measures,
            rng.choice(["70", "070", "71", "72", "?"]),
            name,
        )

    def make_embedding():
        values = [3.0] + [rng.gauss(0, 1) for _ in range(63)]
        invalid = [
            None,
            [],
            values[:63],
            values + [1.0],
            *(values[:63] + [x] for x in (None, math.nan, math.inf)),
        ]
        return rng.choice(invalid) if rng.random() < 0.3 else values

    def make_score_record():
        score = rng.choice(
            [rng.random(), rng.random(), 0.25, 0.5, 0.0, 1.0, None, math.nan, -1.0, 1.5]
        )
        return (
            rng.choice(["m", "m", "m", "M", None]),
            make_timestamp(),
            score,
            rng.choice([0.0, 1.0, 1.0, 0.0, None, -1.0]),
        )

    authors = [1, 1, 1, 2, 3, None]
    tweets = [
        (
            rng.randint(-5, 150),
            rng.choice(SENTIMENTS),
            make_text(),
            rng.choice(authors),
            make_timestamp(),
        )
        for _ in range(200)
    ]
    tweets += [(900, "1", " ", 4, datetime(2024, 4, 1)), (901, "0", "lone", 5, None)]
    feed = [
        (
            rng.randint(1, 40),
            make_text(WORDS + ["new", "Newer"]),
            1,
            make_timestamp(),
            START_TIME + timedelta(rng.randrange(3)),
        )
        for _ in range(120)
    ]
    feed.append((41, "  ", 1, datetime(2024, 4, 1), START_TIME))
    listings = [make_listing() for _ in range(200)]
    listings += [
        (
            "twin",
            "gas",
            "std",
            "two",
            "sedan",
            "4wd",
            "six",
            "100.1",
            "5000.3",
            "20.7",
            "1",
            "9000",
        )
    ] * 100
    fuel_tests = [make_fuel_test() for _ in range(200)]
    fuel_tests += [("20.1", "4", "100.1", "90", "2000.3", "15.7", "73", "twin")] * 60
    fuel_tests += [("30", "4", "90", "?", "1900", "17", "74", "single")]
    fuel_tests += [
        (str(20 + i), "4", "100.1", "90", str(3000 - 7 * i * i), "15", "75", "flat")
        for i in range(9)
    ]
    scores = [(i, *make_score_record()) for i in range(400)] + [
        (400 + i, "one-sided", make_timestamp(), i / 4, 1.0) for i in range(4)
    ]

    def to_csv_lines(records):
        return [",".join(value or "" for value in record) for record in records]

    csv_files = [
        ("tweets", ["TWEET_ID,SENTIMENT,TWEET"] * 2 + EDGE_CASE_LINES),
        (
            "auto_specs",
            [
                "MAKE,BODY",
                *to_csv_lines(listings[:80]),
                "a,b,c,two,sedan,d,e,1,2,3",
                *EDGE_CASE_LINES,
            ],
        ),
        (
            "auto_mpg",
            [
                "mpg",
                *to_csv_lines(fuel_tests[:80]),
                '1,2,3,"?",5,6,7," a, b ",extra',
                *EDGE_CASE_LINES,
            ],
        ),
        ("Tweets", ["A,B", "1,1,other dataset"]),
        *(
            (dataset, [header])
            for header in EDGE_CASE_HEADERS
            for dataset in ("tweets", "auto_mpg", "other")
        ),
    ]
    return {
        "tweets": tweets + tweets[:1] * 100,
        "tweet_feed": feed + feed[:10] * 5,
        "auto_specs": [(1000 - 7 * i, *row) for i, row in enumerate(listings)],
        "auto_mpg": [(1000 - 7 * i, *row) for i, row in enumerate(fuel_tests)],
        "csv_lines": [
            (file_id, line_no, dataset, line)
            for file_id, (dataset, lines) in enumerate(csv_files)
            for line_no, line in enumerate(lines, start=1)
        ],
        "score_log": scores + scores[:50] * 3,
        "embeddings": [(i, make_embedding()) for i in range(80)],
    }
