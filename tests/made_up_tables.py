"""Small test tables of edge-case rows. All names, texts and numbers are synthetic."""

import math
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrove.sources.tables import PRODUCTS, SCHEMAS, table_path

BASE_TIMESTAMP = datetime(2018, 1, 1, 5)
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
COMPANY_NAMES = [
    "Big & Co.",
    "Big & Co.",
    "Big & Co.",
    "big & co.",
    "Big & Co. ",
    "",
    " ",
    None,
    "Ünïon",
    "a=b",
    "𝒜",
    "\uffee",
]
DATES = [
    "1/1/18",
    "01/02/18",
    "3/7/18",
    "03/09/18",
    "12/31/19",
    "2/29/16",
    "1/2/68",
    "1/2/69",
    "2/29/00",
    "2/29/18",
    "13/1/18",
    "0/5/18",
    "01/02/2018",
    "2018-01-02",
    " 1/2/18",
    "1/2/18\n",
    "١/٢/١٨",
    "",
    "soon",
    None,
]
ZIP_CODES = [
    "00793",
    "481XX",
    "9.0e3",
    " 12\t",
    "12d",
    "NaN",
    "1e999",
    "-.5",
    "5.",
    ".",
    "+1",
    "0x1F",
    "١٢",
    "",
    None,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "XXXX 1234 the",
    "I can't pay {$1,200.00} on XX/XX via e-mail",
    "Don't! The STUDENT'S students, studentstudent; it’s the’the “the” the…",
    "cafe\u0301 CAFÉ the\u0301 the\u00a0bank\x0bthe\x0cend\r\nagain",
    "𝒜'b 𝒜the the𝒜 😡the😡 𝟙.5 a.b.c a..b 1.a a_b ½ ²",
    'back\\slash "quoted", i.e. generously skies dying news innings',
    "w" * 3000 + " " + "payment " * 400,
]
TOPICS = {
    "card": "card cards charged fraud limit",
    "mortgage": "mortgage mortgages escrow home",
    "student": "student students college loans",
    "vehicle": "car cars dealer leasing loans",
}
FILLER_WORDS = "the my and was payment payments late called bank account fee interest letter again not they".split()

CSV_HEADER = "Complaint ID,Date received,Product,Consumer complaint narrative,State,Submitted via,Date sent to company"
CSV_FILES = [
    f"{CSV_HEADER}\n1,3/7/18,Student loan,,NY,Phone,3/9/18\n1,3/7/18,Student loan,,NY,Phone,3/9/18\n",
    f'\ufeff{CSV_HEADER}\r\n\r\n+2,1/2/69,Mortgage,"a ""student"",\r\n\r\nb\\",NA, Web\t,x\r\n3,too short\r\n4,,,,,,,',
    f'{CSV_HEADER}\n9223372036854775808,2/30/18,Credit card or prepaid card," The card, student!\n",""," NA ",\n \n',
    CSV_HEADER,
    "",
    "\n\n",
    ",ZIP code,ZIP code,ZIP_code_1,1st,Région,_x,,Ok?,When,Amount\n,007,8,9,1,é,,,true,2018-02-28,-1.5e3\n"
    'x,10,1,2,2018-01-01,"",,,FALSE,2018-03-01,0.5',
    '\ufeff"State", "Complaint ID" ,state\n"TX","1.0",y\n"TX", "-5" ,"y"',
]


def write_table(path: str | Path, name: str, rows: Sequence[tuple]) -> str:
    """Write rows as one Parquet file with the declared schema of table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, rows in tables.items():
        write_table(table_path(str(folder), name), name, rows)
    return str(folder)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    choice = rng.choice

    def generate_narrative(topic: str) -> str | None:
        if rng.random() < 0.2:
            return choice(EDGE_CASE_TEXTS)
        words = (
            FILLER_WORDS + TOPICS[topic].split() * 2 + " ".join(TOPICS.values()).split()
        )
        return " ".join(rng.choices(words, k=rng.randint(3, 25)))

    def generate_number(*common_values: float) -> float | None:
        return (
            choice(NON_FINITE_VALUES)
            if rng.random() < 0.15
            else choice([*common_values, rng.randint(1, 4000) / 2])
        )

    def generate_details(topic: str) -> tuple:
        state = choice(["NY", "NY", "TX", "ny", "", None])
        channel = choice(["Web", "Web", "Phone", "Phone", "web", None])
        return (
            generate_narrative(topic),
            choice(COMPANY_NAMES),
            state,
            choice(ZIP_CODES),
            channel,
        )

    def generate_product(topic: str) -> str | None:
        return choice([None, "mortgage"]) if rng.random() < 0.05 else PRODUCTS[topic]

    def sample_topics(count: int) -> enumerate:
        return enumerate(rng.choices(list(TOPICS), k=count))

    complaints = [
        (
            choice([n, n, n // 2, -n, 2**62 + n]),
            choice(DATES),
            choice(DATES[:12]),
            generate_product(topic),
            choice(["Fees", "fees", "", None]),
            *generate_details(topic),
            BASE_TIMESTAMP + timedelta(days=n),
        )
        for n, topic in sample_topics(400)
    ]
    sample_sizes = {
        "one": [40],
        "two": [40, 40, 39],
        "three": [40, 40, 40, 41],
        "five": [40] * 5,
        "eight": [40] * 8,
        "many": [40] * 33,
        "stuck": [40] * 4,
        "unlisted": [40] * 3,
        "short": [3],
    }
    draws = [
        (experiment, sample_index - 2, value)
        for experiment, sizes in sample_sizes.items()
        for sample_index, size in enumerate(sizes)
        for value in [
            0.1 if experiment == "stuck" else round(rng.expovariate(0.2) - 3, 1)
            for _ in range(size)
        ]
        + NON_FINITE_VALUES[: sample_index % 5]
    ]
    return {
        "complaints": complaints + complaints[:20] + [complaints[30]] * 200,
        "complaint_files": [
            (
                n - 1,
                f"file {n % len(CSV_FILES)}/é%20.csv",
                BASE_TIMESTAMP - timedelta(days=n // 9),
                CSV_FILES[n * 3 % 7 if n > 7 else n],
            )
            for n in range(11)
        ],
        "training_complaints": [
            (3 * n - 50, generate_product(topic), *generate_details(topic))
            for n, topic in sample_topics(300)
        ],
        "scoring_complaints": [
            (2**63 - 1 - n, *generate_details(topic)) for n, topic in sample_topics(40)
        ]
        + [(0, "unheard wording", "Unseen Ltd", "ZZ", "99999", "Web")],
        "holdout_scores": [
            (
                n,
                config,
                n % 3 + 1,
                generate_product(topic),
                *[
                    generate_number(0.0, -0.0, 0.5, 0.5) if n % 4 else 0.25
                    for _ in PRODUCTS
                ],
            )
            for config in "abcdefg"
            for n, topic in sample_topics(60)
        ]
        + [
            (1, "no usable row", 1, None, 0.1, 0.2, 0.3, 0.4),
            (1, "one class", 1, "Mortgage", 0.1, 0.2, 0.3, 0.4),
        ],
        "stop_words": [
            (word, "short")
            for word in "the my and was i it on a an don't not they the".split()
        ]
        + [(word, "wide") for word in "the can't again i.e via".split()],
        "restaurant_sales": [
            (
                choice(
                    [
                        *COMPANY_NAMES,
                        "Taco Velorum",
                        "NA",
                        'two\n"lines"',
                        f"Only sales {n}",
                    ]
                ),
                generate_number(0.0, -1.0),
                generate_number(0.5, 2.5, -0.4, -1234.5, 1234567.5),
                choice([None, 0, 7, 120]),
                choice([None, 0, 9]),
            )
            for n in range(80)
        ],
        "menu_items": [
            (
                choice([*COMPANY_NAMES, "Taco Velorum", "a\\", f"Only menu {n % 40}"]),
                choice(["SALAD", "Ensalada", "Soup, hot", "", None]),
                generate_number(0.0, -1.0, 500.0, 90000.0),
                generate_number(2300.0, 2300.5),
                generate_number(0.0, 7.0),
            )
            for n in range(400)
        ],
        "experiments": [
            ("one", "exponential", 0.0, None, None),
            ("two", "exponential", math.inf, None, None),
            ("three", "uniform", None, None, 1.0),
            ("five", "uniform", None, -1.0, 1.001),
            ("eight", "normal", 1.0, 0.0, 1.0),
            ("many", "exponential", 0.2, None, None),
            ("stuck", "uniform", None, math.nan, 5.0),
            ("planned", "exponential", 4.0, None, None),
        ],
        "sample_draws": [
            (n, *draw, BASE_TIMESTAMP + timedelta(hours=rng.randint(0, 900)))
            for n, draw in enumerate(draws)
        ],
    }
