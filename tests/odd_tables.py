"""Small input tables of edge-case values for the tests. All rows are synthetic."""

import itertools
from datetime import UTC, datetime, timedelta

import numpy as np
from featureloom.sources import tables
from tests.support import write_table

NAN = float("nan")

TEXTS = [
    None,
    "",
    "NA",
    " ... !!! ",
    "I can't, Café 42",
    "cafe\u0301 CAFÉ Straße ЗАДЕРЖКА 行李 x_y",
    'she said "hi, there"\r\nand\tleft\\ ',
    "lone\rreturn and trailing backslash \\",
    "@Air is #great 👍 HTTPS://a.example/x?y=1 100% $40 QX17 -3.5,0x\u00a0www.b.example xwww.c 1..2",
    "the the the flight flight",
    "delay " * 700 + "end",
]
TIMES = [
    "2021-03-09 15:06:07",
    "2021-03-12 08:06:07-07:00",
    "2021-03-16 23:36:07+05:30",
    "2021-03-17T15:06:07.250Z",
    "3/4/2021 5:06",
    "03/18/2021 15:06",
    "Thu Mar 25 15:06:07 +0000 2021",
    "2021-02-30 10:00:00",
    "2021-03-04 25:00:00",
    "13/4/2021 15:06",
    "2021-03-04 15:06:07\n",
    " 2021-03-04 15:06:07",
    "2021-03-04",
    "",
    None,
]


def _random_choice(rng, options):
    return options[rng.integers(len(options))]


def defendants(rng) -> list[dict]:
    rows = []
    for defendant_id in range(200):
        label = _random_choice(rng, [0, 0, 1, 1, 2, None])
        unlabelled = label is None
        rows.append(
            {
                "defendant_id": defendant_id,
                "sex": _random_choice(
                    rng, ["Male", "Female"] + ["female", None] * unlabelled
                ),
                "age": _random_choice(rng, [int(rng.integers(18, 70))] * 9 + [None]),
                "race": _random_choice(
                    rng,
                    ["Caucasian", "African-American", "Hispanic", "", None]
                    + ["Unseen"] * unlabelled,
                ),
                "juv_fel_count": _random_choice(rng, [0, 2**31 - 1, None]),
                "juv_misd_count": _random_choice(rng, [0, 1, None]),
                "juv_other_count": _random_choice(rng, [0, 3, None]),
                "priors_count": _random_choice(
                    rng, [int(rng.geometric(0.3)) - 1] * 9 + [None]
                ),
                "c_charge_degree": _random_choice(rng, ["F", "M", None]),
                "days_to_screening": _random_choice(
                    rng, [int(rng.lognormal(2, 1)) - 6] * 9 + [None]
                ),
                "risk_score": _random_choice(
                    rng, [0.0, 0.25, 0.5, 0.5, 0.75, 1.0, None, NAN]
                ),
                "two_year_recid": label,
            }
        )
    return [
        *rows,
        {
            "defendant_id": -1,
            "race": "Alone",
            "priors_count": 4,
            "risk_score": 0.1,
            "two_year_recid": 0,
        },
    ]


def posts(rng) -> list[tuple]:
    sentiments = ["negative", "neutral", "positive", "Negative ", None]
    return [
        (2**60 - 3 * i, TEXTS[i % len(TEXTS)], _random_choice(rng, sentiments))
        for i in range(45)
    ]


def make_punctuation_posts() -> list[tuple]:
    """Generate posts covering every string of up to four CSV-significant characters in both text columns."""
    texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in itertools.product('",\\\r\n #a', repeat=n)
    ]
    return [(post_id, text, text[::-1]) for post_id, text in enumerate(texts)]


def images(rng) -> list[tuple]:
    payloads = [rng.bytes(3072) for _ in range(3)] + [
        b"\xff" * 3072,
        None,
        b"",
        b"\0" * 3071,
        b"\0" * 3073,
    ]
    files = ["train_001", "test 1", "Test_002"]
    return [
        (
            n,
            _random_choice(rng, files),
            _random_choice(rng, [3, 7, 99, None]),
            payloads[n % len(payloads)],
        )
        for n in range(20)
    ]


def price_bars(rng) -> list[tuple]:
    """Generate price bars at all hours, spanning a DST transition and the last training day, with late corrections."""
    start = datetime(2021, 3, 5, 3, tzinfo=UTC)
    rows = []
    timestamps = [
        start + timedelta(minutes=30 * step)
        for step in [*range(700), *range(4200, 4280)]
    ]
    burst = [
        start + timedelta(days=9, minutes=299, microseconds=333_333 * step)
        for step in range(400)
    ]
    for symbol, times in {
        "HOT": sorted({*timestamps, *burst}),
        "flat": timestamps,
        "É": timestamps[:2],
    }.items():
        for ts in times:
            price = (
                0.1
                if symbol == "flat"
                else _random_choice(rng, [100 + rng.normal()] * 40 + [None, NAN, 0.0])
            )
            volume = _random_choice(
                rng, [float(rng.integers(500))] * 40 + [None, NAN, 1e9]
            )
            rows.append((symbol, ts, price, volume))
    rows.sort(key=lambda row: row[1])
    corrections = [
        (symbol, ts, _random_choice(rng, [None, 90.0]), 1.0)
        for symbol, ts, _, _ in rows[5::97]
    ]
    null_corrections = [("É", ts, None, None) for ts in timestamps[:2]]
    numbered = [
        (i, *row) for i, row in enumerate(rows + corrections + null_corrections)
    ]
    return numbered + numbered[::50]


def make_mentions(rng) -> list[tuple]:
    bodies = [None, "", "null", 'café "up",\nagain ', "x" * 5000]
    options = (
        [None, 2**60 + 1, 2**60 + 3],
        ["HOT", "flat", "hot", None],
        TIMES,
        [True, False, None],
        bodies,
    )
    return [
        tuple(_random_choice(rng, values) for values in options) for _ in range(300)
    ]
