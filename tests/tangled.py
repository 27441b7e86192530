"""Generate a small, very dirty campaign dataset. All values are synthetic test data.

Values are drawn from short lists, so most accounts have ties, duplicates, nulls and conflicts.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

_ACCOUNTS = range(1, 121)
_HOT_ACCOUNT = 7
_DATES = [
    date(2023, 12, 20) + timedelta(days)
    for days in (*range(16), 22, 29, 30, 43, 44, 71)
]
_SENTINEL_DATES = [date(1970, 1, 1), date(2099, 12, 31)]
_LOAD_TIMES = [
    datetime(2023, 12, 28, 23, 59, 59, 999999),
    datetime(2024, 1, 2, 8, 0),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 6, 30, 23, 59, 59),
    datetime(2024, 7, 1),
    datetime(2024, 9, 1),
    datetime(2024, 9, 1, 0, 0, 0, 1),
]
_LIMITS = [Decimal(v) for v in ("1000", "1000", "1000", "1500", "900.50", "0", "-5")]
_OFFERS = [Decimal(v) for v in ("500", "500", "500", "1000", "0", "0.50")]
_NEW_LIMITS = [
    Decimal(v)
    for v in (
        "1500",
        "1500",
        "1500",
        "2000",
        "1000",
        "500",
        "1500.01",
        "15000",
        "9999999999.99",
    )
]
_SEGMENTS = ["classic", "classic", "Classic", "privilège", "travel ", ""]
_STATUSES = ["AP", "AP", "AP", "DL", "DL", "ap", "AP ", "PN", ""]
_CODES = ["AE001", "AE002", "RE001", "RE002"] * 3 + [
    "ae001",
    " RE002 ",
    "AE001\n",
    "GN009",
    "",
]
_LANGUAGES = ["English", "French"] * 4 + [
    "FRENCH",
    " english",
    "Engliſh",
    "French ",
    "",
]
_NOTES = [
    "",
    " ",
    'said "no", twice',
    "a\\b\r\nc",
    "très bien 🙂",
    "￮",
    "🙂",
    "\\N",
    "x" * 5000,
]

# Field values for extract lines: mostly valid ones, followed by deliberately malformed ones.
_NUMBERS = ["12", "007", " 34 ", "", "9" * 18] * 3
_NUMBERS += ["9" * 19, "-1", "+1", "1.0", "１２", "5\n", "\t5"]
_AMOUNTS = ["10", "-0.5", "9999999999.99", " "] * 3
_AMOUNTS += ["1.", ".5", "1.234", "1e3", "1" * 11]
_DAYS = ["2024-02-29", "1900-01-01", "9999-12-31", ""] * 3
_DAYS += ["2023-02-29", "1899-12-31", "2024-1-05", "2024-13-01", "2024-01-05T10:00"]
_FEED_VALUES = {
    "base": [_NUMBERS, _AMOUNTS, _AMOUNTS],
    "call_record": [_NUMBERS, _DAYS],
    "decision": [_NUMBERS, _STATUSES, _DAYS],
    "change_record": [_NUMBERS, _AMOUNTS],
    "letter": [_NUMBERS, _CODES, _LANGUAGES, _DAYS],
    "Letter": [_NUMBERS, _CODES, _LANGUAGES, _DAYS],
    "quarantine": [_NUMBERS],
}


def _generate_extract_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for file_no in range(70):
        feed = rng.choice(list(_FEED_VALUES))
        num_records = rng.randint(0, 12)
        line_texts = ["header"]
        for _ in range(num_records):
            text = ",".join(map(rng.choice, _FEED_VALUES[feed]))
            malformed = [text + ",", text + ",,,,x", None, "", "TRAILER"]
            line_texts.append(rng.choice([text] * 12 + malformed))
        trailer_counts = [num_records] * 6 + [
            num_records + 1,
            "",
            f"{num_records} ",
            f"{num_records}\n",
            "9" * 19,
        ]
        line_texts += [
            f"TRAILER,{rng.choice(trailer_counts)}"
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]
        for line_no, text in enumerate(line_texts, start=1):
            line_no = rng.choice([line_no] * 40 + [line_no - 1, line_no + 3, -2])
            lines.append((f"file_{file_no}.csv", feed, line_no, text))
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def generate_messy_campaign(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all eight tables, keyed by table name."""
    rng = random.Random(seed)
    accounts = [*_ACCOUNTS, *[_HOT_ACCOUNT] * 2]
    dates = _DATES * 2 + _SENTINEL_DATES

    def generate_rows(
        count: int, *value_pools, with_load_time: bool = True
    ) -> list[tuple]:
        rows = []
        for _ in range(count):
            values = [
                None if rng.random() < 0.08 else rng.choice(pool)
                for pool in value_pools
            ]
            rows.append(
                (*values, rng.choice(_LOAD_TIMES)) if with_load_time else tuple(values)
            )
        return rows + rng.sample(rows, count // 12)

    offer_value_pools = [
        _LIMITS,
        _OFFERS,
        _DATES[::5],
        _SEGMENTS,
        dates,
        _OFFERS,
        [649, 650, 900, -20],
    ]
    updates = [
        (
            update_id,
            rng.choice([*range(80, 110), *[_HOT_ACCOUNT] * 10]),
            rng.choice(["upsert"] * 6 + ["delete", "delete", "touch", "UPSERT"]),
            rng.choice([*_LIMITS[2:4], None]),
            rng.choice([*_OFFERS[:2], None]),
            rng.choice(_LOAD_TIMES) + timedelta(minutes=rng.choice([0, 0, 10, 70])),
        )
        for update_id in range(250)
    ]
    return {
        "base": generate_rows(
            110, accounts[:100], *offer_value_pools, with_load_time=False
        ),
        "call_record": generate_rows(
            400, accounts + [_HOT_ACCOUNT] * 60, dates, [-1, 0, 30, 95], _NOTES
        ),
        "decision": generate_rows(190, accounts, _STATUSES, dates),
        "change_record": generate_rows(190, accounts, _NEW_LIMITS, dates[::3]),
        "letter": generate_rows(220, accounts, _CODES, _LANGUAGES, dates),
        "extract_line": _generate_extract_lines(rng),
        "base_update": updates + rng.sample(updates, 20),
        "account_reissue": [
            (old_account, rng.randint(1, 135), rng.choice([*dates, None]))
            for old_account in rng.sample(range(1, 136), 120)
        ],
    }
