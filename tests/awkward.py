"""Generate small edge-case input tables with many ties, nulls, duplicates and malformed strings.

All data is synthetic, and many strings are intentionally corrupted. Values are sampled from
small pools so that keys collide and totals hit the cap exactly.
"""

import random
from datetime import date, datetime, timedelta

from coverlake.sources.layouts import LINE_TABLES
from tests.support import add_row_numbers

DAYS = [date(2024, 3, day) for day in (4, 5, 6, 8, 10, 11, 18, 19)]

CLIENTS = [str(number) for number in range(1, 25)] + [
    *("0", "007", " 8 ", "9.9", "+3", "-4", "6991", "70000", "140000", "2147483647"),
    *("-2147483648", "2147483648", "C-12", "1e1", "１２", "", None),
]
GROUPS = ["A"] * 6 + [
    *"BCDEFGH",
    "a",
    "A ",
    "",
    "é",
    "e\u0301",
    "～",
    "😀",
    'x,"y"\n\\',
    None,
]
AMOUNTS = [
    "100000",
    "50000",
    "200000",
    "250000",
    "500000",
    "0.1",
    "0.2",
    "0.3",
    "1.005",
] * 2 + [
    *("499999.7", "600000", "-200000", "-450000", "0", "-0", ".5", "5.", "1e3", " 12 "),
    *(
        "0.123456789",
        "1e-7",
        "1,5",
        "NaN",
        "Infinity",
        "1e15",
        "12d",
        "5\x00",
        "",
        None,
    ),
]
CURRENCIES = ["EUR"] * 8 + ["USD"] * 5 + ["GBP", "JPY", "usd", "EUR ", "XXX", "", None]
EMPLOYEE_COUNTS = [
    "-1",
    "0",
    "5",
    "99",
    "100",
    "999",
    "1000",
    "70000",
    "99.9",
    "50-99",
    "",
    None,
]
ONBOARDING_DATES = [
    *(
        "2010-05-11",
        "2010-05-111",
        "2015-1-5",
        "2015",
        "2015-07",
        "2023-02-30",
        "2023/12/31",
    ),
    *(
        "1900-01-01",
        "0000-00-00",
        "0001-01-01",
        "9999-12-31",
        "2010-05-11\n",
        " 2010-05-11",
    ),
    *("2010-05-11 10:00", "soon", "", None),
]
SNAPSHOT_DATES = [str(day) for day in DAYS] * 3 + [
    *("2024-3-4", "2024-03-05T01", "2024-13-01", "1582-10-10", "9999-12-31", "", None),
]
YES_NO_VALUES = ["Yes", "No", "Yes", "No", "yes", " No", "👍 ok", "", None]
COUNTRIES = [
    "NL",
    "NL",
    "DE",
    " NL ",
    "日本",
    "a\r\nb",
    "c\r",
    '"',
    "\\",
    "#",
    "\\N",
    "",
    None,
]
INDICATORS = ["Y"] * 6 + ["N", "N", "y", "?", "", None]
RATES = [
    0.5,
    1.0,
    2.0,
    0.9873,
    10.0,
    0.0,
    -0.0,
    -1.0,
    float("nan"),
    float("inf"),
    1e15,
    None,
]

_SHARED_POOLS = {
    "client_group": GROUPS,
    "client_number": CLIENTS,
    "client_amount": AMOUNTS,
    "currency": CURRENCIES,
    "number_of_employees": EMPLOYEE_COUNTS,
    "client_since": ONBOARDING_DATES,
    "snapshot_date": SNAPSHOT_DATES,
}
_SOURCE1_POOLS = {
    **_SHARED_POOLS,
    "data_source": ["Source1"] * 5 + ["Source2", "", None],
    "client_location": COUNTRIES,
    "eligible_for_discount": YES_NO_VALUES,
}
_SOURCE2_POOLS = {
    **_SHARED_POOLS,
    "source_system": ["Source2"] * 5 + ["source2", None],
    "has_loan": YES_NO_VALUES,
}
_RATE_POOLS = {
    "currency": ["USD", "USD", "GBP", "JPY", "EUR", "usd", None],
    "exchange_rate": RATES,
    "snapshot_date": [*DAYS, date(2024, 2, 27), None],
}
_FLAG_POOLS = {"client_number": CLIENTS, "client_secured_ind": INDICATORS}
_TIMESTAMPS = [
    datetime(2024, 3, 8) + timedelta(minutes=150 * step) for step in range(0, 130, 2)
] + [
    datetime(1969, 12, 31, 23, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 19),
    datetime(2024, 3, 20),
    datetime(2024, 3, 20, 0, 0, 0, 1),
]


def _generate_rows(rng, pools, count):
    rows = [
        {name: rng.choice(pool) for name, pool in pools.items()} for _ in range(count)
    ]
    rows += rng.choices(rows, k=count // 8)
    rng.shuffle(rows)
    return rows


def _format_csv_line(rng, values, separator):
    def format_field(value):
        text = "" if value is None else str(value)
        text = "".join(char for char in text if char not in '"\\\r\n')
        return f'"{text}"' if separator in text or rng.random() < 0.1 else text

    return separator.join(map(format_field, values))


def _generate_raw_lines(rng, layout, pools):
    columns = layout.header_names
    headers = {
        "plain.csv": columns,
        "_with space é+%.csv": [name.upper() for name in columns],
        "swapped.csv": columns[::-1],
        "shorter.csv": columns[:-1],
        "longer.csv": [*columns, "sector", columns[-1]],
    }
    files = {
        "blank.csv": ["", " \t", "\r"],
        "bare.csv": [layout.separator.join(columns)],
    }
    for file_name, header in headers.items():
        lines = [_format_csv_line(rng, header, layout.separator)]
        for row in _generate_rows(
            rng, {**pools, "": ["1", "02"], "sector": ["retail"]}, 24
        ):
            values = [row.get(name.lower()) for name in header] + ["surplus"]
            field_count = len(header) + rng.choice([0] * 8 + [-1, 1])
            lines.append(
                _format_csv_line(rng, values[:field_count], layout.separator)
                + rng.choice(["", "\r"])
            )
            lines += rng.choice(
                [[]] * 12 + [[""], ["  \r"], [lines[0]], [layout.separator]]
            )
        files[file_name] = lines
    files["plain.csv"][0] = "\ufeff" + files["plain.csv"][0]
    files["swapped.csv"][:0] = ["\ufeff", " "]
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return add_row_numbers(rows, "line_id")


def generate_edge_case_tables(seed):
    """Generate all input tables as lists of dicts, keyed by table name."""
    rng = random.Random(seed)
    hot_key_pools = {
        "client_group": ["A"],
        "client_number": ["2"],
        "client_amount": ["30000"],
    }
    hot_key_flag = {"client_number": "2", "client_secured_ind": "Y"}
    single_series_pools = {"client_number": ["3"], "currency": ["USD"]}
    daily_pools = {**_SOURCE1_POOLS, "received_at": _TIMESTAMPS}
    change_pools = {
        **_FLAG_POOLS,
        "change_type": [*"UUUDX", None],
        "changed_at": [*_TIMESTAMPS, None],
    }
    changes = add_row_numbers(_generate_rows(rng, change_pools, 60), "change_id")
    line_pools = {
        "source1_lines": _SOURCE1_POOLS,
        "rate_lines": _RATE_POOLS,
        "flag_lines": _FLAG_POOLS,
    }
    return {
        "source1": add_row_numbers(
            _generate_rows(rng, _SOURCE1_POOLS, 250)
            + _generate_rows(rng, _SOURCE1_POOLS | hot_key_pools, 2) * 40
        ),
        "source2": _generate_rows(rng, _SOURCE2_POOLS, 100),
        "source1_daily": add_row_numbers(
            _generate_rows(rng, daily_pools, 400)
            + _generate_rows(rng, daily_pools | single_series_pools, 80)
        ),
        "exchange_rates": add_row_numbers(_generate_rows(rng, _RATE_POOLS, 70)),
        "rate_corrections": add_row_numbers(_generate_rows(rng, _RATE_POOLS, 8)),
        "secured_flags": [*_generate_rows(rng, _FLAG_POOLS, 50), hot_key_flag],
        "flag_changes": changes + rng.choices(changes, k=10),
        **{
            name: _generate_raw_lines(rng, layout, line_pools[name])
            for name, layout in LINE_TABLES.items()
        },
    }
