"""Synthetic edge-case tables with nulls, ties, duplicates, extreme values and corrupt text."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

from leadfunnel.schema import (
    EVENTS,
    HISTORY,
    HISTORY_CSV_LINES,
    LEAD_CSV_LINES,
    LEAD_GENERATED,
    LEADS,
    LOSSES,
    RAW_LEADS,
    RESPONSE_BUCKETS,
    SPEND,
    STAGES,
)
from tests.rows import day, make_event, lead, minute

HOT_KEY_LEAD_ID = "L7"
IDS = [f"L{number}" for number in range(150)] + ["l1", "L1 ", "", "Ｌ1", "😀", "L'\"\\"]
SOURCES = [
    "Referral",
    "Paid Ads",
    "Website Form",
    "referral",
    "Référral",
    "展示会",
    "",
    "😀" * 50,
    'A, "b"',
]
HOURS = [
    None,
    "-24.1",
    "-0.1",
    0,
    1,
    "1.1",
    4,
    "4.1",
    "23.9",
    24,
    "24.1",
    720,
    "720.1",
    "99999.9",
]
DEAL_VALUES = [None, None, -500, 0, 1, 2, 4800, 4800, 4800, 4800, 999_999_999_999]
STAGE_PAIRS = [(stage, order) for order, stage in enumerate(STAGES, start=1)]
EDGE_CASE_STAGE_PAIRS = [
    ("Handover", 6),
    ("Onboarding", 6),
    ("Demo", 3),
    ("deal closed", 5),
    ("Deal Closed", 4),
    ("Initial Contact", 2),
    (LEAD_GENERATED, 0),
    ("", -128),
    ("Renewal", 127),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        LEADS.name: _generate_leads(rng),
        HISTORY.name: _history(rng),
        RAW_LEADS.name: _generate_raw_leads(rng),
        EVENTS.name: _generate_events(rng),
        LEAD_CSV_LINES.name: _generate_csv_lines(rng, LEADS.columns, _LEAD_FIELDS),
        HISTORY_CSV_LINES.name: _generate_csv_lines(
            rng, HISTORY.columns, _HISTORY_FIELDS
        ),
        SPEND.name: _generate_spend(rng),
        LOSSES.name: _generate_losses(rng),
    }


def _generate_leads(rng: random.Random) -> list[dict]:
    rows = [
        lead(
            lead_id,
            rng.choice(SOURCES),
            rng.choice(HOURS),
            rng.choice(DEAL_VALUES),
            date_created=day(rng.randrange(-20, 120)),
            first_contact_time=rng.choice([None, day(3)]),
            response_bucket=rng.choice([*RESPONSE_BUCKETS, None, "1-4 hrs"]),
            sales_stage=rng.choice([*STAGES, "On Hold", "deal closed"]),
            converted=rng.choice(["Yes", "Yes", "No", "No", "yes"]),
        )
        for lead_id in IDS[5:]
    ]
    for row in rng.sample(rows, 30):
        row.update(
            month=rng.choice([None, "Jan 2024", "jan"]),
            month_num=rng.choice([None, 1, -1, -4, 127]),
        )
    return [
        *rows,
        lead("SILENT", "Never Contacted", None, date_created=date(1900, 2, 28)),
        lead("SAME"),
        lead("MOVED", date_created=date(2024, 11, 5)),
    ]


def _history(rng: random.Random) -> list[dict]:
    rows = []
    for history_id in rng.sample(range(-(10**7), 10**7), 1500):
        stage, order = rng.choice(STAGE_PAIRS * 3 + EDGE_CASE_STAGE_PAIRS)
        rows.append(
            {
                "history_id": history_id,
                "lead_id": (
                    HOT_KEY_LEAD_ID
                    if rng.random() < 0.4
                    else rng.choice(IDS[:100] + IDS[120:])
                ),
                "stage": stage,
                "stage_order": order,
                "entry_date": day(
                    rng.choice([-3, 0, 0, 1, 8, 30, 31, 59, 95, rng.randrange(200)])
                ),
            }
        )
    return rows


def _random_spelling_variant(rng: random.Random, text: str) -> str | None:
    variants = [
        text.upper(),
        text.lower(),
        f"  {text} ",
        f"{text}\xa0",
        f"\t{text}",
        text.replace(" ", "  "),
    ]
    return rng.choice([text] * 8 + variants + [None, " "])


def _generate_raw_leads(rng: random.Random) -> list[dict]:
    rows = [
        lead(
            rng.choice(
                [*IDS[:60], *IDS[150:], "NEW1", "NEW2", "LONGER_THAN_TEN", None, None]
            ),
            _random_spelling_variant(
                rng, rng.choice([*SOURCES, "o'neil e-mail", "é" * 51])
            ),
            rng.choice([None, None, *HOURS, Decimal(rng.randrange(100)) / 10]),
            rng.choice(DEAL_VALUES),
            date_created=rng.choice([None, day(59), day(365), day(400), day(430)]),
            first_contact_time=rng.choice([None, day(366), day(401)]),
            sales_stage=_random_spelling_variant(
                rng, rng.choice([*STAGES, *STAGES, LEAD_GENERATED, "x" * 31])
            ),
            converted=rng.choice(["Yes", "No"] * 5 + ["Y", "", None]),
            exported_at=rng.choice([None, minute(0), minute(1440)]),
        )
        for _ in range(400)
    ]
    return [
        *rows,
        *rows[:20],
        lead("SAME"),
        lead("MOVED"),
        lead("NEW3", "never timed", None),
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    rows = [
        make_event(
            (
                HOT_KEY_LEAD_ID
                if rng.random() < 0.3
                else rng.choice([*IDS[:80], *IDS[150:], "NEW1", "STRANGER", None])
            ),
            _random_spelling_variant(
                rng, rng.choice([LEAD_GENERATED, LEAD_GENERATED, *STAGES, "On Hold"])
            ),
            rng.choice(
                [
                    None,
                    -0.01,
                    0,
                    59.99,
                    60,
                    60.01,
                    1439.9,
                    1440,
                    -366 * 1440,
                    rng.randrange(3000),
                ]
            ),
            _random_spelling_variant(rng, rng.choice(SOURCES[:3])),
        )
        for _ in range(900)
    ]
    deadline_boundary_events = [
        make_event("DUE", LEAD_GENERATED, 3939.9),
        make_event("NOT_DUE", LEAD_GENERATED, 3940),
    ]
    return [*rows, *rows[:40], *deadline_boundary_events, make_event(None, None, 4000)]


def _generate_spend(rng: random.Random) -> list[dict]:
    amounts = [
        None,
        *map(
            Decimal,
            ["0", "0.01", "0.05", "-0.05", "12.5", "-9999999999.99", "9999999999.99"],
        ),
    ]
    return [
        {
            "spend_id": spend_id,
            "lead_source": _random_spelling_variant(
                rng, rng.choice([*SOURCES, "radio"])
            ),
            "spend_date": rng.choice(
                [None, day(-1), day(0), day(30), day(59), day(400)]
            ),
            "amount": rng.choice(amounts),
        }
        for spend_id in range(200)
    ]


def _generate_losses(rng: random.Random) -> list[dict]:
    return [
        {
            "loss_id": loss_id,
            "lead_id": (
                HOT_KEY_LEAD_ID if rng.random() < 0.2 else rng.choice([*IDS, None])
            ),
            "lost_date": rng.choice(
                [None, day(0), day(59), day(95), day(200), day(rng.randrange(300))]
            ),
            "reason": rng.choice([None, "No Budget", "no budget", ""]),
        }
        for loss_id in rng.sample(range(10**6), 900)
    ]


# Each CSV field is a pair of (valid values, edge-case or invalid values).
_DATES = (
    ["2024-02-29"],
    [
        "",
        "2023-02-29",
        "2024-2-9",
        "29/02/2024",
        "2024-02-29 ",
        "0000-01-01",
        "2024-02-29T01",
    ],
)
_CSV_IDS = (
    [f"L{number}" for number in range(200)],
    ["", "L1 ", "#L1", "😀" * 10, "L1234567890", "lead_id2"],
)
_TINYINT_VALUES = (["1"], ["", "+1", "001", "-128", "128", "1.0", "two", " 1", "١"])
_LEAD_FIELDS = [
    _CSV_IDS,
    (
        ["Referral"],
        [
            "",
            " ",
            'Booth "A"',
            "a,b",
            "back\\slash\\",
            '"',
            "x" * 50,
            "x" * 51,
            "a\rb",
            "a\nb",
            "null",
        ],
    ),
    _DATES,
    _DATES,
    (
        ["1.5"],
        [
            "",
            "1.45",
            "1.449",
            "-1.45",
            "99999.94",
            "99999.95",
            "1e1",
            "NaN",
            "1,5",
            ".5",
            "5.",
            ".",
        ],
    ),
    (["1–4 hrs"], ["", "x" * 31]),
    (["Deal Closed"], ["", "x" * 31]),
    (["Yes"], ["No", "", "yes", "Yes "]),
    (
        ["4800"],
        ["", "4799.5", "-0.4", "$4800", "999999999999.4", "999999999999.5", "9" * 60],
    ),
    (["Feb 2024"], ["", "x" * 16]),
    _TINYINT_VALUES,
]
_HISTORY_FIELDS = [
    (
        [str(number) for number in range(300)] + [""] * 100,
        ["-5", "007", "9" * 19, "1.0", "#REF!"],
    ),
    (_CSV_IDS[0][:12], _CSV_IDS[1]),
    (["Initial Contact"], ["", "Demo, second", "x" * 31]),
    _TINYINT_VALUES,
    _DATES,
]


def _generate_csv_lines(
    rng: random.Random, columns: list[str], fields: list[tuple[list, list]]
) -> list[dict]:
    def format_field(value: str) -> str:
        needs_quotes = '"' in value or "," in value or rng.random() < 0.1
        return '"{}"'.format(value.replace('"', '""')) if needs_quotes else value

    lines = [
        ",".join(
            format_field(
                rng.choice(edge_cases if rng.random() < 0.08 else valid_values)
            )
            for valid_values, edge_cases in fields
        )
        for _ in range(500)
    ]
    corrupt_lines = [
        rng.choice(
            [
                line[:offset],
                f'{line[:offset]}"{line[offset:]}',
                f"{line},",
                f'"{line}"',
                f'"x"{line}',
            ]
        )
        for line in rng.sample(lines, 80)
        for offset in [rng.randrange(len(line))]
    ]
    headers = [
        ",".join(columns),
        ",".join(columns).upper(),
        f'"{columns[0].title()}",x',
        columns[0],
    ]
    bom_lines = [
        f"\ufeff{line}" for line in [*lines[:10], headers[0], "", f"\ufeff{headers[1]}"]
    ]
    corrupt_lines += [
        *bom_lines,
        *(f"{line}\r" for line in lines[:10]),
        f"{lines[0]}\n{lines[1]}",
        "\r",
        "\x1eencoded:",
    ]
    all_lines = [
        *lines,
        *lines[:30],
        *[lines[-1]] * 50,
        *corrupt_lines,
        *headers,
        "",
        "",
        " ",
        "-- interrupted --",
    ]
    rng.shuffle(all_lines)
    return [
        {"file_name": f"part {line_no % 3}.csv", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(all_lines, start=1)
    ]
