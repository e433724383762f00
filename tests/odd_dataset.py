"""A small synthetic test dataset with many ties, nulls, duplicates and malformed records."""

import json
import math
import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import FAMILIES, make_arrow_table, make_json_line
from yieldlab.schema import EVENT_COLUMNS, STANDARD_TESTS
from yieldlab.sources.dataset import TABLES

FABS = ("Kelmuth_G3", "North", "Süd/a=b %41")
DAYS = [datetime(2025, 12, day) for day in (21, 22, 28, 29)] + [
    datetime(2026, 1, day) for day in (11, 19, 24, 25)
]

EDGE_CASE_VALUES = {
    "event_id": [None, "", "shared", "é\n"],
    "chip_id": [None, "", "k1-1", " K1-2 ", "K1-1\n", "KK1-1", "K1–1", "K1-٣"],
    "chip_type": [None, "", "k1", "K1 ", "\uffe6", "😀"],
    "fab": [None, "", "north", " North", "Elsewhere"],
    "test_type": [None, "", "Core_Vmin", "\uffe6", "😀"],
    "measurement": [None, 0.0, -0.001, -999.0, 0.0005, 1e-7, 123456.789, -math.inf],
    "passed": [None],
    "timestamp": [
        None,
        "",
        "unset",
        "2025",
        "10:58:49",
        "04/12/2025 00:45",
        "2025-13-01T00:00:00",
        "2025-02-30T00:00:00",
        "1582-10-10T00:00:00",
        "1969-12-31T23:59:59.5",
        "2000-01-01T00:00:07",
        "2025-03-09T02:30:00",
        " 2025-12-22 10:00:00 ",
        "2025-12-22T10:00:00.250Z",
        "2025-12-21T23:30:00-02:00",
        "2025-12-29T01:00:00+08:00",
    ],
    "operator_id": [None, "", " ", 'a "b", \\c\nd', "Prüfer_7", "x" * 3000],
}

MALFORMED_LINES = [
    "",
    " \t ",
    "{}",
    "null",
    "42",
    '"text"',
    "[]",
    "not json",
    "{'event_id': 'single quotes'}",
    '{"event_id": "cut off',
    f"[{make_json_line()}, {make_json_line()}]",
    f"{make_json_line()} trailing",
    f"{make_json_line()},{make_json_line()}",
    f"  {make_json_line()}  ",
    f"{make_json_line()[:-1]},}}",
    "{},{}",
    make_json_line(year=1999),
    make_json_line().replace("0.7", "1e999"),
    make_json_line(measurement="60.5"),
    make_json_line(measurement="NaN"),
    make_json_line(measurement=""),
    make_json_line(measurement=[1]),
    make_json_line(measurement=7, passed="true"),
    make_json_line(passed=1),
    make_json_line(event_id=17, operator_id=True),
    make_json_line(operator_id="brace } inside"),
    make_json_line(extra={"nested": [1, {"event_id": "inner"}]}),
    make_json_line().replace('"chip_id"', '"Chip_ID"'),
    make_json_line().replace('"fab"', '"f\\u0061b"'),
]


def write_dataset(output_dir: Path, **tables: list[dict]) -> None:
    """Write one Parquet file per table; omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )


def write_edge_case_dataset(output_dir: Path) -> None:
    rng = random.Random(7)
    events = _make_test_events(rng, 1500, "t")
    for index, measurement in enumerate((math.nan, math.inf, math.nan, math.inf)):
        events[index] = {**events[index], "measurement": measurement}
    write_dataset(
        output_dir,
        test_events=events,
        landing_lines=_make_landing_lines(rng),
        tester_journal=_make_journal(rng, events),
        resent_tests=_make_resends(rng, events),
        dead_letter_backlog=_make_dead_letter_backlog(rng),
        chip_families=[
            *FAMILIES,
            {"chip_type": "Q9", "family": "Quail", "launch_year": "2019"},
        ],
        approved_fabs=[{"fab": fab} for fab in (*FABS, "Idle")],
        family_changes=_make_family_changes(),
    )


def _make_test_events(
    rng: random.Random, count: int, prefix: str, damage: float = 0.05
) -> list[dict]:
    """Generate events at 15-minute steps to force timestamp ties, with a third on one chip."""
    events = []
    for index in range(count):
        serial = 1 if rng.random() < 1 / 3 else rng.randrange(2, 80)
        chip_type = ("K1", "M2", "Z3")[serial % 3]
        day = (
            rng.choice(DAYS)
            if serial == 1 or rng.random() < 0.1
            else DAYS[serial % len(DAYS)]
        )
        landing_day = day if rng.random() < 0.85 else rng.choice(DAYS)
        event = {
            "event_id": f"{prefix}{index}",
            "chip_id": f"{chip_type}-{serial}",
            "chip_type": chip_type,
            "fab": rng.choice(FABS) if serial == 1 else FABS[serial % 7 % 3],
            "test_type": rng.choice(STANDARD_TESTS),
            "measurement": round(rng.gauss(40, 3), rng.choice((0, 3))),
            "passed": rng.random() < 0.7,
            "timestamp": (
                day + timedelta(minutes=15 * rng.randrange(-2, 16))
            ).isoformat(),
            "operator_id": f"OPR{rng.randrange(9)}",
            "year": landing_day.year,
            "month": landing_day.month,
            "day": landing_day.day,
        }
        for field, values in EDGE_CASE_VALUES.items():
            if rng.random() < damage:
                event[field] = rng.choice(values)
        events.append(event)
    last_partition = {"year": 2026, "month": 1, "day": 25}
    overrides = ({}, {}, last_partition, {"measurement": 1.0}, {"passed": None})
    return events + [
        {**rng.choice(events), **rng.choice(overrides)} for _ in range(count // 8)
    ]


def _to_line_records(lines: list[tuple[str, str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for line_no, (path, text) in enumerate(lines, 1)
    ]


def _to_json(fields: dict, ensure_ascii: bool = True) -> str:
    """Serialize to JSON, quoting NaN and Infinity; unquoted -Infinity makes its line malformed."""
    return re.sub(
        ": (NaN|Infinity)", r': "\1"', json.dumps(fields, ensure_ascii=ensure_ascii)
    )


def _make_landing_lines(rng: random.Random) -> list[dict]:
    lines = [("year=2025/month=12/day=20/blank.json", "")]
    for event in _make_test_events(rng, 300, "l"):
        partition_dir = "year={year}/month={month:02}/day={day:02}".format(**event)
        name = rng.choice(("a.json", "Süd 1+[2]%41.json"))
        fields = {
            field: event[field]
            for field in rng.sample(EVENT_COLUMNS, len(EVENT_COLUMNS))
        }
        lines.append(
            (
                f"{partition_dir}/{name}",
                _to_json(fields, ensure_ascii=rng.random() < 0.5),
            )
        )
    lines += [
        ("year=2026/month=01/day=24/broken.json", text) for text in MALFORMED_LINES * 2
    ]
    return _to_line_records(lines)


def _make_dead_letter_backlog(rng: random.Random) -> list[dict]:
    records = [
        _to_json({field: value for field, value in event.items() if value is not None})
        for event in _make_test_events(rng, 120, "d", damage=0.25)
    ]
    texts = records + MALFORMED_LINES
    return _to_line_records(
        [(f"load {load}.json", text) for load in (1, 2, 3) for text in texts[::load]]
    )


def _make_journal(rng: random.Random, events: list[dict]) -> list[dict]:
    times = [
        None,
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 12, 31, 23, 59, 59, 999999),
        *DAYS,
    ]
    overrides = (
        {},
        {},
        {},
        {"measurement": 2.5},
        {"passed": None},
        {"event_id": "never arrived"},
    )
    records = [
        {**event, "tested_at": rng.choice(times), **rng.choice(overrides)}
        for event in events[:300]
    ]
    return records + records[:40]


def _make_resends(rng: random.Random, events: list[dict]) -> list[dict]:
    messages = [
        {
            **event,
            "event_id": rng.choice(events[:250] if rng.random() < 0.8 else [event])[
                "event_id"
            ],
            "resend_id": resend_id,
            "withdrawn": rng.choice((False, False, None, True)),
            "sent_at": rng.choice(DAYS) + timedelta(days=rng.choice((0, 0.5, 7))),
        }
        for resend_id, event in enumerate(_make_test_events(rng, 400, "r"))
    ]
    return messages + messages[:40]


def _make_family_changes() -> list[dict]:
    changes = [
        ("K1", "Kite II", "2021", DAYS[1]),
        ("K1", "Kite III", None, DAYS[1]),
        ("K1", "Too early", "2000", DAYS[0]),
        ("M2", "Moth", "2022", DAYS[0]),
        ("Z3", None, None, DAYS[0]),
        ("k1", "Kite", "TBD", DAYS[0]),
        ("W7", "Wren", "2026", DAYS[0]),
        (None, "Unfiled", "2026", DAYS[2]),
    ]
    columns = ("chip_type", "family", "launch_year", "changed_at")
    return [
        dict(zip(columns, change), change_id=index)
        for index, change in enumerate(changes)
    ]
