"""Small edge-case tables covering nulls, duplicates, ties, skewed keys and unusual strings.

All names, chat messages and malformed bytes are synthetic test data.
"""

import math
import random

import pyarrow.parquet as pq

from tests.support import create_arrow_table, timestamp_at
from tidemark.sources.tables import SCHEMAS

INT_MAX = 2**31 - 1
NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "db",
    "DB",
    " db ",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "null",
    "n/a",
    "#1",
    'a,"b"',
    '""',
    "back\\",
    'back\\"slash',
    "tab\there",
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "\N{ZERO WIDTH NO-BREAK SPACE}marked",
    "nul\x00",
    "\U0001f642",
    "long " * 200,
]


def _generate_sequence_numbers(rng, count):
    """Yield increasing numbers with irregular gaps, from negative to beyond the 32-bit range."""
    seq = -5000
    for _ in range(count):
        seq += rng.choice([1, 1, 7, 1000, 2**33])
        yield seq


def _skewed_choice(rng, hot_value, candidates):
    return hot_value if rng.random() < 0.35 else rng.choice(candidates)


def _random_timestamp(rng, index):
    """Return a timestamp near midnight, often exactly on a window boundary and sometimes late."""
    delay = rng.choice([0] * 12 + [0.000001, 0.5, 60, 61, 900, 3600, 4000])
    return timestamp_at(index // 3 * 10 - 600 - delay)


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10)


def _generate_course_tables(rng):
    ids = [None, -1, 2**40, *range(20)]
    numbers = [None, 0, -3, 1, 7, 64, 200_000, INT_MAX]
    return {
        "profs": [
            (
                rng.choice(EDGE_CASE_STRINGS),
                _skewed_choice(rng, "db", EDGE_CASE_STRINGS),
            )
            for _ in range(80)
        ],
        "courses": _add_duplicates(
            rng,
            [
                (name, rng.choice(numbers), rng.choice(numbers))
                for name in EDGE_CASE_STRINGS[:-3] + ["db"]
            ],
        ),
        "videos": _add_duplicates(
            rng,
            [
                (
                    video_id,
                    rng.choice(numbers),
                    _skewed_choice(rng, "db", EDGE_CASE_STRINGS),
                )
                for video_id in ids + ids[:15]
            ],
        ),
        "plays": [
            (seq, _random_timestamp(rng, i), _skewed_choice(rng, 3, [*ids[:-2], 99]))
            for i, seq in enumerate(_generate_sequence_numbers(rng, 600))
        ],
    }


def _generate_log_rows(rng):
    keys = [
        None,
        b"\xff\xfe",
        b"\xc3",
        b"\xed\xa0\x80",
        *(text.encode() for text in EDGE_CASE_STRINGS[1:]),
    ]
    numbers = [-INT_MAX - 1, -1, 0, 499, 500, 501, 999, 65_536, INT_MAX]
    values = [None, b"", b"\x01\xf5", b"\x00\x00\x02\x00\x00"]
    values += [number.to_bytes(4, "big", signed=True) for number in numbers]
    offsets, rows = {}, []
    for i, seq in enumerate(_generate_sequence_numbers(rng, 500)):
        key = rng.choice([b"a", b"b"] if rng.random() < 0.6 and i > 40 else keys)
        partition = rng.randrange(5) if rng.random() < 0.03 else sum(key or b"") % 4
        offsets[partition] = offsets.get(partition, 10) + rng.choice([1, 1, 1, 2, 50])
        ts = timestamp_at(i * 400 - rng.choice([0, 0, 0, 9000]))
        rows.append((seq, partition, offsets[partition], ts, key, rng.choice(values)))
    return rows


def _generate_dispatch_rows(rng):
    rows = []
    for i, seq in enumerate(_generate_sequence_numbers(rng, 600)):
        if rng.random() < 0.08:
            rows.append(
                (seq, "policy", None, None, rng.choice([1, 1, 1, 0, 0, 2, None]))
            )
        else:
            sensor = _skewed_choice(
                rng, None, [*EDGE_CASE_STRINGS, f"s{i // 9}", f"s{i // 20}"]
            )
            temperature = rng.choice([None, -50, -1, 0, 0, 1, 17, 20, 35, 50, INT_MAX])
            kind = "ping" if rng.random() < 0.02 else "reading"
            rows.append(
                (seq, kind, sensor, -50 if sensor == "DB" else temperature, None)
            )
    return rows


def _generate_telemetry_rows(rng):
    senders = [
        (cluster, f"fd00::{n}")
        for cluster, count in [(1, 14), (2, 3), (-3, 1)]
        for n in range(count)
    ]
    online_status, rows = {}, []
    for i, seq in enumerate(_generate_sequence_numbers(rng, 900)):
        sender = _skewed_choice(rng, senders[0], senders[: 4 + i // 30])
        if rng.random() < (0.1 if sender == senders[0] else 0.3):
            online_status[sender] = not online_status.get(sender, True)
        temperature = rng.choice(
            [0.0, -0.0, -4.5, 4.5, 19.0, 19.0, 30.0, rng.uniform(0, 60)]
        )
        if sender[0] == -3:
            temperature = 0.0
        if rng.random() < 0.06:
            temperature = rng.choice(NULL_AND_NON_FINITE)
        rows.append(
            (
                seq,
                _random_timestamp(rng, i),
                *sender,
                temperature,
                online_status.get(sender, True),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_forecast_slots(rng):
    def generate_slot():
        conditions = [{"description": rng.choice(["rain", "Rain", "sun", ""])}]
        weather = rng.choice(
            [conditions] * 6
            + [None, [], [None, *conditions], [{"description": None}, *conditions]]
        )
        speed = rng.choice([None, 0.0, 3.0, 3.5, 10.0, 0.07, 12.25])
        complete_slot = {"weather": weather, "wind": {"speed": speed}}
        return rng.choice(
            [complete_slot] * 8 + [None, {"weather": weather, "wind": None}]
        )

    length = rng.choice([25, 25, 25, 25, 17, 16, 9, 8, 0, None])
    return None if length is None else [generate_slot() for _ in range(length)]


def _generate_chat_tables(rng):
    template = "{city}: {value}, again {value}"
    rules = [
        (f"{prefix} {day} at {city}?", route, city, horizon, template)
        for city in ("Aldermoor", "Brack", "Nowhere")
        for prefix, route in (("Sky", "forecast"), ("Wind", "wind"))
        for day, horizon in (("tomorrow", 1), ("in two days", 2))
    ]
    rules += [
        ("/help", "help", None, None, "Ask about {city}."),
        ("/HELP?", "about", "Brack", 1, "A bot."),
        ("no city", "wind", None, 1, template),
        ("no horizon", "forecast", "Brack", None, template),
        ("yesterday", "wind", "Brack", -1, template),
        ("third day", "forecast", "Aldermoor", 3, template),
        ("short", "forecast", "Aldermoor", 1, "{value}"),
    ]
    phrases = [rule[0] for rule in rules]
    near_matches = [
        phrases[0].upper(),
        f" {phrases[0]}\n",
        phrases[3][:-1],
        "/Help",
        "Sky tomorrows",
    ]
    messages = phrases * 3 + near_matches + EDGE_CASE_STRINGS
    requests = [
        (
            seq,
            _random_timestamp(rng, i),
            _skewed_choice(rng, -1, range(9)),
            _skewed_choice(rng, phrases[0], messages),
        )
        for i, seq in enumerate(_generate_sequence_numbers(rng, 500))
    ]
    forecasts = [
        (
            seq,
            _skewed_choice(rng, "Aldermoor", ["Aldermoor", "Brack", "brack"]),
            timestamp_at(
                rng.randrange(-8, 12) * 100 + rng.choice([0, 0, 21, 24]) * 3600
            ),
            _generate_forecast_slots(rng),
        )
        for seq in _generate_sequence_numbers(rng, 200)
    ]
    return {
        "chat_rules": rules,
        "chat_requests": _add_duplicates(rng, requests) + [requests[250]] * 250,
        "forecasts": forecasts,
    }


def _generate_refinement_tables(rng):
    anchors = [(7, 100.0), (2, 300.0), (5, 300.0), (-1, 900.0), (4, 500.0), (9, 5000.0)]
    edge_values = [*NULL_AND_NON_FINITE, 100.0, 200.0, 400.0, 700.0, -250.0, 1400.0]
    points = [
        (
            seq,
            _skewed_choice(rng, 400.0, [rng.choice(edge_values), rng.uniform(0, 1000)]),
        )
        for seq in _generate_sequence_numbers(rng, 300)
    ]
    return {"anchors": anchors, "points": points}


def _simulate_late_delivery(rng, requests):
    """Return the requests, including duplicates, in arrival order, with some arriving very late."""
    delays = [0] * 12 + [1, 5, 300]
    arrivals = [
        (i + rng.choice(delays), row[0], row) for i, row in enumerate(sorted(requests))
    ]
    return [
        (arrival_seq, *row)
        for arrival_seq, (*_, row) in zip(
            _generate_sequence_numbers(rng, len(arrivals)), sorted(arrivals)
        )
    ]


def make_rows(seed=1):
    rng = random.Random(seed)
    tables = {
        **_generate_course_tables(rng),
        "log_records": _generate_log_rows(rng),
        "dispatch_messages": _generate_dispatch_rows(rng),
        "mote_readings": _generate_telemetry_rows(rng),
        **_generate_chat_tables(rng),
        **_generate_refinement_tables(rng),
    }
    tables["chat_inbox"] = _simulate_late_delivery(
        random.Random(seed), tables["chat_requests"]
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write(output_dir, tables):
    """Write each table in ``SCHEMAS`` as two Parquet files. Tables not in ``tables`` are empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        (output_dir / f"{name}.parquet").mkdir()
        for part in (0, 1):
            file_path = output_dir / f"{name}.parquet" / f"{part}.parquet"
            pq.write_table(create_arrow_table(rows[part::2], name), file_path)
    return str(output_dir)
