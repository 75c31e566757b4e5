"""Small input tables covering edge cases. All data, including malformed text, is synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import (
    card_json,
    day,
    make_feed_rows,
    append_input_file,
    make_log_row,
    make_timestamp,
    run_row,
)

NAMES = [
    "Red Bolt",
    "red bolt",
    " Red  Bolt ",
    'Æna, "the Old"',
    "Two\nLines",
    "Two\r\nLines",
    "Back\\slash 100% (a_b)",
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "Fire \U0001f702 Sign",
    "\U0000ffee Wide",
    "",
    None,
]
NUMBERS = [
    *["1.50", "0.00", "-1", "+2.", ".5", " 3.5 ", "22e-2", "1E3"],
    *["nan", "-NaN", "INF", "-infinity"],
]
NON_NUMBERS = [
    "",
    " ",
    "abc",
    "1,000",
    "$4",
    "1.2.3",
    "1.5d",
    "0x1p3",
    "1_000",
    "1e",
    ".",
    None,
]
PRICE_TEXTS = NUMBERS + NON_NUMBERS
BAD_STAMPS = [
    *["", "timestamp", "12/05/20", "2025-03-04 08:00:00", "03/25/2025, 08:00:00"],
    *[
        "30/02/2025, 08:00:00",
        "04/03/2025, 24:00:00",
        "04/03/2025, 08:00:60",
        "4/3/2025, 8:00:00",
    ],
    *[" 04/03/2025, 08:00:00", "04/03/2025, 08:00:00\n", "04/03/2025, 08:00:00.5"],
]
MALFORMED = [
    *[
        None,
        "",
        " ",
        "null",
        "7",
        '"card"',
        "[]",
        f"[{card_json()}]",
        json.dumps(card_json()),
    ],
    *[card_json()[:-1], card_json()[:30], f"{card_json()} x", card_json() * 2],
    *[
        f"{card_json()},{card_json()}",
        "{'id': 'c1'}",
        card_json(prices="x"),
        card_json(prices=[]),
    ],
    *[card_json(prices=""), card_json(prices="{}"), card_json(prices=0)],
]
SOUND_RECORDS = [
    *[card_json(f"n{i}", name=name) for i, name in enumerate(NAMES)],
    *[card_json(f"p{i}", usd) for i, usd in enumerate(NUMBERS)],
    *[
        card_json("c1", 2.5),
        card_json("c1", "2.75"),
        card_json("c2", 3),
        card_json("c3", None),
    ],
    *[
        card_json("c4", prices={}),
        '{"id": "c5"}',
        "{}",
        card_json(None),
        card_json(6, name=7),
    ],
    card_json(
        "c6", rarity=None, collector_number=41, faces=[{"name": "Inner"}], promo=True
    ),
    card_json("c7", 0).replace('"usd": 0', '"usd": 1.50'),
    json.dumps(json.loads(card_json("c8", ID="upper")), indent=1),
    f" {card_json('c9')}\t".replace('"name"', r'"\u006eame"'),
]

# This time falls in the daylight saving time (DST) gap of the test session's time zone.
SKIPPED_HOUR = datetime(2025, 3, 9, 2, 30)


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    append_input_file(data_dir, "fetch_runs", _build_fetch_run_rows())
    append_input_file(data_dir, "feed_records", feed_records())
    append_input_file(data_dir, "card_catalog", _build_catalog_rows(rng))
    append_input_file(data_dir, "price_log", price_log())
    append_input_file(data_dir, "csv_log_lines", enumerate(_build_csv_lines()))
    append_input_file(data_dir, "search_queries", enumerate(SEARCH_TEXTS))
    append_input_file(data_dir, "search_responses", search_responses())
    append_input_file(data_dir, "card_lists", _build_card_list_rows(rng))


SEARCH_TEXTS = [
    *[
        "red bolt",
        "red bolt",
        "BOLT\tred  RED\n",
        "old",
        "o",
        "es",
        "æna,",
        '"the',
        "\\",
        "%",
        "_",
    ],
    *[".", "(a", "é", "\N{COMBINING ACUTE ACCENT}", "\U0001f702", "two lines"],
    *["no such card", "", " \t", None],
]


def price_log() -> list[dict]:
    rng = random.Random(11)
    rows = []
    for card_index in range(24):
        usd = rng.choice([0.25, 1.0, 2.0, 16.0])
        attributes = {
            "card_name": rng.choice(NAMES[:5]),
            "set_code": f"s{card_index % 3}",
        }
        for day_offset in range(
            rng.choice([0, 0, 0, 7, 8, 20]), rng.choice([30, 45, 45, 45])
        ):
            if rng.random() < 0.3:
                usd *= rng.choice([0.25, 0.5, 0.9, 1.1, 2, 4])
            if rng.random() < 0.05:
                attributes |= rng.choice(_ATTRIBUTE_CHANGES)
            if day_offset in (5, 12, 13) or rng.random() < 0.1:
                continue
            rows.append(make_log_row(f"c{card_index}", day_offset, usd, **attributes))
            if rng.random() < 0.25:
                alt_usd = rng.choice(
                    [usd, usd * 2, 0.0, -1.0, None, math.nan, math.inf, -math.inf]
                )
                alt_attributes = attributes | rng.choice([{}, {}, *_ATTRIBUTE_CHANGES])
                rows.append(
                    make_log_row(
                        f"c{card_index}",
                        day_offset,
                        alt_usd,
                        rng.choice([0, 8, 23]),
                        **alt_attributes,
                    )
                )
    rows += [make_log_row("c1", 0, 9.0, stamp=stamp) for stamp in BAD_STAMPS]
    rows += [make_log_row("c1", 0, 9.0, stamp=f"{SKIPPED_HOUR:%d/%m/%Y, %H:%M:%S}")]
    rows += [
        make_log_row(card_id, 3, 5.0)
        for card_id in (None, "", "\U0000ffee", "\U0001f702")
    ]
    rows += [
        make_log_row(None, 5, 1.0),
        make_log_row("free", 12, 0.0),
        make_log_row("gap", 1, 1.0, set_code="s9"),
    ]
    rows += [
        make_log_row("gap2", 2, 4.0, set_code="s9"),
        make_log_row("gap", 3, 2.0, set_code="s9"),
    ]
    return rows


_ATTRIBUTE_CHANGES = [
    *[{"card_name": name} for name in NAMES[-5:]],
    *[{"collector_number": number} for number in ("007", "7", "c3", None)],
    *[{"set_code": code} for code in ("s0", "S0", None)],
    *[{"rarity": rarity} for rarity in ("rare", "Rare", None)],
]


def feed_records() -> list[dict]:
    invalid_records = [
        card_json(prices=None),
        *[
            card_json(without=[key])
            for key in ("name", "id", "collector_number", "set", "rarity")
        ],
        card_json(usd="abc", without=["set", "id"]),
        *[card_json("c2", usd) for usd in (*NON_NUMBERS, True, [1], {"amount": "1"})],
    ]
    return [
        *make_feed_rows(44, SOUND_RECORDS),
        *make_feed_rows(
            44, [card_json("stray")], first_id=500, download_uri="art.json"
        ),
        *make_feed_rows(
            45, [*SOUND_RECORDS[::2], *invalid_records], landed_at=make_timestamp(52)
        ),
        *make_feed_rows(46, [*SOUND_RECORDS[::3], *MALFORMED]),
        *make_feed_rows(47, [card_json("c1", None), "{}"]),
        *make_feed_rows(48, [card_json("c1", "7"), card_json("c3", "1")]),
        *make_feed_rows(50, [card_json("c1", "7.0")]),
        *make_feed_rows(6, [card_json("c2", "1")], run_ts=SKIPPED_HOUR),
        *[
            record
            for i, text in enumerate(MALFORMED)
            for record in make_feed_rows(
                49, [text], first_id=i, download_uri=f"broken/{i}"
            )
        ],
    ]


def search_responses() -> list[dict]:
    rng = random.Random(3)
    hits = [
        json.loads(card_json(f"c{i % 4}", usd)) for i, usd in enumerate(PRICE_TEXTS)
    ]
    hits += [
        None,
        7,
        "card",
        [],
        {},
        {"id": 1, "prices": {"usd": 2}},
        {"id": "c1", "prices": "x"},
    ]
    hits += [
        {"id": "unknown", "prices": {"usd": 2.5}},
        {"id": "c1", "prices": {"usd": 9}},
    ]
    valid_body = json.dumps({"total_cards": 1, "data": hits})
    bodies = [
        valid_body,
        valid_body,
        valid_body,
        '{"data": []}',
        '{"data": null}',
        '{"data": {}}',
        '{"data": "[]"}',
    ]
    bodies += [
        "{}",
        f"[{valid_body}]",
        valid_body[:-1],
        f"{valid_body}}}",
        "<html>",
        "",
        None,
    ]
    rows = [
        {
            "request_id": request_id,
            "asked_at": make_timestamp(rng.randrange(-2, 12), 0)
            + timedelta(hours=rng.randrange(24)),
            "q": rng.choice(SEARCH_TEXTS),
            "http_status": status,
            "response_body": bodies[request_id % len(bodies)],
        }
        for request_id, status in enumerate(
            [*[200] * 42, 206, 304, 399, 400, 599, 600, None]
        )
    ]
    return [*rows, *rows[::5], rows[0] | {"request_id": -1, "asked_at": SKIPPED_HOUR}]


def _build_fetch_run_rows() -> list[dict]:
    def make_manifest(*entries) -> str:
        return json.dumps({"data": list(entries)})

    def make_entry(uri) -> dict:
        return {"type": "default_cards", "download_uri": uri}

    bodies = [
        *[None, "", "<html>", "{}", '{"data": 3}', '{"data": {}}', make_manifest()],
        *[
            make_manifest(make_entry("cut"))[:-1],
            f"{make_manifest(make_entry('a'))} x",
            f"[{make_manifest(make_entry('a'))}]",
        ],
        make_manifest(
            {"type": "other", "download_uri": "x"}, make_entry("z"), make_entry("a")
        ),
        make_manifest({}, None, 7, {"Type": "default_cards"}, make_entry("late")),
        make_manifest(make_entry(None), make_entry("second")),
        make_manifest({"type": "DEFAULT_CARDS"}, {"type": " default_cards"}),
        json.dumps({"data": [make_entry("spread\nout")]}, indent=1),
    ]
    return [
        *[run_row(2 + i, manifest_body=body) for i, body in enumerate(bodies)],
        *[run_row(day_offset) for day_offset in (44, 45, 46, 47)],
        run_row(48, feed_status=502),
        run_row(48, 9, run_kind="retry", feed_status=None),
        run_row(49, manifest_status=None),
        run_row(49, 9, run_kind="Retry", manifest_status=404),
        run_row(50, manifest_status=304, feed_status=206),
        run_row(6, run_ts=SKIPPED_HOUR),
    ]


def _build_catalog_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "card_id": rng.choice([None, "c1", *[f"c{i}"] * 8]),
            "card_name": NAMES[i % len(NAMES)],
            "collector_number": rng.choice(["007", "7", "12a", "3★", None]),
            "set_code": rng.choice(["s0", "s1", None]),
            "rarity": rng.choice(["rare", "Rare", None]),
            "prices": {"usd": usd, "usd_foil": None, "eur": rng.choice(["1", None])},
            "released_at": rng.choice([day(-900), None]),
            "type_line": rng.choice(["Relic", None]),
            "colors": rng.choice([["amber", None], [], None]),
        }
        for i, usd in enumerate([*PRICE_TEXTS, *PRICE_TEXTS, None, None])
    ]
    return [*rows, rows[0], {"card_id": "bare"}, {}]


def _build_csv_lines() -> list[str]:
    timestamp = '"04/03/2025, 08:00:00"'
    header = "timestamp,name,id,collector_number,set,rarity,usd"
    valid_line = f"{timestamp},Red Bolt,c1,007,s1,common,1.5"
    quoted_names = [
        '"{}"'.format(name.replace('"', '""')) for name in NAMES if name is not None
    ]
    return [
        *[
            header,
            header,
            f"{header} ",
            "",
            ",,,,,,",
            valid_line,
            valid_line,
            valid_line[:12],
            valid_line * 2,
        ],
        *[
            f"{valid_line},x",
            f"{valid_line}\n",
            valid_line.rpartition(",")[0],
            valid_line.replace("Red", 'R"d'),
        ],
        *[
            valid_line.replace("Red Bolt", name)
            for name in ('"a"b', '""""', '"a,"",b"', " padded ")
        ],
        *[f"{timestamp},{name},c{i},,s1,,2" for i, name in enumerate(quoted_names)],
        *[
            f'{timestamp},x,new{i},1,s1,rare,"{usd or ""}"'
            for i, usd in enumerate(PRICE_TEXTS)
        ],
        *[
            f'"{invalid_timestamp}",x,c1,1,s1,rare,1'
            for invalid_timestamp in BAD_STAMPS
        ],
        *[
            '"09/03/2025, 02:30:00",x,c1,1,s1,rare,9',
            '"01/01/2025, 00:00:00",x,,1,s1,rare,1',
        ],
        '"02/01/2025, 00:00:00",x,c1,1,s1,rare,1',
    ]


def _build_card_list_rows(rng: random.Random) -> list[dict]:
    one_microsecond = timedelta(microseconds=1)
    return [
        {
            "entry_id": entry_id,
            "list_id": entry_id % 4,
            "card_id": rng.choice(
                [None, "unknown", "gap", "c1", *[f"c{rng.randrange(24)}"] * 4]
            ),
            "typed_name": rng.choice([*NAMES, "Red Blot", "cafe", " \t"]),
            "quantity": rng.choice([None, -2, 0, 1, 1, 3, 2**31 - 1]),
            "added_at": (
                make_timestamp(rng.randrange(-9, 50), rng.choice([0, 8, 23]))
                - entry_id % 2 * one_microsecond
                if entry_id % 11
                else None
            ),
        }
        for entry_id in range(300)
    ]
