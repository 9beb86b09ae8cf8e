"""Small test tables covering edge cases. All data, including the malformed lines, is synthetic.

One hot user accounts for a third of the views, whole weeks are empty, the first and last views have a null user,
and some timestamps fall in the daylight saving (DST) gap of the test session's time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from crowdgauge.functions.segments import AGE_BANDS

DST_GAP_START = datetime(2025, 3, 9, 2)

USERS = [*range(1, 400), -1, -(2**63), 2**63 - 1, 2**53 + 1, 2**53 + 2]
AGES = [
    *AGE_BANDS,
    "18-34",
    "18-34",
    None,
    "",
    " 18-34",
    "18–34",
    "a;b",
    "a,b",
    "a\nb",
    "all",
    "other",
]
GENDERS = ["M", "M", "M", "F", "F", "X", None, "", "m", "M ", "M\r", "all"]
EDGE_CASE_KEYS = [
    "007",
    "+7",
    "-0",
    "0" * 30 + "7",
    "",
    " 7",
    "7 ",
    "7\n",
    "7.0",
    "1e3",
    "٧",
    "+",
    '"7"',
    str(2**63),
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "time",
    "20250230 020000",
    "20250309 020060",
    "20250309 240000",
    "20250309 2000",
    "20250309 020000 ",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    ";",
    ";;;;",
    "1",
    "1;7",
    "1;7;;",
    "1;7;35-49;;",
    ";7;;;x",
    "1,7,65+,M",
    "1;;18-34;M",
    "1;;x",
]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    random = Random(7)
    sites = [*[f"site{i}" for i in range(36)], "", "Site1", "a/b=c", None]
    list_names = [
        "opt_out",
        "opt_out",
        "Opt_Out",
        "opt_out ",
        "",
        "ü/ber",
        "big",
        "big",
        "big",
        "big",
    ]
    return {
        "page_views": _generate_page_views(random),
        "view_messages": _generate_messages(
            random,
            ["site_views"] * 4 + ["app_views", "site_views_test"],
            _generate_view_payload,
        ),
        "id_messages": _generate_messages(
            random, ["site_view_ids"], lambda random, _: f"1;{_random_user_key(random)}"
        ),
        "segment_lines": _generate_segment_lines(random),
        "user_profiles": [
            (user_id, random.choice(AGES), random.choice(GENDERS))
            for user_id in [0, *USERS[100:], 5000]
        ],
        "audience_lists": [
            *[
                (_random_user_id(random), random.choice(list_names), date(2025, 1, 1))
                for _ in range(700)
            ],
            (None, "nobody", date(2025, 1, 1)),
            (9999, "stranger", date(2025, 1, 1)),
        ],
        "assets": [
            (i, sites[i % len(sites)], random.choice(["news", "News", None]))
            for i in range(-1, 75)
        ],
        "segment_rules": [
            *[
                (f"{age}/{gender}", age, gender)
                for age in (*AGE_BANDS, None, "")
                for gender in (*"MFX", "", None)
            ],
            ("male", None, "M"),
            ("Ünder 12", "0-11", None),
            ("", None, None),
        ],
        "events": [
            (
                random.choice([None, *[_random_timestamp(random, 30)] * 9]),
                _random_user_id(random),
            )
            for _ in range(300)
        ],
        "customer": [
            (
                user_id,
                random.choice([None, -3, -2, 0, 1, 2]),
                random.choice([None, "BUILDING", "building"]),
            )
            for user_id in range(300)
        ],
    }


def _random_user_id(random: Random) -> int | None:
    return random.choice([0, 0, 0, None, *random.choices(USERS, k=5)])


def _random_user_key(random: Random) -> str:
    return (
        random.choice(EDGE_CASE_KEYS)
        if random.random() < 0.1
        else str(_random_user_id(random))
    )


def _random_timestamp(random: Random, hours: int) -> datetime:
    return DST_GAP_START + timedelta(
        minutes=20 * random.randrange(3 * hours), microseconds=random.choice([0, -1])
    )


def _generate_page_views(random: Random) -> list[tuple]:
    views = []
    for _ in range(2500):
        user_id = _random_user_id(random)
        received = _random_timestamp(random, 4) + timedelta(
            days=random.choice([-36, -35, -28, -8, -7, -1, 0, 1, 6, 22, 23])
        )
        event_time = random.choice(
            [
                None,
                datetime(1969, 12, 31, 23),
                received + timedelta(hours=random.randint(-60, 30)),
            ]
        )
        asset_id = random.choice(
            [
                None,
                random.randrange(-1, 80),
                *[(user_id or 0) % 9 * 6 + random.randrange(4)] * 4,
            ]
        )
        views.append(
            (
                asset_id,
                user_id,
                random.choice(AGES),
                random.choice(GENDERS),
                event_time,
                received,
            )
        )
    boundary_views = [
        (1, None, "18-34", "M", None, DST_GAP_START + timedelta(days=days))
        for days in (-45, 33)
    ]
    return views + views[:100] + boundary_views


def _generate_view_payload(random: Random, received: datetime) -> str:
    event_time = received + timedelta(
        seconds=random.choice([0, 0, -5, -300, -600, -601, 60, 61, 10**8])
    )
    timestamp = (
        random.choice(EDGE_CASE_TIMESTAMPS)
        if random.random() < 0.1
        else f"{event_time:%Y%m%d %H%M%S}"
    )
    fields = [
        random.choice(["", "1", "01", "2"]),
        _random_user_key(random),
        random.choice(AGES),
        random.choice(GENDERS),
        timestamp,
    ]
    return ";".join(field or "" for field in fields) + random.choice(
        ["", "", ";", ";extra;;"]
    )


def _generate_messages(
    random: Random, topics: list[str], generate_payload
) -> list[tuple]:
    messages = []
    for offset in range(2000):
        seconds = random.choice(
            [
                random.randrange(-70, 20),
                random.randrange(400, 420),
                random.randrange(1900, 1910),
            ]
        )
        received = DST_GAP_START + timedelta(
            seconds=seconds, microseconds=random.choice([0, 1, 999_999])
        )
        payload = (
            random.choice(EDGE_CASE_PAYLOADS)
            if random.random() < 0.05
            else generate_payload(random, received)
        )
        messages.append(
            (random.choice(topics), offset % 4, offset, received, None, payload)
        )
    return messages


def _generate_segment_lines(random: Random) -> list[tuple]:
    lines = [
        ("broken.csv", date(2024, 12, 30), line)
        for line in ("", ",,,", "7,18-34,", "7;18-34;M")
    ]
    for _ in range(600):
        fields = [
            _random_user_key(random),
            random.choice(AGES) or "",
            random.choice(GENDERS) or "",
        ]
        week = random.randrange(3)
        lines.append(
            (
                f"{week}.csv",
                date(2025, 1, 6 + 7 * week),
                ",".join(fields) + random.choice(["", ",", ",x"]),
            )
        )
    return [
        *lines,
        ("0.csv", date(2025, 2, 3), "user,age,gender"),
        ("0.csv", date(2025, 1, 6), "0042,18-34,M"),
    ]
