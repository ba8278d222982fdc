"""Small input tables that are dense with edge cases.

All data is synthetic, including the deliberately corrupted JSON and bytes.
Timestamps fall on ten-minute intervals, or one microsecond off, to hit boundaries often.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random
from typing import Any

from tests.support import timestamp_at, messages, post, make_record

Row = dict[str, Any]

TEXT_FRAGMENTS = [
    *"#aa #aa #aa #bb #bb #cc #dd #ee #Aa #aa, #a # ## #aa#bb a#b (#cc) #日本 #😀 #😀😀 #～～".split(),
    *"@ann @ann @Ann: @bob @cy_1 @dee @a @ @@ x@y.example @bob@ann @é".split(),
    *"vaccine vaccine Vaccine! #VACCINE vaccines _vaccine".split(),
    *"évaccine 𝐀vaccine vaccine² vaccine😀".split(),
    *"penguin penguin PENGUIN, penguins pénguin c++ c+ a.b axb two words ÉTÉ".split(),
    *["#café", "#café", '#q"x', "#b\\s", "x\n#nl", "#t\tab", "#nb sp", "#z​w", ""],
    *["two words", "≠#sign", "#end\n"],
]
NAMES = ["ann", "Ann", "bob", "CY_1", "dee", "", None]
LANGUAGES = ["en"] * 6 + ["EN", "es", "und", None]
COORDINATES = [
    *[(None, None)] * 6,
    *[(-122.75, 36.8), (-121.75, 37.8), (-122.3, 37.0), (-122.3, None), (37.0, -122.3)],
    *[(180.0, 90.0), (-180.0, -90.0), (-0.0, 0.0), (200.0, 95.0)],
    *[(math.nan, 37.0), (math.inf, 0.0)],
]
INVALID_VALUES = [
    None,
    5,
    1.0,
    True,
    "text",
    ["#aa"],
    {},
    {"text": None},
    {"full_text": 7},
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"text": "#aa"}]',
    '"#aa"',
    "7",
    '{"text": "#aa"} x',
]
NON_OBJECT_PAYLOADS += [
    '{"text": "#aa"}{"text": "#bb"}',
    '{"text": "#aa"},1',
    "{'text': '#aa'}",
    '{"te',
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[Row]]:
    """Build all input tables from a seed."""
    rng = Random(seed)
    return {
        "posts": _posts(rng) + _make_truncated_posts(),
        "feed_messages": _make_feed_messages(rng) + _make_notices(),
        "envelope_records": _log(
            rng, ["hashtag", "mention", "other"], _random_envelope_record
        )
        + _make_retry_records(),
        "text_records": _log(rng, ["clean_text"], _random_text_record),
        "snapshot_records": _log(rng, ["board_0", "board_1"], _random_snapshot_record),
        "keyed_records": _log(rng, ["ranking_0", "ranking_1"], _random_keyed_record),
        "saved_totals": [
            {"token": token, "frequency": frequency}
            for token, frequency in {
                "#aa": 99,
                "#bb": 10,
                "@ann": 10**10 - 1,
                "#old": 1,
                "#cc": 0,
            }.items()
        ],
        "subscriptions": _make_subscriptions(rng),
        "campaign_posts": _make_campaign_posts(rng),
    }


def _text(rng: Random) -> str:
    return " ".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 3, 6, 9, 12])))


def _random_timestamp(rng: Random) -> datetime:
    day = rng.choice([0, 0, 1, 2, 4])
    minutes = rng.randrange(-60, 180, 10)
    return timestamp_at(
        days=day, minutes=minutes, microseconds=rng.choice([0, 0, 0, 0, 1, -1])
    )


def _posts(rng: Random) -> list[Row]:
    deliveries: dict[tuple, Row] = {}
    for _ in range(500):
        created_at = _random_timestamp(rng)
        lon, lat = rng.choice(COORDINATES)
        extended_tweets = [None, None, {"full_text": None}, {"full_text": _text(rng)}]
        retweeted_status = {
            "text": rng.choice([None, _text(rng)]),
            "extended_tweet": rng.choice(extended_tweets),
        }
        row = {
            "post_id": rng.choice([-1, rng.randrange(20), *rng.sample(range(300), 4)]),
            "ts": rng.choice([None, *[created_at] * 15]),
            "received_at": created_at
            + timedelta(minutes=rng.choice([-10, 0, 0, 10, 70, 1440])),
            "user_id": rng.choice([None, -(2**63), *range(30)]),
            "screen_name": rng.choice(NAMES),
            "lang": rng.choice(LANGUAGES),
            "lon": lon,
            "lat": lat,
            "text": rng.choice([None, *[_text(rng)] * 15]),
            "extended_tweet": rng.choice(extended_tweets),
            "retweeted_id": rng.choice([None, None, None, -1, rng.randrange(20)]),
            "retweeted_status": rng.choice([None, retweeted_status]),
        }
        deliveries[row["post_id"], row["received_at"]] = row
    rows = list(deliveries.values())
    return rows + rng.choices(rows, k=40)


def _make_truncated_posts() -> list[Row]:
    suffixes = ["#whole", "#wh", "#other", "#who…", ""]
    rows = [
        post(1000, "x #wh… #…"),
        post(1001, "@an…", retweeted_status={"text": "@ann"}),
    ]
    for i, suffix in enumerate(suffixes):
        full_text = f"x {suffix}".strip()
        rows.append(
            post(1010 + i, "x #wh… link", extended_tweet={"full_text": full_text})
        )
        rows.append(
            post(1020 + i, "RT @ann: x #wh…", retweeted_status={"text": full_text})
        )
    return rows


def _make_campaign_posts(rng: Random) -> list[Row]:
    slogans = [
        "go #aa #aa #bb",
        " go  #aa #aa http://x #bb https://y",
        "Go #aa #aa #bb",
        "no tag",
    ]
    rows = []
    for i in range(900):
        created_at = timestamp_at(
            minutes=5 * rng.randrange(-40, 40),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        columns = {
            "ts": rng.choice([None, *[created_at] * 20]),
            "received_at": timestamp_at(
                days=1, seconds=rng.randrange(10**6), microseconds=i
            ),
            "user_id": rng.choice([None, *range(9)]),
            "retweeted_id": rng.choice([1, *[None] * 12]),
        }
        rows.append(
            post(rng.randrange(2000), rng.choice([None, *slogans * 3]), **columns)
        )
    burst_posts = [
        post(-i, "#cc", user_id=i, ts=timestamp_at(seconds=i)) for i in range(1, 60)
    ]
    return rows + rng.choices(rows, k=40) + burst_posts


def _make_notices() -> list[Row]:
    payloads: list[Any] = [
        {"limit": {"track": track}} for track in (0, 7, 7, -1, 2**53, 1.0, "3")
    ]
    payloads += [
        {"limit": {"track": 2}, "text": ""},
        {"post_id": 1000, "text": "#both", "delete": {"post_id": 1001}},
        {
            "a/b~": {
                "": {"é.x": {"deep": [{"unseen": 1}], "no": False}},
                "A": {},
                "a": -1e-9,
            }
        },
    ]
    rows = messages(map(json.dumps, payloads), first_id=1000)
    return [
        row | {"received_at": timestamp_at(days=-1, minutes=40 * i + 30)}
        for i, row in enumerate(rows)
    ]


def _make_retry_records() -> list[Row]:
    timestamps = [
        timestamp_at(),
        timestamp_at(),
        timestamp_at(seconds=1),
        timestamp_at(seconds=2, microseconds=1),
        timestamp_at(seconds=1.5),
    ]
    return [
        make_record(
            "hashtag", offset_no, '{"text": "#again"}', partition_no=2, sent_at=sent_at
        )
        for offset_no, sent_at in enumerate(timestamps, 2**16 - 1)
    ]


def _random_payload(rng: Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(NON_OBJECT_PAYLOADS)
    if rng.random() < 0.1:
        delete_notice = json.dumps(
            {"delete": {"post_id": rng.choice([rng.randrange(400), "3", 4.0, None])}}
        )
        return delete_notice.replace("d", "\\u0064", rng.randrange(2))
    message = {
        "post_id": rng.randrange(400),
        "ts": rng.choice(
            ["2024-02-29T23:59:59Z", "2023-02-29T00:00:00Z", "2024-02-26 10:00:00"]
        ),
        "text": _text(rng),
        "lang": rng.choice(LANGUAGES),
        "user": {"id": 1, "screen_name": rng.choice([*NAMES, 5])},
        "lon": rng.choice([-122, 1e300, 0.1, "1.5"]),
        "lat": rng.uniform(-90, 90),
        "Text": "#other vaccine",
    }
    if rng.random() < 0.3:
        message["extended_tweet"] = {"full_text": _text(rng)}
    if rng.random() < 0.4:
        extended_fields = {
            "extended_tweet": rng.choice([None, {"full_text": _text(rng)}])
        }
        message["retweeted_status"] = {
            "text": _text(rng),
            **rng.choice([{}, extended_fields]),
        }
    if rng.random() < 0.5:
        message[rng.choice(list(message))] = rng.choice(INVALID_VALUES)
    if rng.random() < 0.2:
        del message[rng.choice(list(message))]
    return json.dumps(message, ensure_ascii=rng.random() < 0.5).replace(
        "#", "\\u0023", 1
    )


def _make_feed_messages(rng: Random) -> list[Row]:
    payloads = [_random_payload(rng) for _ in range(400)]
    payloads += rng.choices(payloads, k=60)
    return [
        {
            "message_id": message_id,
            "received_at": _random_timestamp(rng),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads, -5)
    ]


def _random_envelope_record(rng: Random) -> tuple[bytes | None, str]:
    text = rng.choice([*[_text(rng)] * 9, rng.choice(INVALID_VALUES)])
    return None, json.dumps({"text": text, "hop": 1}, ensure_ascii=rng.random() < 0.5)


def _random_text_record(rng: Random) -> tuple[bytes | None, str]:
    return None, json.dumps(_text(rng), ensure_ascii=rng.random() < 0.5)


def _random_snapshot_record(rng: Random) -> tuple[bytes | None, str]:
    tokens = rng.sample(
        ["#zz", "#aa", "#é", '#q"', "@zz", "@aa", "plain", "", "a.b"], rng.randrange(9)
    )
    entries = {token: rng.choice([-1, 0, 1, 2, 3, 2**62]) for token in tokens}
    if rng.random() < 0.15:
        entries["#odd"] = rng.choice([None, 1.0, "3", True, [1], {"a": 1}])
    return None, json.dumps(entries)


def _random_keyed_record(rng: Random) -> tuple[bytes | None, str]:
    key = rng.choice(
        [None, b"", b"#\xff", *[fragment.encode() for fragment in TEXT_FRAGMENTS[:24]]]
    )
    return key, rng.choice(
        [*"1 2 2 3 10 007 -1 +1 3.5 ٣".split(), " 1", "1\n", "9" * 18, "9" * 19]
    )


def _log(rng: Random, topics: list[str], record_factory: Any) -> list[Row]:
    rows = []
    for topic in topics:
        for partition_no, offset_no in enumerate([2**31 - 40, 0]):
            for _ in range(80):
                offset_no += rng.choice([*[1] * 20, 2, 2**17])
                key, text = record_factory(rng)
                malformed_values = [
                    text.encode() + b"\xff",
                    *[
                        payload and payload.encode() or None
                        for payload in NON_OBJECT_PAYLOADS
                    ],
                    b"",
                ]
                value = (
                    rng.choice(malformed_values)
                    if rng.random() < 0.1
                    else text.encode()
                )
                position = {
                    "topic": topic,
                    "partition_no": partition_no,
                    "offset_no": offset_no,
                }
                rows.append(
                    {
                        **position,
                        "sent_at": _random_timestamp(rng),
                        "record_key": key,
                        "record_value": value,
                    }
                )
    rng.shuffle(rows)
    return rows


def _make_subscriptions(rng: Random) -> list[Row]:
    keywords = [None, "", " ", "#", "++", "c++", "a.b", "two words"]
    keywords += ["été", "#AA", "@ann", "Vaccine", "vaccine"]
    bounding_boxes = [
        *[(None, None, None, None)] * 3,
        (-122.75, 36.8, -121.75, 37.8),
        (-121.75, 37.8, -122.75, 36.8),
        (-122.75, 36.8, None, 37.8),
        (-180.0, -90.0, math.nan, 90.0),
        (-math.inf, -math.inf, math.inf, math.inf),
        (0.0, 0.0, 0.0, 0.0),
    ]
    return [
        {
            "subscription_id": subscription_id,
            "keywords": rng.choice([None, [], *[rng.choices(keywords, k=3)] * 6]),
            "languages": rng.choice(
                [None, [], ["en"], ["en", "en", "es"], [None], ["es", None]]
            ),
            **dict(
                zip(
                    ["west", "south", "east", "north"],
                    rng.choice(bounding_boxes),
                    strict=True,
                )
            ),
        }
        for subscription_id in range(-3, 40)
    ]
