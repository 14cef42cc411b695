"""Small edge-case input tables: nulls, ties, duplicates, boundary values and malformed text.

All data is synthetic, and the malformed lines, cells and reports are intentional.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from moodtide import schemas
from moodtide.functions.metrics import METRIC_TYPES
from moodtide.options import DAY_MS, DEFAULT_STOP_MS, DEFAULT_WINDOW_MS, HOUR_MS
from moodtide.plans.saved import COLLECTION_END_MS, WEEKLY_RUN_TIMES_MS
from tests.support import START_MS, make_arrow_table, from_epoch_ms

_TEXT_FRAGMENTS = (
    "zunqor|#Zunqor|ZUNQÓR plus|zunqor plus max|minizunqor|zunqor10|zunqor_fans|brivalq|oxmerq|new|New York|so so|so"
    "|of the|the|a|über|Über|mañana|great|awful|wait...|http://x.example/a?id=7|good.morning|@ann|@Bób|@cy|x@ann|@@dee"
    "|#a#b|##tag|#|😀|\u212aelvin|İ|e\u0301|\n|\xa0|\t|,|!|24/7|it's|флири"
).split("|")
_NICKS = ["hot"] * 5 + ["ann", "Ann", "bób", "cy", "dee", "", " ", None]
_LANGUAGES = ["en"] * 14 + ["es", "es", "EN", "en ", "", None]
_SENTIMENTS = [-1, -1, -1, 0, 0, 1, 1, 1, 5, -5, None, None]
_TERMS = (
    "Zunqor|#zunqor| zunqor plus |Zunqór Plus Máx|zunqor10|zunqor_fans|brivalq|oxmerq|new|New York|so so|of the|a"
    "|über|24/7|silent|never ever said|!!!||zunqor.example|it's"
).split("|")
_QUERIES = [
    *_TERMS,
    None,
    ".",
    "+zunqor",
    "++a",
    "a|b",
    "^new",
    "\\bso\\b",
    "\x01zunqor\x1f",
    "Ê ü",
    "a\x0bb",
]


def build_tables() -> dict[str, list[tuple]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    posts = _posts(rng)
    return {
        "posts": posts,
        "terms": [(term,) for term in [*_TERMS, "Zunqor", None]],
        "term_results": _build_term_results(),
        "report_requests": _build_report_requests(rng),
        "reports": _build_reports(rng),
        "query_frequency": [
            ("zunqor", 3),
            ("", None),
            ("Zunqor", 2),
            ("unasked", None),
        ],
        "search_log": _build_search_log(rng, posts),
        "score_updates": _build_score_updates(rng, posts),
        "post_cells": _build_post_cells(rng),
        "post_lines": _build_post_lines(rng),
        "authors": [
            ("hot", 0.0),
            ("ann", 2.5),
            ("Ann", -1.0),
            ("bób", float("nan")),
            ("cy", float("inf")),
            ("", None),
        ],
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in schemas.SCHEMA_BY_TABLE.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _posts(rng: random.Random) -> list[tuple]:
    boundaries = [
        START_MS,
        DEFAULT_STOP_MS,
        COLLECTION_END_MS,
        *WEEKLY_RUN_TIMES_MS,
        START_MS + 2 * DAY_MS,
    ]
    edge_case_times = [
        None,
        0,
        -1,
        1_500_000_000,
        253_402_300_799_000,
        *(ms + delta for ms in boundaries for delta in (-1, 0, 1)),
    ]
    lags = [
        0,
        5,
        60_000,
        60_000,
        HOUR_MS,
        HOUR_MS + 1,
        -HOUR_MS,
        -HOUR_MS - 1,
        3 * DAY_MS,
    ]

    def random_timestamp() -> int:
        day = rng.choice([0, 0, 1, 2, 3, 7, 8, 9, 9, 9, 10, 17, 22, 23, 27])
        return (
            START_MS
            + day * DAY_MS
            + rng.randrange(14) * DEFAULT_WINDOW_MS
            + rng.choice([0, 0, 1, -1, 777])
        )

    def random_text() -> str | None:
        return (
            None
            if rng.random() < 0.03
            else " ".join(rng.choices(_TEXT_FRAGMENTS, k=rng.choice([0, 1, 3, 5, 9])))
        )

    rows = [("a zunqor, new", ms, 1, "en", "ann") for ms in edge_case_times]
    rows += [
        (
            random_text(),
            random_timestamp(),
            *map(rng.choice, (_SENTIMENTS, _LANGUAGES, _NICKS)),
        )
        for _ in range(1200)
    ]
    rows.append(
        ("filler " * 3000 + "x" * 5000 + " oxmerq", random_timestamp(), -1, "en", "dee")
    )
    rows += [
        ("@ann zunqor again", START_MS + 5, rng.choice([-1, 0, 1]), "en", "hot")
        for _ in range(600)
    ]
    ids = rng.sample(range(-5, 3 * len(rows)), len(rows))
    posts = _build_reposts()
    for post_id, row in zip(ids, rows):
        base_ms = (
            row[1]
            if row[1] and START_MS - 1 <= row[1] <= WEEKLY_RUN_TIMES_MS[-1] + 1
            else START_MS
        )
        posts.append((post_id, *row, base_ms + rng.choice(lags)))
    return sorted(posts, key=lambda row: row[-1])


def _build_reposts() -> list[tuple]:
    rng = random.Random(4)
    prefixes = [
        "",
        "",
        "RT @ann: ",
        "RT @Ann: ",
        "RT @b_7: RT @ann: ",
        "RT @ann: RT @é: ",
        "RT @: ",
        "RT @ann:",
    ]

    def make_repost(post_id: int) -> tuple:
        content = rng.choice(prefixes) + rng.choice(
            ["", " ", "hm", "Hm", "hm\n😀 RT @cy: ", f"m{post_id % 9}"]
        )
        ms = rng.choice([None, 0, *(START_MS + n * HOUR_MS // 2 for n in range(9))])
        nick = rng.choice(_NICKS)
        return (
            post_id,
            content,
            ms,
            rng.choice(_SENTIMENTS),
            rng.choice(["en", "en", "es"]),
            nick,
            START_MS,
        )

    return [make_repost(10**6 + n) for n in range(200)]


def _build_term_results() -> list[tuple]:
    window_ms = DEFAULT_WINDOW_MS
    spans = [
        (0, 4 * window_ms),
        (4 * window_ms + 1, DAY_MS),
        (DAY_MS + 6 * window_ms, 2 * DAY_MS),
        (window_ms, 2 * window_ms),
    ]
    spans += [
        (DAY_MS + 9 * window_ms, DAY_MS + 9 * window_ms),
        (DAY_MS + 40 * window_ms, DAY_MS + 41 * window_ms),
    ]
    scores = [
        ("zunqor", 4, 4.0, 0.75),
        ("new", 2, 0.0, 0.5),
        ("gone", 1, 2.5, 0.0),
        ("Zunqor", 1, 1.0, 1.0),
    ]
    rows = [
        (term, from_epoch_ms(START_MS + a), from_epoch_ms(START_MS + b, 999), *metrics)
        for a, b in spans
        for term, *metrics in scores
    ]
    return [*rows, rows[0], (*rows[0][:3], 9, 9.0, 0.1)]


def _build_report_requests(rng: random.Random) -> list[tuple]:
    ranges = [
        (None, None),
        (START_MS + 1, START_MS + 1),
        (START_MS + DAY_MS, START_MS),
        (START_MS + 777, START_MS + 9 * DAY_MS),
        (-5, 5),
    ]
    requests = [
        (
            rng.choice([None, "", "job"]),
            query,
            rng.choice([None, "en", "en", "es", ""]),
            *rng.choice(ranges),
        )
        + (
            rng.choice([None, None, 1, 1_000_003, DAY_MS, 0, -5]),
            None,
            rng.choice([None, None, 0, 2, 1]),
        )
        for query in [*_QUERIES, "[zunqor", "*a", "a\\", "@ann", "zunqor-7", "oxmerq$"]
        * 2
    ]
    requests += [
        (None,) * 8,
        (None,) * 8,
        (None, "zunqor", None, -(2**63), 2**63 - 1, DAY_MS, None, None),
    ]
    requests += [
        (None, "[", "es", start, 0, 0, None, 1)
        for start in (START_MS + DAY_MS, START_MS + 9 * DAY_MS)
    ]
    return [(request_id, *options) for request_id, options in enumerate(requests)]


def make_report_document(
    matches_by_window: dict[str, int], total: float | None = None
) -> str:
    """Return a JSON report with the given match count per window, where every match has positive sentiment."""

    def make_metrics(matches: float) -> dict[str, float]:
        return dict(zip(METRIC_TYPES, [1.0, matches, matches, 0, matches, 1.0, 0, 0.0]))

    global_metrics = make_metrics(
        float(sum(matches_by_window.values())) if total is None else total
    )
    document = {
        "global": global_metrics,
        "windows": {
            end: make_metrics(matches) for end, matches in matches_by_window.items()
        },
    }
    return json.dumps(document, separators=(",", ":"))


def _build_reports(rng: random.Random) -> list[tuple]:
    valid = make_report_document({"1000": 2, "-2000": 3})
    without_matches = make_report_document({})
    results = [
        *(
            valid,
            without_matches,
            f" {valid}\n",
            make_report_document({"5": 12_000_000}).replace("12000000.0", "1.2E7"),
        ),
        *(
            without_matches.replace(":{}}", ":}}"),
            make_report_document({}, 4.0).replace(":{}}", ":}}"),
        ),
        *(
            make_report_document({"1": 2}, 3.0),
            make_report_document({"1": 2}, 2.5),
            make_report_document({"x": 1}),
        ),
        *(
            make_report_document({"1.5": 1}),
            valid.replace('"-2000"', '"1000"'),
            valid.replace(":3,", ':"3",'),
        ),
        *(
            valid[:-1],
            valid[:90],
            valid + "}",
            valid + valid,
            f"[{valid}]",
            f"{valid}]",
            valid.replace('"', "'"),
        ),
        *(
            valid.replace('"polarity":1.0,', "", 1),
            valid.replace("1.0", "null"),
            valid.replace("global", "Global"),
        ),
        *(
            without_matches.replace(":{}}", suffix)
            for suffix in (":null}", ":[]}", ':{"1":5}}', ':{"1":null}}', ':""}')
        ),
        *("", "null", "{}", "5"),
    ]
    reports = [
        (
            rng.choice("jk"),
            rng.choice(["", "zunqor"]),
            from_epoch_ms(rng.choice([1, 2])),
            from_epoch_ms(rng.choice([3, 4])),
        )
        + (result, rng.choice(["brand", "Brand", "untagged"]))
        for result in results * 4
    ]
    return reports + reports[:9]


def _build_search_log(rng: random.Random, posts: list[tuple]) -> list[tuple]:
    post_times = [
        row[2] for row in posts if row[2] and START_MS <= row[2] <= COLLECTION_END_MS
    ]

    def random_search_time():
        ms = rng.choice(post_times) + rng.choice([0, -1, DAY_MS, DAY_MS - 1])
        return None if rng.random() < 0.05 else from_epoch_ms(ms, rng.choice([0, 999]))

    tags = [None, "untagged", "brand", "Brand"]
    searches = [
        (search_id, random_search_time(), rng.choice(_QUERIES), rng.choice(tags))
        for search_id in range(900)
    ]
    return searches + rng.choices(searches, k=100) + searches[:1] * 300


def _build_score_updates(rng: random.Random, posts: list[tuple]) -> list[tuple]:
    delays = [0, 9, 9, -9, HOUR_MS, -HOUR_MS, HOUR_MS + 1, -HOUR_MS - 1, 2 * DAY_MS]
    updates = [
        (row[0], rng.choice(_SENTIMENTS), row[-1] + rng.choice(delays))
        for row in rng.sample(posts, 600)
        for _ in range(rng.choice([1, 1, 2, 4]))
    ]
    updates += [
        (-99, 1, START_MS),
        (-99, 1, START_MS),
        (-98, None, START_MS),
        *updates[:40],
    ]
    return sorted(updates, key=lambda row: row[-1] + rng.choice([0, 0, 0, 9 * DAY_MS]))


def _build_post_cells(rng: random.Random) -> list[tuple]:
    texts = [
        b"en",
        b"en",
        "día 😀".encode(),
        b" zunqor ",
        b"",
        None,
        b"\xff\xfe",
        b"\xed\xa0\x80",
        b"\xc0\x80",
    ]
    values_by_qualifier = {
        "content": texts,
        "language": texts[:6],
        "nick": texts,
        "Content": texts,
        "post_timestamp": [
            *(n.to_bytes(8, "big", signed=True) for n in (START_MS, 0, -1, -(2**63))),
            None,
            b"\xff" * 9,
        ],
        "sentiment": [
            *(
                n.to_bytes(4, "big", signed=True)
                for n in (1, 0, -1, 2**31 - 1, -(2**31))
            ),
            None,
            b"",
        ],
    }
    cells = {}
    for post_id in range(-60, 160):
        for qualifier in rng.choices(
            list(values_by_qualifier), k=rng.choice([1, 2, 25])
        ):
            family = rng.choice(["primary"] * 8 + ["extra", "Primary"])
            cells[post_id, family, qualifier, START_MS + rng.randrange(50)] = (
                rng.choice(values_by_qualifier[qualifier])
            )
    rows = [(*key, value) for key, value in cells.items()]
    rows += rows[:200]
    return rng.sample(rows, len(rows))


def _build_post_lines(rng: random.Random) -> list[tuple]:
    def random_json_line() -> str:
        fields = {
            "post_id": rng.choice([*range(40), None, "7", 7.0, 2**63]),
            "content": rng.choice(
                ["día 😀", 'a "b"\n\\', "", "null", "plain", None, 5, {"a": 1}]
            ),
            "post_timestamp": rng.choice(
                [START_MS, START_MS, -1, 2**63 - 1, None, 1e3]
            ),
            "sentiment": rng.choice([1, 0, -1, -(2**31), None, 2**31, True]),
            "language": rng.choice(["en", "en", " EN", None, ["en"]]),
            "Nick": 5,
            "via": {"post_id": "x", "language": 3},
        }
        sampled_fields = rng.sample(list(fields.items()), rng.randint(3, len(fields)))
        return json.dumps(dict(sampled_fields), ensure_ascii=rng.random() < 0.5)

    valid = '{"post_id":1,"nick":"ann"}'
    edge_cases = [
        None,
        "",
        " ",
        "[]",
        "null",
        "5",
        "oops",
        "{}",
        valid[:-1],
        valid + "x",
        valid * 2,
    ]
    edge_cases += [
        f"{valid},{valid}",
        f"{valid}]",
        f"[{valid}]",
        valid.replace('"', "'"),
        f" {valid}\t",
    ]
    edge_cases += ['{"post_id":01}', '{"post_id":1,"nick":"a\tb"}']
    lines = [random_json_line() for _ in range(500)] + edge_cases
    return list(enumerate(rng.sample(lines, len(lines)) + lines[:30]))
