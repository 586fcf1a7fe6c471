"""A small dataset of edge cases. All ids, names and malformed lines are synthetic."""

import json
import random
from datetime import datetime, timedelta

from footfall.schemas import COMPLIMENT_COLUMNS, SPLITS, VOTE_COLUMNS

USERS = ["hot", "Hot", "same", "é", "😀", "￮", "ghost", *(f"u{n}" for n in range(14))]
BUSINESSES = [
    "hub",
    "HUB",
    "same",
    "lost",
    "bare",
    "stale",
    *(f"b{n}" for n in range(12)),
]
TEXTS = ["", None, "NULL", ' "a", b\\ ', "x\r\ny\rz\n", "\t窓 😀"]
LAST_DATE = datetime(2020, 2, 29, 12)
LARGE_INT = 2**53 + 1


def build_tables() -> dict[str, list]:
    """Generate rows for every input table."""
    rng = random.Random(7)
    builders = (
        reviews,
        businesses,
        users,
        photos,
        feed_lines,
        visits,
        item_vectors,
        node_vectors,
        layer_weights,
        kg_facts,
        titles,
        ratings,
    )
    return {builder.__name__: builder(rng) for builder in builders}


def wide_id(number: int) -> int:
    """Map ``number`` to a signed id too large for a 32-bit integer or a double to hold exactly."""
    return (number - 5) * LARGE_INT


def _random_vector(rng, dim=16, zero_chance=0.08):
    if rng.random() < zero_chance:
        return [0.0] * dim
    return [rng.randint(-4, 4) / 8 for _ in range(dim)]


def reviews(rng):
    rows = []
    for n in range(1100):
        business = "hub" if rng.random() < 0.3 else rng.choice(BUSINESSES)
        days = rng.choice([0, 366, 4700, rng.randrange(900), rng.randrange(900)])
        date = LAST_DATE - timedelta(
            days=days + 400 * (business == "stale"), hours=rng.randrange(3)
        )
        user = "hot" if rng.random() < 0.45 else rng.choice([*USERS, None])
        stars = rng.choice([None, 1.0, 3.5, 4.0, 4.5, 5.0, 5.0])
        votes = [rng.choice([None, -1, 0, 1, 2, 3, LARGE_INT]) for _ in VOTE_COLUMNS]
        date = None if rng.random() < 0.03 else date
        row = (
            f"r{n * 37 % 1103}",
            user,
            business,
            stars,
            *votes,
            rng.choice(TEXTS),
            date,
        )
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    duplicate_row = (
        "flood",
        "u1",
        "hub",
        5.0,
        0,
        0,
        0,
        "again",
        LAST_DATE - timedelta(days=3),
    )
    rows += [duplicate_row] * 500
    rng.shuffle(rows)
    return rows


def businesses(rng):
    return [
        {
            "business_id": business,
            "name": rng.choice(TEXTS),
            "postal_code": rng.choice(["", "007", None]),
            "latitude": rng.choice([None, 0.0, 0.0, 10.5, -45.0, 90.0]),
            "longitude": rng.choice([None, 0.0, 0.1, 180.0, -120.25, 0.0]),
            "review_count": rng.choice([None, 3]),
            "is_open": rng.choice([0, 1, 2, None]),
            "attributes": rng.choice(
                [None, [], [("z", None), ("A", 'é "q"'), ("b", "")]]
            ),
            "categories": rng.choice([None, "", "Bars", "bars, Tea", " Tea,Bars, "]),
        }
        for business in BUSINESSES
        if business != "lost"
    ]


def users(rng):
    friends = [None, "", "None", "u1, u1, nobody, u2", "u3,u4, u5, ", ", ".join(USERS)]
    return [
        {
            "user_id": user,
            "friends": rng.choice(friends),
            "elite": rng.choice(["", None, "2010,2011"]),
            **{
                c: rng.choice([None, *range(30)])
                for c in (*VOTE_COLUMNS, *COMPLIMENT_COLUMNS)
            },
        }
        for user in [*USERS, "silent"]
        if user != "ghost"
    ]


def photos(rng):
    business_ids = [b for b in BUSINESSES if b != "bare"] + ["hub"] * 9 + [None, "u1"]
    return [
        (f"p{rng.randrange(12)}", business, rng.choice(TEXTS), None)
        for business in business_ids
    ]


def feed_lines(rng):
    def to_noisy_json(record):
        text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
        malformed = [
            text[:-3],
            text + text,
            text[:-1] + ",}",
            f"[{text}]",
            text.replace('"', "'"),
            "",
        ]
        return (
            rng.choice(malformed)
            if rng.random() < 0.2
            else rng.choice([text, f" {text}\t\r"])
        )

    lines = []
    for _ in range(60):
        review = {
            "review_id": rng.choice([f"r{rng.randrange(1200)}", "edited", 5]),
            "user_id": rng.choice([*USERS, 3]),
            "business_id": rng.choice([*BUSINESSES, None]),
            "stars": rng.choice([5, 4.5, "5", 1e22]),
            "useful": rng.choice([1, 1.0, 2**63, -(2**63), True]),
            "text": rng.choice(TEXTS),
            "date": rng.choice(
                ["2020-06-01 10:00:00", "2019-02-29 10:00:00", "2019-1-1 1:00:00"]
            ),
        }
        business = {
            "business_id": rng.choice([*BUSINESSES, "new", 1]),
            "is_open": rng.choice([1, 2**40, "1"]),
            "attributes": rng.choice(
                [{}, "no", {"b": {"z": 2.0, "a": [1]}, "a": None, "é": True}]
            ),
        }
        visit = rng.choice(
            ["1\t2\t3", " +1  -2 007\r", "1 2", "1 2 3 4", f"1 2 {2**63}", "١ 2 3", ""]
        )
        lines += [
            ("review", to_noisy_json(review)),
            ("business", to_noisy_json(business)),
            ("visit", visit),
        ]
        lines += [
            ("user", to_noisy_json({"user_id": rng.choice(["u", None])})),
            ("photo", "{}"),
            ("x", ""),
        ]
    line_numbers = rng.sample(range(len(lines)), len(lines))
    return [(wide_id(line_no), *line) for line_no, line in zip(line_numbers, lines)]


def visits(rng):
    rows = []
    for line_no in rng.sample(range(10**6), 2200):
        user = 3 if rng.random() < 0.5 else int(40 * rng.random() ** 2)
        item = 4 if rng.random() < 0.3 else (user % 3 * 15 + rng.randrange(18))
        split = SPLITS[user % 3] if user > 33 else rng.choices(SPLITS, [7, 1, 2])[0]
        rows.append(
            (
                line_no * 2**33,
                split,
                wide_id(user),
                wide_id(item),
                rng.choice([1, 1, 2, 50]),
            )
        )
    return rows


def item_vectors(rng):
    shared_vectors = [_random_vector(rng, zero_chance=0) for _ in range(4)]
    return [
        (
            wide_id(item),
            *(
                shared_vectors
                if item % 9 == 1
                else [_random_vector(rng) for _ in range(4)]
            ),
        )
        for item in range(52)
        if item % 13 != 7
    ]


def node_vectors(rng):
    node_counts = {"user": 44, "entity": 40, "relation": 4}
    shared_vector = _random_vector(rng, zero_chance=0)
    return [
        (wide_id(node), kind, shared_vector if node % 8 == 0 else _random_vector(rng))
        for kind, count in node_counts.items()
        for node in range(count)
        if node % 11 != 10
    ]


def layer_weights(rng):
    roles = ("user_self", "user_neighbor", "item_self", "item_neighbor")
    dense_layers = [
        "head_1",
        "head_2",
        *(f"{role}_{depth}" for role in roles for depth in (1, 2, 3)),
    ]
    sizes = {
        **dict.fromkeys(dense_layers, (256, 16)),
        "conv_kernel": (9, 1),
        "conv_position": (700, 1),
    }
    return [
        (name, *(_random_vector(rng, n, 0) for n in size))
        for name, size in sizes.items()
    ]


def kg_facts(rng):
    def make_fact():
        split = rng.choices(SPLITS, [8, 1, 1])[0]
        head = rng.randrange(38 if split == "train" else 43)
        tail = rng.choice([2, head, rng.randrange(38)])
        return wide_id(head), wide_id(rng.randrange(5)), wide_id(tail), split

    return [make_fact() for _ in range(500)] + [
        (wide_id(1), wide_id(1), wide_id(2), "train")
    ] * 300


def titles(rng):
    genres = [None, "", "Music", "music,Drama", " Drama", ",Comedy", "😀", "￮"]
    ids = [30913, 20261, *map(wide_id, range(30))]
    return [
        (
            title,
            rng.choice(TEXTS),
            rng.choice([None, "Music", "Film", ""]),
            rng.choice(genres),
            None,
        )
        for title in ids
    ]


def ratings(rng):
    def make_rating():
        user = int(25 * rng.random() ** 2)
        title = rng.choice(
            [30913, 30924, wide_id(3), *[wide_id(rng.randrange(33))] * 5]
        )
        value = None if user == 7 else rng.choice([None, -1.0, 2.0, 4.0, 5.0, 5.0])
        return (
            wide_id(user),
            title,
            value,
            rng.choice([None, -5, LARGE_INT, 86_400 * rng.randrange(50)]),
        )

    return [make_rating() for _ in range(600)]
