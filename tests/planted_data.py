"""A synthetic dataset with user-item community structure for models to learn.

Includes edge cases: duplicates, nulls, unknown ids, hot keys, missing vectors and 64-bit ids.
"""

import random

from footfall.schemas import SPLITS
from tests.awkward_data import wide_id
from tests.support import timestamp_at

USERS, ITEMS, NEIGHBOURHOODS = 160, 200, 10
ENTITIES, CLUSTERS = 240, 24


def tables() -> dict[str, list]:
    """Generate rows for the model training tables, keyed by table name."""
    rng = random.Random(11)
    centroids = [[rng.gauss(0, 0.5) for _ in range(16)] for _ in range(NEIGHBOURHOODS)]

    def sample_vector(index):
        return [
            round(64 * (x + rng.gauss(0, 0.2))) / 64
            for x in centroids[index % NEIGHBOURHOODS]
        ]

    return {
        "reviews": _generate_reviews(rng),
        "photos": [("p", f"n{item}") for item in range(1, ITEMS)],
        "users": [(f"n{user}",) for user in range(1, USERS)],
        "visits": _generate_visits(rng),
        "item_vectors": [
            (wide_id(n), *[sample_vector(n)] * 4) for n in range(ITEMS) if n % 50 != 49
        ],
        "node_vectors": [
            (wide_id(n), "user", sample_vector(n) if n else [0.0] * 16)
            for n in range(150)
        ],
        "kg_facts": _generate_facts(rng),
        "titles": [
            (wide_id(n), None, None, f"g{n % 5}, x" if n % 9 else None)
            for n in range(ITEMS)
        ],
        "ratings": _generate_ratings(rng),
    }


def _generate_pairs(rng, count):
    """Yield ``(user, item)`` pairs, mostly from the same neighbourhood. Item 7 is a hot key."""
    for user in rng.choices(range(USERS), k=count):
        nearby_item = rng.randrange(user % NEIGHBOURHOODS, ITEMS, NEIGHBOURHOODS)
        yield user, rng.choices([nearby_item, 7, rng.randrange(ITEMS)], [96, 3, 1])[0]


def _generate_reviews(rng):
    rows = [
        {
            "review_id": f"r{n}",
            "user_id": None if n % 101 == 0 else f"n{user}",
            "business_id": f"n{item}",
            "stars": rng.choice([None, 2.0, 4.0, 5.0]),
            "date": None if n % 103 == 0 else timestamp_at(n // 2),
        }
        for n, (user, item) in enumerate(_generate_pairs(rng, 6000))
    ]
    return rows + rows[::97]


def _generate_visits(rng):
    pairs = [*_generate_pairs(rng, 2400), *[(3, 13)] * 750]
    splits = rng.choices(SPLITS, [7, 1, 2], k=2400) + ["train"] * 750
    rows = [
        (s, wide_id(u), wide_id(i), rng.choice([1, 1, 3]))
        for s, (u, i) in zip(splits, pairs)
    ]
    rows += [
        (split, unknown_id, unknown_id, 1)
        for unknown_id, split in enumerate(SPLITS, start=1)
    ]
    return [(line_no, *row) for line_no, row in enumerate(rows)]


def _generate_facts(rng):
    rows = []
    for split in rng.choices(SPLITS, [87, 6, 7], k=3000):
        head = rng.randrange(ENTITIES)
        relation = rng.randrange(3)
        cluster = head % CLUSTERS // 4 * 4 + relation
        tail = rng.randrange(cluster, ENTITIES // 2, CLUSTERS)
        rows.append((wide_id(head), wide_id(relation), wide_id(tail), split))
    return [*rows, *rows[:20], (1, 1, 1, "test")]


def _generate_ratings(rng):
    rows = [
        (
            wide_id(user),
            wide_id(title),
            rng.choice([None, -1.0, 4.0, 5.0, 5.0]),
            n // 3 * 9000,
        )
        for n, (user, title) in enumerate(_generate_pairs(rng, 2500))
    ]
    return [*rows, rows[0], (1, wide_id(0), 5.0, None), (2, 77, 5.0, 5)]
