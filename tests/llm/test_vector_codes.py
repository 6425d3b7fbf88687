"""Vector codes against plain integers and a search over all entries."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from lineworks.llm.vector_codes import nearest, tree, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, part int"


def brute_force(rows: list[tuple]) -> set[tuple]:
    """Codes, errors and codebooks of one pass after another over plain lists of Python integers."""
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[0])
    step = len(kept[0][1]) // 8 if kept else 0
    parts = [[v[p * step : (p + 1) * step] for _, v, _ in kept] for p in range(8)]
    books = [part[:16] for part in parts]

    def assigned(part: list, book: list) -> list[tuple[int, int]]:
        return [min((sum((a - b) ** 2 for a, b in zip(x, entry)), e) for e, entry in enumerate(book)) for x in part]

    for _ in range(6):
        for p, part in enumerate(parts):
            of = defaultdict(list)
            for x, (_, e) in zip(part, assigned(part, books[p])):
                of[e].append(x)
            books[p] = [[sum(c) // len(c) for c in zip(*of[e])] if e in of else entry for e, entry in enumerate(books[p])]
    found = [assigned(part, book) for part, book in zip(parts, books)]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    errors = [sum(f[i][0] for f in found) for i in range(len(kept))]
    by_label = defaultdict(int)
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    return {(r[0], "".join(f"{f[i][1]:02x}" for f in found), errors[i], by_label[r[2]], digest) for i, r in enumerate(kept)}


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Clustered vectors with exact copies, ties, nulls and non-finite numbers."""
    pick = random.Random(3)
    centres = [[pick.gauss(0, 0.3) for _ in range(16)] for _ in range(9)]
    made = [[c + pick.gauss(0, 0.05) for c in pick.choice(centres)] for _ in range(300)]
    made += [made[5]] * 40 + [[0.25, -0.25] * 8] * 3 + [[0.0] * 16, None, [], [None] + [0.1] * 15, [math.nan] * 16, [math.inf] + [0.0] * 15]
    made = [None if v is None else [x if x is None else float(np.float32(x)) for x in v] for v in made]
    return [(7 * i % 1009, v, [None, 1, 2][i % 3], "c", 1) for i, v in enumerate(made)]


def test_codes_equal_a_search_over_all_entries(spark, vectors):
    result = vector_codes(spark.createDataFrame(vectors, SCHEMA).repartition(5))
    assert result.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in result.collect()} == brute_force(vectors)


@pytest.mark.parametrize("some", [[], slice(0, 1), slice(0, 7)])
def test_few_vectors(spark, vectors, some):
    rows = vectors[some] if some else []
    assert {tuple(r) for r in vector_codes(spark.createDataFrame(rows, SCHEMA)).collect()} == brute_force(rows)


def test_tree_gives_the_lowest_of_equally_near_entries():
    pick = np.random.default_rng(1)
    for n, spread in [(1, 3), (4, 2), (5, 1), (60, 3), (256, 40), (300, 10_000)]:
        entries, queries = pick.integers(-spread, spread + 1, (n, 3)), pick.integers(-spread, spread + 1, (500, 3))
        index, error = nearest(queries, entries, tree(entries))
        distances = np.square(queries[:, None] - entries[None]).sum(axis=2)
        assert (index == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def test_vectors_too_large_or_of_mixed_length_are_errors(spark):
    for bad in ([1e9] * 16, [0.5] * 8):
        with pytest.raises(Exception, match="vector"):
            vector_codes(spark.createDataFrame([(1, [0.5] * 16, 1, "", 0), (2, bad, 1, "", 0)], SCHEMA)).collect()
