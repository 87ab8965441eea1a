"""Mixes against a linear search over all flows, and their shares against the targets."""

from __future__ import annotations

import random
from itertools import product

from pyspark.sql import functions as F

from streamtally.llm import source_mix
from streamtally.llm.words import word_count
from tests.llm.rows import ODD_TEXTS


def _cost(words: int, used: int) -> int:
    return sum(max(used - n * words, 0) for n in (1, 2))


def _plain_best(patterns, targets):
    """Most words sent, then least cost, over all ways to split each pattern's use among its sources."""
    options = []
    for members, words in patterns:
        options.append([dict(zip(members, used)) for used in product(range(3 * words + 1), repeat=len(members)) if sum(used) <= 3 * words])
    best = None
    for choice in product(*options):
        got = {s: sum(c.get(s, 0) for c in choice) for s in targets}
        if all(got[s] <= targets[s] for s in targets):
            found = (-sum(got.values()), sum(_cost(w, sum(c.values())) for (_, w), c in zip(patterns, choice)))
            best = found if best is None else min(best, found)
    return best


def test_flows_are_the_cheapest_of_the_largest():
    rng = random.Random(3)
    for _ in range(60):
        patterns = [(sorted(rng.sample("abc", rng.choice([1, 1, 2]))), rng.randint(0, 2)) for _ in range(3)]
        targets = {s: rng.randint(0, 5) for s in "abc"}
        flow = source_mix.route(patterns, targets)
        sent = [sum(flow[i].values()) for i in range(3)]
        got = {s: sum(flow[i][s] for i in range(3)) for s in "abc"}
        assert all(got[s] <= targets[s] for s in "abc") and all(v >= 0 for f in flow.values() for v in f.values())
        assert (-sum(sent), sum(_cost(w, n) for (_, w), n in zip(patterns, sent))) == _plain_best(patterns, targets)


def _mixed(spark, rows, seed=0):
    docs = spark.createDataFrame([(i, text, sources, "x", 1) for i, (text, sources) in enumerate(rows)], "doc_id bigint, text string, held array<string>, members string, size int")
    weights = source_mix.cycled_weights(docs.select(F.explode("held").alias("source")))
    found = source_mix.mix(docs, F.col("held"), word_count("text"), weights, ["doc_id", "text"], {"doc_id": F.col("doc_id"), "members": F.col("members")}, seed)
    return {r.doc_id: r for r in found.collect()}


def test_sources_come_near_their_targets(spark):
    rng = random.Random(1)
    sizes = {"a": 900, "b": 60, "é": 300, None: 200}
    rows = [("w " * int(rng.paretovariate(1)), [source]) for source, n in sizes.items() for _ in range(n)]
    rows += [(text, ["a"]) for text in ODD_TEXTS]
    found = _mixed(spark, rows)
    assert len(found) == len(rows)
    total = sum(r.size for r in found.values())
    weights = {"a": 1, "b": 2, "é": 3, None: 1}
    held = {s: sum(r.size for r in found.values() if r.sources[0].source == s) for s in sizes}
    capped: set = set()
    while True:
        left = total - sum(3 * held[s] for s in capped)
        level = left / sum(w for s, w in weights.items() if s not in capped)
        above = {s for s, w in weights.items() if s not in capped and level * w > 3 * held[s]}
        if not above:
            break
        capped |= above
    for source in sizes:
        mine = [r for r in found.values() if r.sources[0].source == source]
        target = 3 * held[source] if source in capped else level * weights[source]
        assert abs(mine[0].sources[0].target - target) < 1e-6 * target and mine[0].sources[0].source_size == held[source]
        assert abs(sum(r.taken for r in mine) - target) <= 2
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in mine)
        assert max(r.taken // r.size for r in mine if r.size) - min(r.taken // r.size for r in mine if r.size) <= 1
    again = _mixed(spark, rows)
    assert {i: r.taken for i, r in again.items()} == {i: r.taken for i, r in found.items()}


def test_shared_documents_serve_the_source_in_need(spark):
    rows = [("w " * 10, ["a"])] * 40 + [("w " * 10, ["a", "b", "b"])] * 40 + [("w " * 10, ["b"])] * 4 + [("w", []), ("w", None)]
    found = _mixed(spark, rows)
    taken = [found[i].taken for i in range(len(rows))]
    # Of 840 words, a third goes to a, all of it fresh, and b repeats what it lacks.
    assert (sum(taken[:40]), sum(taken[40:84]), taken[84:]) == (280, 560, [0, 0])


def test_small_tables(spark):
    assert _mixed(spark, []) == {}
    assert [r.taken for r in _mixed(spark, [(None, [None]), ("", ["a"])]).values()] == [0, 0]
    assert [r.taken for r in _mixed(spark, [("one two", ["a"])]).values()] == [2]
