"""Duplicates, leaks, archives and shards, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from streamtally.llm import components, decontamination, repeated_passages, sharding, simhash, warc_archive
from streamtally.llm.shared_storage import new_folder
from tests.llm.rows import ODD_TEXTS, documents

# --- SimHash groups ---


def _plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_version():
    for text in [*ODD_TEXTS, "One two THREE four five", "a b", "repeat " * 9]:
        assert simhash.fingerprint((text or "").encode()) == _plain_fingerprint(text)


def test_close_fingerprints_always_share_a_key():
    rng = random.Random(4)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        positions, keys = simhash.fuzzy_keys(np.array([a, b], dtype=np.uint64))
        assert set(keys[positions == 0]) & set(keys[positions == 1])


def _components(values: list[int]) -> list[int]:
    root = list(range(len(values)))
    for a, b in combinations(range(len(values)), 2):
        if (values[a] ^ values[b]).bit_count() <= 4 and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return root


def test_groups_equal_brute_force_even_with_crowded_keys(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    rng = random.Random(9)
    centre, values = rng.getrandbits(64), []
    for i in range(150):
        value = centre if i % 3 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randint(0, 5)):
            value ^= 1 << bit
        values.append(value)
    values = list(dict.fromkeys(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.close_links(spark.createDataFrame(list(enumerate(signed)), "id bigint, fingerprint bigint"))
    found = {r.node: r.component for r in components.smallest_reachable(links).collect()}
    assert [found.get(i, i) for i in range(len(values))] == _components(values)


def test_groups_of_odd_rows(spark):
    rows = documents(spark, [*ODD_TEXTS, "a b c d e f", "A b c d e  f"])
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows.unionByName(rows)).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[8] == found[9] == 8
    assert simhash.near_duplicate_groups(rows.limit(0)).count() == 0


# --- repeated passages ---


def _plainly_cut(texts: list[bytes], length: int) -> list[tuple[int, int, str]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    results = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        results.append((int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return results


def _quoting_texts() -> list[str]:
    rng = random.Random(5)
    fresh = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    long, short = fresh(900), fresh(330)
    texts = [fresh(rng.randint(0, 300)) + long[rng.randint(0, 200) : rng.randint(500, 900)] + fresh(200) for _ in range(25)]
    return [*texts, fresh(100) + short + fresh(100) + short, "ab" * 700, "ab" * 350 + "c", "z" * 1300, long, long, fresh(399)]


def test_removal_equals_brute_force(spark, monkeypatch):
    texts = [*(t for t in ODD_TEXTS if t is None or len(t) < 1000), *_quoting_texts()]
    want = _plainly_cut([(t or "").encode() for t in texts], repeated_passages.LENGTH)
    for together in (repeated_passages.SORTED_TOGETHER, 3):
        monkeypatch.setattr(repeated_passages, "SORTED_TOGETHER", together)
        rows = repeated_passages.remove_repeated(documents(spark, texts)).orderBy("doc_id").collect()
        assert [(r.n_removed, r.n_spans, r.kept_sha256) for r in rows] == want


def test_deep_shallow_order_equals_sorting():
    rng = random.Random(6)
    strings = [b"same" + bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 40))) for _ in range(300)]
    order = repeated_passages.deep_shallow_order(strings, 4)
    assert [strings[i] for i in order] == sorted(strings)


# --- benchmark leaks ---

ITEM = "Which of the seven rivers crosses the old border twice before noon? It is the river Ambolo near the northern gate."


def test_only_passages_with_question_and_answer_count(spark):
    question = ITEM.partition("?")[0]
    texts = [None, "", f"Before. {ITEM.upper()} After.", f"filler {question} and nothing else", "word " * 900 + ITEM.replace(",", ""), ITEM]
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, "too short"), (3, None), (4, "")], "item_id bigint, text string")
    found = decontamination.find_leaks(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(2, 1), (4, 1), (5, 1)]
    assert decontamination.find_leaks(documents(spark, texts), items.limit(0)).count() == 0


def test_short_items_must_occur_whole_and_in_order(spark):
    items = spark.createDataFrame([(1, "Blue whale songs?"), (2, "Who sang? Ana."), (3, "Ambolo"), (4, "...")], "item_id bigint, text string")
    texts = ["We heard blue whale songs, twice.", "songs of a blue whale", "who sang ana", "Ana sang. Who?", "the river AMBOLO", "blue whale", "..."]
    found = decontamination.find_leaks(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (2, 2), (4, 3)]


def test_items_without_spaces_between_words(spark):
    chinese, japanese, thai = "天空为什么是蓝色的？因为空气散射蓝光。", "富士山の高さは何メートルですか。三千七百七十六メートルです。", "ทำไมท้องฟ้าจึงเป็นสีฟ้าในตอนกลางวัน"
    items = spark.createDataFrame(list(enumerate([chinese, japanese, thai, "蓝色"])), "item_id bigint, text string")
    texts = [f"前文，{chinese}后文", f"前{japanese}後", f"ก่อน{thai}หลัง", "天空为什么是蓝色的？没有人知道。", "色蓝"]
    found = decontamination.find_leaks(documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (0, 3), (1, 1), (2, 2), (3, 3)]


def test_leaks_do_not_depend_on_other_items():
    question, answer = ITEM.split("? ")
    near, far = (f"{question}? {'filler ' * n}{answer}" for n in (10, 60))
    for others in ([], [(2, " ".join(f"w{i}" for i in range(500)))]):
        index = decontamination.ItemIndex([(1, ITEM), *others])
        for before in range(0, 200, 7):
            assert index.leaks("before " * before + near).keys() == {1}
            assert not index.leaks("before " * before + far)


def test_retrieval_equals_scoring_every_item():
    rng = random.Random(8)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 400}"
    items = [(i, " ".join(word() for _ in range(rng.randint(6, 40)))) for i in range(150)]
    index = decontamination.ItemIndex(items)
    for _ in range(200):
        words = set(rng.choice(items)[1].split()[: rng.randint(3, 40)]) | {word() for _ in range(30)}
        scores = Counter()
        for w in words & index.postings.keys():
            scores.update(dict(zip(index.postings[w].items, index.postings[w].parts)))
        assert {i for i, _ in index.above(words)} == {i for i, s in scores.items() if s >= 1 - 1e-9}


# --- archives ---


def test_archives_give_back_every_page(spark):
    html = ["", None, "short", "short", "long é" * 300, "long é" * 300, "long é" * 300, "\r\n\r\nWARC/1.1 " * 200, "x" * 200_000]
    rows = [(i, None if i == 2 else f"http://example.org/{i}", page) for i, page in enumerate(html)] + [(None, "u", "long é" * 300)]
    path = new_folder(spark, "archive-test")
    warc_archive.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    found = {r.page_id: r for r in warc_archive.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {4, 5} and found[4].refers_to == found[5].refers_to == 6
    for page_id, _, page in rows:
        content, record = (page or "").encode(), found[page_id]
        assert (record.payload_bytes, record.payload_digest) == (len(content), hashlib.sha1(content).hexdigest())
        assert record.payload == (content if record.record_type == "response" else b"")


def test_record_header():
    captured = "2024-05-06T07:08:09Z"
    fields, body = warc_archive.parse(warc_archive.record(7, "http://a.example/b c\r\nX: é", "00", 2, captured, b"ab"))
    assert body == b"ab" and fields["WARC-Date"] == captured and fields["WARC-Target-URI"] == "http://a.example/b%20c%0D%0AX:%20é"
    revisit, _ = warc_archive.parse(warc_archive.record(6, None, "00", 2, captured, refers_to=7))
    assert revisit["WARC-Refers-To"] == fields["WARC-Record-ID"] and revisit["WARC-Date"] == captured


def test_archives_of_no_pages(spark):
    path = new_folder(spark, "archive-test")
    warc_archive.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc_archive.read_archives(spark, path).count() == 0


# --- shards ---


def test_slots_are_gapless_and_growth_only_fills_the_new_shard(spark):
    tree = sharding.shard_tree(8)
    texts = [*ODD_TEXTS, *map(str, range(3000))]
    rows = sharding.assign(documents(spark, texts), tree, sharding.with_new_region(tree)).collect()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {8}
    assert all(len(s) > 0.75 * len(rows) / 8 for s in slots.values())


def test_weights_move_rows_only_towards_their_subtree(spark):
    tree = sharding.shard_tree(8)
    heavier = [sharding.Shard(s.number, s.region, s.rack, 3.0 if s.number == 5 else 1.0) for s in tree]
    ids = spark.range(4000).select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b"))
    moved = {(r.a, r.b) for r in ids.where("a <> b").collect()}
    assert moved and all(b >= 4 if a < 4 else b in (4, 5) if a > 5 else b == 5 for a, b in moved)
