"""Queries that decode record bytes, against Python's own UTF-8 decoding with replacement."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from streamtally.plans import topics
from tests.compare import duck


def jvm_tokens(value: str) -> list[str]:
    body = re.sub(r"[ \t\n\x0b\x0c\r]+\Z", "", value)
    if body == "" and value != "":
        return []
    return re.split(r"[ \t\n\x0b\x0c\r]+", body)


def decode(raw):
    return None if raw is None else bytes(raw).decode("utf-8", errors="replace")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def records(request, data_dir):
    path = str(data_dir / request.param)
    rows = duck(path).sql(
        'SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value, batch_id '
        "FROM topic_records"
    ).fetchall()
    return path, rows


def test_record_decode(spark, records):
    path, rows = records
    expected = Counter((t, p, o, decode(k), decode(v)) for t, p, o, k, v, _ in rows)
    got = Counter(tuple(r) for r in topics.record_decode(spark, path).collect())
    assert got == expected


def test_topic_word_count(spark, records):
    path, rows = records
    expected = Counter()
    for t, _, _, _, v, b in rows:
        if t == "text-feed" and v is not None:
            for w in jvm_tokens(decode(v)):
                expected[(b, w)] += 1
    got = {(r["batch_id"], r["word"]): r["cnt"] for r in topics.topic_word_count(spark, path).collect()}
    assert got == dict(expected)


def test_topic_values(spark, records):
    path, rows = records
    expected = Counter((t, p, o, decode(v)) for t, p, o, _, v, _ in rows if t == "text-feed")
    got = Counter(tuple(r) for r in topics.topic_values(spark, path).collect())
    assert got == expected


def test_record_values_keep_equal_payloads(spark, records):
    path, rows = records
    expected = Counter(decode(v) for t, _, _, _, v, _ in rows if t == "text-feed")
    got = Counter(r["value"] for r in topics.record_values(spark, path).collect())
    assert got == expected


def event_of(value: str) -> tuple[str, int] | None:
    """Word and epoch second of a well-formed line, with its time read at UTC+8."""
    fields = value.rstrip(",").split(",")
    if len(fields) < 2 or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", fields[1]):
        return None
    try:
        local = datetime.strptime(fields[1], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return fields[0], int(local.replace(tzinfo=timezone(timedelta(hours=8))).timestamp())
