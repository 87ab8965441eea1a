"""The streaming jobs, run end to end over replayed tables, return what the reference SQL states."""

from __future__ import annotations

import pytest

from streamtally.plans import streams
from tests.compare import duck


@pytest.fixture(scope="module")
def odd(data_dir):
    path = str(data_dir / "odd")
    return path, duck(path)


def test_value_callback_sees_every_record_once(spark, odd):
    path, con = odd
    got = streams.topic_value_print_job(spark, path)
    expected = con.sql(
        'SELECT count(*) FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_records WHERE topic = \'text-feed\')'
    ).fetchall()[0][0]
    assert got.count() == expected
    assert got.select("topic", "partition", "offset").distinct().count() == expected
