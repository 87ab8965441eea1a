"""A table merged from change sets, against the same sums made in Python."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from streamtally.streaming.merged_table import MergedTable
from streamtally.streaming.sinks import versions_of
from streamtally.streaming.workspace import RunDirs


def test_changes_are_folded_and_retries_replace_theirs(spark):
    path = RunDirs.create(spark, "merged").out("table")
    table = MergedTable(path, "word string, cnt bigint", lambda rows: rows.groupBy("word").agg(F.sum("cnt").alias("cnt")), fold_every=3)
    assert table.read(spark).collect() == []
    rng, expected = random.Random(2), [Counter()]
    for n in range(8):
        changes = {word: rng.randint(1, 9) for word in rng.sample("abcdef", 3)}
        rows = spark.createDataFrame(list(changes.items()), table.schema)
        if n in (2, 4):  # a first attempt that wrote other rows, at a change set that is folded and at one that is not
            table.merge(spark.createDataFrame([("a", 1000)], table.schema), f"q-{n}")
        table.merge(rows, f"q-{n}")
        expected.append(expected[-1] + Counter(changes))
        assert dict(table.read(spark).collect()) == expected[-1]
        assert table.number_of(spark, f"q-{n}") == n
    assert [dict(table.read(spark, before=n).collect()) for n in range(9)] == expected
    assert [number for number, _ in versions_of(spark, f"{path}/whole")] == [2, 5]
