"""Recovered paragraph digests against set differences, for small, large and repeated changes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from frostline.llm import paragraph_sketch


def digests(text):
    return set(paragraph_sketch.paragraph_digests([text]).digests.astype("int64").tolist())


def test_versions_name_the_paragraphs_they_remove_and_add(spark):
    draw, rows = random.Random(5), [(0, None, "Only here."), (1, "Gone.", None), (2, None, ""), (3, "Same.\nSame.\nSame.", "Same.\nSame.")]
    for i in range(4, 1500):
        lines = [f"Line {draw.randrange(400)}." for _ in range(draw.choice([1, 5, 90]))]
        edited = [x for x in lines if draw.random() > 0.1] + [f"New {j}." for j in range(draw.choice([0, 1, 60]))]
        rows.append((i, "\n".join(lines), "\n".join(edited)))
    frame = spark.createDataFrame(rows, "id int, old string, new string")
    found = frame.select("id", paragraph_sketch.fingerprint_versions(F.col("old"), F.col("new"), F.col("old")).alias("f"))
    got = {r.id: r.f for r in found.collect()}
    for i, old, new in rows:
        before, after = digests(old), digests(new)
        assert (set(got[i].removed[0]), set(got[i].added[0])) == (before - after, after - before)
        assert len(got[i].removed[0]) == len(before - after) and got[i].removed[1] == got[i].added[1] == []
        assert got[i].likeness[1] == 1
