"""The corpus pipeline, stage by stage. All texts are made up for the test."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES

COLUMNS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, component_id STRING"
NOTICE = "Printed by the made-up press of nowhere."


def test_stages(spark):
    rng = random.Random(8)

    def prose():
        return " ".join(f"word{rng.randrange(10**6)}" for _ in range(80))

    texts = {i: prose() for i in range(40)}
    texts[41] = texts[7]
    texts |= {i: texts[i] + "\n" + NOTICE for i in (1, 2, 3)}
    texts[4] += ' token = "f3ef4d6b2755a36d7d9c25bd72c4d5f6"'
    rows = [(i, t, "en", "a", len(t), "x") for i, t in texts.items()]
    rows += [(50, None, None, None, None, None), (51, "too short", "en", "a", 9, "x"), rows[5],
             (None, prose(), "en", None, 0, "x")]
    docs = spark.createDataFrame(rows, COLUMNS)
    stages, kept = dict(STAGES), {}
    for name in list(stages)[:-1]:
        docs = spark.createDataFrame(stages[name](spark, docs, "").collect(), docs.schema)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        kept[name] = docs.collect()
    ids = {name: sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in found) for name, found in kept.items()}
    assert ids["quality_rules"] == sorted([-1, *texts, 5])
    assert sum(NOTICE in r["text"] for r in kept["line_dedup"]) == 1
    assert ids["near_duplicates"] == [-1, *range(40)]
    final = {r["doc_id"]: r for r in kept["secret_scan"]}
    assert final[4]["text"].endswith(' [assign]"') and final[4]["n_chars"] == len(final[4]["text"])
    assert final[9]["text"] == texts[9]
    packed = stages["packing"](spark, docs, "").collect()
    assert {p["doc_id"] for p in packed} == {None, *range(40)}


def test_rows_that_share_an_id_are_judged_alone(spark):
    rng = random.Random(9)
    good = [" ".join(f"word{rng.randrange(10**6)}" for _ in range(80)) for _ in range(3)]
    rows = [(7, good[0]), (7, "bad"), (None, good[1]), (None, "poor"), (None, good[1]), (None, good[2]), (3, good[2])]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t), "x") for i, t in rows], COLUMNS)
    stages = dict(STAGES)
    passed = stages["quality_rules"](spark, docs, "")
    assert sorted(r["text"] for r in passed.collect()) == sorted(t for _, t in rows if len(t) > 9)
    left = stages["near_duplicates"](spark, passed, "")
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {(7, good[0]), (None, good[1]), (3, good[2])}
    assert left.count() == 3


def test_empty_documents(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in STAGES:
        assert stage(spark, docs, "").count() == 0
