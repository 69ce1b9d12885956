"""Tables that a stream changes in parts: by key buckets and by slots of time."""

from __future__ import annotations

import os
import random

from clickguard.operators.blocklist import upsert
from clickguard.sources.keyed import KeyedTable
from clickguard.sources.tables import BLOCK_LIST


def _files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_changes_touch_only_their_buckets(spark, tmp_path):
    rng, root, model = random.Random(3), str(tmp_path / "list"), {}
    table = KeyedTable(root, BLOCK_LIST, buckets=16)
    assert not table.exists(spark) and table.read(spark).count() == 0
    for step in range(6):
        rows = [(rng.choice(["null", "é", *(f"ip{k}" for k in range(40))]), rng.randrange(99)) for _ in range(1 + 8 * (step == 0))]
        found = spark.createDataFrame(rows, BLOCK_LIST)
        before = _files(f"{root}/rows")
        touched = table.change(found, lambda current: upsert(current, found))
        assert touched <= len(rows) and len(_files(f"{root}/rows") - before) == touched
        for ip, stamp in rows:
            model[ip] = max(stamp, model.get(ip, stamp))
        assert dict(table.read(spark).collect()) == model
        # Another reader sees the same, from the stored list of current files.
        assert dict(KeyedTable(root, BLOCK_LIST).read(spark).collect()) == model
    # Files of writes before the last two are gone.
    assert len(_files(f"{root}/rows")) <= 16 + 1
    table.change(table.read(spark), lambda current: current.where("false"))
    assert table.exists(spark) and table.read(spark).count() == 0
    table.replace(spark.createDataFrame([("z", None)], BLOCK_LIST))
    assert [tuple(r) for r in table.read(spark).collect()] == [("z", None)]


def test_a_failed_write_changes_nothing(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "list"), BLOCK_LIST)
    rows = spark.createDataFrame([("a", 1), ("b", 2)], BLOCK_LIST)
    table.replace(rows)
    try:
        table.change(rows, lambda current: current.selectExpr("ip", "raise_error('stop') AS block_date"))
    except Exception as error:
        assert "stop" in str(error)
    assert sorted(map(tuple, table.read(spark).collect())) == [("a", 1), ("b", 2)]
