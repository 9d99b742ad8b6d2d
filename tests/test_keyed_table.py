"""Appended batches, compactions and stops in between, against sums kept by hand."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from basketcast.streaming import KeyedTable

STRUCT = StructType([StructField("item", LongType()), StructField("day", DateType()), StructField("n", LongType())])
DAYS = [dt.date(2014, 12, d) for d in (1, 2, 3)] + [None]


def batch(spark, number, days=DAYS):
    rows = [(i, d, number + i) for i in range(number, number + 4) for d in days]
    return spark.createDataFrame(rows, STRUCT), Counter({(i, d): n for i, d, n in rows})


def contents(table):
    rows = table.read().collect()
    assert len({(r.item, r.day) for r in rows}) == len(rows)
    return Counter({(r.item, r.day): r.n for r in rows})


def files(root):
    return {os.path.join(folder, f): os.path.getsize(os.path.join(folder, f))
            for folder, _, names in os.walk(root) for f in names}


@pytest.fixture(params=["day", None])
def table(request, spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), STRUCT, ["item", "day"], {"n": F.sum("n")}, request.param)


def test_batches_and_compactions_add_up(spark, table):
    want = Counter()
    assert contents(table) == want and not table.compact()
    for number in range(6):
        rows, counts = batch(spark, number, DAYS if number < 3 else DAYS[1:3])
        before = files(table.root)
        assert table.upsert(rows.union(rows), number)
        want += counts + counts
        assert before.items() <= files(table.root).items()
        assert not table.upsert(rows, number)
        assert contents(table) == want
        if number in (2, 4):
            assert table.compact() and not table.compact()
            assert contents(table) == want
            assert not table.upsert(rows, number)


def test_a_batch_writes_only_its_own_rows(spark, table):
    for number in range(3):
        table.upsert(batch(spark, 10 * number)[0], number)
    table.compact()
    before = set(files(table.root))
    table.upsert(batch(spark, 10, DAYS[:1])[0], 3)
    new = [f for f in set(files(table.root)) - before if f.endswith(".parquet")]
    assert spark.read.parquet(*new).count() == 4


def test_unfinished_work_does_not_count(spark, table):
    """Data files without their mark are what a stop leaves behind."""
    first, counts = batch(spark, 0)
    table.upsert(first, 0)
    second, more = batch(spark, 2)
    table._write(second, "data/version=0/rows=batch-1")
    table._write(second, "data/version=1/rows=merged")
    assert contents(table) == counts
    assert table.compact() and contents(table) == counts
    assert table.upsert(second, 1) and contents(table) == counts + more


def test_superseded_files_are_not_needed(spark, table):
    want = Counter()
    for number in range(4):
        rows, counts = batch(spark, number, DAYS if number < 2 else DAYS[:1])
        table.upsert(rows, number)
        want += counts
        table.compact()
    old = table.superseded()
    assert old
    used = {f.removeprefix("file://") for f in table.read().inputFiles()}
    assert not [f for f in used for folder in old if f.startswith(f"{folder}/")]
    assert contents(table) == want


def test_readers_keep_their_state(spark, table):
    rows, counts = batch(spark, 0)
    table.upsert(rows, 0)
    before = table.read()
    table.upsert(batch(spark, 1)[0], 1)
    table.compact()
    assert Counter({(r.item, r.day): r.n for r in before.collect()}) == counts


def test_grouped_batches_add_up_like_any_other(spark, table):
    want = Counter()
    for number in range(3):
        rows, counts = batch(spark, number)
        assert table.upsert(rows, number, unique=True) and not table.upsert(rows, number, unique=True)
        want += counts
        assert contents(table) == want
