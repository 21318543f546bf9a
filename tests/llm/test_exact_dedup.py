import hashlib
from collections import defaultdict
from contextlib import closing

import pytest

from dialcast.llm.exact_dedup import DigestIndex
from dialcast.session import scratch_dir
from tests.llm.corpus import ODD_TEXTS, documents


@pytest.fixture()
def index(spark):
    path = scratch_dir(spark, "test-index")
    return DigestIndex(spark, path.rsplit("/", 1)[1].replace("-", "_"), path, buckets=4)


def test_every_group_keeps_its_largest_id(spark, index):
    texts = ODD_TEXTS + ["copy"] * 50 + ["copy "]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    expected = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }
    result = {r[0]: tuple(r[1:]) for r in index.add(documents(spark, texts)).collect()}
    assert result == expected


def test_later_batches_lose_to_the_index_and_are_appended(spark, index):
    index.add(documents(spark, ["a", "b"], [10, 11])).collect()
    second = {r.doc_id: (r.keep_id, r.kept) for r in index.add(documents(spark, ["b", "c", "c"], [20, 21, 22])).collect()}
    assert second == {20: (11, False), 21: (22, False), 22: (22, True)}
    assert index.entries().count() == 3
    again = {r.doc_id: (r.keep_id, r.kept) for r in index.add(documents(spark, ["b", "c", "c"], [20, 21, 22])).collect()}
    assert again == second and index.entries().count() == 3


def test_null_ids_repeated_rows_and_empty_batches(spark, index):
    rows = index.add(documents(spark, ["a", "a", "b", "c", "c"], [None, 4, None, 7, 7])).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.kept) for r in rows) == [
        ("4", "4", True),
        ("7", "7", True),
        ("7", "7", True),
        ("None", "4", False),
        ("None", "None", True),
    ]
    assert index.add(documents(spark, [])).collect() == []


def test_index_is_bucketed_and_read_without_a_shuffle(spark, index):
    index.add(documents(spark, ["a"])).collect()
    entries = index.entries()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = entries.join(entries.alias("other"), "digest")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan and "SortMergeJoin" in plan


@pytest.mark.parametrize("partitions", ["3", "9"])
def test_reopened_index_gives_the_same_answers(spark, partitions):
    path = scratch_dir(spark, "test-index")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    docs = documents(spark, [f"text {i % 300}" for i in range(500)])
    with closing(DigestIndex(spark, name, path)) as index:
        first = sorted(index.add(docs).collect())
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with closing(DigestIndex(spark, f"{name}_again", path)) as index:
            assert sorted(index.add(docs).collect()) == first and index.entries().count() == 300
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert not spark.catalog.tableExists(name) and not spark.catalog.tableExists(f"{name}_again")
