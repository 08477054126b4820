import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA, create_df, random_text
from tillhouse.llm.sharding import shard_by_bytes


def in_order(sharded_df) -> list:
    """Collect rows sorted by shard and slot, asserting that each shard's slots are consecutive from zero."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    for _, shard_rows in groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    return rows


def bytes_per_shard(rows) -> list[int]:
    return [
        sum(row.size for row in shard_rows)
        for _, shard_rows in groupby(rows, lambda row: row.shard)
    ]


@pytest.mark.parametrize("shards", [1, 2, 7])
def test_shards_are_contiguous_and_byte_balanced_with_clustered_keys(spark, shards):
    rng = random.Random(0)
    ids = [
        *range(-700, 700),
        *(10**15 + 3 * step for step in range(600)),
        -(2**63),
        2**63 - 1,
    ]
    rows = in_order(
        shard_by_bytes(
            create_df(spark, [(n, "é" * rng.randint(0, 60)) for n in ids]), shards
        )
    )
    assert [row.doc_id for row in rows] == sorted(ids)
    assert all(row.size == len(row.text.encode()) + 16 for row in rows)
    shard_sizes = bytes_per_shard(rows)
    assert shard_sizes == [pytest.approx(sum(shard_sizes) / shards, rel=0.01)] * shards


def test_splits_skewed_key_across_shards(spark):
    docs = create_df(
        spark, [(n, "one text" if n % 10 else random_text(n, 2)) for n in range(2000)]
    )
    shard_sizes = bytes_per_shard(
        in_order(shard_by_bytes(docs, 5, key=F.xxhash64("text")))
    )
    assert shard_sizes == [pytest.approx(sum(shard_sizes) / 5, rel=0.01)] * 5


def test_handles_null_empty_long_and_duplicate_rows(spark):
    input_rows = [
        (1, None),
        (2, ""),
        (3, "x" * 2_000_000),
        *[(4, "again")] * 3,
        (None, "no id"),
    ]
    rows = in_order(shard_by_bytes(create_df(spark, input_rows), 40))
    assert [(row.doc_id, row.text) for row in rows] == input_rows
    assert [row.size for row in rows] == [16, 16, 2_000_016, 21, 21, 21, 21]
    assert len({row.shard for row in rows if row.doc_id == 4}) == 1
    assert all(0 <= row.shard < 40 for row in rows)


def test_shuffles_once_and_writes_sorted_shards(spark, tmp_path):
    create_df(spark, [(n, random_text(n, 5)) for n in range(300)]).write.parquet(
        str(tmp_path / "docs")
    )
    sharded_df = shard_by_bytes(spark.read.parquet(str(tmp_path / "docs")), 4)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    sharded_df.write.partitionBy("shard").parquet(str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert Counter(file.parent.name for file in files) == {
        f"shard={n}": 1 for n in range(4)
    }
    assert [
        row.doc_id for file in files for row in spark.read.parquet(str(file)).collect()
    ] == list(range(300))


def test_colliding_columns_are_preserved_or_overwritten(spark):
    docs = create_df(
        spark,
        [(1, "a", "old", "mine", "too")],
        f"{DOCS_SCHEMA}, SHARD string, part string, position string",
    )
    assert shard_by_bytes(docs, 1).first().asDict() == {
        "doc_id": 1,
        "text": "a",
        "shard": 0,
        "part": "mine",
        "position": "too",
        "size": 17,
        "slot": 0,
    }


def test_empty_input_returns_empty_result_and_zero_shards_raises(spark):
    assert shard_by_bytes(create_df(spark, []), 40).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        shard_by_bytes(create_df(spark, []), 0)
