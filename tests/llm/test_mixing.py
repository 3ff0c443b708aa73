"""Tests for source mixing against hand-computed targets and systematic sampling invariants."""

import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    make_documents,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm import mixing, queries


def corpus(spark, sizes_by_source):
    rows = [
        (source, size)
        for source, doc_sizes in sizes_by_source.items()
        for size in doc_sizes
    ]
    rows = [
        (doc_id, "w " * size, None, source, None)
        for doc_id, (source, size) in enumerate(rows)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def assert_near_targets(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        sampling_rate = rows[0].target / rows[0].source_size
        assert rows[0].source_size == sum(row.size for row in rows)
        assert all(
            abs(x.copies - sampling_rate) < 1 and x.taken == x.copies * x.size
            for x in rows
        )
        assert abs(sum(row.copies for row in rows) - sampling_rate * len(rows)) < 1
        target_error = abs(sum(row.taken for row in rows) - rows[0].target)
        assert target_error <= max(row.size for row in rows)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Sources sort as B, a, c, é, null, with weights 1, 2, 3, 1, 2. Source c is capped first, then null.
    sizes = {"a": [100] * 4, "B": [100] * 3, "c": [10], "é": [60, 60], None: [70]}
    plan_rows = mixing.plan_mix(corpus(spark, sizes), (1, 2, 3)).collect()
    targets = {row.source: row.target for row in plan_rows}
    assert targets == pytest.approx({"B": 165, "a": 330, "c": 30, "é": 165, None: 210})
    assert_near_targets(plan_rows)


def test_skewed_source_meets_target_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(0)
    sizes = {
        "hot": rng.choices(range(200), k=3000),
        "b": rng.choices(range(200), k=900),
    }
    plan_dfs = [
        mixing.plan_mix(
            corpus(spark, sizes).repartition(num_partitions), (1,), seed=seed
        )
        for num_partitions, seed in ((1, 0), (5, 0), (5, 1))
    ]
    baseline, repartitioned, reseeded = (
        sorted(plan_df.collect()) for plan_df in plan_dfs
    )
    assert baseline == repartitioned != reseeded
    assert_near_targets(baseline)


def test_sample_corpus_meets_targets(spark, sample_dir):
    plan_rows = queries.source_mix(spark, sample_dir).collect()
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan_rows))
    assert_near_targets(plan_rows)


def test_apply_mix_emits_rows_according_to_named_weights(spark):
    docs_df = corpus(spark, {"a": [5] * 8, "unnamed": [5] * 4, None: [5] * 4})
    mixed_df = mixing.apply_mix(docs_df, mixing.plan_mix(docs_df, {"a": 1, None: 3}))
    assert mixed_df.columns == docs_df.columns
    assert Counter(values(mixed_df, "source")) == {"a": 4, None: 12}


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 10**6]
    docs_df = make_documents(spark, texts, [None, None, 2, 3, 4, 5, 6, 7, 7, 8])
    docs_df = docs_df.union(make_documents(spark, [""], [9], source="wordless"))
    docs_df = with_conflicting_columns(docs_df, "size", "lot", "copies", "key", "slice")
    plan_df = mixing.plan_mix(docs_df, (1,), budget=2)
    expected_sizes = [0, 0, 0, 1, 2, 4, 7, 5, 5, 10**6, 0]
    actual = [row[1:] for row in values(plan_df, "doc_id", "size", "taken")]
    assert actual == [(size, 2 * size) for size in expected_sizes]
    assert Counter(values(mixing.apply_mix(docs_df, plan_df), "text")) == Counter(
        texts * 2
    )
    assert mixing.plan_mix(docs_df.limit(0), (1,)).collect() == []
