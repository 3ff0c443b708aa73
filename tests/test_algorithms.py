"""Compare the distributed algorithms with plain Python references on small, skewed inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tests.support import values, view
from tillhouse import schemas
from tillhouse.operators import baskets, graphs, keywords, sessions, visits
from tillhouse.operators.neighbours import nearest_neighbours
from tillhouse.operators.timeline import Timeline
from tillhouse.sources.files import materialize

EDGE_SCHEMA = "source long, target long, weight long"


@pytest.fixture
def dice():
    return random.Random(11)


@pytest.mark.usefixtures("as_if_large")
def test_sliced_timeline_matches_per_key_scan(spark, dice):
    keys = [dice.choice(["hot", "hot", None, str(seq)]) for seq in range(300)]
    rows = [
        (key, dice.randint(-3, 3), seq, dice.choice([1, 5, None]))
        for seq, key in enumerate(keys)
    ]
    timeline = Timeline(["key"], ["ts", "seq"])
    df = spark.createDataFrame(rows, "key string, ts long, seq long, amount long")
    result_df = timeline.earlier(df, spent=(F.sum, F.col("amount")))
    result_df = timeline.later(result_df, next=(F.min, F.struct("ts", "seq")))

    expected = []
    for key, ts, seq, _ in rows:
        preceding_amounts = [
            r[3] for r in rows if r[0] == key and r[1:3] < (ts, seq) and r[3]
        ]
        following = [r[1:3] for r in rows if r[0] == key and r[1:3] > (ts, seq)]
        expected.append(
            (
                seq,
                sum(preceding_amounts) or None,
                min(following)[1] if following else None,
            )
        )
    assert values(result_df, "seq", "spent", "next.seq") == expected


def test_hot_key_is_split_evenly_with_identical_timestamps(spark):
    is_hot = F.col("id") % 3 == 0
    df = spark.range(1_200_000).select(
        F.when(is_hot, -1).otherwise(F.col("id")).alias("key"),
        F.lit(0).alias("ts"),
        "id",
    )
    slices = Timeline(["key"], ["ts", "id"]).slices(df)
    sizes = values(df.where("key = -1").groupBy(slices).count(), "count")
    assert len(sizes) >= 8 and max(sizes) < 80_000


def test_segmentation_uses_forward_maximum_matching(spark, dice):
    def generate_random_text(alphabet, max_length):
        return "".join(dice.choices(alphabet, k=dice.randint(0, max_length)))

    words = {generate_random_text("中国人𠀀", 5) for _ in range(40)} | {
        "ab",
        " 中国",
        "中a",
    }
    texts = {
        generate_random_text("中国人𠀀中国人𠀀我aB1 -", 30) for _ in range(200)
    } | {"中国人" * 2_000}

    def segment(text):
        for run in regex.findall(
            r"\p{Han}+|[[\p{L}\p{N}]--\p{Han}]+", text.lower(), regex.V1
        ):
            while run and regex.match(r"\p{Han}", run):
                token = max(
                    (w for w in words if w and run.startswith(w)),
                    key=len,
                    default=run[0],
                )
                yield token
                run = run[len(token) :]
            if run:
                yield run

    result_df = keywords.segment_text(
        spark.createDataFrame(
            [(text,) for text in [*texts, *texts, None]], "text string"
        ),
        "text",
        spark.createDataFrame([(word,) for word in [*words, *words]], schemas.WORD),
    )
    assert values(result_df) == sorted(
        (text, list(segment(text))) for text in texts if any(segment(text))
    )


def test_segments_million_character_text_without_truncation(spark):
    texts_df = spark.range(1).select(
        F.repeat(F.lit("我是中国人"), 200_000).alias("text")
    )
    dictionary_df = spark.createDataFrame(
        [("中国",), ("中国人",), ("国人",)], schemas.WORD
    )
    assert (
        keywords.segment_text(texts_df, "text", dictionary_df).first().words
        == ["我", "是", "中国人"] * 200_000
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("places", [3, 6, 100])
def test_long_and_short_paths_are_ranked_consistently(spark, dice, places):
    paths = (
        ["abababab"] * 5 + ["a"] * 6 + ["ab"] * 4 + ["ba"] * 2 + ["abc" * 30, "aabbaa"]
    )
    paths += ["abc" * 29 + "b", "cba" * 9]
    events = [
        view(
            100 * session_id + step,
            step,
            mid=str(session_id),
            after="a" if step else None,
            page_id=page,
        )
        for session_id, path in enumerate(paths)
        for step, page in enumerate(path)
    ]
    views_df = visits.page_views(spark.createDataFrame(events, schemas.PAGE_EVENT))
    counts = Counter(">".join(page for page, _ in groupby(path)) for path in paths)
    ranked = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:places]
    result_df = sessions.top_paths(views_df, places, long_characters=6)
    assert values(result_df) == [
        (n + 1, path, count, count) for n, (path, count) in enumerate(ranked)
    ]


@pytest.fixture
def shopping(spark, dice):
    orders = [{1, *dice.sample(range(2, 25), dice.randint(0, 4))} for _ in range(60)]
    orders += [set(dice.sample(range(1, 25), size)) for size in (8, 9, 10, 11, 12, 12)]
    rows = [(order_id, sku) for order_id, skus in enumerate(orders) for sku in skus]
    rows += [*rows[:9], (None, 1), (1, None)]
    order_lines_df = spark.createDataFrame(rows, "order_id long, sku_id long")
    return orders, baskets.get_basket_items(order_lines_df)


@pytest.mark.parametrize("chunk_skus", [3, 128])
def test_frequent_pairs_are_exact_for_any_chunk_size(shopping, chunk_skus):
    orders, items_df = shopping
    counts = Counter(pair for skus in orders for pair in combinations(sorted(skus), 2))
    pairs_df = baskets.find_frequent_pairs(
        items_df, baskets.generate_pair_occurrences(items_df, 3, chunk_skus), 3
    )
    expected = sorted((*pair, count) for pair, count in counts.items() if count >= 3)
    assert values(pairs_df, "sku_a", "sku_b", "pair_ct") == expected


def test_large_basket_avoids_quadratic_pair_generation(spark):
    size = 20_000
    skus_df = spark.range(size).select(F.col("id").alias("sku_id"))
    order_ids = F.array(
        F.lit(-1), *[F.floor(F.col("sku_id") / 2) + i * size for i in (0, 1)]
    )
    items_df = baskets.get_basket_items(
        skus_df.withColumn("order_id", F.explode(order_ids))
    )
    assert baskets.generate_pair_occurrences(items_df, 3).count() == 3 * size // 2


@pytest.mark.parametrize("chunk_skus", [3, 128])
def test_frequent_itemsets_of_any_size_are_exact(shopping, chunk_skus):
    orders, items_df = shopping
    counts = Counter(
        itemset
        for skus in orders
        for size in range(2, len(skus) + 1)
        for itemset in combinations(sorted(skus), size)
    )
    frequent = {itemset: count for itemset, count in counts.items() if count >= 3}
    expected = [
        (list(itemset), count, not any(set(itemset) < set(other) for other in frequent))
        for itemset, count in sorted(frequent.items())
    ]
    assert max(map(len, frequent)) >= 4
    assert values(baskets.find_frequent_itemsets(items_df, 3, chunk_skus)) == expected


@pytest.mark.parametrize("task_edges", [0, 100, 1_000])
def test_connected_components_handles_long_chains_and_stars(spark, task_edges):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1_000, leaf) for leaf in range(1_001, 1_300)]
    edges = [*chain, *star, *star, (-5, -6), (9_999, 9_999)]
    edges_df = spark.createDataFrame(edges, "source long, target long")
    nodes_by_component = defaultdict(list)
    for node, component in values(graphs.connected_components(edges_df, task_edges)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-6, -5],
        list(range(401)),
        list(range(1_000, 1_300)),
    ]


@pytest.mark.parametrize("groups", [[], [[1, 2, 3, 4, 5], [8, 9]]])
def test_connected_components_does_not_collect_graph_into_one_task(spark, groups):
    edges = [(7, 7), *[edge for group in groups for edge in zip(group, group[1:])]]
    labels_df = graphs.connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == groups
    assert "MapInArrow" not in labels_df._jdf.queryExecution().executedPlan().toString()


def test_pagerank_matches_power_iteration(spark, dice):
    num_nodes = 30
    targets = [dice.choice([0, dice.randrange(25)]) for _ in range(150)]
    weights = Counter((dice.randrange(20), target) for target in targets)
    edges = [(*pair, weight) for pair, weight in weights.items()]
    edges += [(node, None, 1) for node in range(num_nodes)]
    adjacency = np.zeros((num_nodes, num_nodes))
    for pair, weight in weights.items():
        adjacency[pair] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(20):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    actual = values(graphs.pagerank(spark.createDataFrame(edges, EDGE_SCHEMA)))
    np.testing.assert_allclose(actual, list(enumerate(scores)), rtol=1e-10)


def test_communities_are_not_merged_by_a_hub(spark):
    groups = [range(start, start + 8) for start in (10, 20, 30)]
    edges = [(a, b, 2) for group in groups for a, b in combinations(group, 2)]
    edges += [(99, node, 3) for group in groups for node in group]
    community_by_node = dict(
        values(graphs.detect_communities(spark.createDataFrame(edges, EDGE_SCHEMA)))
    )
    assert [{community_by_node[node] for node in group} for group in groups] == [
        {10},
        {20},
        {30},
    ]


def test_blocked_nearest_neighbour_search_has_high_recall(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16)).repeat(50, axis=0)
    points = centres + rng.normal(size=(2_000, 16)) / 4
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "id long, vector array<double>"
    )
    actual = values(
        nearest_neighbours(vectors_df, 5, block_rows=200), "id", "neighbour"
    )

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    exact_neighbours = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:6]
    assert len(actual) == exact_neighbours.size
    assert (
        np.mean([neighbour in exact_neighbours[point] for point, neighbour in actual])
        > 0.95
    )


def test_nn_descent_recovers_neighbours_missed_by_small_blocks(spark):
    points = np.random.default_rng(4).normal(size=(3_000, 16))
    vectors_df = spark.createDataFrame(
        enumerate(points.tolist()), "id long, vector array<double>"
    )
    actual = values(
        nearest_neighbours(materialize(vectors_df), 5, block_rows=32), "id", "neighbour"
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    exact_neighbours = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:6]
    assert (
        np.mean([neighbour in exact_neighbours[point] for point, neighbour in actual])
        > 0.95
    )
