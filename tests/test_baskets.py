"""Tests for co-purchase counts against brute force, with and without oversized baskets."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import (
    measure_spark_metrics,
    connect_duckdb,
    make_df,
    make_line,
    rows,
    create_session,
)
from tillworks.operators import affinity, baskets
from tillworks.operators.affinity import association_rules
from tillworks.operators.joins import BROADCAST_LIMIT_SETTING
from tillworks.plans.products import frequent_product_sets
from tillworks.plans.sql import HAS_TICKET_KEY

MIN_SUPPORT = 4
SORT_ROWS_SETTING = "spark.shuffle.spill.numElementsForceSpillThreshold"


def random_lines() -> list[dict]:
    rng = random.Random(1)
    products = [None, "", "🍷", *(f"producto {i}" for i in range(40))]
    popularity = [1 / rank for rank in range(1, len(products) + 1)]
    basket_sizes = [rng.randint(1, 6) for _ in range(250)] + [
        7,
        8,
        12,
        14,
        15,
        18,
        20,
        60,
    ]
    lines = [
        make_line(ticket_id=ticket_id, producto=product)
        for ticket_id, size in enumerate(basket_sizes)
        for product in rng.choices(products, popularity, k=size)
    ]
    return lines + [make_line(ticket_id=None, producto=product) for product in products]


def brute_force_frequent_itemsets(basket_items, min_support: int) -> dict[tuple, int]:
    """Return the support of each frequent itemset of size two or more in (basket, product) pairs."""
    baskets_by_product = defaultdict(set)
    for basket_id, product in basket_items:
        if basket_id is not None and product is not None:
            baskets_by_product[product].add(basket_id)
    support_counts = {}

    def extend_prefix(prefix: tuple, candidates: list[tuple[str, set]]) -> None:
        candidates = [
            candidate for candidate in candidates if len(candidate[1]) >= min_support
        ]
        for index, (product, basket_ids) in enumerate(candidates):
            if prefix:
                support_counts[*prefix, product] = len(basket_ids)
            extend_prefix(
                (*prefix, product),
                [
                    (name, basket_ids & other_ids)
                    for name, other_ids in candidates[index + 1 :]
                ],
            )

    extend_prefix((), sorted(baskets_by_product.items()))
    return support_counts


@pytest.fixture(scope="module", params=[512, 6], ids=["ordinary", "oversized"])
def encoded(request, spark) -> baskets.Baskets:
    return baskets.encode_baskets(
        make_df(spark, random_lines()), MIN_SUPPORT, max_lines=request.param
    )


def decode_itemsets(encoded: baskets.Baskets, itemset_counts) -> dict[tuple, int]:
    product_names = dict(rows(encoded.products, "item", "producto"))
    decoded_counts = {
        tuple(sorted(product_names[item] for item in items)): count
        for items, count in itemset_counts
    }
    assert len(decoded_counts) == len(itemset_counts)
    return decoded_counts


def test_frequent_pairs_match_brute_force(encoded):
    products_by_basket = defaultdict(set)
    for row in random_lines():
        if row["ticket_id"] is not None and row["producto"] is not None:
            products_by_basket[row["ticket_id"]].add(row["producto"])
    expected_counts = Counter(
        pair
        for products in products_by_basket.values()
        for pair in combinations(sorted(products), 2)
    )

    assert (encoded.oversized is not None) == (encoded.max_lines < 60)
    assert encoded.count == len(products_by_basket)
    pair_counts = [((a, b), n) for a, b, n in rows(baskets.frequent_pairs(encoded))]
    assert decode_itemsets(encoded, pair_counts) == {
        pair: n for pair, n in expected_counts.items() if n >= MIN_SUPPORT
    }
    for product, support in rows(baskets.item_support(encoded), "producto", "support"):
        assert support == sum(
            product in products for products in products_by_basket.values()
        )


def test_frequent_itemsets_match_brute_force(encoded):
    basket_items = [(row["ticket_id"], row["producto"]) for row in random_lines()]
    expected = brute_force_frequent_itemsets(basket_items, MIN_SUPPORT)
    assert max(map(len, expected)) >= 4
    assert (
        decode_itemsets(encoded, rows(baskets.frequent_itemsets(encoded))) == expected
    )


def test_frequent_itemsets_match_brute_force_on_sample_data(spark, data_dir):
    basket_items = connect_duckdb(data_dir).sql(
        f"""SELECT dense_rank() OVER (ORDER BY tienda_id, ticket_id, timestamp), producto
            FROM bronze_ventas WHERE {HAS_TICKET_KEY} AND producto IS NOT NULL"""
    )
    basket_items = basket_items.fetchall()
    expected = brute_force_frequent_itemsets(
        basket_items, max(10, max(basket_items)[0] / 1000)
    )
    actual = rows(frequent_product_sets(spark, data_dir))
    assert sorted(actual) == sorted(
        (list(itemset), len(itemset), n) for itemset, n in expected.items()
    )


def test_association_rules_match_brute_force(spark):
    basket_items = {(row["ticket_id"], row["producto"]) for row in random_lines()}
    basket_items = [pair for pair in basket_items if None not in pair]
    support_counts = Counter((product,) for _, product in basket_items) + Counter(
        brute_force_frequent_itemsets(basket_items, MIN_SUPPORT)
    )
    num_baskets = len({basket_id for basket_id, _ in basket_items})
    expected = {}
    for itemset, support in support_counts.items():
        for consequent in itemset if len(itemset) > 1 else []:
            antecedent = tuple(item for item in itemset if item != consequent)
            if (confidence := support / support_counts[antecedent]) >= 0.5:
                lift = confidence * num_baskets / support_counts[(consequent,)]
                expected[antecedent, consequent] = [support, confidence, lift]

    rules = rows(
        association_rules(
            make_df(spark, random_lines()), MIN_SUPPORT, min_confidence=0.5
        )
    )
    assert len(rules) == len(expected) > 0
    for antecedent, consequent, *metrics in rules:
        assert metrics == pytest.approx(expected[tuple(antecedent), consequent])


def test_duplicate_lines_do_not_inflate_basket_size_or_pair_support(spark):
    lines = [make_line(producto=product) for product in ("Vino", "Pan", "Sal")] * 10
    lines += [make_line(ticket_id=2, producto=product) for product in ("Vino", "Pan")]
    encoded = baskets.encode_baskets(make_df(spark, lines), 2, max_lines=6)
    pair_counts = [((a, b), n) for a, b, n in rows(baskets.frequent_pairs(encoded))]
    assert (encoded.count, encoded.oversized) == (2, None)
    assert decode_itemsets(encoded, pair_counts) == {("Pan", "Vino"): 2}


def run_with_shuffle_limit(spark, operator) -> list[tuple]:
    """Run `operator` on 2,000 six-product baskets; assert it shuffles or writes under 3 rows per basket."""
    lines = [
        make_line(ticket_id=ticket_id, producto=name)
        for ticket_id in range(2000)
        for name in "abcdef"
    ]
    sales_df, result_rows = make_df(spark, lines), []
    assert (
        0
        < measure_spark_metrics(
            spark, lambda: result_rows.extend(rows(operator(sales_df)))
        )["moved"]
        < 3 * 2000
    )
    return sorted(result_rows)


def test_centrality_shuffles_baskets_not_lines(spark):
    actual = run_with_shuffle_limit(spark, affinity.product_centrality)
    assert actual == [(name, 5, pytest.approx(1 / 6)) for name in "abcdef"]


def test_affinity_groups_shuffle_baskets_not_lines(spark):
    actual = run_with_shuffle_limit(spark, affinity.product_affinity_groups)
    assert actual == [(name, "a", 6) for name in "abcdef"]


def test_frequent_itemsets_shuffle_baskets_not_lines(spark):
    actual = run_with_shuffle_limit(spark, affinity.frequent_product_sets)
    itemsets = (
        list(itemset)
        for size in range(2, 7)
        for itemset in combinations("abcdef", size)
    )
    assert actual == sorted((itemset, len(itemset), 2000) for itemset in itemsets)


def test_association_rules_shuffle_baskets_not_lines(spark):
    actual = run_with_shuffle_limit(spark, association_rules)
    assert [rule[2:] for rule in actual] == [(2000, 1.0, 1.0)] * (6 * 31)


def test_pair_affinity_shuffles_baskets_not_lines(spark):
    actual = run_with_shuffle_limit(spark, affinity.product_pair_affinity)
    assert actual == [
        (*pair, 2000, 1.0, 1.0, 1.0) for pair in combinations("abcdef", 2)
    ]


def test_only_rare_product_lines_are_shuffled_when_products_exceed_broadcast_limit(
    spark,
):
    session = create_session(spark, {BROADCAST_LIMIT_SETTING: "2048"})
    lines = [
        make_line(ticket_id=ticket_id, producto=name)
        for ticket_id in range(2000)
        for name in "abcdef"
    ]
    lines += [
        make_line(ticket_id=ticket_id, producto=f"r{ticket_id // 5}")
        for ticket_id in range(300)
    ]
    sales_df = make_df(session, lines)
    encoded_results = []
    metrics = measure_spark_metrics(
        session, lambda: encoded_results.append(baskets.encode_baskets(sales_df, 5))
    )
    assert 0 < metrics["moved"] < 3 * 2000
    pair_counts = [
        ((a, b), n) for a, b, n in rows(baskets.frequent_pairs(encoded_results[0]))
    ]
    rare_pair_counts = {(name, f"r{i}"): 5 for name in "abcdef" for i in range(60)}
    assert (
        decode_itemsets(encoded_results[0], pair_counts)
        == dict.fromkeys(combinations("abcdef", 2), 2000) | rare_pair_counts
    )


def run_without_spill(spark, operator, sort_rows: int) -> list[tuple]:
    """Run `operator` on 2,000 six-product baskets in one partition and assert it does not spill.

    `sort_rows` is the row threshold at which a sort is forced to spill.
    """
    lines = [
        make_line(ticket_id=ticket_id, producto=name)
        for ticket_id in range(2000)
        for name in "abcdef"
    ]
    sales_df = make_df(spark, lines).coalesce(1)
    result_rows = []
    spark_conf = spark.sparkContext._jsc.sc().conf()
    spark_conf.set(SORT_ROWS_SETTING, str(sort_rows))
    try:
        metrics = measure_spark_metrics(
            spark, lambda: result_rows.extend(rows(operator(sales_df)))
        )
    finally:
        spark_conf.remove(SORT_ROWS_SETTING)
    assert metrics["moved"] > 0 and metrics["spilled"] == 0
    return sorted(result_rows)


def test_frequent_itemsets_sort_baskets_not_lines(spark):
    actual = run_without_spill(spark, affinity.frequent_product_sets, sort_rows=3000)
    itemsets = (
        list(itemset)
        for size in range(2, 7)
        for itemset in combinations("abcdef", size)
    )
    assert actual == sorted((itemset, len(itemset), 2000) for itemset in itemsets)


def test_baskets_split_across_arrow_batches_and_partitions_are_merged(spark):
    session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    lines = random_lines() * 2
    random.Random(2).shuffle(lines)
    encoded = baskets.encode_baskets(make_df(session, lines).coalesce(3), MIN_SUPPORT)
    basket_items = [(row["ticket_id"], row["producto"]) for row in lines]
    expected = brute_force_frequent_itemsets(basket_items, MIN_SUPPORT)
    assert (
        decode_itemsets(encoded, rows(baskets.frequent_itemsets(encoded))) == expected
    )


def test_association_rules_scale_task_count_with_line_count(spark, monkeypatch):
    monkeypatch.setattr(baskets, "_LINES_PER_TASK", 300)
    actual = run_without_spill(spark, association_rules, sort_rows=100)
    assert [rule[2:] for rule in actual] == [(2000, 1.0, 1.0)] * (6 * 31)


def test_pair_affinity_does_not_shuffle_each_pair_once_per_aggregation_task(
    spark, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    product_names = [f"p{i}" for i in range(10, 50)]
    pairs = list(combinations(product_names, 2))
    num_baskets = 50 * num_cores
    monkeypatch.setattr(baskets, "_LINES_PER_TASK", 5 * len(product_names))
    lines = [
        make_line(ticket_id=ticket_id, producto=name)
        for ticket_id in range(num_baskets)
        for name in product_names
    ]
    sales_df, actual = make_df(spark, lines), []
    metrics = measure_spark_metrics(
        spark, lambda: actual.extend(rows(affinity.product_pair_affinity(sales_df)))
    )
    assert 0 < metrics["moved"] < 2 * num_cores * len(pairs)
    assert sorted(actual) == [(*pair, num_baskets, 1.0, 1.0, 1.0) for pair in pairs]


def test_pair_affinity_sorts_baskets_not_lines(spark):
    actual = run_without_spill(spark, affinity.product_pair_affinity, sort_rows=3000)
    assert actual == [
        (*pair, 2000, 1.0, 1.0, 1.0) for pair in combinations("abcdef", 2)
    ]
