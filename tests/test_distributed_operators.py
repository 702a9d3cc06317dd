"""Compare skew-handling operators with plain Python references, with group splitting forced on."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators import ordered
from starmart.operators.balances import (
    ENTRY_SCHEMA,
    OPENING_POSITION,
    split_into_periods,
)
from starmart.operators.graphs import connected_components, resolve_paths
from starmart.operators.itemsets import Baskets
from starmart.operators.matching import one_edit_links
from starmart.operators.quantiles import exact_quantiles
from tests.frames import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def make_skewed_rows(count=600):
    """Return (group, position, value) rows, with half on one hot key and many on the null key."""
    rng = random.Random(1)
    return [
        (
            rng.choice([5, 5, 5, None, rng.randrange(40), rng.randrange(3)]),
            position,
            rng.randrange(30),
        )
        for position in range(count)
    ]


def group_rows(rows):
    groups = defaultdict(list)
    for group, *rest in rows:
        groups[group].append(rest)
    return groups


def find_connected_components(edges):
    """Return (node, smallest id in its component) for each node connected to another node."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_spread_across_slices():
    sliced_df, num_slices = ordered.partition_into_slices(
        create_df("g int, place int, v int", make_skewed_rows()), ["g", "place"]
    )
    assert num_slices == 8
    assert sliced_df.groupBy(ordered.SLICE).count().agg(F.max("count")).first()[0] < 150


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("partition_by", [["g"], []])
def test_sliced_window_matches_sequential_reference(partition_by):
    rows = make_skewed_rows()
    result_df = ordered.sliced_window(
        create_df("g int, place int, v int", rows),
        partition_by,
        ["place"],
        number=ordered.row_number(),
        so_far=ordered.running_sum("v"),
        overall=ordered.group_sum("v"),
        before=ordered.lag("v"),
        after=ordered.lead("v"),
    )
    expected = []
    for members in group_rows(
        (g if partition_by else 0, *rest) for g, *rest in rows
    ).values():
        positions, values = zip(*members)
        row_numbers = range(1, len(values) + 1)
        totals = [sum(values)] * len(values)
        expected += zip(
            positions,
            row_numbers,
            accumulate(values),
            totals,
            (None, *values),
            (*values[1:], None),
        )
    assert collect_sorted_rows(result_df.drop("g", "v")) == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
def test_exact_quantiles_match_numpy():
    rows = make_skewed_rows()
    values_df = create_df(
        "g int, place int, v int", [*rows, (5, -1, None), (99, -1, None)]
    )
    actual = {
        g: rest
        for g, *rest in exact_quantiles(
            values_df, ["g"], "v", a=0, b=0.5, c=0.9, d=1
        ).collect()
    }
    expected = {
        group: pytest.approx(
            [len(members), *np.quantile([v for _, v in members], [0, 0.5, 0.9, 1])]
        )
        for group, members in group_rows(rows).items()
    }
    assert actual == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("limit", [0.5, 49.5, 2000])
def test_balance_periods_match_sequential_reference(limit):
    rng = random.Random(2)
    entries = [(5, OPENING_POSITION, OPENING_POSITION, 0.25, 3, 10)]
    for group, position, value in make_skewed_rows():
        amount = rng.choices([value, 0, 1e15], [70, 30, 0.3])[0]
        entries.append((group or 0, position, 2**62 + position, float(amount), 1, 0))
    expected = []
    for key, members in group_rows(entries).items():
        balance = count = closed_periods = 0
        for position, entry_id, amount, entry_count, prior_periods in members:
            balance = balance + amount
            count = count + entry_count
            closed_periods = closed_periods + prior_periods
            if balance >= limit:
                expected.append(
                    (key, position, entry_id, balance, count, closed_periods + 1, True)
                )
                balance = 0
                count = 0
                closed_periods = closed_periods + 1
        if count:
            expected.append(
                (key, position, entry_id, balance, count, closed_periods, False)
            )
    periods = collect_sorted_rows(
        split_into_periods(create_df(ENTRY_SCHEMA, entries), limit)
    )
    last_period_by_key = {period[0]: period for period in periods}
    assert [p for p in periods if p[-1] or p == last_period_by_key[p[0]]] == sorted(
        expected
    )


def test_resolve_paths_handles_long_chains_and_cycles():
    rng = random.Random(3)
    ids = rng.sample(range(1000, 9000), 400)
    links = {node: rng.randrange(120) for node in range(100)}
    links |= dict(zip(ids[:150], ids[1:151]))
    links |= dict(zip(ids[200:], [*ids[201:], ids[270]]))
    links |= {-1: ids[200], 500: 500}

    def resolve(node):
        path = [node]
        while path[-1] in links and links[path[-1]] not in path:
            path.append(links[path[-1]])
        has_cycle = path[-1] in links
        root = min(path[path.index(links[path[-1]]) :]) if has_cycle else path[-1]
        return node, root, path.index(root), has_cycle

    actual = collect_sorted_rows(
        resolve_paths(create_df("node long, next long", links.items()))
    )
    assert actual == sorted(map(resolve, {*links, *links.values()}))


def test_connected_components_handles_chain_hub_and_random_edges():
    rng = random.Random(4)
    chain = rng.sample(range(-500, 0), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((2**63 - 1, 1000 + n) for n in range(50)),
        (777, 777),
    ]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(60)]
    assert collect_sorted_rows(
        connected_components(create_df("a long, b long", edges))
    ) == find_connected_components(edges)


def test_one_edit_links_yield_same_components_as_all_pairs_comparison():
    def get_deletion_variants(text):
        return [text[:n] + text[n + 1 :] for n in range(len(text))]

    def is_within_one_edit(left, right):
        is_substitution = any(
            a == b
            for a, b in zip(get_deletion_variants(left), get_deletion_variants(right))
        )
        return (
            is_substitution
            or left in get_deletion_variants(right)
            or right in get_deletion_variants(left)
        )

    rng = random.Random(5)
    rows = [
        (n, n % 12, "".join(rng.choices("a:é🌿", k=rng.randint(1, 6))))
        for n in range(300)
    ]
    rows += [
        (300, 0, "ab" * 1000),
        (301, 0, "ab" * 999 + "b"),
        (302, 0, "ab" * 999 + "xx"),
    ]
    pairs = {
        (b[0], a[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and is_within_one_edit(a[2], b[2])
    }
    links = collect_sorted_rows(
        one_edit_links(
            create_df("id long, block int, s string", rows), "id", "s", ["block"]
        )
    )
    assert {(src, dst) for src, dst in links if src != dst} <= pairs
    assert find_connected_components(links) == find_connected_components(pairs)


@pytest.mark.parametrize(("ordinary_size", "max_size"), [(100, 5), (4, 3)])
def test_frequent_itemsets_match_brute_force(ordinary_size, max_size):
    rng = random.Random(6)
    basket_items = [
        sorted(rng.sample(range(18), size))
        for size in [1, 2, 3, 4] * 6 + [7, 9, 9, 12, 18]
    ]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ]
    items_df = create_df(
        "basket int, item long", [*rows, *rows[:9], (None, 1), (1, None)]
    )
    baskets = Baskets(items_df, ["basket"], "item", ordinary_size)
    assert baskets.count == len(basket_items)
    for size, itemsets_df in baskets.frequent_sets(min_support=3, max_size=max_size):
        counts = Counter(
            subset for items in basket_items for subset in combinations(items, size)
        )
        assert collect_sorted_rows(itemsets_df) == sorted(
            (*subset, n) for subset, n in counts.items() if n >= 3
        )


def test_oversized_baskets_count_toward_support_without_pair_explosion(spark):
    oversized_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    items_df = oversized_df.union(
        create_df("basket long, item long", [(2, 10), (2, 20)])
    )
    ((_, pairs_df),) = Baskets(items_df, ["basket"], "item").frequent_sets(
        min_support=3, max_size=2
    )
    assert collect_sorted_rows(pairs_df) == [(10, 20, 3)]
