"""Common sets, sequences and subtotals against plain versions."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import patterns, trends
from cartwheel.plans import batch
from tests.oracle import sql_rows


def best(counts: Counter, k: int) -> list[tuple]:
    ranked = sorted(counts.items(), key=lambda x: (-x[1], len(x[0]), x[0]))[:k]
    return [(rank, list(items), n) for rank, (items, n) in enumerate(ranked, 1)]


def orders_of(seed: int, n: int, products: int, largest: int) -> list[tuple[int, int, int, int]]:
    """(order, customer, number, product), with repeated lines and some orders that are copies."""
    rnd, rows = random.Random(seed), []
    for order in range(n):
        rnd = random.Random(seed * 1000 + order % 17) if order % 3 == 0 else rnd
        items = [min(rnd.randint(1, products), rnd.randint(1, products)) for _ in range(rnd.randint(1, largest))]
        rows += [(order, order % 6, order // 6, item) for item in [*items, items[0]]]
    return rows


def lines(spark, rows):
    return spark.createDataFrame(
        [(order, customer, item) for order, customer, _, item in rows],
        "order_id bigint, customer_id bigint, product_id bigint")


@pytest.mark.parametrize("n, products, largest, k", [(60, 9, 7, 50), (40, 60, 8, 30), (6, 5, 3, 100), (30, 12, 9, 400)])
def test_baskets_are_the_best_of_all_sets(spark, n, products, largest, k):
    rows = orders_of(1, n, products, largest)
    baskets = defaultdict(set)
    for order, _, _, item in rows:
        if item != 2:  # not in the catalog
            baskets[order].add(item)
    counts = Counter(s for items in baskets.values() for size in range(3, len(items) + 1)
                     for s in combinations(sorted(items), size))
    catalog = spark.range(1, products + 1).where("id != 2").withColumnRenamed("id", "product_id")
    found = patterns.frequent_baskets(lines(spark, rows), catalog, k).orderBy("rank").collect()
    assert [tuple(r) for r in found] == best(counts, k)


@pytest.mark.parametrize("n, products, largest, k", [(36, 6, 3, 60), (18, 5, 2, 500)])
def test_sequences_are_the_best_of_all_ways(spark, n, products, largest, k):
    rows = orders_of(2, n, products, largest)
    history = defaultdict(lambda: defaultdict(list))
    for _, customer, number, item in rows:
        history[customer][item].append(number)
    counts = Counter()
    for bought in history.values():
        for size in range(3, len(bought) + 1):
            for path in permutations(bought, size):
                at = -1
                for item in path:
                    at = min((number for number in bought[item] if number > at), default=None)
                    if at is None:
                        break
                counts[path] += at is not None
    counts = +counts
    catalog = spark.range(1, products + 1).withColumnRenamed("id", "product_id")
    orders = spark.createDataFrame({(order, number) for order, _, number, _ in rows}, "order_id bigint, order_number bigint")
    found = patterns.order_sequences(lines(spark, rows), orders, catalog, k).orderBy("rank").collect()
    assert [tuple(r) for r in found] == best(counts, k)


def test_longer_paths_are_not_grouped(spark):
    """Grouping would hold all paths of a task's holders in memory, far more than their purchases."""
    held = spark.createDataFrame([(1, 5, [1, 3], 3), (1, 6, [2], 2), (1, 7, [3], 3)],
                                 "holder bigint, product_id bigint, places array<bigint>, last bigint")
    paths = patterns._shortest(held, 1)
    assert "Aggregate" not in paths._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in paths.collect()] == [(1, [5, 6, 7], 3)]


def test_nothing_in_common(spark):
    rows = lines(spark, [(1, 1, 0, 5), (2, 1, 1, 6)])
    catalog = spark.range(10).withColumnRenamed("id", "product_id")
    assert patterns.frequent_baskets(rows, catalog).count() == 0
    assert patterns.frequent_baskets(rows.limit(0), catalog).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cube_has_every_subtotal(spark, roots, scale):
    """Customers are estimated, everything else is exact."""
    names, expected = sql_rows(roots[scale], trends.SALES_CUBE_SQL)
    cube = batch.sales_cube(spark, roots[scale])
    assert cube.columns == names
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    assert len(found) == len(expected)
    for row in expected:
        rows, orders, customers = found[row[:6]]
        assert (rows, orders) == row[6:8]
        assert abs(customers - row[8]) <= 0.05 * row[8] + 2
    totals = cube.groupBy("by_department", "by_weekday", "by_hour").agg(F.sum("lines").alias("n")).collect()
    assert len(totals) == 8 and len({r.n for r in totals}) == 1
