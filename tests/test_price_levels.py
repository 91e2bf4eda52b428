"""Price levels against every possible division of short series."""

# All prices are made up for the tests.

import itertools
import math
import random
from fractions import Fraction

from salesmart.plans.trends import detect_price_changes
from tests.builders import dec, table, ts


def best_division(prices):
    """Ends of the best periods, by trying all divisions."""
    n = len(prices)
    noise = sum((b - a) ** 2 for a, b in itertools.pairwise(prices)) / (2 * max(n - 1, 1))

    def cost(ends):
        spread = Fraction(0)
        for start, end in itertools.pairwise((0, *ends)):
            part = prices[start:end]
            spread += sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)
        return round(float(spread) + len(ends) * 3 * math.log(n) * float(noise), 6), len(ends), ends
    return min(cost((*cuts, n)) for k in range(n) for cuts in itertools.combinations(range(1, n), k))[2]


def lines(product_id, prices):
    return [dict(purchase_order_id=product_id * 100 + month, line_no=1, product_id=product_id,
                 order_date=ts(2012 + month // 12, month % 12 + 1, 9), unit_price=dec(price))
            for month, price in enumerate(prices) if price is not None]


def test_equals_the_best_of_all_divisions(spark):
    rng = random.Random(4)
    series = {1: [5], 2: [7] * 6, 3: [1, 2, 3], 4: [10, 10, 10, 10, 90, 90, 90, 90, 90, 90],
              5: [10, None, 10, 10, None, 50, 50, 51, 50, 50, 10, 11, 10]}
    for i in range(6, 40):
        level = 100
        series[i] = []
        for _ in range(rng.randrange(2, 11)):
            level += rng.choice([0, 0, 0, 0, 60, -40])
            series[i].append(level + rng.choice([0, 0, 1, -2]))
    rows = [r for i, prices in series.items() for r in lines(i, prices)]
    found = detect_price_changes(table(spark, "purchase_lines", rows + rows[:50])).collect()
    for i, prices in series.items():
        kept = [(m, p) for m, p in enumerate(prices) if p is not None]
        periods = sorted((r for r in found if r.product_id == i), key=lambda r: r.first_month)
        before = None
        ends = best_division([p for _, p in kept])
        assert len(periods) == len(ends), (i, prices)
        for row, (start, end) in zip(periods, itertools.pairwise((0, *ends))):
            part = kept[start:end]
            months = [(row.first_month.year - 2012) * 12 + row.first_month.month - 1,
                      (row.last_month.year - 2012) * 12 + row.last_month.month - 1]
            assert months == [part[0][0], part[-1][0]]
            assert math.isclose(row.price, sum(p for _, p in part) / len(part))
            assert row.previous_price == before
            before = row.price


def test_an_unchanged_price_is_one_period_however_many_lines_a_month_has(spark):
    rows = lines(1, ["0.1"] * 8)
    rows += [dict(r, line_no=n) for r in rows[::3] for n in (2, 3)]
    period, = detect_price_changes(table(spark, "purchase_lines", rows)).collect()
    assert math.isclose(period.price, 0.1)


def test_no_lines_no_periods(spark):
    assert detect_price_changes(table(spark, "purchase_lines", [])).count() == 0
