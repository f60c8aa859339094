import datetime as dt
import itertools
import math
import random
from fractions import Fraction

from svodka.operators.segmentation import best_segments
from svodka.plans import breaks


def exhaustive(values, least):
    n = len(values)

    def spread(part):
        mean = Fraction(sum(part), len(part))
        return sum((v - mean) ** 2 for v in part)

    best = None
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= least for a, b in itertools.pairwise(edges)):
                cost = float(sum(spread(values[a:b]) for a, b in itertools.pairwise(edges))) + k * 2 * math.log(n) * float(spread(values)) / n
                if best is None or cost < best[0] - 1e-9:
                    best = cost, edges[:-1]
    return best[1]


def test_equals_an_exhaustive_search():
    rng = random.Random(2)
    for _ in range(60):
        levels = [rng.choice([0, 50, 400]) for _ in range(4)]
        values = [levels[i // 4] + rng.randrange(20) for i in range(rng.randrange(2, 17))]
        assert best_segments(values, 2) == exhaustive(values, 2)


def test_constant_short_and_scaled_series():
    assert best_segments([7] * 50, 7) == [0] and best_segments([1, 9], 7) == [0] and best_segments([], 7) == []
    values = [10**15 + i % 3 for i in range(40)] + [10**15 + 900 + i % 5 for i in range(40)]
    assert best_segments(values, 7) == [0, 40] == best_segments([3 * v for v in values], 7)


def test_days_without_payments_count_as_zero(spark):
    days = [(1, dt.date(2025, 1, 1) + dt.timedelta(i), 100) for i in range(20)] + [(1, dt.date(2025, 1, 25), None), (2, dt.date(2025, 1, 3), None)]
    daily = spark.createDataFrame(days, "source_id int, day date, turnover int").selectExpr("source_id", "day", "cast(turnover as decimal(22,2)) turnover")
    rows = [tuple(r) for r in breaks.level_changes(daily, "2025-01-01", "2025-02-09").orderBy("source_id", "segment_start").collect()]
    assert rows == [(1, dt.date(2025, 1, 1), dt.date(2025, 1, 20), 20, 100.0, None), (1, dt.date(2025, 1, 21), dt.date(2025, 2, 9), 20, 0.0, -100.0),
                    (2, dt.date(2025, 1, 1), dt.date(2025, 2, 9), 40, 0.0, None)]


def test_segments_cover_every_day_once(spark, root):
    rows = breaks.turnover_change_points(spark, root).orderBy("source_id", "segment_start").collect()
    for _, own in itertools.groupby(rows, key=lambda r: r.source_id):
        own = list(own)
        assert own[0].segment_start == dt.date(2025, 1, 1) and own[-1].segment_end == dt.date(2026, 6, 30)
        assert all(b.segment_start == a.segment_end + dt.timedelta(1) for a, b in itertools.pairwise(own))
        assert all(r.n_days == (r.segment_end - r.segment_start).days + 1 >= 7 for r in own)
