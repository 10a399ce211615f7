"""No-show drivers against all combinations, and rate shifts against all ways to cut the weeks."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import inf, log

import pytest

from carepulse.operators import no_show_patterns
from carepulse.operators.no_show_patterns import ATTRIBUTES, best_cut
from carepulse.plans import queries as q

rng = random.Random(5)


def plain_drivers(rows, min_share):
    """rows: (eight values, missed). Every combination is counted over all rows."""
    n, k = Counter(), Counter()
    for values, missed in rows:
        given = [(i, v) for i, v in enumerate(values) if v is not None]
        for size in range(len(given) + 1):
            for chosen in combinations(given, size):
                n[chosen] += 1
                k[chosen] += missed
    share = {c: Fraction(k[c], n[c]) for c in n if n[c] >= min_share * len(rows)}
    return {c: (n[c], k[c]) for c, s in share.items()
            if c and all(s > share[part] for size in range(len(c)) for part in combinations(c, size))}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_drivers_equal_all_combinations(spark, request, folder):
    folder = request.getfixturevalue(folder)
    visits, patients = q.clean_appointments(spark, folder), q.clean_patients(spark, folder)
    kept = visits.orderBy("appointment_id").limit(2500).cache()
    found = no_show_patterns.no_show_drivers(kept, patients, 0.02).collect()
    own = {r.patient_id: (no_show_band(r.age), r.gender, r.insurance) for r in patients.collect()}
    rows = [((r.specialty, r.lead_bucket, r.day_of_week, r.channel_used, r.reminder_sent, *own.get(r.patient_id, (None,) * 3)),
             r.is_no_show) for r in kept.collect()]
    want = plain_drivers(rows, 0.02)
    got = {tuple((i, r[a]) for i, a in enumerate(ATTRIBUTES) if r[a] is not None): (r.visits, r.no_shows) for r in found}
    assert got == want and len(found) == len(want) > 20
    overall = sum(missed for _, missed in rows) / len(rows)
    assert all(r.lift == pytest.approx(r.no_shows / r.visits / overall) for r in found)


def no_show_band(age):
    if age is None:
        return "unknown"
    return next((label for upper, label in no_show_bands() if age <= upper), "65+")


def no_show_bands():
    from carepulse.operators.analytics import AGE_BANDS

    return AGE_BANDS


def test_no_visits(spark, sf0001):
    visits, patients = q.clean_appointments(spark, sf0001), q.clean_patients(spark, sf0001)
    assert no_show_patterns.no_show_drivers(visits.limit(0), patients).count() == 0
    assert no_show_patterns.no_show_rate_shifts(q.specialty_weekly_kpis(spark, sf0001).limit(0)).count() == 0


def plain_cut(missed, visits, penalty):
    n, p = len(visits), sum(missed) / sum(visits)
    if p in (0, 1):
        return [0]
    best = (inf, 0, [])
    for cuts in range(n):
        for starts in combinations(range(1, n), cuts):
            edges, cost = [0, *starts, n], 0.0
            for a, b in zip(edges, edges[1:]):
                level = sum(missed[a:b]) / sum(visits[a:b])
                cost += sum(v * (k / v - level) ** 2 for k, v in zip(missed[a:b], visits[a:b])) / (p * (1 - p)) + penalty * log(n)
            if cost < best[0] - 1e-9:
                best = (cost, cuts, [0, *starts])
    return best[2]


def test_cut_is_the_cheapest_of_all():
    for _ in range(150):
        visits = [rng.randint(1, 60) for _ in range(rng.randint(1, 9))]
        level = rng.random()
        missed = []
        for v in visits:
            level = rng.random() if rng.random() < 0.3 else level
            missed.append(round(v * level))
        assert best_cut(missed, visits, 3.0) == plain_cut(missed, visits, 3.0)


def test_shifts_are_found_and_flat_series_have_none(spark, sf001):
    assert best_cut([10] * 30 + [40] * 30 + [10] * 5, [100] * 65, 3.0) == [0, 30, 60]
    assert best_cut([15] * 80, [100] * 80, 3.0) == [0]
    weeks = q.specialty_weekly_kpis(spark, sf001).collect()
    periods = q.no_show_rate_shifts(spark, sf001).collect()
    for specialty in {r.specialty for r in weeks}:
        own = sorted((r for r in periods if r.specialty == specialty), key=lambda r: r.first_week)
        of_weeks = sorted((r for r in weeks if r.specialty == specialty), key=lambda r: r.week_start)
        assert [w.week_start for w in of_weeks if any(p.first_week <= w.week_start <= p.last_week for p in own)] == [
            w.week_start for w in of_weeks]
        assert sum(p.visits for p in own) == sum(w.total_appts for w in of_weeks)
        assert sum(p.no_shows for p in own) == sum(w.no_shows for w in of_weeks)
