"""Queries without reference SQL, checked against plain-Python brute force on the odd rows."""

from collections import defaultdict
from fractions import Fraction

import pandas as pd
import pytest

from carepulse.operators import approx
from carepulse.plans import queries as q
from carepulse.functions.calendar import monday
from carepulse.sources.tables import load
from pyspark.sql import functions as F


def pdf(df):
    return df.toPandas()


def test_no_show_streaks(spark, odd):
    appts = pdf(q.clean_appointments(spark, odd).select("patient_id", "appointment_date", "appointment_id", "status"))
    appts = appts[appts.patient_id.notna() & appts.status.notna()]
    want = {}
    for pid, g in appts.sort_values(["appointment_date", "appointment_id"]).groupby("patient_id"):
        best, best_end, run = 0, None, 0
        for _, r in g.iterrows():
            run = run + 1 if r.status == "No-Show" else 0
            if run > best:
                best, best_end = run, r.appointment_date
        if best >= 3:
            want[pid] = (best, best_end)
    got = {r.patient_id: (r.longest_streak, r.streak_end) for r in q.no_show_streaks(spark, odd).collect()}
    assert got == want


def test_patient_duplicate_clusters(spark, odd):
    clean = pdf(q.clean_patients(spark, odd).select("patient_id"))
    from carepulse.functions.text import clean_text

    raw = load(spark, odd, "patient_records").select(
        clean_text(F.col("patient_id")).alias("pid"), clean_text(F.col("first_name")).alias("f"),
        clean_text(F.col("last_name")).alias("l"), "dob", F.col("first_name").isNull().alias("fn"),
        F.col("last_name").isNull().alias("ln"),
    ).toPandas()
    parent = {p: p for p in raw.pid}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for r in raw.itertuples():
        if r.fn or r.ln or r.dob is None or pd.isna(r.dob):
            continue
        k = (r.f, r.l, r.dob)
        if k in by_key:
            a, b = find(by_key[k]), find(r.pid)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[k] = r.pid
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    want = {}
    for ids in members.values():
        for p in ids:
            want[p] = (min(ids), len(ids))
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in q.patient_duplicate_clusters(spark, odd).collect()}
    assert got == want
    assert set(clean.patient_id) <= set(got)


def test_staff_rolling_sla_and_spine(spark, odd):
    staff = pdf(load(spark, odd, "staff_performance").select(
        "staff_id", monday(F.col("week_start")).alias("m"), F.col("sla_met_rate").cast("double").alias("r")))
    weekly = staff.dropna(subset=["r"]).groupby(["staff_id", "m"]).r.mean()
    got = {(r.staff_id, r.week_start): r for r in q.staff_rolling_sla(spark, odd).collect()}
    assert len(got) == len(weekly)
    for (sid, m), w in weekly.items():
        window = [weekly[(sid, m - pd.Timedelta(days=7 * k).to_pytimedelta())]
                  for k in range(4) if (sid, m - pd.Timedelta(days=7 * k).to_pytimedelta()) in weekly]
        row = got[(sid, m)]
        assert row.weekly_sla == pytest.approx(w)
        assert row.rolling_sla == pytest.approx(sum(window) / len(window))
        assert row.weeks_in_window == len(window)
    spine = q.staff_week_spine(spark, odd).toPandas()
    counts = staff.groupby(["staff_id", "m"]).size()
    for sid, g in spine.groupby("staff_id"):
        mondays = sorted(staff[staff.staff_id == sid].m)
        assert len(g) == (mondays[-1] - mondays[0]).days // 7 + 1
    assert spine.rows_reported.sum() == counts.sum()


def test_derive_followup_rate(spark, odd):
    rows = q.derive_followup_rate(spark, odd).collect()
    for r in rows:
        if r.followups_due in (None, 0) or r.followups_completed is None:
            assert r.derived_rate is None
            continue
        exact = Fraction(r.followups_completed * 10000, r.followups_due)
        whole, rem = divmod(exact.numerator, exact.denominator)
        if 2 * rem > exact.denominator or (2 * rem == exact.denominator and whole % 2 == 1):
            whole += 1
        if whole < 100000:
            assert float(r.derived_rate) == pytest.approx(whole / 10000)


def test_check_column_types(spark, odd):
    from carepulse.sources.schemas import TEXT_LIMITS

    got = sorted(tuple(r) for r in q.check_column_types(spark, odd).collect())
    want = []
    for table, limits in TEXT_LIMITS.items():
        df = pdf(load(spark, odd, table))
        first = df.columns[0]
        for _, r in df.iterrows():
            for c, n in limits.items():
                v = r[c]
                if isinstance(v, str) and len(v) > n:
                    want.append((table, c, r[first], v, len(v)))
    assert got == sorted(want)


def test_surrogate_key_laws(spark, odd):
    out = q.surrogate_key(spark, odd).toPandas()
    raw = pdf(load(spark, odd, "staff_performance"))
    assert len(out) == len(raw) and out.id.is_unique and (out.id > 0).all()
    for _, g in out.groupby("staff_id"):
        assert g.id.is_monotonic_increasing or list(g.id) == sorted(g.id)


def test_upserts_keep_latest(spark, sf0001):
    crm = pdf(load(spark, sf0001, "crm_exports"))
    want = crm.sort_values("exported_at").groupby("appointment_id").tail(1)
    got = q.crm_export_upsert(spark, sf0001).toPandas()
    assert len(got) == crm.appointment_id.nunique()
    merged = got.merge(want, on="appointment_id", suffixes=("", "_w"))
    assert (merged.exported_at == merged.exported_at_w).all()
    assert ((merged.status == merged.status_w) | (merged.status.isna() & merged.status_w.isna())).all()


def test_approx_queries_within_bounds(spark, odd):
    appts = pdf(q.clean_appointments(spark, odd).select("patient_id", "appointment_date", "specialty", "lead_days"))
    appts["week"] = pd.to_datetime(appts.appointment_date).dt.to_period("W").dt.start_time.dt.date
    exact = appts.dropna(subset=["patient_id"]).groupby("week").patient_id.nunique()
    got = {r.week_start: r.approx_patients for r in q.approx_distinct_patients_weekly(spark, odd).collect()}
    errs = []
    for w, n in exact.items():
        if n <= 100:
            assert got[w] == n
        errs.append(abs(got[w] - n) / n)
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)

    nn = appts.dropna(subset=["patient_id"])
    counts = nn.patient_id.value_counts()
    freq = {r.patient_id: r.approx_visits for r in q.approx_frequent_patients(spark, odd).collect()}
    assert set(counts[counts >= 0.01 * len(nn)].index) <= set(freq)
    assert all(counts[p] >= 0.009 * len(nn) and abs(freq[p] - counts[p]) <= 0.001 * len(nn) for p in freq)

    quant = {r.specialty: r for r in q.approx_lead_days_quantiles(spark, odd).collect()}
    for spec, g in appts.dropna(subset=["specialty", "lead_days"]).groupby("specialty"):
        vals = sorted(g.lead_days)
        n = len(vals)
        for qv, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = quant[spec][col]
            assert v in vals
            assert sum(x <= v for x in vals) >= (qv - 0.01) * n and sum(x < v for x in vals) <= (qv + 0.01) * n


def test_approx_returning_patients(spark, odd):
    visits = q.clean_appointments(spark, odd)
    seen = defaultdict(set)
    for r in visits.select("specialty", "patient_id", "appointment_date").dropna().collect():
        seen[r.specialty, pd.Period(r.appointment_date, "M")].add(r.patient_id)
    want = {(s, m): (len(ids), len(ids & seen.get((s, m - 1), set()))) for (s, m), ids in seen.items()}
    got = {(r.specialty, pd.Period(r.month, "M")): (r.approx_patients, r.approx_returning)
           for r in q.approx_returning_patients_monthly(spark, odd).collect()}
    assert got == want and any(back for _, back in want.values())


def test_approx_returning_patients_beyond_the_size_of_a_sketch(spark):
    # Patients 0 to 39,999 come in January, 30,000 to 69,999 in February and 0 to 9 in April.
    visits = spark.range(80_010).select(
        F.lit("Cardiology").alias("specialty"),
        F.expr("string(CASE WHEN id < 40000 THEN id WHEN id < 80000 THEN id - 10000 ELSE id - 80000 END)").alias("patient_id"),
        F.expr("CASE WHEN id < 40000 THEN date'2024-01-31' WHEN id < 80000 THEN date'2024-02-01' ELSE date'2024-04-15' END")
        .alias("appointment_date"))
    january, february, april = approx.approx_returning_patients_monthly(visits, lg_k=12).orderBy("month").collect()
    bound = 4 * 70_000 / 2 ** 6
    assert abs(january.approx_patients - 40_000) < bound and january.approx_returning == 0
    assert abs(february.approx_patients - 40_000) < bound and abs(february.approx_returning - 10_000) < bound
    assert (april.approx_patients, april.approx_returning) == (10, 0)


def test_upsert_same_for_any_split_order_and_replay(spark, odd):
    import tempfile

    from carepulse.operators import upsert
    from tests.compare import assert_same

    ops = load(spark, odd, "operational_logs")
    want = upsert.keep_latest(ops, "appointment_id", "logged_at").collect()
    table = tempfile.mkdtemp(prefix="carepulse-upsert-")
    parts = ops.randomSplit([0.3, 0.3, 0.4], seed=11)
    for name, part in reversed(list(enumerate(parts))):
        upsert.merge_latest(spark, part, table, "appointment_id", "logged_at", f"b{name}")
    upsert.compact(spark, table, "appointment_id", "logged_at")
    upsert.merge_latest(spark, parts[1], table, "appointment_id", "logged_at", "b1")
    assert_same(upsert.current_state(spark, table, "appointment_id", "logged_at").collect(), want)
    assert len(want) == ops.select("appointment_id").distinct().count()


def test_upsert_keeps_every_delivery_of_one_day(spark):
    import tempfile

    from carepulse.operators import upsert

    table = tempfile.mkdtemp(prefix="carepulse-upsert-")
    for day, rows in (("d1", [("A1", 1)]), ("d1", [("A2", 1)]), (None, None), ("d1", [("A3", 1), ("A1", 2)])):
        if day is None:
            upsert.compact(spark, table, "id", "stamp")
        else:
            upsert.merge_latest(spark, spark.createDataFrame(rows, "id string, stamp long"), table, "id", "stamp", day)
    assert sorted(map(tuple, upsert.current_state(spark, table, "id", "stamp").collect())) == [
        ("A1", 2), ("A2", 1), ("A3", 1)]


def test_no_show_streaks_independent_of_grouping(spark, odd):
    from carepulse.operators import analytics

    appts = q.clean_appointments(spark, odd)
    base = sorted(tuple(r) for r in analytics.no_show_streaks(appts, id_prefix=7).collect())
    for prefix in (1, 10):
        assert sorted(tuple(r) for r in analytics.no_show_streaks(appts, id_prefix=prefix).collect()) == base


def test_upsert_in_daily_batches(spark, sf0001):
    import tempfile

    from carepulse.functions.calendar import utc_date
    from carepulse.operators import upsert
    from tests.compare import assert_same

    crm = load(spark, sf0001, "crm_exports")
    table = tempfile.mkdtemp(prefix="carepulse-upsert-")
    got = upsert.merge_in_batches(spark, crm.filter("exported_at < '2023-04-01'"), table, "appointment_id",
                                  "exported_at", utc_date(F.col("exported_at")))
    want = upsert.keep_latest(crm.filter("exported_at < '2023-04-01'"), "appointment_id", "exported_at")
    assert_same(got.collect(), want.collect())
