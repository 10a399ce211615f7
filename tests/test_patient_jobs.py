"""Merged register, follow-up calls and the visit extract against plain loops over the whole tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carepulse.functions.calendar import monday
from carepulse.functions.text import clean_text
from carepulse.operators import followup_calls, register_merge, visit_extract
from carepulse.operators.analytics import age_band
from carepulse.plans import queries as q
from carepulse.sources.tables import ROW_ORDER, load


@pytest.fixture(params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_merged_register_has_one_record_per_person(spark, folder):
    cluster = {r.patient_id: r.cluster_id for r in q.patient_duplicate_clusters(spark, folder).collect()}
    rows = load(spark, folder, "patient_records", with_row_order=True).orderBy(ROW_ORDER).select(
        clean_text(F.col("patient_id")).alias("id"), *[clean_text(F.col(c)).alias(c) for c in ("first_name", "gender")],
        "dob").collect()
    first = {}
    for r in rows:
        first.setdefault(cluster[r.id], (r.first_name, r.gender, r.dob))
    book = q.clean_appointments(spark, folder)
    visits = Counter(cluster.get(r.patient_id) for r in book.select("patient_id").collect())
    ids = Counter(cluster.values())
    got = q.patient_register_merge(spark, folder).collect()
    assert {r.patient_id: (r.first_name, r.gender, r.dob) for r in got} == first and len(got) == len(first)
    assert {r.patient_id: (r.merged_ids, r.visits) for r in got} == {c: (ids[c], visits[c]) for c in ids}
    people = [(r.first_name, r.last_name, r.dob) for r in got if None not in (r.first_name, r.last_name, r.dob)]
    assert len(people) == len(set(people))


def test_rekeyed_book_keeps_every_appointment(spark, folder):
    crosswalk = q.patient_duplicate_clusters(spark, folder)
    cluster = {r.patient_id: r.cluster_id for r in crosswalk.collect()}
    book = q.clean_appointments(spark, folder)
    got = register_merge.rekeyed_book(book, crosswalk)
    assert got.columns == book.columns
    assert sorted((r.appointment_id, str(r.patient_id)) for r in got.collect()) == sorted(
        (r.appointment_id, str(cluster.get(r.patient_id, r.patient_id))) for r in book.collect())


def test_followup_calls_are_spread_evenly(spark, folder):
    gaps = defaultdict(list)
    for r in q.recon_followup_gaps(spark, folder).collect():
        gaps[r.patient_id].append(r.appointment_date)
    gaps.pop(None, None)
    weeks = load(spark, folder, "staff_performance").select("staff_id", monday(F.col("week_start")).alias("week")).collect()
    latest = max(r.week for r in weeks)
    calls = q.followup_call_assignment(spark, folder).collect()
    assert {r.patient_id: (r.open_gaps, r.oldest_gap) for r in calls} == {p: (len(d), min(d)) for p, d in gaps.items()}
    assert len(calls) == len(gaps)
    by_staff = Counter({r.staff_id: 0 for r in weeks if r.week == latest})
    on_duty = set(by_staff)
    by_staff.update(r.staff_id for r in calls)
    assert set(by_staff) == on_duty and max(by_staff.values()) - min(by_staff.values()) <= 1
    assert sorted(calls) == sorted(q.followup_call_assignment(spark, folder).collect())


def test_nobody_on_duty_leaves_calls_unassigned(spark, sf0001):
    gaps = q.recon_followup_gaps(spark, sf0001)
    calls = followup_calls.followup_call_assignment(gaps, load(spark, sf0001, "staff_performance").limit(0))
    assert calls.count() == gaps.select("patient_id").dropna().distinct().count()
    assert calls.filter("staff_id IS NOT NULL").isEmpty()


def test_visit_extract_hides_patients_and_small_groups(spark, folder):
    book, patients = q.clean_appointments(spark, folder), q.clean_patients(spark, folder)
    known = {r.patient_id: (r.band, r.gender) for r in patients.select(
        "patient_id", age_band(F.col("age")).alias("band"), "gender").collect()}
    groups = defaultdict(list)
    for r in book.collect():
        if r.patient_id in known:
            groups[(r.appointment_date.strftime("%Y-%m"), *known[r.patient_id])].append(r)
    kept = {g: rows for g, rows in groups.items() if len({r.patient_id for r in rows}) >= 5}
    got = visit_extract.deidentified_visit_extract(book, patients, "secret made up for the test").collect()
    assert Counter(tuple(map(str, r[1:])) for r in got) == Counter(
        tuple(map(str, (*g, r.specialty, r.lead_bucket, r.reminder_sent, r.status))) for g, rows in kept.items() for r in rows)
    assert sorted(Counter(r.person_token for r in got).values()) == sorted(
        Counter(r.patient_id for rows in kept.values() for r in rows).values())
    again = visit_extract.deidentified_visit_extract(book, patients, "another one").select("person_token").distinct()
    assert not {r.person_token for r in got} & {r.person_token for r in again.collect()}
