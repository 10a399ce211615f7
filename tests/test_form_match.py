"""Form matching against a comparison of all names with the same birth date, on made-up people."""

import datetime
import random

from carepulse.operators import form_match

rng = random.Random(8)


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1:]


def test_candidates_equal_a_comparison_of_all_names(spark):
    days = [datetime.date(1990, 1, d) for d in (1, 2, 3)] + [None]
    people = [(f"P{i}", "".join(rng.choices("abé", k=rng.randint(1, 4))).title(), rng.choice(["Al Ab", "Ba", "'x", None]),
               rng.choice(days)) for i in range(300)]
    people += [(f"Q{i}", "Unknown", "Unknown", days[0]) for i in range(200)]
    patients = spark.createDataFrame(people, "patient_id string, first_name string, last_name string, dob date")
    known = [(p, d, f"{a} {b}".lower()) for p, a, b, d in people if None not in (a, b, d)]
    forms = [(f"F{i}", rng.choice(days), name[:k] + rng.choice(["", "a", "🙂"]) + name[k + rng.randint(0, 1):])
             for i, (_, _, name) in enumerate(rng.choices(known, k=300)) for k in [rng.randrange(len(name) + 1)]]
    forms += [("F-none", days[0], None), ("F-empty", days[0], ""), ("F1", *forms[1][1:])]
    got = form_match.patient_form_match(spark.createDataFrame(forms, "form_id string, dob date, name string"), patients)
    want = []
    for form, day, name in forms:
        found = [p for p, d, other in known if day is not None and name is not None and d == day and near(name, other)]
        want.append((form, len(found), found[0] if len(found) == 1 else None))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert {min(n, 2) for _, n, _ in want} == {0, 1, 2}


def test_names_are_joined_without_a_broadcast(spark, capsys):
    asked = spark.createDataFrame([(datetime.date(1990, 1, 1), "al ab")], "dob date, name string")
    pairs = form_match.near_names(asked, asked)
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [tuple(r)[1:] for r in pairs.collect()] == [("al ab", "al ab")]
