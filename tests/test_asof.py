"""The two-level carry-forward and the as-of MELD inputs against a brute-force version."""

import datetime as dt
import random

from careflow.operators.meld import carry_forward, latest_meld_inputs, meld_inputs_asof


def _brute(rows):
    """Latest non-null value per key at or before each row's time, by a plain loop."""
    out = []
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: r[1])
        last = [None, None]
        for k, t, a, b in items:
            last = [a if a is not None else last[0], b if b is not None else last[1]]
            out.append((k, t, last[0], last[1]))
    return sorted(out)


def test_carry_forward_matches_brute_force(spark):
    rnd = random.Random(7)
    base = dt.datetime(2025, 1, 1)
    rows = []
    # One hot key with most rows across many days, plus short keys; many nulls on purpose.
    for key, n in (("hot", 600), ("a", 5), ("b", 1), ("c", 40)):
        times = sorted(rnd.sample(range(0, 90 * 24 * 60), n))
        for m in times:
            a = rnd.choice([None, None, rnd.random()])
            b = rnd.choice([None, rnd.random()])
            rows.append((key, base + dt.timedelta(minutes=m), a, b))
    df = spark.createDataFrame(rows, "k string, t timestamp, a double, b double")
    for bucket in ("day", "minute", "hour", "month"):
        got = sorted(tuple(r) for r in carry_forward(df, "k", "t", ("a", "b"), bucket).collect())
        assert got == _brute(rows)


def test_asof_inputs_rules(spark):
    def t(hour):
        return dt.datetime(2025, 3, 1, hour)

    # Made-up lab rows: two values at one instant (the higher wins), sodium-only instants, a gap.
    rows = [
        ("P1", 810001, 1.0, t(1)), ("P1", 810001, 2.0, t(1)),
        ("P1", 810002, 1.1, t(2)), ("P1", 810004, 140.0, t(3)),
        ("P1", 810003, 0.9, t(4)), ("P1", 810004, 135.0, t(5)),
        ("P2", 810001, 1.0, t(1)), ("P2", 810003, 1.0, t(2)),
    ]
    df = spark.createDataFrame(rows, "patient_id string, itemid long, valuenum double, charttime_parsed timestamp")
    got = sorted(tuple(r) for r in meld_inputs_asof(df).collect())
    assert got == [("P1", t(4), 2.0, 1.1, 0.9, 140.0)]


def test_asof_max_age_drops_stale_values(spark):
    def t(hour):
        return dt.datetime(2025, 3, 1, 0) + dt.timedelta(hours=hour)

    # Made-up lab rows: bilirubin measured once, INR and creatinine later; the ages decide.
    rows = [
        ("P1", 810001, 2.0, t(0)),
        ("P1", 810002, 1.1, t(1)), ("P1", 810003, 0.9, t(1)),
        ("P1", 810002, 1.3, t(30)), ("P1", 810003, 1.0, t(30)),
    ]
    df = spark.createDataFrame(rows, "patient_id string, itemid long, valuenum double, charttime_parsed timestamp")
    unbounded = sorted(tuple(r) for r in meld_inputs_asof(df).collect())
    assert unbounded == [("P1", t(1), 2.0, 1.1, 0.9, None), ("P1", t(30), 2.0, 1.3, 1.0, None)]
    bounded = sorted(tuple(r) for r in meld_inputs_asof(df, max_age=dt.timedelta(hours=24)).collect())
    assert bounded == [("P1", t(1), 2.0, 1.1, 0.9, None)]
    assert sorted(tuple(r) for r in meld_inputs_asof(df, max_age=dt.timedelta(hours=48)).collect()) == unbounded


def test_carry_forward_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.sampled_from(["p", "q", "r"]), st.integers(0, 60 * 24 * 40),
                    st.one_of(st.none(), st.floats(0.1, 9.0)), st.one_of(st.none(), st.floats(0.1, 9.0)))

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])),
           st.sampled_from(["day", "minute", "hour", "month"]))
    def check(raw, bucket):
        base = dt.datetime(2025, 1, 1)
        rows = [(k, base + dt.timedelta(minutes=m), a, b) for k, m, a, b in raw]
        df = spark.createDataFrame(rows, "k string, t timestamp, a double, b double")
        got = sorted(tuple(r) for r in carry_forward(df, "k", "t", ("a", "b"), bucket).collect())
        assert got == _brute(rows)

    check()


def test_latest_inputs_are_the_last_asof_rows(spark):
    def t(hour):
        return dt.datetime(2025, 3, 1, hour)

    # Made-up lab rows: P1 has sodium after its last scored instant, P2 lacks INR, the others are random.
    rows = [("P1", 810001, 1.0, t(1)), ("P1", 810001, 2.0, t(1)), ("P1", 810002, 1.1, t(2)),
            ("P1", 810004, 140.0, t(3)), ("P1", 810003, 0.9, t(4)), ("P1", 810004, 135.0, t(5)),
            ("P2", 810001, 1.0, t(1)), ("P2", 810003, 1.0, t(2)), (None, 810001, 1.0, t(1)), ("P1", 810001, 9.0, None)]
    rnd = random.Random(3)
    for i in range(400):
        rows.append((f"R{rnd.randrange(60)}", rnd.choice([810001, 810002, 810003, 810004, 5]),
                     rnd.choice([None, float(rnd.randrange(9))]), t(rnd.randrange(24))))
    df = spark.createDataFrame(rows, "patient_id string, itemid long, valuenum double, charttime_parsed timestamp")
    columns = ["patient_id", "charttime", "bilirubin", "inr", "creatinine", "sodium"]
    got = {r[0]: tuple(r) for r in latest_meld_inputs(df).select(columns).collect()}
    assert got["P1"] == ("P1", t(4), 2.0, 1.1, 0.9, 140.0) and "P2" not in got
    last = {}
    for r in sorted(meld_inputs_asof(df).select(columns).collect(), key=lambda r: r[:2]):
        last[r[0]] = tuple(r)
    assert got == last
    assert "Window" not in latest_meld_inputs(df)._jdf.queryExecution().optimizedPlan().toString()
