"""Spells and score drivers against plain loops."""

import datetime as dt
import random

import pytest

from careflow.operators.timeline import meld_score_drivers, patient_risk_timeline

START = dt.datetime(2025, 1, 1)


def plain_spells(rows):
    spells = []
    for subject, time, score, category in sorted(rows):
        if spells and spells[-1][0] == subject and spells[-1][2] == category:
            spells[-1][5:] = [spells[-1][5] + 1, max(spells[-1][6], score)]
            continue
        number = 1
        if spells and spells[-1][0] == subject:
            number, spells[-1][4] = spells[-1][1] + 1, time
        spells.append([subject, number, category, time, None, 1, score])
    return sorted(map(tuple, spells))


@pytest.mark.parametrize("bucket", ["hour", "day", "month"])
def test_spells_equal_a_plain_loop(spark, bucket):
    rng, rows = random.Random(8), []
    for subject, n, kinds in ((1, 1500, "AB"), (2, 40, "ABC"), (3, 30, "A"), (4, 1, "C")):
        time, category = START, kinds[0]
        for _ in range(n):
            time += dt.timedelta(minutes=rng.choice([1, 60, 3000]))
            category = rng.choice(kinds) if rng.random() < 0.3 else category
            rows.append((subject, time, float(rng.randrange(40)), category))
    scores = spark.createDataFrame(rows, "subject_id long, charttime timestamp, meld_score double, risk_category string")
    assert sorted(map(tuple, patient_risk_timeline(scores.repartition(4), bucket).collect())) == plain_spells(rows)


def test_drivers(spark):
    day = lambda n: START + dt.timedelta(days=n)
    rows = [(1, day(0), 10.0, 1.0, 1.0, 1.0), (1, day(1), 99.0, 9.0, 9.0, 9.0), (1, day(2), 12.0, 2.0, 1.0, 0.5),
            (2, day(0), 20.0, 2.0, 2.0, 1.0), (2, day(1), 10.0, 60.0, 1.0, 1.0), (3, day(0), 5.0, 1.0, 1.0, 1.0),
            (4, day(0), 5.0, 1.0, 1.0, 1.0), (4, day(1), 5.0, 0.5, 1.0, 1.0)]
    scores = spark.createDataFrame(rows, "subject_id long, charttime timestamp, meld_score double, bilirubin_value double, "
                                         "inr_value double, creatinine_value double")
    got = {r.subject_id: tuple(round(x, 4) for x in tuple(r)[1:5]) + (r.main_driver,) for r in meld_score_drivers(scores).collect()}
    assert got == {1: (2.0, 2.6201, 0.0, 0.0, "bilirubin"), 2: (-10.0, 12.1674, -7.7632, 0.0, "inr"), 4: (0.0, 0.0, 0.0, 0.0, None)}
