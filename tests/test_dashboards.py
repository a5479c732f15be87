"""Dashboards over small tables with written-out results."""

import datetime as dt

from careflow.operators.board import patient_monitoring_board
from careflow.operators.census import icu_census
from careflow.operators.dashboard import filtered_dashboard

DAY = dt.date(2025, 4, 30)


def at(day, hour=8):
    return dt.datetime.combine(DAY, dt.time(hour)) - dt.timedelta(days=day)


SCORES = "subject_id long, charttime timestamp, meld_score double, risk_category string"


def test_every_slicer_choice(spark):
    patients = spark.createDataFrame([(1, "Severe", 10.0), (2, "Mild", 2.0), (3, None, None)],
                                     "subject_id long, icu_severity string, icu_length_days double")
    scores = spark.createDataFrame([
        (1, at(0), 35.0, "Critical"), (1, at(7), 25.0, "High"), (2, at(40), 8.0, "Low"), (2, at(100), 12.0, "Medium"),
        (3, at(1), 22.0, "High"), (4, at(2), 9.0, "Low"), (4, at(-5), 30.0, "High")], SCORES)  # 4 has no stay
    assessment = spark.createDataFrame([(1, "Deteriorating"), (2, "Improving"), (3, "Improving"), (4, "Stable")],
                                       "subject_id long, risk_trend string")
    indicators = spark.createDataFrame([(1, "High"), (4, "High")], "subject_id long, clinical_complexity string")
    rows = filtered_dashboard(patients, scores, assessment, indicators, DAY).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(rows) == len(got) == 512
    everyone = (3, 6.0, 2, 1, 2)
    assert got["All Time", "All", "All"] == (7, 141 / 7, 1.0, 3, 1, (35 + 25 + 22 + 9 + 30) / 5, *everyone)
    assert got["Last 7 Days", "All", "All"] == (3, 22.0, 1.0, 1, 1, 121 / 5, *everyone)
    # The high and critical tiles ignore the chosen categories; the trend ends on the last date these leave.
    assert got["Last 7 Days", "Low", "All"] == (1, 9.0, 1 / 3, 1, 1, 9.0, *everyone)
    assert got["All Time", "Low,Medium", "Mild"] == (2, 10.0, 1.0, 0, 0, 8.0, 1, 2.0, 1, 0, 0)
    # Naming all severities still leaves out patients without one.
    assert got["Last 30 Days", "High", "Mild,Moderate,Severe"] == (1, 25.0, 0.5, 1, 1, 25.0, 2, 6.0, 1, 1, 1)
    assert got["Last 7 Days", "Low", "Severe"] == (0, None, 0.0, 0, 1, None, 1, 10.0, 0, 1, 1)
    assert got["All Time", "All", "Moderate"] == (0, None, 0.0, 0, 0, None, 0, None, 0, 0, 0)


def test_census_of_a_few_stays(spark):
    stays = "hadm_id long, subject_id long, hospital_id long, admission_date timestamp, discharge_date timestamp"
    first = dt.date(2025, 4, 27)
    rows = [(1, 1, 7, at(9), at(1)), (1, 1, 7, at(9), at(1)),  # stored twice
            (2, 2, 7, at(2), None), (3, 3, 7, at(2, 1), at(2, 23)),  # 3 comes and goes on one day
            (4, 4, 8, at(1), at(2)),  # ends before it starts
            (5, 5, 7, at(3), dt.datetime(2025, 4, 29))]  # leaves at midnight
    scores = spark.createDataFrame([(1, at(20), 40.0, "Critical"), (1, at(2, 5), 9.0, "Low"), (1, at(2, 9), 21.5, "High"),
                                    (2, at(0), 15.25, "Medium"), (9, at(0), 15.0, "Medium")], SCORES)
    got = icu_census(spark.createDataFrame(rows, stays), scores, first, DAY)
    day = lambda n: DAY - dt.timedelta(days=n)
    assert sorted(map(tuple, got.collect())) == [
        (7, day(3), 1, 0, 2, 1, 40.0, 1), (7, day(2), 2, 1, 3, 1, 21.5, 1), (7, day(1), 0, 2, 1, 0, None, 0),
        (7, day(0), 0, 0, 1, 1, 15.25, 0),
        *[(8, day(n), 0, 0, 0, 0, None, 0) for n in (3, 2, 1, 0)]]


def test_board_keeps_patients_without_scores_or_readings(spark):
    present = spark.createDataFrame([(1, 7, at(3)), (2, 7, at(1))], "subject_id long, hospital_id long, admission_date timestamp")
    scores = spark.createDataFrame([(1, at(2), 9.0, "Low"), (1, at(1), 31.0, "Critical")], SCORES)
    assessment = spark.createDataFrame([(1, "Deteriorating")], "subject_id long, risk_trend string")
    strata = spark.createDataFrame([("P1", "Continuous", DAY)],
                                   "patient_id string, monitoring_frequency string, last_measurement_date date")
    hours = spark.createDataFrame(
        [("P1", DAY, "Critical", "Stable"), ("P1", DAY, "High", "Volatile"), ("P1", DAY, "Low", "Volatile"),
         ("P1", DAY, "Low", "Stable"), ("P1", DAY - dt.timedelta(days=1), "Critical", "Stable")],
        "patient_id string, date date, risk_level string, trend string")
    got = patient_monitoring_board(present, scores, assessment, strata, hours, DAY).collect()
    assert sorted(map(tuple, got)) == [
        (1, 7, at(3), 31.0, "Critical", at(1), "Deteriorating", "Continuous", DAY, 1, 1, 1),
        (2, 7, at(1), None, None, None, None, None, None, 0, 0, 0)]
