"""Past nights are scored from what was stored by then, and redone one at a time."""

import datetime as dt

from careflow.operators.bronze import bronze_labevents
from careflow.plans import jobs
from careflow.schemas import LABEVENTS

BILIRUBIN, INR, CREATININE, SODIUM = range(810001, 810005)


def lab(item, value, charted, stored):
    """A made-up result; times are 'day hour' in April 2025."""
    time = lambda t: t and "2025-04-%02d %02d:00:00" % tuple(map(int, t.split()))
    row = dict(patient_id="P1", itemid=item, valuenum=value, charttime=time(charted), storetime=time(stored))
    return tuple(row.get(f.name) for f in LABEVENTS)


RESULTS = [
    lab(BILIRUBIN, 2.0, "1 8", "1 9"), lab(INR, 1.5, "1 8", "1 9"),
    lab(CREATININE, 1.0, "1 8", "2 3"),  # stored after the job of the 2nd
    lab(SODIUM, 130.0, "1 7", "4 1"),  # stored days later
    lab(SODIUM, 140.0, "3 8", "3 9"),  # measured after the last score: counts once a later score arrives
    lab(BILIRUBIN, 3.0, "5 8", None),
    lab(BILIRUBIN, 9.0, "1 6", "6 9"),  # late, and older than what is known
    lab(INR, 1.7, "1 8", "7 1"),  # a re-run with a higher value
]


def nights(spark, folder, lake, first, last):
    found = jobs.meld_score_backfill(spark, folder, lake, dt.date(2025, 4, first), dt.date(2025, 4, last)).collect()
    return {r.run_date.day: (r.bilirubin, r.inr, r.creatinine, r.sodium, r.score_date.day) for r in found}


def test_nights_know_only_what_was_stored(spark, scratch):
    folder, lake = f"{scratch}/backfill", f"{scratch}/backfill-lake"
    spark.createDataFrame(RESULTS, LABEVENTS).write.parquet(f"{folder}/labevents.parquet")
    expected = {3: (2.0, 1.5, 1.0, None, 1), 4: (2.0, 1.5, 1.0, 130.0, 1), 5: (2.0, 1.5, 1.0, 130.0, 1),
                6: (3.0, 1.5, 1.0, 140.0, 5), 7: (3.0, 1.7, 1.0, 140.0, 5), 8: (3.0, 1.7, 1.0, 140.0, 5)}
    assert nights(spark, folder, lake, 1, 8) == expected
    assert bronze_labevents(spark.read.parquet(f"{folder}/labevents.parquet")).count() == len(RESULTS)

    # The source changes, and one night is done again: no other night does.
    spark.createDataFrame(RESULTS[:2] + [lab(CREATININE, 4.0, "1 8", "5 9")], LABEVENTS).write.parquet(
        f"{scratch}/backfill-changed/labevents.parquet")
    again = nights(spark, f"{scratch}/backfill-changed", lake, 6, 6)
    assert again == {**expected, 6: (2.0, 1.5, 4.0, None, 1)}
    # On the 4th nobody is scored any more, so that night's rows go.
    again = nights(spark, f"{scratch}/backfill-changed", lake, 4, 4)
    assert again == {n: v for n, v in {**expected, 6: (2.0, 1.5, 4.0, None, 1)}.items() if n != 4}
