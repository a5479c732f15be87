"""Broken raw events: each rule, and agreement with the quality gates."""

import math

from careflow.operators.quality import broken_events, layer_profile, quality_gates
from careflow.schemas import CHARTEVENTS, ITEM_MAP


def event(valuenum=1.0, patient_id="P1", itemid=5, charttime="2025-01-01 08:00:00", storetime="2025-01-01 08:00:00"):
    row = dict(patient_id=patient_id, itemid=itemid, valuenum=valuenum, charttime=charttime, storetime=storetime, value="v")
    return tuple(row.get(f.name) for f in CHARTEVENTS)


def test_rules_and_counts(spark):
    items = spark.createDataFrame([(5, "Pulse", "Monitoring", "bpm", None)] * 2, ITEM_MAP)
    cases = [(event(), []), (event(None), ["completeness"]), (event(math.nan), ["accuracy"]), (event(0.0), ["accuracy"]),
             (event(0.0), ["accuracy"]), (event(itemid=6), ["consistency"]), (event(itemid=None), ["completeness", "consistency"]),
             (event(-1.0, None, 5, "2025-01-01 08:00:01"), ["accuracy", "completeness", "consistency"]),
             (event(storetime=None), ["consistency"]), (event(charttime="2025-01-01T08:00:00"), ["consistency"])]
    events = spark.createDataFrame([e for e, _ in cases], CHARTEVENTS)
    got = broken_events({"chartevents": events}, items).collect()
    shown = lambda e: tuple(str(v) for v in e[:7])
    assert sorted((shown(r[1:8]), r.broken_rules) for r in got) == sorted((shown(e), rules) for e, rules in cases if rules)
    tested = {"completeness": len(cases), "accuracy": len(cases) - 1, "consistency": len(cases)}
    for gate in quality_gates({"chartevents": events}, items).collect():
        assert sum(gate.rule in r.broken_rules for r in got) == round((1 - gate.ratio) * tested[gate.rule])


def test_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "patient_id string, a int")
    wider = empty.selectExpr("*", "1 AS b")
    got = layer_profile({"t": empty, "u": wider}, same_rows={"u": "t"}).collect()
    assert sorted(map(tuple, got)) == [("t", 0, 2, 0), ("u", 0, 3, 0)]
