"""Failed questions and questions about hidden tables, over made-up log rows."""

import datetime as dt

from careflow.operators.questions import access_violations, failed_questions
from careflow.operators.security import hidden_tables

LOG = "question_id long, session_id string, user_name string, asked_at timestamp, question string, formula string, success boolean"


def log(spark, rows):
    return spark.createDataFrame([(i, s, u, dt.datetime(2025, 1, 1, i), q, f, ok) for i, (s, u, q, f, ok) in enumerate(rows)], LOG)


def test_case_and_white_space_never_split_a_question(spark):
    rows = [("a", "Show STATISTICS", False), ("a", " show\t statistics\r\n", False), ("b", "show statistics", None),
            ("c", "show statistics", True), ("b", "﻿show statistics", False), ("b", "ÉTAT", False), ("b", "état", True),
            ("b", "fine", True), ("b", None, False), ("b", " 　", False)]
    got = failed_questions(log(spark, [(s, "u", q, None, ok) for s, q, ok in rows])).collect()
    at = lambda i: dt.datetime(2025, 1, 1, i)
    assert sorted(map(tuple, got)) == [("show statistics", 4, 2, 1, at(1), "statistics"), ("état", 2, 1, 1, at(5), "general"),
                                       ("﻿show statistics", 1, 1, 1, at(4), "statistics")]


def test_who_asked_for_hidden_tables(spark):
    users = spark.createDataFrame([("ann", "ICU", "Nurse", None), ("bob", "Billing", "Doctor", None)],
                                  "user_name string, department string, role string, region string")
    rows = [("ann", "SUM(meld_scores[meld_score]) + COUNTROWS(Meld_Scores)", True), ("ann", "COUNTROWS(patients)", True),
            ("ann", "SUM(meld_scores[x])", None), ("bob", "FILTER(patients, meld_scores[a])", False), ("bob", None, True),
            ("guest", 'IF("patients[", meld_scores[a])', True), ("bob", "COUNTROWS(lab_results)", True)]
    table = log(spark, [("s", u, "q", f, ok) for u, f, ok in rows])
    got = access_violations(table, hidden_tables(users, table)).collect()
    at = lambda i: dt.datetime(2025, 1, 1, i)
    assert sorted(map(tuple, got)) == [("ann", "meld_scores", 2, 1, at(0), at(2)), ("bob", "patients", 1, 0, at(3), at(3)),
                                       ("guest", "meld_scores", 1, 1, at(5), at(5))]
