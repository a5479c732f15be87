"""Declared schemas of the raw inputs.  Types are never inferred from the data."""

from __future__ import annotations

from pyspark.sql import types as T

CHARTEVENTS = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("itemid", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("valuenum", T.DoubleType()),
    T.StructField("charttime", T.StringType()),
    T.StructField("storetime", T.StringType()),
    T.StructField("caregiver_id", T.StringType()),
    T.StructField("warning", T.IntegerType()),
    T.StructField("error", T.IntegerType()),
    T.StructField("resultstatus", T.StringType()),
])

LABEVENTS = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("itemid", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("valuenum", T.DoubleType()),
    T.StructField("charttime", T.StringType()),
    T.StructField("storetime", T.StringType()),
    T.StructField("specimen_id", T.StringType()),
    T.StructField("flag", T.StringType()),
    T.StructField("priority", T.StringType()),
])

ITEM_MAP = T.StructType([
    T.StructField("itemid", T.LongType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("normal_range", T.StringType()),
])

ADMISSIONS = T.StructType([
    T.StructField("hadm_id", T.LongType()),
    T.StructField("subject_id", T.LongType()),
    T.StructField("hospital_id", T.LongType()),
    T.StructField("admission_date", T.TimestampType()),
    T.StructField("discharge_date", T.TimestampType()),
    T.StructField("age", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("admission_type", T.StringType()),
])

HOSPITALS = T.StructType([
    T.StructField("hospital_id", T.LongType()),
    T.StructField("hospital_name", T.StringType()),
    T.StructField("region", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("region", T.StringType()),
])

QUESTION_LOG = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("question", T.StringType()),
    T.StructField("formula", T.StringType()),
    T.StructField("success", T.BooleanType()),
])

MELD_COHORT = T.StructType([
    T.StructField("patient_id", T.StringType()),
    T.StructField("score_date", T.DateType()),
    T.StructField("meld_score", T.DoubleType()),
    T.StructField("bilirubin", T.DoubleType()),
    T.StructField("inr", T.DoubleType()),
    T.StructField("creatinine", T.DoubleType()),
    T.StructField("sodium", T.DoubleType()),
])

RAW = {
    "chartevents": CHARTEVENTS,
    "labevents": LABEVENTS,
    "itemid_to_variable_map": ITEM_MAP,
    "admissions": ADMISSIONS,
    "hospitals": HOSPITALS,
    "users": USERS,
    "question_log": QUESTION_LOG,
    "meld_cohort": MELD_COHORT,
}
