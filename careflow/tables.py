"""The derived tables over one source folder, built lazily and shared by the queries.

`ClinicalTables(spark, source_dir)` exposes each raw input and each derived table as a lazily
built DataFrame.  Nothing runs until an action; each query composes the plans it needs and
Catalyst prunes columns and pushes filters down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from careflow.config import RunParams
from careflow.functions.times import subject_id_of
from careflow.operators import bronze, gold, meld, model, silver
from careflow.session import ensure_settings
from careflow.sources.raw import read_table


PATIENT_TABLES = ("chartevents", "labevents", "admissions")


class ClinicalTables:
    """Raw and derived tables of one source folder under one set of run parameters."""

    def __init__(self, spark: SparkSession, source_dir: str, params: RunParams = RunParams()):
        ensure_settings(spark)
        self.spark = spark
        self.source_dir = source_dir
        self.params = params
        self.subjects: DataFrame | None = None

    def raw(self, name: str) -> DataFrame:
        table = read_table(self.spark, self.source_dir, name)
        if self.subjects is None or name not in PATIENT_TABLES:
            return table
        subject = table["subject_id"] if name == "admissions" else subject_id_of(table["patient_id"])
        return table.join(self.subjects, subject == self.subjects["_subject"], "left_semi")

    def for_patients(self, subjects: DataFrame) -> ClinicalTables:
        """The same tables for a group of patients (subject_id) alone; rows of others go before any other step."""
        group = ClinicalTables(self.spark, self.source_dir, self.params)
        group.subjects = subjects.select(subjects["subject_id"].alias("_subject"))
        return group

    def patient_group(self, filters: dict[str, Column | str]) -> DataFrame:
        """subject_id of the patients with a row that passes in each filtered table.

        `filters` maps names of tables with a subject_id to conditions; null and missing rows do not pass. Each table
        is derived only for patients that passed the ones before, so name cheap tables first.
        """
        tables, subjects = self, None
        for name, condition in filters.items():
            subjects = getattr(tables, name).where(condition).select("subject_id").distinct()
            tables = self.for_patients(subjects)
        return subjects

    # Bronze and silver.
    @cached_property
    def bronze_chart(self) -> DataFrame:
        return bronze.bronze_chartevents(self.raw("chartevents"), self.params.run_ts)

    @cached_property
    def bronze_lab(self) -> DataFrame:
        return bronze.bronze_labevents(self.raw("labevents"), self.params.run_ts)

    @cached_property
    def hourly(self) -> DataFrame:
        return silver.hourly_measurements(self.bronze_chart, self.bronze_lab)

    @cached_property
    def combined(self) -> DataFrame:
        return silver.combined_measurements(self.hourly, self.params.run_ts)

    @cached_property
    def patient_summary(self) -> DataFrame:
        return silver.patient_summary(self.combined, self.params.run_ts)

    @cached_property
    def daily_summary(self) -> DataFrame:
        return silver.daily_summary(self.combined, self.params.run_ts)

    # MELD and gold.
    @cached_property
    def meld_inputs(self) -> DataFrame:
        return meld.meld_inputs_asof(self.bronze_lab, self.params.items)

    @cached_property
    def gold_meld(self) -> DataFrame:
        return meld.gold_meld_scores(meld.latest_meld_inputs(self.bronze_lab, self.params.items), self.params.run_ts)

    @cached_property
    def stratification(self) -> DataFrame:
        return gold.risk_stratification(self.patient_summary, self.gold_meld, self.params.run_ts)

    @cached_property
    def profiles(self) -> DataFrame:
        return gold.patient_profiles(self.stratification)

    @cached_property
    def decision_support(self) -> DataFrame:
        return gold.clinical_decision_support(self.combined, self.gold_meld)

    @cached_property
    def summary_statistics(self) -> DataFrame:
        return gold.summary_statistics(self.daily_summary, self.params.run_ts)

    # Reporting model.
    @cached_property
    def patients(self) -> DataFrame:
        return model.patient_stays(self.raw("admissions"))

    @cached_property
    def meld_history(self) -> DataFrame:
        return meld.meld_score_history(self.meld_inputs)

    @cached_property
    def lab_results(self) -> DataFrame:
        return model.lab_results(self.bronze_lab, self.raw("itemid_to_variable_map"))

    @cached_property
    def clinical_indicators(self) -> DataFrame:
        return model.clinical_indicators(self.bronze_chart, self.bronze_lab)

    @cached_property
    def risk_assessment(self) -> DataFrame:
        return model.risk_assessment(self.meld_history, self.params.as_of)

    # Uploaded cohort and question log.
    @cached_property
    def cohort(self) -> DataFrame:
        return self.raw("meld_cohort")

    @cached_property
    def question_log(self) -> DataFrame:
        return self.raw("question_log")
