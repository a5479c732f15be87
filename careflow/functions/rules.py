"""Banding ladders.  Each ladder is first-match, top to bottom.

The value bands ignore item and unit, and the "patient risk" labels describe data quality
rather than clinical risk; both are kept as the clinical pipeline defines them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ladder(branches: Sequence[tuple[Column, object]], otherwise: object) -> Column:
    """Build `CASE WHEN c1 THEN v1 ... ELSE otherwise END` from (condition, value) pairs."""
    expr = None
    for cond, value in branches:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(otherwise)


def chart_quality_score(error: Column, warning: Column) -> Column:
    """Bedside data quality: error flag 0.5, warning flag 0.8, else 1.0 (null flags are not 1)."""
    return ladder([(error == 1, 0.5), (warning == 1, 0.8)], 1.0)


LAB_FLAGS_LOWERING_QUALITY = ("A", "B", "C", "D")


def lab_quality_score(flag: Column) -> Column:
    """Lab data quality: 0.7 when the flag is exactly A, B, C or D (case and spaces matter)."""
    return ladder([(flag.isin(*LAB_FLAGS_LOWERING_QUALITY), 0.7)], 1.0)


def value_category(value: Column) -> Column:
    """Value band: below 0.5 Critical, below 0.8 High, below 1.0 Medium, else Low."""
    return ladder([(value < 0.5, "Critical"), (value < 0.8, "High"), (value < 1.0, "Medium")], "Low")


def quality_risk_label(quality: Column) -> Column:
    """Quality band label: below 0.7 High Risk, below 0.9 Medium Risk, else Low Risk."""
    return ladder([(quality < 0.7, "High Risk"), (quality < 0.9, "Medium Risk")], "Low Risk")


def quality_risk_score(quality: Column) -> Column:
    """Quality band as a number: below 0.7 → 3, below 0.9 → 2, else 1."""
    return ladder([(quality < 0.7, 3), (quality < 0.9, 2)], 1).cast("int")


def volatility_trend(min_value: Column, max_value: Column, avg_value: Column) -> Column:
    """Spread of an hour's readings: Volatile, Stable or Very Stable."""
    spread = max_value - min_value
    return ladder(
        [(spread > avg_value * 0.5, "Volatile"), (spread > avg_value * 0.2, "Stable")],
        "Very Stable",
    )


def meld_risk_pipeline(score: Column) -> tuple[Column, Column]:
    """Pipeline MELD bands: at most 10 Low (1), at most 20 Medium (2), else High (3)."""
    category = F.when(score.isNull(), None).otherwise(
        ladder([(score <= 10, "Low"), (score <= 20, "Medium")], "High"))
    number = F.when(score.isNull(), None).otherwise(
        ladder([(score <= 10, 1), (score <= 20, 2)], 3)).cast("int")
    return category, number


def meld_risk_clinical(score: Column) -> Column:
    """Clinical MELD bands of the cohort app: at least 25 High Risk, at least 15 Medium Risk."""
    return F.when(score.isNull(), None).otherwise(
        ladder([(score >= 25, "High Risk"), (score >= 15, "Medium Risk")], "Low Risk"))


def meld_risk_four_band(score: Column, cuts: Sequence[float] = (10, 20, 30)) -> Column:
    """Reporting-model MELD bands: at most 10 Low, 20 Medium, 30 High, else Critical."""
    low, medium, high = cuts
    return F.when(score.isNull(), None).otherwise(
        ladder([(score <= low, "Low"), (score <= medium, "Medium"), (score <= high, "High")],
               "Critical"))


def risk_tier(overall: Column) -> tuple[Column, Column]:
    """Overall risk tier and monitoring frequency; a null overall score falls to Tier 3."""
    tier = ladder([(overall <= 2, "Tier 1 - Low Risk"), (overall <= 4, "Tier 2 - Medium Risk")],
                  "Tier 3 - High Risk")
    frequency = ladder([(overall <= 2, "Daily"), (overall <= 4, "Twice Daily")], "Continuous")
    return tier, frequency


def observation_group(measurement_days: Column) -> Column:
    """Length of observation in days (named age_group in the profiles table)."""
    return ladder([(measurement_days <= 7, "Acute"), (measurement_days <= 30, "Subacute")], "Chronic")


def care_complexity(unique_measurements: Column) -> Column:
    """Number of distinct items measured: Simple, Moderate or Complex."""
    return ladder([(unique_measurements <= 3, "Simple"), (unique_measurements <= 6, "Moderate")],
                  "Complex")


def stability_score(measurement_frequency: Column) -> Column:
    """Hourly rows per observed day: at most 1 → 1, at most 3 → 2, else (null too) 3."""
    return ladder([(measurement_frequency <= 1, 1), (measurement_frequency <= 3, 2)], 3).cast("int")


def alert_rules(risk_level: Column, trend: Column) -> tuple[Column, Column, Column]:
    """Alert level, recommended action and priority from an hour's value band and trend."""
    branches = [
        (risk_level == "Critical", ("High Alert", "Immediate Intervention", 3)),
        (risk_level == "High", ("Medium Alert", "Close Monitoring", 2)),
        (trend == "Volatile", ("Low Alert", "Regular Check", 1)),
    ]
    fallback = ("Normal", "Routine Care", 1)
    cols = []
    for i in range(3):
        c = ladder([(cond, out[i]) for cond, out in branches], fallback[i])
        cols.append(c.cast("int") if i == 2 else c)
    return cols[0], cols[1], cols[2]


def icu_severity(length_days: Column) -> Column:
    """Stay length band: at most 3 days Mild, at most 7 Moderate, else Severe; null stays null."""
    return F.when(length_days.isNull(), None).otherwise(
        ladder([(length_days <= 3, "Mild"), (length_days <= 7, "Moderate")], "Severe"))


def clinical_complexity(unique_parameters: Column) -> Column:
    """Distinct parameters measured: at most 3 Low, at most 6 Medium, else High."""
    return ladder([(unique_parameters <= 3, "Low"), (unique_parameters <= 6, "Medium")], "High")
