"""Run parameters and thresholds, kept in frozen dataclasses so results repeat."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The run instant stamped on every derived table, and the date that stands in for "today".
DEFAULT_RUN_TS = dt.datetime(2025, 5, 1, 0, 0, 0)
DEFAULT_AS_OF = dt.date(2025, 4, 30)

# The only accepted layout of charted and stored times.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class MeldItems:
    """Lab item ids of the four MELD inputs; items are known by id, never by name."""

    bilirubin: int = 810001
    inr: int = 810002
    creatinine: int = 810003
    sodium: int = 810004

    def as_dict(self) -> dict[str, int]:
        return {
            "bilirubin": self.bilirubin,
            "inr": self.inr,
            "creatinine": self.creatinine,
            "sodium": self.sodium,
        }


@dataclass(frozen=True)
class MeldBounds:
    """Input clamps of the log MELD formula: bilirubin, INR and creatinine."""

    bilirubin: tuple[float, float] = (1.0, 50.0)
    inr: tuple[float, float] = (1.0, 10.0)
    creatinine: tuple[float, float] = (1.0, 10.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Pass marks of the raw-data quality gates."""

    completeness: float = 0.95
    accuracy: float = 0.98
    consistency: float = 0.99


@dataclass(frozen=True)
class FormulaPolicy:
    """Allow-lists for measure formulas produced by the question app, and its complexity cap."""

    functions: tuple[str, ...] = (
        "CALCULATE", "FILTER", "SUM", "AVERAGE", "COUNT", "COUNTROWS", "DATESINPERIOD",
        "DATEADD", "SAMEPERIODLASTYEAR", "RELATED", "DIVIDE", "IF", "HASONEVALUE", "ALL",
        "LASTDATE", "TODAY", "MONTH", "YEAR",
    )
    tables: tuple[str, ...] = ("patients", "meld_scores", "lab_results")
    columns: tuple[str, ...] = (
        "patient_id", "meld_score", "bilirubin", "inr", "creatinine", "risk_category",
        "admission_date", "discharge_date",
    )
    max_complexity: int = 5


@dataclass(frozen=True)
class RunParams:
    """Parameters of one nightly run."""

    run_ts: dt.datetime = DEFAULT_RUN_TS
    as_of: dt.date = DEFAULT_AS_OF
    items: MeldItems = field(default_factory=MeldItems)
