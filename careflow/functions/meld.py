"""MELD score formulas.

The linear form is the nightly gold job's simplified score (no logarithms, no bounds).  The log
form follows the published MELD definition (Malinchoc et al. 2000; Kamath et al. 2001), with the
input clamps of the clinical configuration.  Scores are for analytics, not clinical decisions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from careflow.config import MeldBounds

# Coefficients of bilirubin, INR and creatinine, and the constant term.
MELD_COEFFICIENTS = (3.78, 11.2, 9.57)
MELD_CONSTANT = 6.43


def clamp(value: Column, lo: float, hi: float) -> Column:
    """Bound a value to [lo, hi]; a null stays null rather than becoming a bound."""
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(lo)), F.lit(hi)))


def meld_linear(bilirubin: Column, inr: Column, creatinine: Column) -> Column:
    """3.78·bilirubin + 11.2·INR + 9.57·creatinine + 6.43, unrounded and unbounded."""
    b, i, c = MELD_COEFFICIENTS
    return bilirubin * b + inr * i + creatinine * c + F.lit(MELD_CONSTANT)


def log_terms(bilirubin: Column, inr: Column, creatinine: Column,
              bounds: MeldBounds = MeldBounds()) -> tuple[Column, Column, Column]:
    """What each clamped input adds to the log-form score."""
    b, i, c = MELD_COEFFICIENTS
    return (F.log(clamp(bilirubin, *bounds.bilirubin)) * b, F.log(clamp(inr, *bounds.inr)) * i,
            F.log(clamp(creatinine, *bounds.creatinine)) * c)


def meld_log(bilirubin: Column, inr: Column, creatinine: Column,
             bounds: MeldBounds = MeldBounds(), digits: int | None = 6) -> Column:
    """3.78·ln(bilirubin) + 11.2·ln(INR) + 9.57·ln(creatinine) + 6.43 on clamped inputs."""
    b, i, c = log_terms(bilirubin, inr, creatinine, bounds)
    score = b + i + c + F.lit(MELD_CONSTANT)
    return F.round(score, digits) if digits is not None else score


def clip_meld_score(score: Column, lo: float = 6.0, hi: float = 40.0) -> Column:
    """Clip a score to the displayed 6 to 40 range, leaving nulls alone."""
    return clamp(score, lo, hi)
