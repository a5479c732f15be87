"""careflow: intensive-care analytics as Spark DataFrame and Structured Streaming jobs.

The package cleans bedside and laboratory measurements, rolls them up by hour, day and
patient, scores liver-disease severity (MELD) from each patient's labs, and derives risk
tiers, alerts, cohort statistics, reporting-model tables, row-level security views and
question routing.  Every operator is a function from DataFrames (or Columns) to a
DataFrame (or Column), so Catalyst plans each job as a whole.
"""

__version__ = "0.1.0"
