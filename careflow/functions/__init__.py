"""Column-level building blocks: banding ladders, time parsing, MELD formulas and text rules.

Each function takes and returns `pyspark.sql.Column`, so it stays inside whole-stage codegen.
"""
