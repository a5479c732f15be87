"""Row-level security of the reporting model, evaluated for every known user.

Known users are the distinct names in `users` and in the question log.  A user's grants are
reduced to one row per user first; the protected tables are reduced to counts per region (or one
total), so each user joins a small lookup rather than the protected rows.  Totals enter as
scalar subqueries.  Row security is a filter, not an access control: anyone who can read the
files can bypass it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow import sqltext
from careflow.operators.measures import dashboard_slice

SEE_PATIENTS = ("ICU", "Admin")
SEE_SCORES = ("Doctor", "Admin")


def rls_own_rows(df: DataFrame, user: str) -> DataFrame:
    """Rows whose patient_id equals the user name exactly."""
    return df.filter(F.col("patient_id") == F.lit(user))


def known_users(users: DataFrame, question_log: DataFrame) -> DataFrame:
    return users.select("user_name").unionByName(question_log.select("user_name")).distinct()


def _values_with_null(c: str) -> tuple[Column, Column]:
    """Distinct values of a grant column, a null counting as one value, and the maximum value."""
    n = F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))
    return n.cast("bigint"), F.max(c)


def _grants(users: DataFrame, question_log: DataFrame, c: str, null_is_value: bool) -> DataFrame:
    """One row per known user: the number of distinct values of grant column `c`, and the value
    when there is one."""
    n, one = _values_with_null(c) if null_is_value else (F.count_distinct(c), F.max(c))
    per_user = users.groupBy("user_name").agg(n.alias("n"), one.alias("value"))
    return (known_users(users, question_log).join(per_user, "user_name", "left")
            .select("user_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "value"))


def department_visibility(users: DataFrame, question_log: DataFrame) -> DataFrame:
    """Per known user: number of departments and whether patients are visible (not with a single other department)."""
    g = _grants(users, question_log, "department", null_is_value=True)
    one = F.col("n") == 1
    visible = F.when(one, F.coalesce(F.col("value").isin(*SEE_PATIENTS), F.lit(False))).otherwise(True)
    return g.select("user_name", F.col("n").alias("n_departments"), visible.alias("visible"))


def rls_department(users: DataFrame, question_log: DataFrame, patients: DataFrame) -> DataFrame:
    """One department in ICU or Admin: all patients; one other department: none; else all."""
    total = patients.agg(F.count(F.lit(1))).scalar()
    v = department_visibility(users, question_log)
    return v.select("user_name", "n_departments", "visible",
                    F.when(F.col("visible"), total).otherwise(F.lit(0)).cast("bigint").alias("n_visible_patients"))


def role_visibility(users: DataFrame, question_log: DataFrame) -> DataFrame:
    """Per known user: number of roles and whether score rows are visible (one Doctor or Admin role)."""
    g = _grants(users, question_log, "role", null_is_value=False)
    visible = (F.col("n") == 1) & F.coalesce(F.col("value").isin(*SEE_SCORES), F.lit(False))
    return g.select("user_name", F.col("n").alias("n_roles"), visible.alias("visible"))


def hidden_tables(users: DataFrame, question_log: DataFrame) -> DataFrame:
    """(user_name, table_name) of the model tables that a known user sees nothing of."""
    rules = {"patients": department_visibility(users, question_log), "meld_scores": role_visibility(users, question_log)}
    parts = [v.where(~F.col("visible")).select("user_name", F.lit(name).alias("table_name")) for name, v in rules.items()]
    return parts[0].unionByName(parts[1])


def rls_role(users: DataFrame, question_log: DataFrame, scores: DataFrame) -> DataFrame:
    total = scores.agg(F.count(F.lit(1))).scalar()
    v = role_visibility(users, question_log)
    return v.select("user_name", "n_roles", "visible",
                    F.when(F.col("visible"), total).otherwise(F.lit(0)).cast("bigint")
                    .alias("n_visible_scores"))


def rls_region(users: DataFrame, question_log: DataFrame, assessment: DataFrame,
               patients: DataFrame, hospitals: DataFrame) -> DataFrame:
    """One region: assessments of patients whose hospital lies in it; none or several: all rows."""
    total = assessment.agg(F.count(F.lit(1))).scalar()
    regions = hospitals.select("hospital_id", "region")
    per_region = (assessment.select("subject_id")
                  .join(patients.select("subject_id", "hospital_id"), "subject_id")
                  .join(regions, "hospital_id")
                  .filter(F.col("region").isNotNull())
                  .groupBy("region").agg(F.count(F.lit(1)).alias("_seen")))
    g = _grants(users, question_log, "region", null_is_value=True)
    joined = g.join(per_region, (g["n"] == 1) & (g["value"] == per_region["region"]), "left")
    seen = F.when(F.col("n") == 1, F.coalesce(F.col("_seen"), F.lit(0))).otherwise(total)
    return joined.select("user_name", F.col("n").alias("n_regions"),
                         seen.cast("bigint").alias("n_visible_assessments"))


def secured_risk_counts(users: DataFrame, question_log: DataFrame, scores: DataFrame,
                        preset: str = "High Risk Focus") -> DataFrame:
    """Risk count measures each user's dashboard shows after the role rule and the preset slice."""
    sliced = dashboard_slice(scores, preset)
    counts = sliced.agg(F.struct(
        F.count_if(F.col("risk_category") == "High").alias("high"),
        F.count_if(F.col("risk_category") == "Critical").alias("critical"),
        F.count(F.lit(1)).alias("total"))).scalar()
    v = role_visibility(users, question_log)

    def shown(field: str) -> Column:
        return F.when(F.col("visible"), counts.getField(field)).otherwise(F.lit(0)).cast("bigint")

    return v.select("user_name", shown("high").alias("high_risk_rows"),
                    shown("critical").alias("critical_risk_rows"), shown("total").alias("total_rows"))


# Equivalent SQL (DuckDB).
sqltext.define("known_users", """
SELECT DISTINCT user_name FROM (SELECT user_name FROM users UNION ALL SELECT user_name FROM question_log)
""")
sqltext.define("role_grants", """
SELECT k.user_name, CAST(count(DISTINCT u.role) AS BIGINT) AS n_roles,
  count(DISTINCT u.role) = 1 AND max(u.role) IN ('Doctor', 'Admin') AS visible
FROM known_users k LEFT JOIN users u USING (user_name) GROUP BY k.user_name
""", ("known_users",))
RLS_OWN_ROWS_SQL = sqltext.statement("""
SELECT patient_id, meld_score, risk_category, overall_risk_score, risk_tier, monitoring_frequency
FROM stratification WHERE patient_id = 'P10000042'""", "stratification")
RLS_DEPARTMENT_SQL = sqltext.statement("""
SELECT user_name, n AS n_departments, visible,
  CAST(CASE WHEN visible THEN (SELECT count(*) FROM patients) ELSE 0 END AS BIGINT) AS n_visible_patients
FROM (SELECT k.user_name, CAST(count(DISTINCT u.department) + max(CASE WHEN u.user_name IS NOT NULL
          AND u.department IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n,
        CASE WHEN count(DISTINCT u.department) + max(CASE WHEN u.user_name IS NOT NULL
          AND u.department IS NULL THEN 1 ELSE 0 END) = 1
          THEN coalesce(max(u.department) IN ('ICU', 'Admin'), false) ELSE true END AS visible
      FROM known_users k LEFT JOIN users u USING (user_name) GROUP BY k.user_name)
""", "known_users", "patients")
RLS_ROLE_SQL = sqltext.statement("""
SELECT user_name, n_roles, visible,
  CAST(CASE WHEN visible THEN (SELECT count(*) FROM meld_history) ELSE 0 END AS BIGINT) AS n_visible_scores
FROM role_grants""", "role_grants", "meld_history")
RLS_REGION_SQL = sqltext.statement("""
SELECT g.user_name, g.n AS n_regions,
  CAST(CASE WHEN g.n = 1 THEN (SELECT count(*) FROM risk_assessment a JOIN patients p USING (subject_id)
                               JOIN hospitals h ON h.hospital_id = p.hospital_id WHERE h.region = g.value)
            ELSE (SELECT count(*) FROM risk_assessment) END AS BIGINT) AS n_visible_assessments
FROM (SELECT k.user_name, count(DISTINCT u.region) + max(CASE WHEN u.user_name IS NOT NULL
        AND u.region IS NULL THEN 1 ELSE 0 END) AS n, max(u.region) AS value
      FROM known_users k LEFT JOIN users u USING (user_name) GROUP BY k.user_name) g
""", "known_users", "risk_assessment", "patients")
SECURED_RISK_COUNTS_SQL = sqltext.statement("""
SELECT user_name,
  CAST(CASE WHEN visible THEN (SELECT count(*) FROM meld_history WHERE risk_category = 'High'
                               AND meld_score BETWEEN 0 AND 50) ELSE 0 END AS BIGINT) AS high_risk_rows,
  CAST(CASE WHEN visible THEN (SELECT count(*) FROM meld_history WHERE risk_category = 'Critical'
                               AND meld_score BETWEEN 0 AND 50) ELSE 0 END AS BIGINT) AS critical_risk_rows,
  CAST(CASE WHEN visible THEN (SELECT count(*) FROM meld_history WHERE risk_category IN ('High', 'Critical')
                               AND meld_score BETWEEN 0 AND 50) ELSE 0 END AS BIGINT) AS total_rows
FROM role_grants""", "role_grants", "meld_history")
