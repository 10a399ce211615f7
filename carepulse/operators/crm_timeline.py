"""The CRM export against the operations log as it stood at each moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import utc_date
from carepulse.operators.reconcile import crm_issue_list

CRM_ROW = "struct<at: timestamp, status: string, revenue: decimal(8,2)>"


def _merged(ops: DataFrame, crm: DataFrame) -> DataFrame:
    """Rows of both tables as one sequence: (appointment_id, at, log, crm), with the other side null."""
    def row(stamp: str) -> Column:
        return F.struct(F.col(stamp).alias("at"), "status", "revenue").cast(CRM_ROW)

    return ops.select("appointment_id", F.col("logged_at").alias("at"), row("logged_at").alias("log"),
                      F.lit(None).cast(CRM_ROW).alias("crm")).unionByName(
        crm.select("appointment_id", F.col("exported_at").alias("at"), F.lit(None).cast(CRM_ROW).alias("log"),
                   row("exported_at").alias("crm")))


def crm_export_accuracy(ops: DataFrame, crm: DataFrame, tolerance: float = 1) -> DataFrame:
    """Every CRM row beside the log row that held when it was exported, with a verdict.

    Both tables go through one sort by appointment and time, in which each CRM row takes the last log row
    at or before it; there is no join. The verdict is ``right`` if the statuses are the same non-null text
    and the revenues, where both are known, differ by at most ``tolerance``.
    """
    so_far = Window.partitionBy("appointment_id").orderBy("at", F.col("crm").isNotNull())
    rows = _merged(ops, crm).withColumn("held", F.last("log", ignorenulls=True).over(so_far)).filter("crm IS NOT NULL")
    same_status = F.coalesce(F.col("crm.status") == F.col("held.status"), F.lit(False))
    same_revenue = F.coalesce(F.abs(F.col("crm.revenue") - F.col("held.revenue")) <= tolerance, F.lit(True))
    return rows.select(
        "appointment_id", F.col("at").alias("exported_at"), "crm.status", "crm.revenue",
        F.col("held.status").alias("log_status"), F.col("held.revenue").alias("log_revenue"),
        F.col("held.at").alias("logged_at"),
        F.when(F.col("held").isNull(), "not_logged").when(same_status & same_revenue, "right").otherwise("wrong")
        .alias("verdict"))


def recon_issue_lifetimes(ops: DataFrame, crm: DataFrame, run_hour: int = 3, tolerance: float = 1) -> DataFrame:
    """When each discrepancy between the latest log and CRM rows opened and was resolved, by nightly run.

    A run at ``run_hour`` UTC sees the rows stamped before it. An appointment's issues can change only in
    the first run that sees a new row of it, so only these runs are looked at, not every night.
    """
    seen_on = F.date_add(utc_date(F.col("at") - F.make_interval(hours=F.lit(run_hour))), 1)
    # An appointment has a log and a CRM row for each night at most; the latest of either count.
    nights = _merged(ops, crm).groupBy("appointment_id", seen_on.alias("run")).agg(
        F.max("log").alias("log"), F.max("crm").alias("crm"))
    so_far = Window.partitionBy("appointment_id").orderBy("run")
    states = nights.select("appointment_id", "run", *[F.last(side, ignorenulls=True).over(so_far).alias(side)
                                                      for side in ("log", "crm")]).filter("log IS NOT NULL")
    compared = states.select("appointment_id", "run", "log.status", "log.revenue", F.col("crm.status").alias("crm_status"),
                             F.col("crm.revenue").alias("crm_revenue"))
    found = compared.select("appointment_id", "run", crm_issue_list(tolerance)["issue_type"].alias("issues"))
    before = F.coalesce(F.lag("issues").over(so_far), F.array().cast("array<string>"))
    changes = found.withColumn("before", before)
    events = changes.select("appointment_id", "run", F.explode(F.concat(
        F.transform(F.array_except("issues", "before"), lambda i: F.struct(i.alias("issue_type"), F.lit(True).alias("opens"))),
        F.transform(F.array_except("before", "issues"), lambda i: F.struct(i.alias("issue_type"), F.lit(False).alias("opens"))),
    )).alias("e")).select("appointment_id", "run", "e.*")
    following = F.lead("run").over(Window.partitionBy("appointment_id", "issue_type").orderBy("run"))
    return events.withColumn("resolved_on", following).filter("opens").select(
        "appointment_id", "issue_type", F.col("run").alias("opened_on"), "resolved_on")


# Reference SQL (DuckDB dialect).

CRM_EXPORT_ACCURACY_SQL = """WITH l AS (SELECT DISTINCT ON (appointment_id, logged_at) * FROM operational_logs)
SELECT c.appointment_id, c.exported_at, c.status, c.revenue, l.status AS log_status, l.revenue AS log_revenue, l.logged_at,
       CASE WHEN l.logged_at IS NULL THEN 'not_logged'
            WHEN c.status = l.status AND coalesce(abs(c.revenue - l.revenue) <= 1, true) THEN 'right'
            ELSE 'wrong' END AS verdict
FROM crm_exports c ASOF LEFT JOIN l ON c.appointment_id = l.appointment_id AND c.exported_at >= l.logged_at"""

RECON_ISSUE_LIFETIMES_SQL = """WITH stamps AS (
    SELECT appointment_id, logged_at AS stamp FROM operational_logs UNION SELECT appointment_id, exported_at FROM crm_exports),
runs AS (SELECT DISTINCT appointment_id, CAST(timezone('UTC', stamp) - INTERVAL 3 HOUR AS DATE) + 1 AS run FROM stamps),
l AS (SELECT r.appointment_id, r.run, arg_max(o, o.logged_at) AS o FROM runs r JOIN operational_logs o
      ON o.appointment_id = r.appointment_id AND timezone('UTC', o.logged_at) < r.run + INTERVAL 3 HOUR GROUP BY ALL),
c AS (SELECT r.appointment_id, r.run, arg_max(x, x.exported_at) AS x FROM runs r JOIN crm_exports x
      ON x.appointment_id = r.appointment_id AND timezone('UTC', x.exported_at) < r.run + INTERVAL 3 HOUR GROUP BY ALL),
s AS (SELECT l.appointment_id, l.run, o.status AS log_status, o.revenue AS log_revenue, x.status, x.revenue
      FROM l LEFT JOIN c USING (appointment_id, run)),
i AS (SELECT appointment_id, run, 'Missing status in CRM' AS issue_type, status IS NULL AS open FROM s
      UNION ALL SELECT appointment_id, run, 'Status mismatch', status IS NOT NULL AND status IS DISTINCT FROM log_status FROM s
      UNION ALL SELECT appointment_id, run, 'Revenue discrepancy', coalesce(abs(revenue - log_revenue) > 1, false) FROM s),
e AS (SELECT *, lag(open, 1, false) OVER (PARTITION BY appointment_id, issue_type ORDER BY run) AS was FROM i),
d AS (SELECT *, lead(run) OVER (PARTITION BY appointment_id, issue_type ORDER BY run) AS next_change FROM e WHERE open <> was)
SELECT appointment_id, issue_type, run AS opened_on, next_change AS resolved_on FROM d WHERE open"""
