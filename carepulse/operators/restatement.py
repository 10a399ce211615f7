"""How far a week's figures moved after they were first published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.calendar import monday, utc_midnight


def weekly_kpi_restatement(ops: DataFrame, published_after_days: int = 7) -> DataFrame:
    """Visits, no-shows and revenue per week at first publication and over the whole log.

    At any moment an appointment stands as its latest row logged before. A row therefore counts at
    publication if it was logged before and followed by none until then, and in the end if none follows at
    all; so each row needs only the stamp of the next one, and a copy is always followed by its twin.
    """
    following = F.lead("logged_at").over(Window.partitionBy("appointment_id").orderBy("logged_at"))
    published = utc_midnight(F.date_add("week_start", published_after_days))
    rows = ops.select("status", "revenue", monday(F.col("appointment_date")).alias("week_start"), "logged_at",
                      following.alias("next"))
    stood = {"first": (F.col("logged_at") < published) & (F.col("next").isNull() | (F.col("next") >= published)),
             "final": F.col("next").isNull()}
    no_show = F.col("status") == "No-Show"
    return rows.groupBy("week_start").agg(
        *[F.count_if(s).alias(f"{name}_visits") for name, s in stood.items()],
        *[F.count_if(s & no_show).alias(f"{name}_no_shows") for name, s in stood.items()],
        *[F.coalesce(F.sum(F.when(s, F.col("revenue"))), F.lit(0)).cast("decimal(18,2)").alias(f"{name}_revenue")
          for name, s in stood.items()],
    ).filter("first_visits + final_visits > 0")


# Reference SQL (DuckDB dialect): looks at every week's publication moment in turn.

WEEKLY_KPI_RESTATEMENT_SQL = """WITH r AS (
    SELECT DISTINCT appointment_id, logged_at, status, revenue,
           CAST(date_trunc('week', appointment_date) AS DATE) AS week_start FROM operational_logs),
weeks AS (SELECT DISTINCT week_start AS week FROM r),
stood AS (
    SELECT 'first' AS side, * FROM (
        SELECT week, r.* FROM weeks JOIN r ON r.logged_at < CAST(week + 7 AS TIMESTAMP) AT TIME ZONE 'UTC'
        QUALIFY row_number() OVER (PARTITION BY week, appointment_id ORDER BY logged_at DESC) = 1)
    WHERE week = week_start
    UNION ALL
    SELECT 'final', week_start, * FROM (
        SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY logged_at DESC) = 1))
SELECT week_start, count(*) FILTER (side = 'first') AS first_visits, count(*) FILTER (side = 'final') AS final_visits,
       count(*) FILTER (side = 'first' AND status = 'No-Show') AS first_no_shows,
       count(*) FILTER (side = 'final' AND status = 'No-Show') AS final_no_shows,
       CAST(coalesce(sum(revenue) FILTER (side = 'first'), 0) AS DECIMAL(18,2)) AS first_revenue,
       CAST(coalesce(sum(revenue) FILTER (side = 'final'), 0) AS DECIMAL(18,2)) AS final_revenue
FROM stood GROUP BY week_start"""
