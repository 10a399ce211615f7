"""Reconciliation of the CRM export against the operations log, and checks of cleaned appointments.

The comparison runs one way: every operations-log row is matched to every CRM row
with the same appointment id (a left join shuffled on the id). The three
CRM checks share that single join: each aligned row yields an array of at most
three issue structs, which is compacted and exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.rounding import exact_double_round
from carepulse.operators.cleaning import APPOINTMENTS_CLEAN_CTE

MISSING_STATUS = "Missing status in CRM"
STATUS_MISMATCH = "Status mismatch"
REVENUE_DISCREPANCY = "Revenue discrepancy"
SCHEDULING_CONFLICT = "Scheduling conflict"
FOLLOW_UP_GAP = "Follow-up gap"

#: Issue texts stored in the reconciliation log; downstream readers match on them.
MISSING_STATUS_DETAIL = "CRM has no status — possible sync lag"
SCHEDULING_CONFLICT_DETAIL = "Patient has 2+ completed appointments on same day"
FOLLOW_UP_GAP_DETAIL = "Follow-up required but no reminder sent"

#: Fixed recommendation lines of the management summary.
RECOMMENDATIONS = [
    "1. Investigate CRM sync lag for missing status records",
    "2. Review revenue rounding rules between CRM and OPS systems",
    "3. Contact patients with scheduling conflicts to reschedule",
    "4. Assign follow-up calls for all flagged gap appointments",
]

ISSUE_COLUMNS = ["appointment_id", "issue_type", "detail"]


def align_sources(ops: DataFrame, crm: DataFrame, key: str = "appointment_id",
                  compared: tuple[str, ...] = ("status", "revenue")) -> DataFrame:
    """Every log row beside every CRM row with the same key; log rows without a match keep nulls."""
    right = crm.select(F.col(key), *[F.col(c).alias(f"crm_{c}") for c in compared])
    return ops.select(key, *compared).join(right, key, "left")


def _missing_cond():
    return F.col("crm_status").isNull()


def _mismatch_cond():
    return F.col("crm_status").isNotNull() & ~F.col("status").eqNullSafe(F.col("crm_status"))


def _revenue_cond(tolerance):
    return (
        F.col("revenue").isNotNull()
        & F.col("crm_revenue").isNotNull()
        & (F.abs(F.col("revenue") - F.col("crm_revenue")) > F.lit(tolerance))
    )


def _mismatch_detail():
    return F.concat(F.lit("OPS: "), F.coalesce(F.col("status"), F.lit("nan")), F.lit(" | CRM: "), F.col("crm_status"))


def _whole(c):
    """Money rounded to a whole number (ties to even), written without separators."""
    return F.bround(c, 0).cast("decimal(20,0)").cast("string")


def _revenue_detail():
    diff = F.abs(F.col("revenue") - F.col("crm_revenue"))
    return F.concat(
        F.lit("OPS: AED "), _whole(F.col("revenue")),
        F.lit(" | CRM: AED "), _whole(F.col("crm_revenue")),
        F.lit(" (diff: AED "), _whole(diff), F.lit(")"),
    )


def recon_missing_status(aligned: DataFrame) -> DataFrame:
    """Aligned rows whose CRM status is null: the CRM row is absent or has no status."""
    return aligned.filter(_missing_cond()).select(
        "appointment_id", F.lit(MISSING_STATUS).alias("issue_type"), F.lit(MISSING_STATUS_DETAIL).alias("detail")
    )


def recon_status_mismatch(aligned: DataFrame) -> DataFrame:
    """CRM status present and not the same text as the log status (a null log status differs)."""
    return aligned.filter(_mismatch_cond()).select(
        "appointment_id", F.lit(STATUS_MISMATCH).alias("issue_type"), _mismatch_detail().alias("detail")
    )


def recon_revenue(aligned: DataFrame, tolerance: float = 1) -> DataFrame:
    """Both revenues present and differing by more than ``tolerance`` (exact decimal difference)."""
    return aligned.filter(_revenue_cond(tolerance)).select(
        "appointment_id", F.lit(REVENUE_DISCREPANCY).alias("issue_type"), _revenue_detail().alias("detail")
    )


def crm_issue_list(tolerance: float = 1) -> Column:
    """The issues (issue_type, detail) that the three CRM checks find in an aligned row."""
    def issue(cond, kind, detail):
        return F.when(cond, F.struct(F.lit(kind).alias("issue_type"), detail.alias("detail")))

    return F.array_compact(
        F.array(
            issue(_missing_cond(), MISSING_STATUS, F.lit(MISSING_STATUS_DETAIL)),
            issue(_mismatch_cond(), STATUS_MISMATCH, _mismatch_detail()),
            issue(_revenue_cond(tolerance), REVENUE_DISCREPANCY, _revenue_detail()),
        )
    )


def crm_issues(aligned: DataFrame, tolerance: float = 1) -> DataFrame:
    """All three CRM checks from one pass over the aligned rows."""
    return (
        aligned.select("appointment_id", F.explode(crm_issue_list(tolerance)).alias("i"))
        .select("appointment_id", "i.issue_type", "i.detail")
    )


def recon_schedule_conflicts(appointments_clean: DataFrame) -> DataFrame:
    """Completed visits sharing patient and date with another completed visit, one row per visit.

    Group sizes come from a hash aggregation (partial counts before the shuffle),
    then the repeated (patient, date) keys are semi-joined back. The visits of a
    very busy id, such as a walk-in placeholder, spread over its days.
    The visits are read twice, so pass a saved table rather than one that is still to be cleaned.
    """
    keys = ["patient_id", "appointment_date"]
    completed = appointments_clean.filter((F.col("status") == "Completed") & F.col("patient_id").isNotNull())
    repeated = completed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(*keys)
    return completed.join(repeated, keys, "left_semi").select(
        "appointment_id", "patient_id", "appointment_date", "specialty",
        F.lit(SCHEDULING_CONFLICT).alias("issue_type"), F.lit(SCHEDULING_CONFLICT_DETAIL).alias("detail"),
    )


def recon_followup_gaps(appointments_clean: DataFrame) -> DataFrame:
    """Completed visits that need a follow-up but had no reminder sent (exact, case-sensitive)."""
    return appointments_clean.filter(
        (F.col("follow_up_needed") == "Yes") & (F.col("status") == "Completed") & (F.col("reminder_sent") == "No")
    ).select(
        "appointment_id", "patient_id", "specialty", "appointment_date",
        F.lit(FOLLOW_UP_GAP).alias("issue_type"), F.lit(FOLLOW_UP_GAP_DETAIL).alias("detail"),
    )


def issue_log(ops: DataFrame, crm: DataFrame, appointments_clean: DataFrame, tolerance: float = 1) -> DataFrame:
    """UNION ALL of the five checks as (appointment_id, issue_type, detail)."""
    aligned = align_sources(ops, crm)
    return (
        crm_issues(aligned, tolerance)
        .unionByName(recon_schedule_conflicts(appointments_clean).select(*ISSUE_COLUMNS))
        .unionByName(recon_followup_gaps(appointments_clean).select(*ISSUE_COLUMNS))
    )


def recon_issue_breakdown(log: DataFrame) -> DataFrame:
    """Count and share of issues per type, largest first; types without issues are absent."""
    counts = log.groupBy("issue_type").agg(F.count(F.lit(1)).alias("issue_count"))
    # The total is summed from the (at most five) per-type counts, so the log is computed once.
    total = counts.agg(F.sum("issue_count").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(
            "issue_type",
            "issue_count",
            exact_double_round(F.col("issue_count") / F.col("_total") * 100, 1).alias("share_pct"),
        )
        .orderBy(F.desc("issue_count"), F.asc("issue_type"))
    )


def recon_summary(ops: DataFrame, log: DataFrame, breakdown: DataFrame, generated_at,
                  title: str = "Clinic Operations Reporting",
                  log_path: str = "reports/reconciliation_report.csv") -> DataFrame:
    """Management summary text as (line_no, line).

    ``generated_at`` is a timestamp column expression or a ``datetime``. Figures
    come from one-row aggregates; breakdown lines are numbered by a window over
    at most five rows.
    """
    from pyspark.sql import Window

    rule = "=" * 60
    if not hasattr(generated_at, "_jc"):
        generated_at = F.lit(generated_at).cast("timestamp")
    stats = (
        ops.agg(F.count(F.lit(1)).alias("n_ops"))
        .crossJoin(log.agg(F.count(F.lit(1)).alias("n_issues")))
        .crossJoin(breakdown.agg(F.count(F.lit(1)).alias("n_types")))
    )

    def lines(first_no, texts):
        return F.array(*[F.struct((first_no + F.lit(i)).cast("int").alias("line_no"), t.alias("line"))
                         for i, t in enumerate(texts)])

    head = [
        F.lit(rule), F.lit("RECONCILIATION SUMMARY REPORT"), F.lit(title),
        F.concat(F.lit("Generated: "), F.date_format(generated_at, "yyyy-MM-dd HH:mm")),
        F.lit(rule), F.lit(""),
        F.concat(F.lit("Total records compared   : "), F.format_number(F.col("n_ops"), 0)),
        F.concat(F.lit("Total issues detected    : "), F.format_number(F.col("n_issues"), 0)),
        F.lit(""), F.lit("BREAKDOWN BY ISSUE TYPE:"),
    ]
    tail = [F.lit(""), F.lit("RECOMMENDATIONS:"), *[F.lit("  " + r) for r in RECOMMENDATIONS],
            F.lit(""), F.lit("Full details: " + log_path), F.lit(rule)]
    fixed = stats.select(
        F.explode(F.concat(lines(F.lit(1), head), lines(F.col("n_types") + 11, tail))).alias("l")
    ).select("l.line_no", "l.line")
    ordered = Window.orderBy(F.desc("issue_count"), F.asc("issue_type"))
    body = breakdown.select(
        (F.row_number().over(ordered) + 10).cast("int").alias("line_no"),
        F.concat(
            F.lit("  "), F.format_string("%-35s", F.col("issue_type")), F.lit(": "),
            F.format_string("%4d", F.col("issue_count")), F.lit(" ("),
            F.format_number(F.col("share_pct"), 1), F.lit("%)"),
        ).alias("line"),
    )
    return fixed.unionByName(body).orderBy("line_no")


def two_way_reconcile(ops: DataFrame, crm: DataFrame, key: str = "appointment_id") -> DataFrame:
    """Classify every id of either table as both, ops_only or crm_only, with row counts and status agreement.

    Each side is first reduced to one row per id (hash aggregation), then the two
    aggregates are full-outer-joined; both are already partitioned by the id.
    """
    def side(df, prefix):
        return df.groupBy(key).agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.count("status").alias(f"_{prefix}_nn"),
            F.min("status").alias(f"_{prefix}_min"),
            F.max("status").alias(f"_{prefix}_max"),
        )

    j = side(ops, "ops").join(side(crm, "crm"), key, "full_outer")

    def single(prefix):
        return (F.col(f"_{prefix}_nn") == F.col(f"{prefix}_rows")) & (F.col(f"_{prefix}_min") == F.col(f"_{prefix}_max"))

    both = F.col("ops_rows").isNotNull() & F.col("crm_rows").isNotNull()
    agrees = single("ops") & single("crm") & (F.col("_ops_min") == F.col("_crm_min"))
    return j.select(
        key,
        F.coalesce(F.col("ops_rows"), F.lit(0)).alias("ops_rows"),
        F.coalesce(F.col("crm_rows"), F.lit(0)).alias("crm_rows"),
        F.when(both, F.lit("both")).when(F.col("ops_rows").isNotNull(), F.lit("ops_only"))
        .otherwise(F.lit("crm_only")).alias("presence"),
        F.when(both, F.coalesce(agrees, F.lit(False))).alias("status_agrees"),
    )


def first_logged(ops: DataFrame, key: str = "appointment_id", stamp: str = "logged_at") -> DataFrame:
    """Each id's earliest-logged row (rows equal in id and stamp are copies, so the pick is unique)."""
    from carepulse.sources.tables import keep_first

    return keep_first(ops, key, order=stamp)


def book_vs_ops_consistency(appointments_clean: DataFrame, ops: DataFrame) -> DataFrame:
    """Appointments missing from the book or the log, and those whose status text differs."""
    log = first_logged(ops).select("appointment_id", F.col("status").alias("log_status"), F.lit(True).alias("_in_log"))
    book = appointments_clean.select("appointment_id", F.col("status").alias("book_status"), F.lit(True).alias("_in_book"))
    j = book.join(log, "appointment_id", "full_outer")
    category = (
        F.when(F.col("_in_log").isNull(), F.lit("book_only"))
        .when(F.col("_in_book").isNull(), F.lit("log_only"))
        .when(~F.col("book_status").eqNullSafe(F.col("log_status")), F.lit("status_differs"))
    )
    return j.select("appointment_id", category.alias("category"), "book_status", "log_status").filter(
        F.col("category").isNotNull()
    )


# Reference SQL (DuckDB dialect).

ALIGN_SOURCES_SQL = """SELECT o.appointment_id, o.status, o.revenue, c.status AS crm_status, c.revenue AS crm_revenue
FROM operational_logs o LEFT JOIN crm_exports c ON o.appointment_id = c.appointment_id"""

RECON_MISSING_STATUS_SQL = f"""SELECT appointment_id, '{MISSING_STATUS}' AS issue_type, '{MISSING_STATUS_DETAIL}' AS detail
FROM ({ALIGN_SOURCES_SQL}) WHERE crm_status IS NULL"""

RECON_STATUS_MISMATCH_SQL = f"""SELECT appointment_id, '{STATUS_MISMATCH}' AS issue_type,
       'OPS: ' || coalesce(status, 'nan') || ' | CRM: ' || crm_status AS detail
FROM ({ALIGN_SOURCES_SQL}) WHERE crm_status IS NOT NULL AND status IS DISTINCT FROM crm_status"""


def _whole_sql(x: str) -> str:
    return f"CAST(CAST(round_even(CAST({x} AS DOUBLE), 0) AS BIGINT) AS VARCHAR)"


RECON_REVENUE_SQL = f"""SELECT appointment_id, '{REVENUE_DISCREPANCY}' AS issue_type,
       'OPS: AED ' || {_whole_sql('revenue')} || ' | CRM: AED ' || {_whole_sql('crm_revenue')}
       || ' (diff: AED ' || {_whole_sql('abs(revenue - crm_revenue)')} || ')' AS detail
FROM ({ALIGN_SOURCES_SQL}) WHERE abs(revenue - crm_revenue) > 1"""

RECON_SCHEDULE_CONFLICTS_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE},
completed AS (SELECT * FROM appointments_clean WHERE status = 'Completed' AND patient_id IS NOT NULL)
SELECT appointment_id, patient_id, appointment_date, specialty, '{SCHEDULING_CONFLICT}' AS issue_type,
       '{SCHEDULING_CONFLICT_DETAIL}' AS detail
FROM completed QUALIFY count(*) OVER (PARTITION BY patient_id, appointment_date) > 1"""

RECON_FOLLOWUP_GAPS_SQL = f"""WITH {APPOINTMENTS_CLEAN_CTE}
SELECT appointment_id, patient_id, specialty, appointment_date, '{FOLLOW_UP_GAP}' AS issue_type,
       '{FOLLOW_UP_GAP_DETAIL}' AS detail
FROM appointments_clean WHERE follow_up_needed = 'Yes' AND status = 'Completed' AND reminder_sent = 'No'"""

TWO_WAY_RECONCILE_SQL = """WITH o AS (
    SELECT appointment_id, count(*) AS n, count(status) AS nn, min(status) AS lo, max(status) AS hi
    FROM operational_logs GROUP BY 1),
c AS (
    SELECT appointment_id, count(*) AS n, count(status) AS nn, min(status) AS lo, max(status) AS hi
    FROM crm_exports GROUP BY 1)
SELECT coalesce(o.appointment_id, c.appointment_id) AS appointment_id,
       coalesce(o.n, 0) AS ops_rows, coalesce(c.n, 0) AS crm_rows,
       CASE WHEN o.n IS NOT NULL AND c.n IS NOT NULL THEN 'both'
            WHEN o.n IS NOT NULL THEN 'ops_only' ELSE 'crm_only' END AS presence,
       CASE WHEN o.n IS NOT NULL AND c.n IS NOT NULL THEN
            coalesce(o.nn = o.n AND c.nn = c.n AND o.lo = o.hi AND c.lo = c.hi AND o.lo = c.lo, false) END
            AS status_agrees
FROM o FULL OUTER JOIN c ON o.appointment_id = c.appointment_id"""
