"""carepulse: clinic-operations cleaning, KPI, reconciliation and reporting jobs on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and distributes the work. Whole jobs
(cleaning, reconciliation, publishing) live in :mod:`carepulse.plans`, streaming
jobs in :mod:`carepulse.streaming`.
"""

__version__ = "0.1.0"
