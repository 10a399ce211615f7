"""Session settings and the shared working folder used by jobs that write state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC for timestamp-to-date conversions, adaptive
#: execution (runtime broadcast choice, partition coalescing, skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}


def build_session(master: str | None = None, app_name: str = "carepulse", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job state.

    It is read from ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context). Only a local-mode session with neither gets a fresh temporary
    folder, which is then also registered as its checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="carepulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under :func:`shared_dir` for one job run."""
    return f"{shared_dir(spark)}/carepulse/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back, for several readers."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(rows: DataFrame, key: str, rows_per_task: int = 500_000) -> DataFrame:
    """The rows dealt out by ``key`` in partitions of about ``rows_per_task``, at least one for each core.

    Packed files say little about the memory that their rows take, so the rows are counted.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))
    return rows.repartition(tasks, key)


def size_shuffle_partitions(spark: SparkSession, paths: list[str], target_bytes: int = 256 << 20,
                            expansion: float = 3.0, minimum: int = 200) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the input size.

    Compressed columnar input expands in memory and in shuffle files, hence
    ``expansion``. Each shuffle partition then holds about ``target_bytes``;
    adaptive execution coalesces small ones, so erring high is cheap while
    erring low makes tasks spill.
    """
    from carepulse.sources.storage import total_bytes

    size = sum(total_bytes(spark, p) for p in paths)
    n = max(minimum, int(size * expansion // target_bytes) + 1)
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n
