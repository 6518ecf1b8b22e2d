"""Session and storage helpers shared by the jobs.

Jobs that store tables or cut lineage write under the folder named by the
cluster in ``spark.checkpoint.dir``.  On a cluster that folder is shared by
every executor; it is only set here when the session has none, as on a
laptop or in tests.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Largest method, in bytes of bytecode, that the HotSpot JIT compiles; larger
# methods run in the bytecode interpreter.  With this limit Spark splits a stage
# of long arithmetic, such as the Moon's periodic series, into small methods.
JIT_METHOD_LIMIT = 8000


def build_session(master: str = "local[*]", app_name: str = "skywatts", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs expect: UTC clock, AQE on, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.hugeMethodLimit", str(JIT_METHOD_LIMIT))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only for a local session with none configured.

    A folder on one machine's disk is invisible to the other executors and
    lost with that machine, so on a cluster the folder must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="skywatts-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run's tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/skywatts/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, through Hadoop's filesystem API so any scheme works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging output), through Hadoop's filesystem API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute a DataFrame once into a Parquet table in the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but in a single job: an RDD
    checkpoint recomputes its input a second time to write it.  Used where
    later steps would otherwise recompute an expensive plan, and where a job
    reads a table it is about to append to.  The folder is shared by the
    cluster, so the table survives the loss of any executor.  It is removed when
    the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    atexit.register(_remove_at_exit, spark, path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class TemporaryTables:
    """Parquet tables that one run stores between its steps and removes at the end.

    Use it as a context: ``store`` computes a DataFrame once and reads it back,
    which cuts the lineage and survives the loss of an executor; leaving the
    context removes these tables.  ``keep`` does the same for the run's
    result, which stays until the application ends.  All of them are in the checkpoint
    folder, which the cluster shares.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._name = spark, name
        self._folder, self._stored = "", 0

    def __enter__(self) -> TemporaryTables:
        self._folder = scratch_path(self._spark, self._name)
        return self

    def __exit__(self, *_: object) -> None:
        remove_own_folder(self._spark, self._folder)

    def path(self, name: str) -> str:
        """A place for files of the run's own, removed with its tables."""
        return f"{self._folder}/{name}"

    def store(self, df: DataFrame) -> DataFrame:
        self._stored += 1
        path = self.path(f"table-{self._stored}")
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self._spark, f"{self._name}-result")
        atexit.register(_remove_at_exit, self._spark, path)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:
        remove_own_folder(spark, path)
