"""Reading the stored tables and finding a shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from interactome.functions import missing_to_null

# Text columns of a peptide report as exported; each may hold a missing token.
REPORT_COLUMNS = (
    "run",
    "accessions",
    "mol_weight",
    "quantity",
    "av_log2_quantity",
    "genes",
    "precursor_id",
)

#: Spark's setting that removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Spark's settings for how much of a table's files, and how much shuffled data, one task reads.
TASK_INPUT = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")

#: About what a task reads, in bytes, where it groups report rows.  These are small in a file or a shuffle, since runs and proteins
#: repeat, but take about ten times as much in the table that a grouping holds in memory.
GROUPING_INPUT = 16 << 20

# Where the tables that this process stored are.
_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    A large table arrives in many splits and is returned untouched.  A file
    written as one row group is read by one task, which would then run all
    the per-row parsing alone; a round-robin shuffle hands it to every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def clean_report(report: DataFrame) -> DataFrame:
    """Turn missing-value tokens into nulls in every text column of a report.

    This is what reading the export file does; applying it to stored rows
    makes the two entry points agree.
    """
    present = [c for c in REPORT_COLUMNS if c in report.columns]
    return report.withColumns({c: missing_to_null(c) for c in present})


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting, or the context's checkpoint folder, must name
    storage that every executor can reach; without it this fails.  Only in local
    mode (a laptop, a test) is a fresh local folder taken and made the context's
    checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.split("[")[0] != "local":
        if not current:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors can reach")
        return current.rstrip("/")
    if current:
        return current.removeprefix("file:").rstrip("/")
    local = tempfile.mkdtemp(prefix="interactome-")
    spark.sparkContext.setCheckpointDir(local)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark)}/interactome/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _settings(session: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Apply settings to the session for a while, then put back what was there."""
    before = {key: session.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            session.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                session.conf.unset(key)
            else:
                session.conf.set(key, value)


def materialize(df: DataFrame, name: str, task_input: int | None = None) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint (a lost executor costs
    a re-read, not a re-computation) but computes the plan only once and
    stores it in a compact columnar form.  The shuffle files behind the table
    are freed as soon as it is written, so a job of many steps needs disk for
    one of them at a time.  With ``task_input`` a task reads about that many
    bytes, so a larger table takes more tasks and not more memory in each.
    """
    session = df.sparkSession
    path = scratch_path(session, name)
    sizes = {} if task_input is None else dict.fromkeys(TASK_INPUT, str(task_input))
    with _settings(session, {SHUFFLE_CLEANUP: "true"} | sizes):
        df.write.mode("errorifexists").parquet(path)
    table = session.read.parquet(path)
    _stored[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`materialize` returned, once everything that reads them is stored itself.

    A job of many steps then needs disk for the tables it still reads, not for all it ever wrote.
    """
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_stored.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
