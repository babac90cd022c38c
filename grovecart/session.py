"""Session-level helpers: shared storage for lineage cuts and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from the session (``spark.checkpoint.dir`` or a checkpoint
    directory already set on the context). It must be storage every executor can
    reach, because checkpoints, saved models and job outputs are written there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running grovecart jobs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job's outputs."""
    return f"{shared_dir(spark).rstrip('/')}/grovecart-{label}-{uuid.uuid4().hex[:12]}"


#: Folders of intermediate tables that this process wrote, for each Spark application.
_INTERMEDIATE: dict[str, list[str]] = {}


def reliable(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the shared folder and read it back.

    This cuts the lineage for results that several later steps read (baskets,
    itemsets, parsed rows, encoded points): a lost executor re-reads the table
    instead of recomputing a long plan. Unlike an RDD checkpoint, the plan runs
    once, and later readers get column pruning and filter pushdown. The table stays
    until :func:`remove_intermediate_tables` is called.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, label)
    _INTERMEDIATE.setdefault(spark.sparkContext.applicationId, []).append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def remove_intermediate_tables(spark: SparkSession) -> int:
    """Delete what :func:`reliable` wrote in this application, and say how many tables that were.

    Call it once results are saved: DataFrames that jobs returned before can't be read
    any more. Saved models, reports and other outputs stay.
    """
    application = spark.sparkContext.applicationId
    paths = _INTERMEDIATE.pop(application, [])
    for path in paths:
        where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
    for key in [k for k in _MEMO if k[0] == application]:
        del _MEMO[key]
    return len(paths)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def lines_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of exported text lines, spread over the cores for parsing.

    Parsing lines (regular expressions, casts) is the CPU-heavy step of the text
    jobs. A large table already scans as many splits as it has row groups; a
    small one may arrive as a single split, which would leave all parsing to one
    task, so it is hash-partitioned on its first column (the line id) instead.
    """
    return spread(table(spark, tables_dir, name))


def spread(df: DataFrame, keys: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` (default: its first column) when it has fewer
    partitions than cores.

    Partitioning on the key a later aggregation groups by lets that aggregation
    reuse the partitioning instead of shuffling again. Inputs that already scan as
    many splits as there are cores are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *(keys or [df.columns[0]]))


def bounded_broadcast(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Hint a broadcast of ``df`` only when its row count is proven small.

    The count of a Parquet scan is answered from file metadata, so the check is
    cheap. Above the bound the plain DataFrame is returned and the optimizer picks
    a shuffle join (with adaptive skew handling) instead.
    """
    from pyspark.sql import functions as F

    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


_MEMO: dict[tuple, object] = {}


def table_version(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """Name, size and change time of each file of a table; another version is another table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def memo(spark: SparkSession, key: tuple, build):
    """Reuse a result computed earlier in the same Spark application.

    Jobs that share an expensive step (mining one basket table, fitting one
    model) call it through here. The key holds the version of the table, so a
    table that was replaced is read again.
    """
    full = (spark.sparkContext.applicationId, *key)
    if full not in _MEMO:
        _MEMO[full] = build()
    return _MEMO[full]
