"""Session helpers shared by the jobs."""

from __future__ import annotations

import gc
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.shelfprice.outputDir"
#: Folders of the tables that :func:`written_table` has stored in this process.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep progress write there; it must be set on the
    session (``spark.checkpoint.dir``) to a folder every executor can reach.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder to name; its own
        # temporary folder is shared by all of its executor threads.
        import tempfile

        root = tempfile.mkdtemp(prefix="shelfprice-checkpoints-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before "
            "running jobs that checkpoint or record progress"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/shelfprice/{name}/{uuid.uuid4().hex}"


def output_path(spark: SparkSession, name: str) -> str:
    """Where the job ``name`` writes its table.

    Below ``spark.shelfprice.outputDir`` the folder is the same on every run, so a
    rerun merges with or replaces what is there and a restart finds its progress.
    Without that setting every run gets a fresh folder under the checkpoint root.
    """
    root = spark.conf.get(OUTPUT_CONF, None)
    return f"{root.rstrip('/')}/{name}" if root else scratch_path(spark, name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps.

    It does so once the driver's JVM has collected the steps' plans as garbage.  A
    driver with little to do puts that off while the executors' disks fill, so jobs
    of many steps ask for it between them.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def written_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the checkpoint folder and read back.

    Like :func:`cut_lineage`, but stored by column and compressed, for tables that
    are large and read more than once.  The files stay until the folder is cleared or
    the table is given to :func:`drop_written`.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def drop_written(table: DataFrame) -> None:
    """Deletes the files of a table that :func:`written_table` returned, once nothing reads it any more."""
    spark, path = table.sparkSession, _written.pop(table)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (once per context).

    Jobs with a Python stage call this; it zips the package and hands it to
    ``SparkContext.addPyFile``, which distributes it to every executor.  Set
    ``spark.shelfprice.shipPackage=false`` when the package is installed on the
    cluster already.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_shelfprice_shipped", False):
        return
    if spark.conf.get("spark.shelfprice.shipPackage", "true").lower() == "false":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    staging = tempfile.mkdtemp(prefix="shelfprice-pyfiles-")
    archive = os.path.join(staging, "shelfprice.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    sc._shelfprice_shipped = True


def spread_rows(df: DataFrame) -> DataFrame:
    """Deals ``df`` over ``spark.shelfprice.rowPartitions`` partitions, if that is set.

    Set it only when tables are small files that cannot be split, to use more than
    one core for heavy work per row.  By default rows stay where they were read.
    """
    partitions = df.sparkSession.conf.get("spark.shelfprice.rowPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
