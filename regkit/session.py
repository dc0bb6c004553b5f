"""Session settings and run folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC day arithmetic, adaptive re-planning
# (partition coalescing, skew splitting, runtime broadcast choice) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "regkit", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, or the SQL warehouse if that is unset.

    Every executor must see it, so it is where jobs write what they publish and where
    lineage is cut.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    return (configured or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


# Folders that this process has named; only these may be removed again.
_own_dirs: set[str] = set()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Path of a new, not yet existing folder under the shared folder for one run's output."""
    path = f"{shared_dir(spark)}/regkit-runs/{label}-{uuid.uuid4().hex[:12]}"
    _own_dirs.add(path)
    return path


def new_dir_beside(spark: SparkSession, path: str) -> str:
    """Make a new hidden folder next to ``path``, for :func:`publish_dir` to move there when it is finished."""
    files, place = _file_system(spark, path)
    place = files.makeQualified(place)
    made = f"{place.getParent().toString().rstrip('/')}/.{place.getName()}-{uuid.uuid4().hex[:12]}"
    files.mkdirs(_file_system(spark, made)[1])
    _own_dirs.add(made)
    return made


def finish_dir(spark: SparkSession, path: str) -> None:
    """Mark a folder as completely written, as Spark's own writers do."""
    files, place = _file_system(spark, f"{path}/_SUCCESS")
    files.create(place).close()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Where tasks find ``path`` among their plain files; null for other stores."""
    files, place = _file_system(spark, path)
    return files.makeQualified(place).toUri().getPath() if files.getUri().getScheme() == "file" else None


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def drop_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_run_dir` named in this process, with all work tables in it."""
    if path not in _own_dirs:
        raise ValueError(f"{path} was not made by this run")
    files, place = _file_system(spark, path)
    files.delete(place, True)
    _own_dirs.remove(path)


def dir_exists(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.exists(place)


def publish_dir(spark: SparkSession, made: str, target: str) -> None:
    """Move a finished folder to ``target``, which must not exist: it appears whole or not at all."""
    files, place = _file_system(spark, target)
    if files.exists(place):
        raise FileExistsError(target)
    files.mkdirs(place.getParent())
    if not files.rename(_file_system(spark, made)[1], place):
        raise OSError(f"could not move {made} to {target}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write to the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/regkit-checkpoints")


def materialize(df, path: str):
    """Write ``df`` to a new Parquet table at ``path`` and read it back.

    Cuts the lineage at a table in the shared folder, so lost executors recompute only
    from here and later plans start from measured file sizes.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
