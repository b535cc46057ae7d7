"""Output path validation and scratch space on storage shared by all executors.

Intermediate results are written to the scratch space, so they survive executor loss.
"""

import atexit
import re
import shutil
import tempfile
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.sizes import estimate_size_bytes

CHECKPOINT_DIR = "spark.checkpoint.dir"

_RUN_FOLDER = f"tallymill-{uuid4().hex}"
_STORED_BYTES_PER_TASK = 2**23

# Entries that Spark, its committers and this library create in an output directory, even if interrupted.
_JOB_OUTPUT_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|_started|_committed|__magic|spark-staging|_buckets\.json|\w+=)"
)
_GLOB_CHAR_PATTERN = re.compile(r"[*?\[{]")

# This run's checkpoint directories, tracked for cleanup because Spark creates them outside the run directory.
_checkpoints: list[str] = []


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode may fall back to a temporary directory."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        context.setCheckpointDir(configured_dir or _get_temp_folder())
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch space."""
    return f"{_get_run_folder(spark)}/{label}-{uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str, like: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, which truncates its lineage and gives it a known size.

    Pass a stored table with a similar row count as ``like`` to cap the number of tasks and files based on its size.
    """
    folder = new_scratch_path(df.sparkSession, label)
    if like is not None:
        num_partitions = min(estimate_size_bytes(like) // _STORED_BYTES_PER_TASK, 2**30)
        df = df.coalesce(
            max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
        )
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike `materialize`, this preserves partitioning and row order."""
    get_checkpoint_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    _checkpoints.append(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


def drop_scratch_table(table: DataFrame) -> None:
    """Delete a table created by `materialize` in this run. Call this only once nothing will read it again."""
    spark = table.sparkSession
    files = table._jdf.inputFiles()
    if len(files):
        run_folder, name = files[0].split("/")[-3:-1]
        if run_folder != _RUN_FOLDER:
            raise ValueError(f"{files[0]} is no scratch table of this run")
        _remove(spark, f"{_get_run_folder(spark)}/{name}")


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file on any file system that Spark can write to."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def read_note(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists, on any file system that Spark can read."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under a path or glob pattern."""
    file_system, path = resolve_hadoop_path(spark, location)
    matches = file_system.globStatus(path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path as Spark resolves it, including the file system scheme."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_escaped_root(spark: SparkSession, location: str) -> str:
    """Return the URI-encoded prefix shared by Spark's file paths for a directory, single file or glob pattern."""
    root = qualify_path(spark, location)
    file_system, path = resolve_hadoop_path(spark, root)
    if _GLOB_CHAR_PATTERN.search(root) or file_system.isFile(path):
        _, path = resolve_hadoop_path(
            spark, _GLOB_CHAR_PATTERN.split(root)[0].rpartition("/")[0] + "/"
        )
    return path.toUri().toString().rstrip("/") + "/"


def overlap(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    shorter_path, longer_path = sorted(
        (
            f"{qualify_path(spark, location).rstrip('/')}/"
            for location in (first_path, second_path)
        ),
        key=len,
    )
    return longer_path.startswith(shorter_path)


def require_safe_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if the path contains anything other than previous job output, so that a typo cannot cause data loss."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return
    if file_system.isFile(path):
        raise FileExistsError(f"{folder} is not replaced, because it is a file")
    # Fetch the listing as a single string, since one Py4J call per entry would take minutes for a large directory.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    for entry in filter(
        None,
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0"),
    ):
        if not _JOB_OUTPUT_PATTERN.match(name := entry.rpartition("/")[2]):
            raise FileExistsError(
                f"{folder} is not replaced, because {name} in it is no output of a job"
            )


def remove_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch space and checkpoints. DataFrames that depend on them become unusable."""
    _remove(spark, _get_run_folder(spark))
    while _checkpoints:
        _remove(spark, _checkpoints.pop())


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _remove(spark: SparkSession, folder: str) -> None:
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _get_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tallymill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _get_run_folder(spark: SparkSession) -> str:
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{_RUN_FOLDER}"
