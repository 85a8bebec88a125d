"""Keep a line table in step with a tree of delivery folders.

Files are known by their paths below the tree's root, and loaded when they are
new and again when their size or modification time has changed.  A run adds
one load, which is a folder of lines and a folder that lists its files:

* ``lines/load=N`` holds the lines, written first;
* ``files/load=N`` names the files with their sizes and times, and is renamed into
  place when complete, which makes the load count.

Nothing is ever rewritten.  Of a file that was loaded several times the last load
holds, as a whole.  A run that was cut off leaves lines that no list names, so they
are never read, and the next run loads the files again under a further number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import workspace
from isobar.plans.observations import ingest_observation_files

_LANDED = "source_file string, size bigint, modified_at timestamp_ntz"
_FILES = f"{_LANDED}, load int"
_LINES = "source_file string, line_offset bigint, value string, received_at timestamp_ntz, load int"


def _latest_files(spark: SparkSession, table: str) -> DataFrame:
    """(source_file, size, modified_at, load) of every file's last load."""
    if not workspace.exists(spark, f"{table}/files"):
        return spark.createDataFrame([], _FILES)
    latest = F.max(F.struct("load", "size", "modified_at")).alias("latest")
    return spark.read.schema(_FILES).parquet(f"{table}/files").groupBy("source_file").agg(latest).select(
        "source_file", "latest.size", "latest.modified_at", "latest.load"
    )


def changed_files(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """(source_file, size, modified_at) of the files below ``landing`` that the table lacks or holds in an earlier version.

    Hidden and empty files are left out, but an empty file that had lines counts as changed.
    """
    root = workspace.qualify(spark, landing).rstrip("/") + "/"
    files = [
        (path.removeprefix(root), size, modified) for path, is_folder, size, modified in workspace.list_tree(spark, landing)
        if not is_folder and path.rsplit("/", 1)[-1][0] not in "._"
    ]
    landed = spark.createDataFrame(files, _LANDED)
    loaded = _latest_files(spark, table).withColumnRenamed("size", "loaded_size").withColumnRenamed("modified_at", "loaded_at")
    known = F.col("load").isNotNull()
    is_changed = (~known & (F.col("size") > 0)) | (known & ((F.col("size") != F.col("loaded_size")) | (F.col("modified_at") != F.col("loaded_at"))))
    return landed.join(loaded, "source_file", "left").where(is_changed).select("source_file", "size", "modified_at")


def read_current_lines(spark: SparkSession, table: str) -> DataFrame:
    """The lines of all files as last loaded, in the layout of observation_lines."""
    if not workspace.exists(spark, f"{table}/files"):
        return spark.createDataFrame([], _LINES).drop("load")
    current = _latest_files(spark, table).select("source_file", "load")
    return spark.read.schema(_LINES).parquet(f"{table}/lines").join(current, ["source_file", "load"], "left_semi").drop("load")


def sync_folders(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Load what is new or changed below ``landing`` into the line table at ``table``, and return its current lines.

    Files that have left the tree keep their lines.  Offsets count bytes of the
    uncompressed text.  A run without changes writes nothing.  Of two runs at the
    same time one fails, without harm.
    """
    changed = changed_files(spark, landing, table).collect()  # names and sizes, as many as Spark's own listing of the files has
    if changed:
        root = workspace.qualify(spark, landing).rstrip("/")
        load = 1 + max((int(path.rsplit("=", 1)[1]) for path in workspace.folders(spark, f"{table}/lines")), default=0)
        filled = [f"{root}/{row.source_file}" for row in changed if row["size"]]
        if filled:
            ingest_observation_files(spark, filled, relative_to=root).write.parquet(f"{table}/lines/load={load}")
        staged = workspace.new_output_dir(spark, "loaded-files")
        spark.createDataFrame(changed, _LANDED).write.parquet(staged)
        workspace.make_folder(spark, f"{table}/files")
        workspace.rename(spark, staged, f"{table}/files/load={load}")
    return read_current_lines(spark, table)
