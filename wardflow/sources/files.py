"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, path = _locate(spark, folder)
    return (
        _to_relative_paths(spark, folder, file_system.listStatus(path))
        if file_system.exists(path)
        else []
    )


def list_nested_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted subfolder entries as "subfolder/name", or an empty list if it does not exist."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return []
    return _to_relative_paths(
        spark,
        folder,
        file_system.listStatus(_to_hadoop_paths(spark, file_system.listStatus(path))),
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toString()


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, path = _locate(spark, location)
    return file_system.getContentSummary(path).getLength()


def claim(spark: SparkSession, folder: str, name: str) -> bool:
    """Create `folder` with the empty marker file `name`, unless the folder exists. Exactly one concurrent writer wins.

    The folder is staged at a sibling path and renamed into place, so the file system must support atomic renames.
    Renaming onto a non-empty folder fails or nests the source inside it. Either way, `name` does not appear in `folder`.
    """
    staging_dir = f"{folder}.attempt-{uuid.uuid4().hex}"
    file_system, marker = _locate(spark, f"{staging_dir}/{name}")
    file_system.create(marker).close()
    file_system.rename(marker.getParent(), _locate(spark, folder)[1])
    return file_system.exists(_locate(spark, f"{folder}/{name}")[1])


def publish_files(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[Column | str],
    folder: str,
    name: str,
) -> None:
    """Write the `line` column to one text file per integer value of `id_column`, in a single Spark job.

    `name` is a file name template in which `{}` is replaced by the ID. Each file is sorted and written by one task,
    spilling to disk if needed, then renamed into `folder` so it appears atomically. Existing files are not overwritten.
    """
    spark = df.sparkSession
    staging_dir = TemporaryFolder(spark, folder)
    staging_path = f"{staging_dir.path}/files"
    sorted_lines = (
        df.repartition(id_column)
        .sortWithinPartitions(id_column, *order_by)
        .select(id_column, "line")
    )
    sorted_lines.write.option("maxRecordsPerFile", 0).partitionBy(id_column).text(
        staging_path, compression="none"
    )
    for entry in list_nested_names(spark, staging_path):
        if part_match := re.fullmatch(rf"{id_column}=(-?[0-9]+)/part-.*", entry):
            file_system, target = _locate(
                spark, f"{folder}/{name.format(part_match[1])}"
            )
            source = _locate(spark, f"{staging_path}/{entry}")[1]
            if not (file_system.exists(target) or file_system.rename(source, target)):
                raise OSError(f"Could not create {target.toString()}")
    staging_dir.remove()


class TemporaryFolder:
    """A uniquely named folder under `parent`, deleted on application exit if not removed earlier.

    These folders are the only thing the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/wardflow-scratch-{uuid.uuid4().hex}"
        self._file_system, self._created = _locate(spark, self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)


def _to_relative_paths(spark: SparkSession, folder: str, statuses) -> list[str]:
    # Fetch all paths as one string, "{folder/a,folder/b}", because each JVM call costs far more than listing an entry.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(
        _to_hadoop_paths(spark, statuses)
    )
    return sorted(
        entry[:-1] for entry in listing.split(f"{qualify_path(spark, folder)}/")[1:]
    )


def _to_hadoop_paths(spark: SparkSession, statuses):
    return spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)


def _locate(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
