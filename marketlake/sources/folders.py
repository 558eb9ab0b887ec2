"""Partition folders on a local or shared disk, written and counted with Arrow.

Spark's writer reaches such a disk through Hadoop's local file system, which
starts a process for the permissions of each folder and each file, and its
reader copies the whole configuration for each file.  Where a dataset has a
folder per contract and hour, nearly all of its time goes there.
"""

from __future__ import annotations

import json
import os
import re
import shutil
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes in memory after which a folder gets another file.
FILE_BYTES = 128 * 1024 * 1024

#: Folders among which the tasks that look through a lake are dealt, at least, if it has so many.
FOLDERS_DEALT = 1000

#: Characters that Spark writes as %XX in the name of a partition folder.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it; null if it is in another store."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _move_into(source: str, target: str) -> None:
    """Move what a folder holds into another: whole folders, where the other has none of that name."""
    with os.scandir(source) as entries:
        for entry in entries:
            to = f"{target}/{entry.name}"
            if entry.is_dir() and os.path.isdir(to):
                _move_into(entry.path, to)
            else:
                os.rename(entry.path, to)


def append_folders(rows: DataFrame, path: str, parts: Sequence[str]) -> None:
    """Add ``rows``, which each task has in the order of ``parts``, to the partition folders below the local folder ``path``.

    Every attempt of a task writes to a folder of its own.  Those of the attempts
    that Spark counts are moved in place at the end, so a repeated task leaves no
    row twice and a failed job none at all.
    """
    staging = f"{path}/_writing-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = f"{staging}/{uuid.uuid4().hex}"
        current, held, size = None, [], 0

        def flush() -> None:
            if held:
                escaped = [_ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", v) if v else "__HIVE_DEFAULT_PARTITION__" for v in json.loads(current)]
                folder = "/".join([attempt, *[f"{part}={value}" for part, value in zip(parts, escaped)]])
                os.makedirs(folder, exist_ok=True)
                pq.write_table(pa.Table.from_batches(held), f"{folder}/part-{uuid.uuid4().hex}.parquet", store_schema=False, write_page_checksum=True)

        for batch in batches:
            runs, values = pc.run_end_encode(batch["_folder"]), batch.drop_columns(["_folder"])
            start = 0
            for end, folder in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                if folder != current or size > FILE_BYTES:
                    flush()
                    current, held, size = folder, [], 0
                held.append(values.slice(start, end - start))
                size += values.nbytes * (end - start) // len(values)
                start = end
        if held:
            flush()
            yield pa.RecordBatch.from_pydict({"attempt": [attempt]})

    os.makedirs(staging)
    try:
        folder = F.to_json(F.array(*[F.col(p).cast("string") for p in parts])).alias("_folder")
        for done in rows.select(folder, *[c for c in rows.columns if c not in parts]).mapInArrow(write, "attempt string").collect():
            _move_into(done.attempt, path)
    finally:
        shutil.rmtree(staging)


def parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """``file_path``, ``file_size`` and ``rows`` of every Parquet file below the local folder ``root``, from the files' footers."""

    def listed(name: str) -> bool:  # as Spark's reader does
        return not name.startswith(".") and (not name.startswith("_") or "=" in name)

    files, folders = [], [root]
    while folders and len(folders) < FOLDERS_DEALT:
        entries = [entry for folder in folders for entry in os.scandir(folder) if listed(entry.name)]
        files += [entry.path for entry in entries if not entry.is_dir()]
        folders = [entry.path for entry in entries if entry.is_dir()]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, waiting = [], batch["path"].to_pylist()
            while waiting:
                path = waiting.pop()
                if os.path.isdir(path):
                    waiting += [f"{path}/{name}" for name in os.listdir(path) if listed(name)]
                elif path.endswith(".parquet"):
                    found.append((path, os.path.getsize(path), pq.read_metadata(path).num_rows))
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["file_path", "file_size", "rows"])

    paths = spark.createDataFrame([(path,) for path in files + folders], "path string")
    dealt = paths.repartition(4 * spark.sparkContext.defaultParallelism)
    return dealt.mapInArrow(count, "file_path string, file_size bigint, rows bigint")
