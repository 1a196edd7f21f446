"""Compaction of a table while a stream appends to it.

A file sink lists its table's files in a log, ``_spark_metadata``: a file per micro-batch and,
every few batches, one that takes over the whole list so far. Readers and the stream itself
go by that list alone. So files are merged within what one log file lists, and that log
file is then replaced in one step: at any moment the list names either the small files or the
merged ones, and the stream goes on appending after it.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_spark_metadata"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class _Log:
    """The log of one table, read and replaced through Hadoop's file system classes."""

    def __init__(self, spark: SparkSession, table: str) -> None:
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self.path, self.hadoop, self.text = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.hadoop.fs, jvm.org.apache.commons.io.IOUtils
        self.files = self.path(table).getFileSystem(conf)
        self.context = self.hadoop.FileContext.getFileContext(self.files.getUri(), conf)
        self.table = self.files.makeQualified(self.path(table)).toString()
        self.overwrite = spark.sparkContext._gateway.new_array(getattr(self.hadoop, "Options$Rename"), 1)
        self.overwrite[0] = getattr(self.hadoop, "Options$Rename").OVERWRITE

    def names(self) -> list[str]:
        """The log files in force: the newest whole list, and the batches since."""
        found = {}
        for status in self.files.listStatus(self.path(f"{self.table}/{LOG}")):
            name = status.getPath().getName()
            if number := re.fullmatch(r"(\d+)(\.compact)?", name):
                found[int(number[1])] = name
        whole = max((n for n, name in found.items() if name.endswith(".compact")), default=-1)
        return [found[n] for n in sorted(found) if n >= whole]

    def read(self, name: str) -> tuple[str, list[dict]]:
        """The log's version line, and an entry per data file."""
        stream = self.files.open(self.path(f"{self.table}/{LOG}/{name}"))
        try:
            version, *lines = self.text.toString(stream, "UTF-8").splitlines()
        finally:
            stream.close()
        return version, [json.loads(line) for line in lines if line]

    def replace(self, name: str, version: str, entries: list[dict]) -> None:
        draft = self.path(f"{self.table}/{LOG}/.{name}.{uuid.uuid4().hex}.tmp")
        stream = self.files.create(draft)
        try:
            stream.write("\n".join([version, *(json.dumps(e, separators=(",", ":")) for e in entries)]).encode())
        finally:
            stream.close()
        self.context.rename(draft, self.path(f"{self.table}/{LOG}/{name}"), self.overwrite)

    def take_in(self, folder: str, run: str) -> list[dict]:
        """Move the data files below ``folder`` to the same partitions of the table; their entries."""
        entries = []
        listed = self.files.listFiles(self.path(folder), True)
        while listed.hasNext():
            source = listed.next().getPath()
            if not source.getName().startswith("part-"):
                continue
            day = self.path(f"{self.table}/{source.getParent().getName()}")
            target = self.path(day, f"merged-{run}-{source.getName()}")
            self.files.mkdirs(day)
            if not self.files.rename(source, target):
                raise OSError(f"can't move {source} to {target}")
            status = self.files.getFileStatus(target)
            entries.append({
                "path": status.getPath().toUri().toString(), "size": status.getLen(), "isDir": False,
                "modificationTime": status.getModificationTime(), "blockReplication": status.getReplication(),
                "blockSize": status.getBlockSize(), "action": "add",
            })
        return entries


def _day(entry: dict) -> str:
    """The partition folder of a data file."""
    return entry["path"].rsplit("/", 2)[1]


class Merged(NamedTuple):
    """Data files of a partition before and after a compaction."""

    partition: str
    files_before: int
    files_after: int


def compact_stream_table(
    spark: SparkSession, table: str, partition_by: str = "ingest_date", file_bytes: int = 512 << 20
) -> list[Merged]:
    """Merge the small files of a table that a stream writes, partition by partition.

    Files under a quarter of ``file_bytes`` are merged into ones of about ``file_bytes``,
    where a partition has two or more. No row changes. The stream may run meanwhile: files
    of its last batches wait until its log takes them over. If it renews its log at the same
    moment, its list stands and the small files are merged next time.

    A job that stops midway leaves merged files that no reader sees. The files replaced stay
    too, for readers that started before; ``_replaced`` in the table's folder lists them for the
    job that cleans up. The list of files passes through the driver, as on every read of such a table.
    """
    log, run = _Log(spark, table), uuid.uuid4().hex[:12]
    before, after = defaultdict(int), defaultdict(int)
    for name in log.names():
        version, entries = log.read(name)
        small = defaultdict(list)
        for entry in entries:
            before[_day(entry)] += 1
            if entry["size"] < file_bytes / 4:
                small[_day(entry)].append(entry)
        small = {day: files for day, files in small.items() if len(files) > 1}
        if small:
            replaced = {e["path"] for files in small.values() for e in files}
            sizes = {day: math.ceil(sum(e["size"] for e in files) / file_bytes) for day, files in small.items()}
            folder = f"{log.table}/_merging-{run}-{name}"
            _merge(spark, log.table, sorted(replaced), sizes, folder, partition_by)
            merged = log.take_in(folder, run)
            spark.createDataFrame([(p,) for p in sorted(replaced)], "path string").coalesce(1).write.text(f"{log.table}/_replaced/{run}-{name}")
            entries = [e for e in entries if e["path"] not in replaced] + merged
            log.replace(name, version, entries)
        for entry in entries:
            after[_day(entry)] += 1
    return [Merged(day.partition("=")[2], before[day], after[day]) for day in sorted(before)]


def _merge(spark: SparkSession, table: str, paths: list[str], sizes: dict[str, int], folder: str, partition_by: str) -> None:
    """Write the rows of the small files to ``folder``, as many files per partition as ``sizes`` says at most."""
    rows = spark.read.option("basePath", table).parquet(*paths)
    first = dict(zip(sizes, accumulate(sizes.values(), initial=0)))

    def of_day(numbers: dict[str, int]) -> Column:
        found = F.create_map(*[F.lit(x) for day, n in numbers.items() for x in (day.partition("=")[2], n)])
        return found[F.coalesce(F.col(partition_by).cast("string"), F.lit(NO_VALUE))]

    writer = of_day(first) + F.pmod(F.xxhash64(*rows.columns), of_day(sizes)).cast("int")
    rows.repartitionById(sum(sizes.values()), writer).write.partitionBy(partition_by).parquet(folder)
    written = spark.read.parquet(folder).count()
    if written != (found := rows.count()):  # both counts come from the files' footers
        raise RuntimeError(f"{written} rows were merged, but the files have {found}; the table is unchanged")


def compaction_report(spark: SparkSession, table: str, merged: list[Merged], partition_by: str = "ingest_date") -> DataFrame:
    """Per partition: rows and distinct event ids as the table now has them, and its files before and after."""
    held = spark.read.parquet(table).groupBy(partition_by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("event_ids")
    )
    files = spark.createDataFrame(merged, "day string, files_before bigint, files_after bigint")
    files = files.withColumn("day", F.when(F.col("day") != NO_VALUE, F.col("day")).cast("date"))
    return held.join(files, F.col(partition_by).eqNullSafe(F.col("day"))).select(
        partition_by, "rows", "event_ids", "files_before", "files_after"
    )
