"""Store folders of JSON Lines files.

Layout: ``<root>/kind=<kind>/load=<load_no>/file=<name>/part-*.txt``, one entity
document per line, one ``load`` folder per insert of one kind. In a store copied
from a lines table each source file has a ``file`` folder of its own, which keeps
its lines together and in order. The Hive-style names let
Spark's partition discovery turn the kind and load into columns, so reading
one kind lists and reads only that kind's folders.

A *packed* store (``write_packed``) keeps the lines frame itself: Parquet files under
``<root>/kind=<kind>/``, each with the lines of many source files. Copying or
reading it costs as much as its lines, however many small files they came from.

``read_store`` gives the *lines frame* (``path``, ``load_no``, ``line_no``,
``loaded_at``, ``value``) that ``entityframe.sources.lines`` parses; a table
with those columns can stand in for a store anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityframe.sources.lines import entities, folder_kind, latest_per_key, parse_lines, valid_lines

LOAD_DIGITS = 20
LINE_COLUMNS = ("path", "load_no", "line_no", "loaded_at", "value")
PACKED_LINES = "path string, load_no bigint, line_no bigint, loaded_at timestamp, value string"
PARSED_LINES = (
    "load_no bigint, line_no bigint, key_path array<struct<kind: string, id: bigint, name: string>>, "
    "properties map<string, string>, reason string"
)
PACKED_ROWS = 50_000
PACKED_MARK = "_packed"


def load_folder(load_no: Column) -> Column:
    """Zero-padded folder name of a load number."""
    return F.lpad(load_no.cast("string"), LOAD_DIGITS, "0")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


# Folder names are text: a kind may be called 007.
STORE_FILES = "value string, kind string, load string"


def empty_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PACKED_LINES)


def number_lines(files: DataFrame) -> DataFrame:
    """Add the 1-based ``line_no`` of each line within its file.

    Rows of one file split arrive in file order, so (split start, row id)
    orders a file's lines; the window only groups rows of one file. Lines of
    a packed store have their numbers already.
    """
    if "line_no" in files.columns:
        return files
    if "_row" not in files.columns:
        files = files.withColumn("_row", F.monotonically_increasing_id())
    w = Window.partitionBy("path").orderBy("_block", "_row")
    return files.withColumn("line_no", F.row_number().over(w).cast("bigint")).drop("_block", "_row")


def _file_lines(raw: DataFrame, streaming: bool = False) -> DataFrame:
    """Lines with their file, load and write time; the kind is read from the path when parsed."""
    cols = [
        F.col("_metadata.file_path").alias("path"),
        F.col("load").cast("bigint").alias("load_no"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("value"),
        F.col("_metadata.file_block_start").alias("_block"),
    ]
    if not streaming:
        cols.append(F.monotonically_increasing_id().alias("_row"))
    return raw.select(*cols)


def read_store(spark: SparkSession, root: str, kinds: Sequence[str] | None = None) -> DataFrame:
    """Lines of a store folder, optionally of some kinds only (their folders alone are read)."""
    if not path_exists(spark, root):
        return empty_lines(spark)
    if is_packed(spark, root):
        packed = spark.read.schema(f"{PACKED_LINES}, kind string").parquet(root)
        return (packed if kinds is None else packed.where(F.col("kind").isin(*kinds))).select(*LINE_COLUMNS)
    raw = spark.read.schema(STORE_FILES).text(root)
    if kinds is not None:
        raw = raw.where(F.col("kind").isin(*kinds))
    lines = number_lines(_file_lines(raw))
    # Numbering gathers each file into one task; with fewer files than cores,
    # spread the lines again before the costly parse.
    cores = spark.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        lines = lines.repartition(cores)
    return lines


def read_entities(spark: SparkSession, root: str, kinds: Sequence[str] | None = None) -> DataFrame:
    """Entities of a store that grew by inserts: per key the line of its latest load.

    Within a load the place in its file decides, which needs no line numbers
    and so no shuffle of whole documents.
    """
    if not path_exists(spark, root):
        return entities(empty_lines(spark))
    raw = spark.read.schema(STORE_FILES).text(root)
    if kinds is not None:
        raw = raw.where(F.col("kind").isin(*kinds))
    return latest_per_key(valid_lines(_file_lines(raw)), order=("load_no", "_block", "_row")).drop("_block", "_row")


def write_lines(
    lines: DataFrame, root: str, rows_per_file: int | None = None, value: str = "value"
) -> None:
    """Append lines with ``kind`` and ``load_no`` columns to a store folder.

    Each (kind, load) becomes its own folder; files are written in parallel by
    the tasks holding the rows. ``rows_per_file`` caps the lines per file.
    """
    out = lines.select(
        F.col(value).alias("value"), F.col("kind").alias("kind"), load_folder(F.col("load_no")).alias("load"),
        F.lit("inserted").alias("file"),
    )
    writer = out.write.mode("append").partitionBy("kind", "load", "file")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(rows_per_file))
    writer.text(root)


def write_store_files(lines: DataFrame, root: str) -> None:
    """Write a lines frame (``path``, ``load_no``, ``line_no``, ``value``) as store files.

    Every source path becomes exactly one file under
    ``kind=<kind>/load=<load>/file=<name>``, its lines in ``line_no`` order, so
    a reader numbering lines per file gets the same ``line_no`` back. Files are
    spread over tasks by hash; one file is never split.
    """
    _write_files(lines, root, ["value"], "text")
    if "loaded_at" in lines.columns:
        _stamp_loads(lines, root)


def write_parsed_files(lines: DataFrame, root: str) -> None:
    """Like ``write_store_files``, but each line is parsed on the way: Parquet files of ``PARSED_LINES``.

    For several streams over the same lines, which then need not parse them again.
    """
    _write_files(parse_lines(lines), root, ["load_no", "line_no", "key_path", "properties", "reason"], "parquet")
    _stamp_loads(lines, root)


def _write_files(lines: DataFrame, root: str, columns: list[str], fmt: str) -> None:
    out = lines.select(
        *columns,
        folder_kind(F.col("path")).alias("kind"),
        load_folder(F.col("load_no")).alias("load"),
        F.regexp_extract(F.col("path"), r"[^/]+$", 0).alias("file"),
        F.col("line_no").alias("_line"),
    )
    parts = ("kind", "load", "file")
    ordered = out.repartition(*parts).sortWithinPartitions(*parts, "_line").drop("_line")
    ordered.write.mode("append").partitionBy(*parts).format(fmt).save(root)


def _stamp_loads(lines: DataFrame, root: str) -> None:
    """Set each written file's modification time to its load's ``loaded_at``.

    Stream sources take files oldest first and report the modification time
    as ``loaded_at``, so a copied store replays its loads in their original
    order. One row per load reaches the driver, and one metadata call per file.
    """
    spark = lines.sparkSession
    per_load = lines.groupBy("load_no").agg(F.min("loaded_at").alias("loaded_at"))
    times = {
        r.load: r.ms
        for r in per_load.select(
            load_folder(F.col("load_no")).alias("load"),
            (F.unix_micros(F.col("loaded_at").cast("timestamp")) / 1000).cast("bigint").alias("ms"),
        ).collect()
    }
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/kind=*/load=*/file=*/*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.globStatus(pattern) or []:
        path = status.getPath()
        load = path.getParent().getParent().getName().removeprefix("load=")
        if load in times and not path.getName().startswith((".", "_")):
            fs.setTimes(path, times[load], -1)


def is_packed(spark: SparkSession, root: str) -> bool:
    return path_exists(spark, f"{root.rstrip('/')}/{PACKED_MARK}")


def write_packed(lines: DataFrame, root: str, files: int | None = None) -> None:
    """Append a lines frame to a packed store, in ``files`` parts or as many as its number of lines asks for.

    Within a kind the parts follow each other by (load_no, path), and so do
    their modification times: a stream takes them in that order. A source
    file is never split.
    """
    spark = lines.sparkSession
    if files is None:
        files = packed_files(lines)
    root, order = root.rstrip("/"), ("kind", "load_no", "path")
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/kind=*/part-*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    before = {s.getPath().toString(): s.getModificationTime() for s in fs.globStatus(pattern) or []}
    out = lines.select(*LINE_COLUMNS, folder_kind(F.col("path")).alias("kind"))
    out = out.repartitionByRange(files, *order).sortWithinPartitions(*order, "line_no")
    out.write.mode("append").partitionBy("kind").parquet(root)
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{root}/{PACKED_MARK}"))
    new = [s for s in fs.globStatus(pattern) or [] if s.getPath().toString() not in before]
    # Parts are named by their place in the order.
    new.sort(key=lambda s: s.getPath().getName())
    start = max([s.getModificationTime() for s in new] + [t + len(new) for t in before.values()], default=0) - len(new)
    for i, status in enumerate(new, 1):
        fs.setTimes(status.getPath(), start + i, -1)


def packed_files(lines: DataFrame) -> int:
    """How many parts a packed store of ``lines`` has."""
    return max(1, -(-lines.count() // PACKED_ROWS))


def _folder_names(spark: SparkSession):
    """Spark's own rule for writing partition values as folder names, and for reading them back."""
    return spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils


def folder_name(spark: SparkSession, value: str) -> str:
    """``value`` as a folder name, with the characters that paths cannot hold escaped."""
    return _folder_names(spark).escapePathName(value)


def kind_folder(spark: SparkSession, root: str, kind: str) -> str:
    return f"{root.rstrip('/')}/kind={folder_name(spark, kind)}"


def store_kinds(spark: SparkSession, root: str) -> list[str]:
    """The kinds that a store has folders for (folder listing only)."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/kind=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName().removeprefix("kind=") for s in fs.globStatus(pattern) or []]
    return sorted(_folder_names(spark).unescapePathName(name) for name in names)


def stream_lines(
    spark: SparkSession, root: str, kind: str | None, files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming frame of the lines of one kind's folder (every kind's if ``kind`` is None), files taken oldest first.

    Columns: ``path``, ``load_no``, ``loaded_at``, ``value`` and the
    ordering helpers that ``number_lines`` turns into ``line_no`` inside each
    micro-batch, or ``line_no`` itself where the store is packed.
    """
    packed = is_packed(spark, root)
    reader = spark.readStream.schema(PACKED_LINES if packed else "value string, load string")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    folder = kind_folder(spark, root, kind) if kind is not None else root
    if packed:
        return reader.parquet(folder).select(*LINE_COLUMNS)
    raw = reader.text(folder)
    return _file_lines(raw, streaming=True)
