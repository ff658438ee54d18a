"""The landed JSON lake: objects named <topic>/partition=<n>/<topic>+<n>+<start>.json, or as Spark names its files.

Lake records can come from two places: the object listing as a table
(`path`, `content`, `size`, `modified`) or the files themselves in a store,
which are read line by line and may be of any size.
Both are turned into (path, line_no, line) rows and parsed the same way.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources.text_lines import file_lines, number_lines

# <topic>/partition=<n>/<any name>.json at the end of a path; the name may end in +<start offset>.
LAKE_PATH_PATTERN = r"([^/]+)/partition=([0-9]+)/[^/]*\.json$"
START_OFFSET_PATTERN = r"/partition=[0-9]+/[^/]*\+([0-9]+)\.json$"


def path_topic(path):
    return F.regexp_extract(path, LAKE_PATH_PATTERN, 1)


def path_partition(path):
    return F.regexp_extract(path, LAKE_PATH_PATTERN, 2).try_cast("int")


def path_start_offset(path):
    return F.regexp_extract(path, START_OFFSET_PATTERN, 1).try_cast("bigint")


def object_lines(objects: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """(path, line_no, line) for every non-empty line of every object, with the object's `keep` columns; line_no is 1-based."""
    exploded = objects.select("path", *keep, F.posexplode(F.split(F.col("content"), "\n", -1)).alias("pos", "line"))
    return exploded.where(F.col("line") != "").select("path", *keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_lake_objects(
    spark: SparkSession,
    root: str,
    store_options: dict[str, str] | None = None,
) -> DataFrame:
    """List and read the objects under a lake root (every topic and partition folder).

    Returns the object-table shape (path, content, size, modified), with each
    object as one value, so it is for small objects; `read_lake_lines` reads
    files of any size and leaves out those of unfinished batches.
    `store_options` are passed to the reader, for example S3A endpoint and
    credentials given by the caller.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    for k, v in (store_options or {}).items():
        reader = reader.option(k, v)
    files = reader.load(root)
    return files.select(
        F.col("path"),
        F.col("content").cast("string").alias("content"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"),
    )


def _file_system(spark: SparkSession, path: str, store_options: dict[str, str] | None):
    jvm = spark.sparkContext._jvm
    conf = jvm.org.apache.hadoop.conf.Configuration(spark.sparkContext._jsc.hadoopConfiguration())
    for k, v in (store_options or {}).items():
        conf.set(k, v)
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(conf), folder


def record_folders(spark: SparkSession, root: str, store_options: dict[str, str] | None = None) -> list[tuple[str, bool]]:
    """(folder, whether a streaming sink keeps a commit log there) for every topic folder at or below a root.

    Only folders above the `partition=<n>` level are listed.  A missing root is an error.
    """
    fs, folder = _file_system(spark, root, store_options)
    below = list(fs.listStatus(folder))
    names = [s.getPath().getName() for s in below]
    if "_spark_metadata" in names:
        return [(root, True)]
    if any(s.isFile() or "=" in n for s, n in zip(below, names)):
        return [(root, False)]
    return [f for n in sorted(names) if not n.startswith(("_", ".")) for f in record_folders(spark, f"{root.rstrip('/')}/{n}", store_options)]


def read_lake_lines(spark: SparkSession, root: str, store_options: dict[str, str] | None = None, numbered: bool = True) -> DataFrame:
    """(path, line_no, line) for every non-empty line of the landed files under a root, as `lake_records` takes them.

    Where a streaming sink keeps a commit log, its files are read through the
    log, so those that a crash left behind don't count.  Objects that were in
    the folder before, named <topic>+<n>+<start>.json, are read besides.
    Without `numbered`, line_no is NULL and the files are read once, not twice.
    """
    def reader():
        return spark.read.options(**(store_options or {})).option("pathGlobFilter", "*.json")

    frames = [spark.createDataFrame([], "path string, block long, line string")]
    for folder, logged in record_folders(spark, root, store_options):
        frames.append(file_lines(reader(), folder))
        fs, older = _file_system(spark, f"{folder.rstrip('/')}/partition=*", store_options)
        if logged and len(fs.globStatus(older)):
            # A path with a wildcard is listed, not looked up in the log.
            frames.append(file_lines(reader().option("pathGlobFilter", "*+*+*.json"), older.toString()))
    lines = reduce(DataFrame.unionByName, frames)
    lines = number_lines(lines) if numbered else lines.select("path", F.lit(None).cast("int").alias("line_no"), "line")
    return lines.where("line != ''")


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Object paths, sizes and times under a lake root, without reading contents."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(root)
    )
    return files.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def topic_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the topic folders directly under a lake root (a short listing, no file reads)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(path)
        if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
    )


def read_lake(
    spark: SparkSession,
    root: str,
    topics: list[str] | None = None,
    schema=None,
    store_options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a lake written as JSON records under <root>/<topic>/partition=<n>/.

    Each topic folder is read with itself as base path, so `partition` is a
    folder column and filters on it prune folders before any file is
    opened.  With a `schema` nothing is inferred (one pass less over the
    data).  `topics` defaults to the topic folders found under `root`.
    """
    names = topics or topic_folders(spark, root)
    frames = []
    for t in names:
        reader = spark.read.options(**(store_options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        base = f"{root.rstrip('/')}/{t}"
        frames.append(reader.option("basePath", base).json(base).withColumn("topic", F.lit(t)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
