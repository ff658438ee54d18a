"""Lines of text files of any size, with the numbers they have in their files.

Spark reads a large file in blocks, in several tasks.  A line's number is its
place in its block plus the lines of the blocks before it, so no file is ever
held whole or put in order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from ledgerlake.session import ensure_checkpoint_dir

# Most blocks whose line counts are copied to every task instead of shuffled.
BROADCAST_BLOCKS = 200_000


def file_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """(path, block, line) for every line under a path, empty ones included; block is the byte at which a task began to read."""
    lines = reader.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def number_lines(lines: DataFrame, broadcast_blocks: int = BROADCAST_BLOCKS) -> DataFrame:
    """(path, line_no, line) from `file_lines`; line_no starts at 1 in every file.

    The files are read twice: once to count the lines of each block, and once
    for the lines.  Both readings must cut the files alike, so the least
    number of partitions, which otherwise follows the executors at hand, is
    fixed for the session where it is unset.  A reading that is cut otherwise
    fails instead of giving wrong numbers.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", str(max(1, spark.sparkContext.defaultParallelism)))
    rows = lines.withColumn("_id", F.monotonically_increasing_id())
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = (
        rows.groupBy("path", "block").agg(F.min("_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("path", "block", (F.col("first") - F.coalesce(before, F.lit(0)) - 1).alias("_zero"))
        .checkpoint(eager=True)
    )
    small = blocks.limit(broadcast_blocks + 1).count() <= broadcast_blocks
    joined = rows.join(F.broadcast(blocks) if small else blocks, ["path", "block"], "left")
    zero = F.coalesce("_zero", F.raise_error(F.lit("a file was cut into other blocks when its lines were counted")).cast("long"))
    return joined.select("path", (F.col("_id") - zero).cast("int").alias("line_no"), "line")
