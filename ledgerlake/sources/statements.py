"""Statement CSV files read directly from storage, each by the names in its own header."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.statements import named_fields, statement_records, with_headers
from ledgerlake.schema import HEADER
from ledgerlake.sources.text_lines import file_lines, number_lines


def read_statement_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """(file_name, line_no, line) of statement files, as `operators.statements` takes them.  A missing path is an error."""
    return number_lines(file_lines(spark.read, path)).withColumnRenamed("path", "file_name")


def read_statement_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Statement CSV files as string records: file_name, line_no, the eight header names and `_corrupt_record`.

    Fields are found by the names in each file's header, so the order of columns
    never matters and files of several layouts can be read together.  Empty
    fields stay "" as in the bank's export; a column that a file lacks is NULL.
    A record with the wrong number of fields has its text in `_corrupt_record`
    and no fields.  Quoted fields may span lines, and files may be of any size.
    """
    texts = named_fields(with_headers(statement_records(read_statement_lines(spark, path))), {h: h for h in HEADER})
    return texts.select("file_name", "line_no", *[f"`{h}`" for h in HEADER], F.when(~F.col("complete"), F.col("record")).alias("_corrupt_record"))


def follow_statement_files(
    spark: SparkSession, folder: str, handle: Callable[[DataFrame, int], None], checkpoint: str, max_files: int = 1000, available_now: bool = True
) -> None:
    """Call `handle(lines, number)` for each batch of files that arrive in a folder.

    `lines` is what `read_statement_lines` gives for the batch's files, each of
    them whole, so every operator on statement lines works on it and knows each
    file's header.  Only the names of at most `max_files` files pass through the
    driver.  After a failure a batch is handled again under the same number.
    """
    found = spark.readStream.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile")
    files = found.option("maxFilesPerTrigger", max_files).load(folder).select("path")

    def read(batch: DataFrame, number: int) -> None:
        # A name is taken as it is, not as a pattern.
        paths = [re.sub(r"([\\*?{}\[\]])", r"\\\1", r["path"]) for r in batch.distinct().collect()]
        if paths:
            handle(read_statement_lines(spark, paths), number)

    writer = files.writeStream.foreachBatch(read).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    query.awaitTermination()
