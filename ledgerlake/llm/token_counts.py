"""Token counts of texts, remembered in a table by content digest.

Counting is the dear part, and the same texts come back again and again: as
copies, and in every new snapshot of a corpus.  So counts are stored under the
digests of the text and of the tokenizer file, and only distinct texts that
the table doesn't have are encoded and then appended to it.
"""

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import as_text
from ledgerlake.llm.tokens import encoder
from ledgerlake.session import ensure_checkpoint_dir

CACHE_SCHEMA = "text_sha256 string, tokenizer_sha256 string, n_tokens long"


def file_digest(path: str) -> str:
    """The sha256 of a tokenizer file, which names its version."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def _stored(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    try:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        table = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at once may both have stored a text.
    return table.where(F.col("tokenizer_sha256") == version).groupBy("text_sha256").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(docs: DataFrame, tokenizer: str, cache_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: id, n_bytes (UTF-8), n_tokens, text_sha256.

    `tokenizer` is a file that every executor has; `cache_path` a folder that
    the cluster shares, made at first use.  Null texts count as empty, repeated
    rows and ids stay as they are.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    version = file_digest(tokenizer)
    texts = docs.select(F.col(id).alias("id"), as_text(F.col(text)).alias("text")).withColumn("text_sha256", F.sha2("text", 256))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = encoder(tokenizer)
        for rows in batches:
            counts = [len(ids([t])[0]) for t in rows["text"]]
            yield pd.DataFrame({"text_sha256": rows["text_sha256"], "tokenizer_sha256": version, "n_tokens": counts})

    stored = _stored(spark, cache_path, version).checkpoint(eager=True)
    misses = texts.join(stored, "text_sha256", "left_anti").groupBy("text_sha256").agg(F.first("text").alias("text"))
    new = misses.mapInPandas(encode, CACHE_SCHEMA).checkpoint(eager=True)
    new.write.mode("append").parquet(cache_path)
    known = stored.unionByName(new.select("text_sha256", "n_tokens"))
    sizes = texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "text_sha256")
    return sizes.join(known, "text_sha256").select("id", "n_bytes", "n_tokens", "text_sha256")
