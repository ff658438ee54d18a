"""Runnable jobs over the `documents`, `labels` and `pages` tables of a folder."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import collocations, exact_dedup, language_model, main_text, mixing, near_copies, packing, quality, token_counts, token_files, toxicity
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER, WORD_END_ID = "word_bpe_49k.json", 2  # of token files, and the id that ends a document there
#: The shares of the corpus that its domains should have; of the first all is taken.
DOMAIN_SHARES = {"prose": 0.92, "low quality": 0.06, "toxic": 0.02}
QUALITY_SAMPLE = 4000  # labelled texts that vote on quality


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str = TOKENIZER, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(folds: int, id: str = "doc_id"):
    """The fold (0 to folds - 1) of a document: the checksum of its id as text."""
    return F.crc32(F.col(id).cast("string").cast("binary")) % folds


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, one row per piece."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file()).withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1024 tokens.

    Each run fills a store of counts of its own under the checkpoint folder;
    pass `token_counts` a lasting folder to have counts kept between runs.
    """
    cache = f"{ensure_checkpoint_dir(spark)}/token-counts-{uuid.uuid4().hex}"
    counts = token_counts.token_counts(table(spark, data_dir, "documents"), tokenizer_file(), cache)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to seekable files, then read every document back from these."""
    path = f"{ensure_checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_tokens(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER), path, WORD_END_ID)
    return token_files.read_tokens(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most beyond chance."""
    return collocations.collocations(table(spark, data_dir, "documents"), min_count=100, longest=5, top=2000)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts: that with the largest doc_id."""
    groups = exact_dedup.copy_groups(table(spark, data_dir, "documents"), keep="largest")
    return groups.withColumnRenamed("id", "doc_id")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Markers:
    """Markers learnt from all labelled documents outside fold 0 of 5, which is held out."""
    docs, labels = (table(spark, data_dir, name).where(fold(5) != 0) for name in ("documents", "labels"))
    return toxicity.learn_corpus_markers(docs, labels, "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    score = toxicity.toxicity(toxicity_model(spark, data_dir))
    scored = table(spark, data_dir, "documents").select("doc_id", (fold(5) == 0).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    text = main_text.main_text(main_text.trained_field())
    pages = table(spark, data_dir, "pages").select("page_id", "url", text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learnt from labelled ones outside fold 1 of 3, which is held out."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(fold(3) != 1)
    score = quality.quality(quality.Voters(*quality.labelled_counts(docs, labels, "quality", QUALITY_SAMPLE)))
    scored = docs.select("doc_id", (fold(3) == 1).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by nine tenths of their runs of three words, each with the smallest doc_id it is connected with."""
    found = near_copies.near_copies(table(spark, data_dir, "documents"), words=3, similarity="0.9")
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links")


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of the documents outside fold 0 of 10, which is held out."""
    scored = language_model.score_texts(table(spark, data_dir, "documents"), fold(10) != 0)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """`docs` with the rates that bring the labelled domains to their shares, as `mixing.mix` returns them."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low quality").when(F.col("quality") == 1, "prose")
    labels = table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))
    classifier = mixing.learn_domains(table(spark, data_dir, "documents"), labels, list(DOMAIN_SHARES))
    return mixing.mix(docs, classifier, DOMAIN_SHARES, keep=keep)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, domain probabilities and rate for a corpus mixed to the target shares."""
    mixed = mixed_documents(spark, table(spark, data_dir, "documents"), data_dir, keep=["doc_id"])
    shares = [(F.col("parts")[k] / mixing.GRAIN).alias("p_" + d.replace(" ", "_")) for k, d in enumerate(DOMAIN_SHARES)]
    return mixed.select("row.doc_id", "n_words", *shares, "rate")
