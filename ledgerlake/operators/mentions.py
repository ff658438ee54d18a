"""Names from the data that English questions mention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import question_key


def _start(words: Column, at: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, at, length), " ")


def question_merchants(questions: DataFrame, merchants: DataFrame) -> DataFrame:
    """The merchants that each question names: question_id, merchant_key, words, txns.

    A merchant is named if its whole key, or at least its first two words, stand
    in the question as whole words in a row; `words` is how many of its leading
    words do.  A question keeps the merchants with the most words, all of them in
    a tie.  `merchants` has one row per key, with its number of transactions.

    Names and questions meet at the first two words, so a question is compared
    only with merchants that it names, and each wording of a question once.
    Both joins merge sorted rows: a question has a row per word there, many times
    the size of the table that a broadcast would be judged by.
    """
    names = merchants.select(F.col("key").alias("merchant_key"), "txns", F.split("key", " ").alias("name"))
    names = names.withColumn("start", _start(F.col("name"), 1, 2))
    longest = names.agg(F.max(F.size("name"))).first()[0] or 1

    asked = questions.select("question_id", question_key(F.col("description")).alias("question")).where("question != ''")
    texts = asked.select("question").distinct().withColumn("_words", F.split("question", " "))
    places = texts.select("question", "_words", F.explode(F.sequence(F.lit(1), F.size("_words"))).alias("at"))
    places = places.select("question", F.slice("_words", F.col("at"), F.lit(longest)).alias("words_here"))
    # A name of one word starts with one word, every other name with two.
    starts = F.array_distinct(F.array(_start(F.col("words_here"), 1, 1), _start(F.col("words_here"), 1, 2)))
    met = places.withColumn("start", F.explode(starts)).join(names.hint("merge"), "start")

    same = F.filter(F.sequence(F.lit(1), F.least(F.size("name"), F.size("words_here"))), lambda k: F.slice("name", 1, k) == F.slice("words_here", 1, k))
    named = met.groupBy("question", "merchant_key", "txns").agg(F.max(F.size(same)).alias("words"))
    most = F.max("words").over(Window.partitionBy("question"))
    kept = named.withColumn("_most", most).where(F.col("words") == F.col("_most"))
    return asked.join(kept.hint("merge"), "question").select("question_id", "merchant_key", "words", "txns")
