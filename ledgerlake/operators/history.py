"""One complete and clean list of transactions out of sources that overlap and repeat themselves."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.lake import lake_records
from ledgerlake.operators.messages import typed_records, typed_transactions
from ledgerlake.operators.repairs import account_fits, account_kind, is_mangled, parse_wide_amount, parse_wide_date
from ledgerlake.schema import FIELD_COLUMNS, TYPED_COLUMNS, TYPED_FROM
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.lake import object_lines, path_partition, path_start_offset, path_topic

# A statement is sent in one go: after so many seconds of silence, equal rows are another sending.
SENDING_GAP = 600

# Texts are marked in a table of so many bits, which has the same size for any number of them.
TEXT_MARKS = 1 << 24


def same_text() -> Column:
    """A digest of 16 bytes that records share if all eight field texts are equal; missing counts as empty."""
    texts = [F.coalesce(c, F.lit("")) for c in FIELD_COLUMNS]
    framed = [part for t in texts for part in (F.octet_length(t).cast("string"), F.lit(":"), t)]
    return F.unhex(F.left(F.sha2(F.concat(*framed), 256), F.lit(32)))


def _with_mark(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `_marked`, which is true for each row whose (topic, _same) is in `texts`, and for few others.

    Every task gets a table of bits, in which each text sets the one that its
    hash points to.  With very many texts, more of the other rows are marked.
    """
    spot = F.pmod(F.xxhash64("topic", "_same"), F.lit(TEXT_MARKS))
    places = {"_word": F.shiftright(spot, 6), "_bit": (spot % 64).cast("int")}
    marks = texts.select(*[c.alias(name) for name, c in places.items()]).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    marked = F.coalesce(F.getbit("_bits", "_bit") == 1, F.lit(False))
    return rows.withColumns(places).join(F.broadcast(marks), "_word", "left").select(*rows.columns, marked.alias("_marked"))


def without_resends(rows: DataFrame) -> DataFrame:
    """Rows with topic, msg_ts and `_same` (see `same_text`), with every statement that was sent again counted once.

    Rows of a topic with the same field texts form sendings, parted by more than
    ten minutes of silence.  Of these, the one with the most rows is kept, the
    earliest of equally large ones: charges that repeat within a sending are
    real.

    Most texts occur once or within ten minutes.  Their rows stay where they are;
    only those of other texts are compared.

    Rows are counted per ten minutes first, so a text that occurs very often is
    never gathered in one task: only one row for each such span is put in order.
    The rows are read several times, so they should come from a table or a checkpoint.
    """
    rows = rows.withColumn("_span", F.floor(F.unix_seconds("msg_ts") / SENDING_GAP))
    of_text = ["topic", "_same"]
    at = F.unix_micros("msg_ts")
    apart = rows.groupBy(*of_text).agg(F.min(at).alias("first"), F.max(at).alias("last")).where(F.col("last") - F.col("first") > SENDING_GAP * 1_000_000)
    rows = _with_mark(rows, apart)
    compared, others = rows.where("_marked").drop("_marked"), rows.where("not _marked").drop("_marked", "_span")
    spans = compared.groupBy(*of_text, "_span").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(*of_text).orderBy("_span")
    begins = F.col("first") - F.lag("last").over(in_order) > SENDING_GAP * 1_000_000
    spans = spans.withColumn("_begins", F.coalesce(begins, F.lit(False)).cast("int")).withColumn("_sending", F.sum("_begins").over(in_order))
    sending = Window.partitionBy(*of_text, "_sending")
    spans = spans.withColumn("_size", F.struct(F.sum("n").over(sending).alias("rows"), (-F.min("first").over(sending)).alias("early")))
    extra = spans.withColumn("_largest", F.max("_size").over(Window.partitionBy(*of_text))).where(F.col("_size") != F.col("_largest"))
    return others.unionByName(compared.join(extra.select(*of_text, "_span"), [*of_text, "_span"], "left_anti").drop("_span"))


def transactions_without_resends(envelope: DataFrame) -> DataFrame:
    """The typed transactions, with every statement that was sent again counted once (see `without_resends`)."""
    ensure_checkpoint_dir(envelope.sparkSession)
    return without_resends(typed_transactions(envelope, also={"_same": same_text()}).checkpoint()).select(*TYPED_COLUMNS)


def _edges(objects: DataFrame, envelope: DataFrame) -> DataFrame:
    """One row per topic partition of the lake: the start of the last object from before the topic's first message, and that of the next."""
    p = F.col("path")
    starts = objects.select(path_topic(p).alias("topic"), path_partition(p).alias("partition"), path_start_offset(p).alias("start"))
    first = envelope.groupBy("topic", "partition").agg(F.min("offset").alias("_first"))
    # Objects are counted down to one row per start before they meet the topic.
    older = F.col("_first").isNull() | (F.col("start") < F.col("_first"))
    both = starts.join(F.broadcast(first), ["topic", "partition"], "left")
    return both.groupBy("topic", "partition").agg(F.max(F.when(older, F.col("start"))).alias("_last"), F.min(F.when(~older, F.col("start"))).alias("_next"))


def full_transaction_history(objects: DataFrame, envelope: DataFrame) -> DataFrame:
    """Every transaction once: from the topic what it still holds, from the landed lake what is older.

    The last lake object from before the topic's first message may reach into
    what the topic holds.  For each message there, one equal record of that
    object is left out.  Equal transactions each count, so rows can repeat.
    """
    return timed_history(objects, envelope).select("source", "topic", "partition", *TYPED_FROM)


def timed_history(objects: DataFrame, envelope: DataFrame, also: dict[str, Column] | None = None) -> DataFrame:
    """`full_transaction_history` with `_same`, msg_ts and columns made from the field texts.

    A lake record's msg_ts is the time its object was written.  Messages and
    records are needed twice, so they are parsed once and stored; objects that
    the topic still holds in full aren't read.
    """
    ensure_checkpoint_dir(objects.sparkSession)
    also = {"_same": same_text(), **(also or {})}
    edges = F.broadcast(_edges(objects, envelope).checkpoint())  # as many rows as the topics have partitions
    topic = typed_transactions(envelope, also=also).checkpoint()
    p = F.col("path")
    older = objects.withColumns({"topic": path_topic(p), "partition": path_partition(p)}).join(edges, ["topic", "partition"])
    older = older.where(path_start_offset(p) <= F.col("_last")).select(*objects.columns)
    records = lake_records(object_lines(older, keep=["modified"]), keep=["modified"]).where(F.col("corrupt_record").isNull())
    made = [c.alias(name) for name, c in also.items()]
    lake = records.select("topic", "partition", "start_offset", F.col("modified").alias("msg_ts"), *typed_records(), *made)
    lake = lake.checkpoint().join(edges, ["topic", "partition"])

    key, rest = ["topic", "partition", "_same"], ["msg_ts", *TYPED_FROM, *(name for name in also if name != "_same")]
    last = lake.where(F.col("start_offset") == F.col("_last")).groupBy(*key).agg(F.first(F.struct(*rest)).alias("row"), F.count(F.lit(1)).alias("n"))
    overlap = topic.join(edges, ["topic", "partition"]).where(F.col("_next").isNull() | (F.col("offset") < F.col("_next")))
    held = overlap.groupBy(*key).agg(F.count(F.lit(1)).alias("held"))
    left = last.join(held, key, "left").withColumn("n", F.col("n") - F.coalesce("held", F.lit(0))).where("n > 0")
    left = left.select(*key, "row.*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_each"))

    def named(rows: DataFrame, source: str) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), *key, *rest)

    return named(topic, "topic").union(named(lake.where(F.col("start_offset") < F.col("_last")), "lake")).union(named(left, "lake"))


def clean_ledger(objects: DataFrame, envelope: DataFrame) -> DataFrame:
    """The list of transactions to base totals on: topic and typed fields, with what is known to go wrong put right.

    Lake and topic together make the history, in which a statement that was sent
    again counts once, also if one sending is in the lake and the other in the
    topic.  Amounts and dates that the typed table can't read are read by the
    wider rules of `repairs`, and account numbers in scientific notation become
    the one known account that fits.  What stays unknown is kept as it is.
    """
    ensure_checkpoint_dir(objects.sparkSession)
    wide = {"amount_cad": parse_wide_amount(F.col("cad_text")), "amount_usd": parse_wide_amount(F.col("usd_text")), "txn_date": parse_wide_date(F.col("transaction_date"))}
    rows = timed_history(objects, envelope, also={f"_{c}": value for c, value in wide.items()})
    rows = rows.withColumns({c: F.coalesce(c, f"_{c}") for c in wide}).select("topic", "_same", "msg_ts", *TYPED_FROM).checkpoint()

    # Resent rows carry no other accounts than those that stay, so accounts can be learnt from all rows.
    fits = account_fits(rows).where("found = 1").select("account_number", "kind", "only")
    kept = without_resends(rows).select("topic", *TYPED_FROM)
    mangled = F.coalesce(is_mangled(), F.lit(False))
    restored = kept.where(mangled).withColumn("kind", account_kind()).join(fits, ["account_number", "kind"], "left")
    restored = restored.withColumn("account_number", F.coalesce("only", "account_number")).select(*kept.columns)
    return kept.where(~mangled).union(restored)
