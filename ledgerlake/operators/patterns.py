"""Transaction patterns: double charges, recurring payments, transfers, refunds, outliers.

All inputs are *usable* typed transactions (see `messages.usable_transactions`).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.fields import month_start, strip_blanks
from ledgerlake.operators.messages_sql import with_typed


def _debits_with_merchant(txns: DataFrame) -> DataFrame:
    return txns.where((F.col("amount_cad") < 0) & F.col("merchant").isNotNull())


def duplicate_charges(txns: DataFrame) -> DataFrame:
    """Equal debits to one account and merchant on one day, seen at least twice.

    Re-sent statements also form groups; the report flags, it removes nothing.
    """
    return (
        _debits_with_merchant(txns)
        .groupBy("account_number", "txn_date", "merchant", "amount_cad")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_CHARGES_SQL = with_typed("""
SELECT account_number, txn_date, merchant, amount_cad, COUNT(*) AS copies
FROM usable WHERE amount_cad < 0 AND merchant IS NOT NULL GROUP BY ALL HAVING COUNT(*) >= 2
""")


def recurring_payments(txns: DataFrame, min_months: int = 3) -> DataFrame:
    """The same debit amount to the same merchant from one account in `min_months`+ calendar months."""
    return (
        _debits_with_merchant(txns)
        .groupBy("account_number", "merchant", "amount_cad")
        .agg(
            F.count_distinct(month_start(F.col("txn_date"))).cast("int").alias("months"),
            F.count(F.lit(1)).alias("payments"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
        .where(F.col("months") >= min_months)
    )


RECURRING_PAYMENTS_SQL = with_typed("""
SELECT account_number, merchant, amount_cad,
       CAST(COUNT(DISTINCT date_trunc('month', txn_date)) AS INTEGER) AS months,
       COUNT(*) AS payments, MIN(txn_date) AS first_date, MAX(txn_date) AS last_date
FROM usable WHERE amount_cad < 0 AND merchant IS NOT NULL GROUP BY ALL
HAVING COUNT(DISTINCT date_trunc('month', txn_date)) >= 3
""")


def transfer_reference(memo: Column) -> Column:
    """The shared transfer reference of a memo ("XFER ..."), else NULL."""
    m = strip_blanks(memo)
    return F.when(m.startswith("XFER "), m)


def transfer_pairs(txns: DataFrame) -> DataFrame:
    """Pair the outgoing and incoming legs of internal transfers by memo reference.

    One row per reference with at least one negative and one positive leg:
    the smallest account on each side, the largest incoming amount, the
    earliest date and the number of legs.
    """
    a = F.col("amount_cad")
    acct = F.col("account_number")
    refs = txns.withColumn("reference", transfer_reference(F.col("memo"))).where(F.col("reference").isNotNull())
    return (
        refs.groupBy("reference")
        .agg(
            F.min(F.when(a < 0, acct)).alias("from_account"),
            F.min(F.when(a > 0, acct)).alias("to_account"),
            F.max(F.when(a > 0, a)).alias("amount"),
            F.min("txn_date").alias("txn_date"),
            F.count(F.lit(1)).alias("legs"),
        )
        .where(F.col("from_account").isNotNull() & F.col("to_account").isNotNull())
    )


TRANSFER_PAIRS_SQL = with_typed(r"""
, r AS (SELECT *, regexp_replace(memo, '^\s+|\s+$', '', 'g') AS reference FROM usable)
SELECT reference,
       MIN(CASE WHEN amount_cad < 0 THEN account_number END) AS from_account,
       MIN(CASE WHEN amount_cad > 0 THEN account_number END) AS to_account,
       MAX(CASE WHEN amount_cad > 0 THEN amount_cad END) AS amount,
       MIN(txn_date) AS txn_date, COUNT(*) AS legs
FROM r WHERE starts_with(reference, 'XFER ') GROUP BY reference
HAVING COUNT(CASE WHEN amount_cad < 0 THEN 1 END) > 0 AND COUNT(CASE WHEN amount_cad > 0 THEN 1 END) > 0
""")


def refund_matching(txns: DataFrame, window_days: int = 60) -> DataFrame:
    """Match each refund (credit) to the charge (debit) it reverses.

    Same account, exact merchant, opposite amount, and the debit at most
    `window_days` days before the credit (same day allowed).  The chosen
    debit is the latest one, ties by the smallest message key; a debit may
    serve several credits.

    This is an as-of join done without pairing rows.  Rows are first
    reduced to one per (account, merchant, amount, day) holding that day's
    smallest debit message key and whether the day has a credit, so a key
    with millions of rows contributes at most one row per day.  Those day
    rows are scanned in day order and each credit day takes the last debit
    day seen, its own day included.  Days are cut into buckets of
    `window_days + 1` days and every day row is also copied into the
    following bucket, so each credit day finds its whole look-back period
    inside its own bucket and a window holds at most two buckets of days.
    The matched debit is then joined back to every credit of that key and
    day; both sides read the same de-duplicated rows, so the message table
    is scanned and shuffled once.
    """
    width = window_days + 1
    a = F.col("amount_cad")
    key = ["account_number", "merchant", "size"]
    base = txns.where(F.col("merchant").isNotNull() & (a != 0)).select(
        "account_number",
        "merchant",
        F.abs(a).alias("size"),
        (a > 0).alias("is_credit"),
        F.unix_date("txn_date").alias("day"),
        "topic",
        "partition",
        "offset",
    )
    credits = base.where("is_credit")
    days = base.groupBy(*key, "day").agg(
        F.min(F.when(~F.col("is_credit"), F.struct("topic", "partition", "offset"))).alias("d"),
        F.max("is_credit").alias("has_credit"),
    )
    own_bucket = F.floor(F.col("day") / width)
    events = days.select(
        "*", own_bucket.alias("own"), F.explode(F.array(own_bucket, own_bucket + 1)).alias("bucket")
    )
    w = Window.partitionBy(*key, "bucket").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_debit = F.last(F.when(F.col("d").isNotNull(), F.struct(F.col("day").alias("debit_day"), "d")), ignorenulls=True)
    matched_days = (
        events.withColumn("m", last_debit.over(w))
        .where(
            F.col("has_credit")
            & (F.col("bucket") == F.col("own"))
            & F.col("m").isNotNull()
            & (F.col("day") - F.col("m.debit_day") <= window_days)
        )
        .select(*key, "day", "m")
    )
    matched = credits.join(matched_days, key + ["day"])
    return matched.select(
        F.col("topic").alias("credit_topic"),
        F.col("partition").alias("credit_partition"),
        F.col("offset").alias("credit_offset"),
        F.col("m.d.topic").alias("debit_topic"),
        F.col("m.d.partition").alias("debit_partition"),
        F.col("m.d.offset").alias("debit_offset"),
        "account_number",
        "merchant",
        F.col("size").alias("amount"),
        (F.col("day") - F.col("m.debit_day")).cast("int").alias("days_between"),
    )


REFUND_MATCHING_SQL = with_typed("""
, c AS (SELECT * FROM usable WHERE amount_cad > 0 AND merchant IS NOT NULL),
d AS (SELECT * FROM usable WHERE amount_cad < 0 AND merchant IS NOT NULL),
m AS (
  SELECT c.topic AS credit_topic, c."partition" AS credit_partition, c."offset" AS credit_offset,
         d.topic AS debit_topic, d."partition" AS debit_partition, d."offset" AS debit_offset,
         c.account_number, c.merchant, c.amount_cad AS amount,
         CAST(c.txn_date - d.txn_date AS INTEGER) AS days_between,
         row_number() OVER (PARTITION BY c.topic, c."partition", c."offset"
                            ORDER BY d.txn_date DESC, d.topic, d."partition", d."offset") AS rn
  FROM c JOIN d ON c.account_number = d.account_number AND c.merchant = d.merchant
   AND d.amount_cad = -c.amount_cad AND c.txn_date BETWEEN d.txn_date AND d.txn_date + INTERVAL 60 DAY
)
SELECT * EXCLUDE (rn) FROM m WHERE rn = 1
""")


def _exact_median(counts: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Exact median per `key` from (key, value, weight) value counts.

    Even counts average the two middle values.  The window runs over one
    row per distinct value of a key, so its size is bounded by the number
    of distinct amounts, not by the number of transactions.
    """
    w_cum = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(key)
    ranked = counts.select(
        key, value, F.sum(weight).over(w_cum).alias("_cum"), F.sum(weight).over(w_all).alias("_n")
    )
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return ranked.groupBy(key).agg(
        ((F.min(F.when(F.col("_cum") >= lo, F.col(value))) + F.min(F.when(F.col("_cum") >= hi, F.col(value)))) / 2).alias("_median"),
        F.first("_n").alias("_n"),
    )


def unusual_amounts(txns: DataFrame, min_debits: int = 20, spread: int = 5) -> DataFrame:
    """Debits far above an account's usual debit, by a median / MAD rule.

    For accounts with at least `min_debits` debits: x = -amount, m = median
    of x, mad = median of |x - m|; flag debits with x > m + spread * mad when
    mad > 0.  Medians are exact; they are computed from per-value counts, so
    a very busy account is summarised before any per-account window.
    """
    debits = txns.where(F.col("amount_cad") < 0).select(
        "topic", "partition", "offset", "account_number", "amount_cad", (-F.col("amount_cad")).alias("x")
    )
    value_counts = debits.groupBy("account_number", "x").agg(F.count(F.lit(1)).alias("c"))
    med = _exact_median(value_counts, "account_number", "x", "c").where(F.col("_n") >= min_debits)
    med = med.select("account_number", F.col("_median").alias("m"))
    dev_counts = (
        value_counts.join(med, "account_number")
        .groupBy("account_number", F.abs(F.col("x") - F.col("m")).alias("dev"))
        .agg(F.sum("c").alias("c"))
    )
    mad = _exact_median(dev_counts, "account_number", "dev", "c").select(
        "account_number", F.col("_median").alias("mad")
    )
    stats = med.join(mad, "account_number").where(F.col("mad") > 0)
    # The few amounts over the limit are found first: rows are then joined by account and amount, not by account alone.
    high = value_counts.join(stats, "account_number").where(F.col("x") > F.col("m") + spread * F.col("mad")).drop("c")
    flagged = debits.join(high, ["account_number", "x"])
    return flagged.select(
        "topic",
        "partition",
        "offset",
        "account_number",
        "amount_cad",
        F.col("m").cast("decimal(20,3)").alias("median"),
        F.col("mad").cast("decimal(20,3)").alias("mad"),
    )


UNUSUAL_AMOUNTS_SQL = with_typed("""
, d AS (SELECT topic, "partition", "offset", account_number, amount_cad, -amount_cad AS x FROM usable WHERE amount_cad < 0),
s AS (SELECT account_number, list_sort(list(x)) AS xs, COUNT(*) AS n FROM d GROUP BY account_number HAVING COUNT(*) >= 20),
m AS (SELECT account_number, (CAST(xs[(n + 1) // 2] AS DECIMAL(38,6)) + CAST(xs[n // 2 + 1] AS DECIMAL(38,6))) / 2 AS m, n FROM s),
dv AS (SELECT d.account_number, list_sort(list(abs(CAST(d.x AS DECIMAL(38,6)) - m.m))) AS ds, any_value(m.n) AS n
       FROM d JOIN m USING (account_number) GROUP BY d.account_number),
mad AS (SELECT account_number, (ds[(n + 1) // 2] + ds[n // 2 + 1]) / 2 AS mad FROM dv)
SELECT d.topic, d."partition", d."offset", d.account_number, d.amount_cad,
       CAST(m.m AS DECIMAL(20,3)) AS median, CAST(mad.mad AS DECIMAL(20,3)) AS mad
FROM d JOIN m USING (account_number) JOIN mad USING (account_number)
WHERE mad.mad > 0 AND d.x > m.m + 5 * mad.mad
""")


def transfer_unmatched_legs(txns: DataFrame) -> DataFrame:
    """Transfer references seen on one side only: money left and never arrived, or the reverse.

    One row per reference whose rows are all negative ('out') or all
    positive ('in'): the smallest account, total amount, first and last
    date and number of legs.
    """
    a = F.col("amount_cad")
    refs = txns.withColumn("reference", transfer_reference(F.col("memo"))).where(
        F.col("reference").isNotNull() & (a != 0)
    )
    per_ref = refs.groupBy("reference").agg(
        F.count(F.when(a < 0, 1)).alias("_out"),
        F.count(F.when(a > 0, 1)).alias("_in"),
        F.min("account_number").alias("account_number"),
        F.sum("amount_cad").cast("decimal(38,2)").alias("amount"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count(F.lit(1)).alias("legs"),
    )
    one_sided = per_ref.where((F.col("_out") == 0) | (F.col("_in") == 0))
    return one_sided.select(
        "reference",
        F.when(F.col("_in") == 0, "out").otherwise("in").alias("side"),
        "account_number",
        "amount",
        "first_date",
        "last_date",
        "legs",
    )


TRANSFER_UNMATCHED_LEGS_SQL = with_typed(r"""
, r AS (SELECT *, regexp_replace(memo, '^\s+|\s+$', '', 'g') AS reference FROM usable WHERE amount_cad <> 0)
SELECT reference, CASE WHEN COUNT(*) FILTER (WHERE amount_cad > 0) = 0 THEN 'out' ELSE 'in' END AS side,
       MIN(account_number) AS account_number, CAST(SUM(amount_cad) AS DECIMAL(38,2)) AS amount,
       MIN(txn_date) AS first_date, MAX(txn_date) AS last_date, COUNT(*) AS legs
FROM r WHERE starts_with(reference, 'XFER ') GROUP BY reference
HAVING COUNT(*) FILTER (WHERE amount_cad < 0) = 0 OR COUNT(*) FILTER (WHERE amount_cad > 0) = 0
""")
