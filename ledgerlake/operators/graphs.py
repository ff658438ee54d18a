"""Connected components and the groupings built on them.

Components are found by iterated min-label propagation over an edge
DataFrame: every node takes the smallest label among itself and its
neighbours, and each label then jumps to its own label's label, until no
label changes.  Each round is a join and a grouped min (partial
aggregation, so a hub node costs one row per task), and the labels are
checkpointed every round to keep the plan short and to survive lost
executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import name_key
from ledgerlake.operators.messages_sql import TYPED_TRANSACTIONS_CTE
from ledgerlake.operators.patterns import transfer_pairs
from ledgerlake.session import ensure_checkpoint_dir


def next_labels(both: DataFrame, labels: DataFrame) -> DataFrame:
    """One round over edges (a, b) in both directions: each node takes its smallest neighbouring label, then its label's label.

    Labels are one row per node and there are many rounds, so they are never
    broadcast: each copy would pass through the driver and stay there for a while.
    """
    neighbour = (
        both.join(labels.hint("merge"), both["b"] == labels["node"])
        .groupBy("a")
        .agg(F.min("label").alias("nl"))
    )
    step = labels.join(neighbour.hint("merge"), labels["node"] == neighbour["a"], "left").select(
        "node", F.least("label", F.coalesce("nl", "label")).alias("label")
    )
    return step.alias("s").join(step.alias("t").hint("merge"), F.col("s.label") == F.col("t.node"), "left").select(
        F.col("s.node").alias("node"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label")
    )


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int | None = None) -> DataFrame:
    """(node, component) where component is the smallest node in the node's component.

    Rounds run until no label changes (labels only decrease, so this ends).
    `max_rounds` is a guard for callers that want one: exceeding it raises
    instead of returning labels that are not yet final.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint(eager=True)
    labels = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).select(
        F.col("a").alias("node"), "label"
    )
    labels = labels.checkpoint(eager=True)
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"components not settled after {max_rounds} rounds")
        hop = next_labels(both, labels)
        hop = hop.checkpoint(eager=True)
        changed = hop.join(labels.withColumnRenamed("label", "old").hint("merge"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = hop
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def with_component_sizes(components: DataFrame, node: str, comp: str, size: str) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias(size))
    return components.join(sizes, "component").select(F.col("node").alias(node), F.col("component").alias(comp), size)


def transfer_groups(txns: DataFrame) -> DataFrame:
    """Households: accounts linked by any chain of internal transfers."""
    pairs = transfer_pairs(txns)
    comps = connected_components(pairs, "from_account", "to_account")
    return with_component_sizes(comps, "account_number", "group_id", "group_size")


TRANSFER_GROUPS_SQL = "WITH RECURSIVE " + TYPED_TRANSACTIONS_CTE + r"""
, r AS (SELECT *, regexp_replace(memo, '^\s+|\s+$', '', 'g') AS reference FROM usable),
pairs AS (
  SELECT reference,
         MIN(CASE WHEN amount_cad < 0 THEN account_number END) AS from_account,
         MIN(CASE WHEN amount_cad > 0 THEN account_number END) AS to_account
  FROM r WHERE starts_with(reference, 'XFER ') GROUP BY reference
  HAVING COUNT(CASE WHEN amount_cad < 0 THEN 1 END) > 0 AND COUNT(CASE WHEN amount_cad > 0 THEN 1 END) > 0
), e AS (
  SELECT from_account AS a, to_account AS b FROM pairs
  UNION SELECT to_account, from_account FROM pairs
  UNION SELECT from_account, from_account FROM pairs
  UNION SELECT to_account, to_account FROM pairs
), reach(a, b) AS (
  SELECT a, b FROM e
  UNION SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a
)
SELECT a AS account_number, MIN(b) AS group_id, COUNT(DISTINCT b) AS group_size FROM reach GROUP BY a
"""


def merchant_name_variants(typed: DataFrame) -> DataFrame:
    """Collapse merchant spellings that differ in case, width, accent encoding or blanks.

    The key is the NFKC, case-folded, blank-collapsed name; per key: the
    number of distinct spellings, transactions and the smallest spelling.
    """
    rows = typed.where(F.col("merchant").isNotNull()).select("merchant")
    per_name = rows.groupBy("merchant").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_name.withColumn("key", name_key(F.col("merchant"))).where(F.col("key") != "")
    return keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("txns"), F.min("merchant").alias("example")
    )


def _row(kind, s, p, r, centre) -> str:
    """SQL: one group row: struct(g = struct(kind, s, p, r), centre)."""
    return f"named_struct('g', named_struct('kind', {kind}, 's', {s}, 'p', {p}, 'r', {r}), 'centre', {centre})"


# For a key and positions 0 <= p <= r: p = 0 is the key itself, p = r the key
# without its character at p, p < r the key without its characters at p and r.
_FORM = (
    "CASE WHEN p = 0 THEN key "
    "WHEN p = r THEN concat(substring(key, 1, p - 1), substring(key, p + 1)) "
    "ELSE concat(substring(key, 1, p - 1), substring(key, p + 1, r - p - 1), substring(key, r + 1)) END"
)

# The groups each form puts its key in, with whether the key may be the centre.
_GROUPS = (
    f"CASE WHEN p = 0 THEN array({_row(1, 's', 0, 0, 'true')}, {_row(4, 's', 0, 0, 'true')}) "
    f"WHEN p = r THEN array({_row(1, 's', 0, 0, 'true')}, {_row(3, 's', 'p', 0, 'true')}) "
    f"ELSE array({_row(2, 's', 'p', 'r', 'true')}, {_row(4, 's', 0, 0, 'false')}, "
    f"{_row(3, 's', 'p', 0, 'false')}, {_row(3, 's', 'r - 1', 0, 'false')}) END"
)


def near_name_links(keys: DataFrame, key: str = "key") -> DataFrame:
    """Links (k1, k2) whose connected components equal those of "edit distance <= 2".

    Every pair of strings within two edits (insertions, deletions,
    substitutions of code points) shares a group of one of four kinds in
    which every member is provably within two edits of the group's centre,
    so each member is linked to the centre only and no pairs are formed:

    1. a string s: the keys that are s with one character inserted, and s
       itself if it is a key (all within two edits of each other);
    2. a string s at positions p < r: the keys that are s with characters
       inserted at p and r (equal length, differing only there);
    3. a string s at position q: the keys that are s with a character
       inserted at q (centre candidates), and the keys that are such a
       string with one more character inserted anywhere (one deletion and
       one substitution away from every candidate);
    4. a key s and the keys that are s with two characters inserted,
       centred on s.

    Every link joins two strings within two edits, and every such pair is
    joined through some group's centre, so the components are exact.  Each
    key yields about twice its squared length in group rows, made in one
    codegen pass; the centre of each group is the smallest key allowed to
    be one.  A group holds only keys within two insertions of its string,
    so its size follows the vocabulary, never the transaction count.
    """
    # Each key expands to many rows below, so the distinct keys are spread
    # over the configured shuffle partitions rather than left to runtime
    # coalescing, which only sees the small key volume.
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ks = keys.select(F.col(key).alias("key")).where(F.col("key").isNotNull() & (F.col("key") != ""))
    ks = ks.repartition(parts, "key").distinct()
    length = F.char_length("key")
    spans = ks.select("key", F.explode(F.sequence(F.lit(0), length)).alias("p"))
    spans = spans.select(
        "key", "p", F.explode(F.when(F.col("p") == 0, F.array(F.lit(0))).otherwise(F.sequence("p", length))).alias("r")
    )
    forms = spans.select("key", "p", "r", F.expr(_FORM).alias("s"))
    rows = forms.select("key", F.explode(F.expr(_GROUPS)).alias("m"))
    centre = F.min(F.when(F.col("m.centre"), F.col("key"))).over(Window.partitionBy("m.g"))
    starred = rows.select("key", centre.alias("c")).where(F.col("c").isNotNull() & (F.col("key") != F.col("c")))
    return starred.select(F.col("key").alias("k1"), F.col("c").alias("k2")).distinct()


def merchant_name_clusters(typed: DataFrame) -> DataFrame:
    """Cluster name keys whose Levenshtein distance is at most 2, through chains of links.

    Links come from `near_name_links`, which never forms candidate pairs: a
    name with many near neighbours costs one link per group it is in.  The
    work follows the merchant vocabulary (distinct keys), not the
    transaction volume.
    """
    keys = merchant_name_variants(typed).select("key")
    self_links = keys.select(F.col("key").alias("k1"), F.col("key").alias("k2"))
    comps = connected_components(near_name_links(keys).unionByName(self_links), "k1", "k2")
    return with_component_sizes(comps, "key", "cluster_id", "cluster_size")
