"""Mixing a corpus so that its domains get their target shares of the tokens.

A document needn't belong to one domain: a classifier learnt from a labelled
table gives the probability of each.  What is looked for is a rate for every
document, how much of it to take, so that the expected tokens of the domains
match the targets.  Projected gradient descent on the squared differences
finds the rates.  A document's gradient depends only on its probabilities, so
its rate follows from these and from the few numbers of each step; the steps
themselves run over the distinct probabilities with their tokens added up.

Everything here is DataFrame operations.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import as_text
from ledgerlake.session import ensure_checkpoint_dir

TELLING = 1.8  # a trait counts if a domain has it so many times as often as all texts do
VOCABULARY = 256  # words and traits that tell the domains apart
CAPITALS, SIGNS = r"[A-Z]+", r"[!#$%&*|]+"
GRAIN = 100  # probabilities are rounded to so many parts


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` worked out once however often `use` mentions it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The blank-separated words in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[\x09-\x0D ]+"), "")


def traits(text: Column, words: Column) -> Column:
    """The text's words, and "?" followed by how varied they are, how much is in capitals and how much is signs."""

    def tenths(name: str, share: Column) -> Column:
        return F.concat(F.lit(f"?{name}"), F.floor(10 * share).cast("string"))

    varied = F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1))
    size = F.greatest(F.char_length(text), F.lit(1))
    capitals, signs = (1 - F.char_length(F.regexp_replace(text, x, "")) / size for x in (CAPITALS, SIGNS))
    return F.concat(words, F.array(tenths("varied", varied), tenths("capitals", capitals), tenths("signs", signs)))


class Classifier(NamedTuple):
    """Naive Bayes: each domain's log-odds for each trait that a text has, and without any."""

    domains: list[str]
    base: list[float]
    weights: dict[str, list[float]]

    def parts(self, found: Column) -> Column:
        """The probabilities of the domains, in parts of GRAIN that add up to it; the first domain has what rounding leaves."""
        def scores(known: Column) -> Column:
            table = F.create_map(*(x for t, w in self.weights.items() for x in (F.lit(t), F.array(*map(F.lit, w)))))
            return F.aggregate(known, base, lambda a, t: F.zip_with(a, F.element_at(table, t), lambda x, y: x + y))

        def rounded(likely: Column) -> Column:
            rest = let(_total(likely), lambda total: F.transform(F.slice(likely, 2, len(self.domains)), lambda x: F.floor(GRAIN * x / total).cast("int")))
            return let(rest, lambda parts: F.concat(F.array(F.lit(GRAIN) - F.aggregate(parts, F.lit(0), lambda a, x: a + x)), parts))

        base = F.array(*map(F.lit, self.base))
        logs = let(F.array_intersect(found, F.array(*map(F.lit, self.weights))), scores) if self.weights else base
        likely = let(logs, lambda v: let(F.array_max(v), lambda top: F.transform(v, lambda x: F.exp(x - top))))
        return let(likely, rounded)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def learn_domains(docs: DataFrame, labels: DataFrame, domains: list[str], rows: int = 6000, id: str = "doc_id", text: str = "text") -> Classifier:
    """Fit the classifier on up to `rows` labelled texts, picked by a hash of the id.

    `labels` has the columns `id` and domain.  Only the counts of the VOCABULARY
    most telling traits reach the driver.  Without labels every text belongs to
    all domains alike.
    """
    picked = (
        labels.select(F.col(id).alias("k"), F.col("domain").alias("d")).where(F.col("k").isNotNull() & F.col("d").isin(domains))
        .orderBy(F.xxhash64("k"), "k", "d").limit(rows)
    )
    texts = docs.select(F.col(id).alias("k"), as_text(F.col(text)).alias("t")).join(F.broadcast(picked), "k")
    found = texts.select("d", F.array_distinct(let(words_of(F.col("t")), lambda w: traits(F.col("t"), w))).alias("found")).checkpoint()
    sizes = {r["d"]: r["n"] for r in found.groupBy("d").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = [sizes.get(d, 0) for d in domains]

    def share(k: int) -> Column:
        return (F.col(f"n{k}") + 0.1) / F.lit(n[k] + 0.2)

    counts = found.select("d", F.explode("found").alias("trait")).groupBy("trait").agg(
        *(F.count(F.when(F.col("d") == d, 1)).alias(f"n{k}") for k, d in enumerate(domains))
    )
    overall = sum((F.col(f"n{k}") for k in range(len(domains))), F.lit(0.1)) / F.lit(sum(n) + 0.2)
    telling = sum((F.col(f"n{k}") * F.log(share(k) / overall) for k in range(len(domains))), F.lit(0.0))
    base = [_log(n[k] + 1) for k in range(len(domains))]
    weights = {}
    frequent = F.greatest(*(share(k) for k in range(len(domains))), F.lit(0.0)) >= TELLING * overall
    for r in counts.where(frequent).withColumn("telling", telling).orderBy(F.desc("telling"), "trait").limit(VOCABULARY).collect():
        has = [(r[f"n{k}"] + 0.1) / (n[k] + 0.2) for k in range(len(domains))]
        base = [b + _log(1 - p) for b, p in zip(base, has)]
        weights[r["trait"]] = [_log(p) - _log(1 - p) for p in has]
    return Classifier(domains, base, weights)


def _log(x: float) -> float:
    from math import log

    return log(max(x, 1e-9))


def rate(parts: Column, steps: list[list[float]], most: float) -> Column:
    """A document's rate after the given gradient steps, from 1 on, kept between 0 and `most`."""
    if not steps:
        return F.lit(1.0)
    history = F.array(*(F.array(*map(F.lit, step)) for step in steps))

    def descend(q: Column) -> Column:
        def step_down(r: Column, step: Column) -> Column:
            return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), r - _total(F.zip_with(q, step, lambda x, e: x * e / GRAIN))))

        return F.aggregate(history, F.lit(1.0), step_down)

    return let(parts, descend)


def fit_steps(cells: DataFrame, targets: list[float], most: float, rounds: int = 25, tolerance: float = 1e-3) -> list[list[float]]:
    """Gradient steps that bring the domains' expected tokens to their targets.

    `cells` has (parts, tokens), a row for each distinct `parts`.  The first
    domain sets the scale: its tokens are to be taken whole.  Each step's
    differences are divided by the domain's tokens, which makes a full step safe.
    """
    sums = [F.sum(F.col("tokens") * F.col("parts")[k] / GRAIN).alias(f"s{k}") for k in range(len(targets))]
    there = [float(x or 0) for x in cells.agg(*sums).first()]
    wanted = [there[0] * t / targets[0] for t in targets]
    steps: list[list[float]] = []
    for _ in range(rounds):
        taken = cells.withColumn("tokens", F.col("tokens") * rate(F.col("parts"), steps, most)).agg(*sums).first()
        step = [(float(s or 0) - w) / a if a else 0.0 for s, w, a in zip(taken, wanted, there)]
        # A domain that has less than its target stays short.
        if all(abs(e * a) <= tolerance * sum(there) for e, a in zip(step, there)):
            break
        steps.append(step)
    return steps


def mix(docs: DataFrame, classifier: Classifier, targets: dict[str, float], most: float = 1.0, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per row of `docs`: row (the columns `keep`, or all), n_words, parts, rate.

    `targets` are the domains' shares of the tokens (words, here); of the first
    domain all is taken if `most` is 1, and the others are thinned to fit.  parts
    has the document's domain probabilities in hundredths.  Null texts are
    empty: they have no words and get the rate of their probabilities.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shares = [targets[d] for d in classifier.domains]
    rows = docs.select(F.struct(*(docs[c] for c in keep or docs.columns)).alias("row"), as_text(docs[text]).alias("t"))
    rows = rows.withColumn("w", words_of(F.col("t")))
    rows = rows.select("row", F.size("w").cast("long").alias("n_words"), let(F.col("w"), lambda w: classifier.parts(traits(F.col("t"), w))).alias("parts"))
    if keep and text not in keep:
        rows = rows.checkpoint()  # few bytes a row, and the text is read once
    cells = rows.groupBy("parts").agg(F.sum("n_words").alias("tokens")).coalesce(1).checkpoint()
    return rows.withColumn("rate", rate(F.col("parts"), fit_steps(cells, shares, most), most))


def take(mixed: DataFrame, *key: str) -> DataFrame:
    """The rows of `docs` taken at their rates: each as often as its rate says, the fraction decided by a hash of `key`."""
    chance = F.pmod(F.xxhash64(*(F.col("row")[k] for k in key)), F.lit(1_000_000)) / 1_000_000
    times = F.floor(F.col("rate") + chance).cast("int")
    return mixed.withColumn("times", times).where("times > 0").withColumn("times", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
