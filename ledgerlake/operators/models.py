"""Learned and fitted summaries: spending forecasts, account clusters, question intents.

All fitting runs on Spark: forecasts are closed-form least squares from
aggregated sums, clustering and intent learning use Spark ML pipelines.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.fields import month_start
from ledgerlake.functions.text import cleaned_code, question_key
from ledgerlake.operators.messages_sql import with_typed
from ledgerlake.operators.questions import run_completions
from ledgerlake.schema import TYPED_SCHEMA
from ledgerlake.session import ensure_checkpoint_dir


def _month_index(d: Column) -> Column:
    return (F.year(d) * 12 + F.month(d) - 1).cast("bigint")


def spending_forecast(txns: DataFrame) -> DataFrame:
    """Forecast each account's spending in the month after its last active month.

    The monthly spend series runs from the account's first to last month
    with spending, months without debits counting as 0.  A least-squares
    line through it is evaluated one month ahead (never below 0); with a
    single month the forecast is that month's spend.  Only sums per account
    are needed, so a busy account costs no more than a quiet one.
    """
    monthly = (
        txns.where(F.col("amount_cad") < 0)
        .groupBy("account_number", _month_index(F.col("txn_date")).alias("m"))
        .agg(F.sum(-F.col("amount_cad")).cast("double").alias("y"))
    )
    s = monthly.groupBy("account_number").agg(
        F.min("m").alias("first"),
        F.max("m").alias("last"),
        F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("m")).alias("smy"),
        F.count(F.lit(1)).alias("active_months"),
    )
    a, b = F.col("first").cast("double"), F.col("last").cast("double")
    n = b - a + 1
    sm = n * (a + b) / 2

    def squares(k):
        return k * (k + 1) * (2 * k + 1) / 6

    smm = squares(b) - squares(a - 1)
    den = n * smm - sm * sm
    slope = F.when(den != 0, (n * F.col("smy") - sm * F.col("sy")) / den).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * sm) / n
    nxt = F.col("last") + 1
    forecast = F.greatest(intercept + slope * nxt.cast("double"), F.lit(0.0))
    return s.select(
        "account_number",
        F.make_date((nxt / 12).cast("int"), (nxt % 12 + 1).cast("int"), F.lit(1)).alias("forecast_month"),
        F.round(forecast, 2).cast("decimal(38,2)").alias("forecast_spend"),
        F.round(slope, 4).alias("monthly_trend"),
        n.cast("int").alias("history_months"),
        F.col("active_months").cast("int"),
    )


# Merchant kinds recognised from words in the merchant name, checked in this order.
MERCHANT_KINDS = (
    ("transfer", ("TRANSFER", "XFER")),
    ("payroll", ("PAYROLL",)),
    ("fees", ("FEE", "FEES", "INTEREST", "CHARGE", "CHARGES")),
    ("groceries", ("MARKET", "GROCER", "GROCERY", "GROCERIES", "FOODS")),
    ("dining", ("CAFE", "GRILL", "NOODLE", "RESTAURANT", "PIZZA", "BAR")),
    ("transport", ("PARKING", "TRANSIT", "AIR", "AIRLINES", "GAS", "FUEL", "TAXI")),
    ("health", ("DENTAL", "OPTICAL", "PHARMACY", "CLINIC")),
    ("utilities", ("HYDRO", "TELECOM", "POWER", "WATER", "INTERNET")),
    ("online", ("COM", "ONLINE", "CLOUD")),
    ("shopping", ("BOOKS", "HARDWARE", "PET", "PETS", "STORE", "SHOP")),
    ("lodging", ("HOTEL", "INN")),
    ("fitness", ("FITNESS", "GYM")),
)


def _word_pattern(words: tuple[str, ...]) -> str:
    """Matches text in which one of the words stands whole."""
    return r"(^|[^\p{L}\p{N}])(" + "|".join(words) + r")([^\p{L}\p{N}]|$)"


def merchant_kind(merchant: Column) -> Column:
    """Kind of a merchant from whole words in its upper-cased name; 'other' when none match."""
    up = F.upper(merchant)
    kinds = [F.when(up.rlike(_word_pattern(words)), F.lit(kind)) for kind, words in MERCHANT_KINDS]
    return F.coalesce(*kinds, F.lit("other"))


def account_spend_profiles(txns: DataFrame) -> DataFrame:
    """Per account: share of spending per merchant kind, active months and log monthly spend."""
    debits = txns.where((F.col("amount_cad") < 0) & F.col("merchant").isNotNull()).select(
        "account_number", merchant_kind(F.col("merchant")).alias("kind"),
        month_start(F.col("txn_date")).alias("month"), (-F.col("amount_cad")).cast("double").alias("x"),
    )
    kinds = [k for k, _ in MERCHANT_KINDS] + ["other"]
    by_kind = debits.groupBy("account_number").pivot("kind", kinds).agg(F.sum("x")).na.fill(0.0)
    totals = debits.groupBy("account_number").agg(
        F.sum("x").alias("total"), F.count_distinct("month").alias("months")
    )
    prof = by_kind.join(totals, "account_number")
    shares = [(F.col(k) / F.col("total")).alias(f"share_{k}") for k in kinds]
    return prof.select(
        "account_number", *shares, "months", F.log1p(F.col("total") / F.col("months")).alias("log_monthly_spend")
    )


def account_spend_clusters(txns: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Cluster accounts by spending profile (merchant-kind shares, activity, size) with k-means.

    Features are scaled to equal spread, so that no single one decides.  The
    profiles are stored first, since k-means reads them once per step.
    """
    ensure_checkpoint_dir(txns.sparkSession)
    prof = account_spend_profiles(txns).checkpoint(eager=True)
    features = [c for c in prof.columns if c != "account_number"]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="profile"),
            StandardScaler(inputCol="profile", outputCol="features", withMean=True),
            KMeans(k=k, seed=seed, featuresCol="features"),
        ]
    ).fit(prof)
    out = model.transform(prof)
    kinds = [c for c in features if c.startswith("share_")]
    top = F.array_max(F.array(*[F.struct(F.col(c).alias("share"), F.lit(c[len("share_"):]).alias("kind")) for c in kinds]))
    return out.select(
        "account_number",
        F.col("prediction").cast("int").alias("cluster"),
        top.getField("kind").alias("main_kind"),
        "months",
        F.round("log_monthly_spend", 4).alias("log_monthly_spend"),
    )


def query_template(code: Column) -> Column:
    """A completion's query shape: fences dropped, literals as '?', blanks collapsed, lower case."""
    c = F.regexp_replace(code, r"```[A-Za-z]*", " ")
    c = F.regexp_replace(c, r"'[^']*'", "?")
    c = F.regexp_replace(c, r"\b[0-9]+(\.[0-9]+)?\b", "?")
    c = F.regexp_replace(c, r"\s+", " ")
    return F.lower(F.trim(c))


def intent_examples(questions: DataFrame, completions: DataFrame) -> DataFrame:
    """(question_id, text, template) for questions whose completion was accepted.

    Accepted: the model stopped normally and the cleaned code passes the
    query guard and runs against the transactions view's schema (it is
    tried on an empty view, so only planning work is spent).  The first
    accepted attempt of a question gives its template.
    """
    spark = questions.sparkSession
    done = completions.dropDuplicates(["question_id", "attempt"]).where(F.col("finish_reason") == "stop")
    cleaned = done.select("question_id", "attempt", cleaned_code(F.col("completion")).alias("generated_code"))
    empty = spark.createDataFrame([], TYPED_SCHEMA).limit(0)  # known to be empty when a query is planned, so nothing is left to run
    ran = run_completions(spark, empty, cleaned)
    accepted = ran.where(F.col("status") == "ok").select(
        "question_id", "attempt", query_template(F.col("generated_code")).alias("template")
    )
    first = accepted.groupBy("question_id").agg(F.min_by("template", "attempt").alias("template"))
    return questions.join(first, "question_id").select(
        "question_id", question_key(F.col("description")).alias("text"), "template"
    ).where(F.col("text") != "")


def question_intent_model(questions: DataFrame, completions: DataFrame, test_fraction: float = 0.25, seed: int = 5):
    """Learn question text -> query template and predict the template of every question with text.

    Questions are split by a hash of their text, so that a held-out one is
    new to the model and not a repeat; a TF-IDF + logistic regression
    pipeline is fitted on the rest.  `template` is that of the question's
    accepted completion, null without one, and `correct` says whether the
    prediction agrees with it.
    """
    ex = intent_examples(questions, completions).checkpoint()
    held_out = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1000)) < int(test_fraction * 1000)
    train = ex.where(~held_out)
    asked = questions.select("question_id", question_key(F.col("description")).alias("text")).where(F.col("text") != "")
    asked = asked.join(ex.select("question_id", "template"), "question_id", "left").withColumn("held_out", held_out)
    indexer = StringIndexer(inputCol="template", outputCol="label", handleInvalid="keep").fit(train)
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\w$]+"),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 14),
            IDF(inputCol="tf", outputCol="features"),
            indexer,
            LogisticRegression(maxIter=50, regParam=0.01, family="multinomial"),
            IndexToString(inputCol="prediction", outputCol="predicted_template", labels=indexer.labels + ["<unseen>"]),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(asked)
    return scored.select(
        "question_id", "text", "template", "predicted_template",
        (F.col("template") == F.col("predicted_template")).alias("correct"), "held_out",
    )


def merchant_kind_spending(txns: DataFrame) -> DataFrame:
    """Spend and debit count per account, merchant kind and calendar month.

    The kind comes from whole words in the merchant name (`MERCHANT_KINDS`);
    this is the spending profile that `account_spend_clusters` groups.
    """
    debits = txns.where((F.col("amount_cad") < 0) & F.col("merchant").isNotNull())
    return debits.groupBy(
        "account_number", merchant_kind(F.col("merchant")).alias("kind"), month_start(F.col("txn_date")).alias("month")
    ).agg(F.sum(-F.col("amount_cad")).cast("decimal(38,2)").alias("spend"), F.count(F.lit(1)).alias("debits"))


def _kind_case_sql(col: str) -> str:
    parts = []
    for kind, words in MERCHANT_KINDS:
        parts.append(f"WHEN regexp_matches(upper({col}), '{_word_pattern(words)}') THEN '{kind}'")
    return "CASE " + " ".join(parts) + " ELSE 'other' END"


MERCHANT_KIND_SPENDING_SQL = with_typed(
    "SELECT account_number, "
    + _kind_case_sql("merchant")
    + """ AS kind, CAST(date_trunc('month', txn_date) AS DATE) AS month,
       CAST(SUM(-amount_cad) AS DECIMAL(38,2)) AS spend, COUNT(*) AS debits
FROM usable WHERE amount_cad < 0 AND merchant IS NOT NULL GROUP BY ALL
"""
)
