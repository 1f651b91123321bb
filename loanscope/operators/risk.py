"""Credit-risk scorecard: features, stratified split, scaling, a weighted L2
logistic regression, holdout evaluation and portfolio grading.

Only per-feature values reach the Spark driver: names, means, deviations and the
fitted coefficients.  Each region but one is a feature; a row holds just the
position of its region, and its features are a sparse vector.  The fit is MLlib's
logistic regression, whose gradients are aggregated on the executors.
Ranked statistics (the split, the ROC curve and its area) use range-partitioned
running totals instead of a global window.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.ordering import cumulative_sums, number_rows
from loanscope.policy import DEFAULT, Policy

BASE_FEATURES = ["disbursement_amount", "interest_rate", "term_months", "monthly_payment",
                 "is_partner"]
SOURCES = ["_amount", "_rate", "term_months", "monthly_payment", "is_partner"]
LOAN_COLUMNS = ["loan_id", "disbursement_id", "customer_id", "source_system",
                "transaction_date", "accounting_date", "disbursement_amount", "interest_rate",
                "term_months", "loan_status", "region", "charge_off_date", "charge_off_amount"]


def region_levels(loans: DataFrame) -> list[str]:
    """Distinct non-null regions except the smallest (the baseline level)."""
    rows = loans.select("region").filter(F.col("region").isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)[1:]


def dummy_name(level: str) -> str:
    return f"region_{level}"


def feature_names(levels: list[str]) -> list[str]:
    return BASE_FEATURES + [dummy_name(v) for v in levels]


def z_columns(names: list[str]) -> list[str]:
    return [f"_z{i}" for i in range(len(names))]


def constant(values: list, kind: str) -> Column:
    """A list as one constant column of type ``kind``, however long it is."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def feature_table(loans: DataFrame, levels: list[str], seed: int = DEFAULT.seed) -> DataFrame:
    """Distinct loan rows with label, features, ``trainable`` and a
    seeded row hash ``_h`` used to order rows for the split.  ``_region`` is the
    position of the row's region in ``levels``, or their number if it is not there."""
    amount = F.col("disbursement_amount").cast("double")
    term = F.col("term_months")
    positions = loans.sparkSession.createDataFrame(
        [(v, i) for i, v in enumerate(levels)], "region string, _position int")
    rows = loans.select(*LOAN_COLUMNS).distinct().join(positions, "region", "left")
    out = rows.select(
        *LOAN_COLUMNS,
        F.col("loan_status").isin("defaulted", "written_off").cast("int").alias("is_bad"),
        amount.alias("_amount"),
        F.col("interest_rate").cast("double").alias("_rate"),
        F.try_divide(amount, term.cast("double")).alias("monthly_payment"),
        (F.col("source_system") == "partner_platform").cast("int").alias("_partner"),
        F.coalesce("_position", F.lit(len(levels))).alias("_region"),
        F.xxhash64(F.lit(seed), *LOAN_COLUMNS).alias("_h"),
    ).withColumn("is_partner", F.coalesce(F.col("_partner"), F.lit(0)))
    trainable = (F.col("_amount").isNotNull() & F.col("_rate").isNotNull()
                 & term.isNotNull() & F.col("monthly_payment").isNotNull())
    return out.withColumn("trainable", trainable)


def risk_features(table: DataFrame, levels: list[str]) -> DataFrame:
    """The public feature layout, region indicators as a map."""
    dummies = F.map_from_entries(F.transform(constant(levels, "array<string>"), lambda v, i: F.struct(
        v, F.when(F.col("_region") == i, 1).otherwise(0))))
    return table.select(
        "loan_id", "is_bad", F.col("_amount").alias("disbursement_amount"),
        F.col("_rate").alias("interest_rate"), "term_months", "monthly_payment",
        "is_partner", dummies.alias("region_dummies"), "trainable",
    )


def _numeric(sources: list[str], fill_zero: bool = False) -> list[Column]:
    cols = []
    for n in sources:
        c = F.col(n).cast("double")
        cols.append((F.coalesce(c, F.lit(0.0)) if fill_zero else c).alias(n))
    return cols


def stratified_split(table: DataFrame, policy: Policy = DEFAULT) -> DataFrame:
    """Trainable rows with ``is_test``: a seeded split that keeps the class ratio.

    Within each class rows are ordered by a seeded hash of the whole row; the
    first ``ceil(share * bad rows)`` bad rows and enough good rows to make
    ``ceil(share * rows)`` in total are the test set.  Membership depends on the
    seed and the data only, never on partitioning.
    """
    rows = table.filter("trainable")
    n_bad = rows.agg(F.count_if(F.col("is_bad") == 1)).scalar()
    n_all = rows.agg(F.count(F.lit(1))).scalar()
    share = policy.test_share
    t_bad = F.ceil(n_bad * F.lit(share))
    t_all = F.ceil(n_all * F.lit(share))
    ranked = number_rows(rows, ["is_bad", "_h", "loan_id", "disbursement_id"], "_rank")
    n_good = n_all - n_bad
    class_rank = F.when(F.col("is_bad") == 1, F.col("_rank") - n_good).otherwise(F.col("_rank"))
    quota = F.when(F.col("is_bad") == 1, t_bad).otherwise(t_all - t_bad)
    return ranked.withColumn("is_test", class_rank <= quota)


@dataclass(frozen=True)
class Scorecard:
    """Features are first those read from the columns ``sources``, then the regions."""
    features: tuple[str, ...]
    sources: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def z(self, fill_zero: bool = False) -> list[Column]:
        """z-scores computed from the feature table's columns ``sources``."""
        raw = _numeric(list(self.sources), fill_zero)
        return [(r - m) / s for r, m, s in zip(raw, self.means, self.scales)]

    def with_probability(self, rows: DataFrame, z_cols: list[Column] | None = None) -> DataFrame:
        """Add ``default_prob``; ``rows`` has ``_region`` and the z-scores of ``sources``."""
        z_cols = z_cols if z_cols is not None else [
            F.col(c) for c in z_columns(list(self.sources))]
        n = len(self.sources)
        regions = list(zip(self.coefficients[n:], self.means[n:], self.scales[n:]))
        # What the regions add when a row is in none of them, and what its own one adds to that.
        margin = F.lit(self.intercept - math.fsum(w * m / s for w, m, s in regions))
        effects = rows.sparkSession.createDataFrame(
            [(i, w / s) for i, (w, _, s) in enumerate(regions)], "_region int, _effect double")
        for c, w in zip(z_cols, self.coefficients):
            margin = margin + c * F.lit(w)
        margin = margin + F.coalesce("_effect", F.lit(0.0))
        return rows.join(effects, "_region", "left").withColumn(
            "default_prob", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))


def scaling(split: DataFrame, levels: list[str]) -> tuple[list[float], list[float]]:
    """Training mean and population deviation of each feature (1 when 0)."""
    train = split.filter(~F.col("is_test"))
    aggs = []
    for i, n in enumerate(SOURCES):
        aggs += [F.avg(n).alias(f"m{i}"), F.stddev_pop(n).alias(f"s{i}")]
    row = train.select(*_numeric(SOURCES)).agg(*aggs).collect()[0]
    means = [float(row[f"m{i}"] or 0.0) for i in range(len(SOURCES))]
    scales = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(SOURCES))]
    found = {r["_region"]: r["n"] for r in
             train.groupBy("_region").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = max(sum(found.values()), 1)
    shares = [found.get(i, 0) / total for i in range(len(levels))]
    return means + shares, scales + [math.sqrt(p * (1 - p)) or 1.0 for p in shares]


def standardized(split: DataFrame, means: list[float], scales: list[float]) -> DataFrame:
    """loan_id, is_bad, is_test, ``_region`` and a z-score ``_z<i>`` for each other feature."""
    z = [((r - m) / s).alias(f"_z{i}")
         for i, (r, m, s) in enumerate(zip(_numeric(SOURCES), means, scales))]
    return split.select("loan_id", "is_bad", "is_test", "_region", *z)


def standardize_long(z_table: DataFrame, names: list[str], means: list[float],
                     scales: list[float]) -> DataFrame:
    """One row for each loan row and feature, regions included."""
    features = constant(
        [{"i": i, "feature": f, "mean": m, "scale": d} for i, (f, m, d) in enumerate(zip(names, means, scales))],
        "array<struct<i:int,feature:string,mean:double,scale:double>>")
    n = len(SOURCES)
    here = F.when(F.col("_region") == F.col("_f.i") - n, 1.0).otherwise(0.0)
    z = F.when(F.col("_f.i") < n, F.get(F.array(*z_columns(SOURCES)), F.col("_f.i"))).otherwise(
        (here - F.col("_f.mean")) / F.col("_f.scale"))
    return z_table.select("*", F.explode(features).alias("_f")).select(
        "loan_id", "is_test", "_f.feature", z.alias("z"))


def class_weights(z_table: DataFrame) -> DataFrame:
    """Balanced weights n / (2 * class size) on the training rows."""
    train = z_table.filter(~F.col("is_test"))
    n = train.agg(F.count(F.lit(1))).scalar()
    n_bad = train.agg(F.count_if(F.col("is_bad") == 1)).scalar()
    size = F.when(F.col("is_bad") == 1, n_bad).otherwise(n - n_bad)
    return train.withColumn("_w", n.cast("double") / (F.lit(2.0) * size))


def fit(z_table: DataFrame, names: list[str], sources: list[str], means: list[float],
        scales: list[float], max_iter: int = 500) -> Scorecard:
    """Minimise ½‖w‖² + Σ weight × logistic loss (intercept unpenalised).

    MLlib minimises the weighted mean loss plus (λ/2)‖w‖², so λ = 1 / Σ weight
    gives the same optimum; with balanced weights Σ weight is the row count.
    Region indicators are scaled but not centred, which keeps them sparse and
    changes the intercept only.
    """
    weighted = class_weights(z_table)
    n_rows = weighted.count()
    columns, n = z_columns(sources), len(sources)
    if len(names) > n:
        places = z_table.sparkSession.range(len(names) - n + 1).select(
            F.col("id").cast("int").alias("_region"))
        weighted = OneHotEncoder(inputCol="_region", outputCol="_indicators").fit(places).transform(weighted)
        weighted = ElementwiseProduct(
            scalingVec=Vectors.dense([1 / s for s in scales[n:]]),
            inputCol="_indicators", outputCol="_regions").transform(weighted)
        columns = [*columns, "_regions"]
    vec = VectorAssembler(inputCols=columns, outputCol="_features").transform(weighted)
    model = LogisticRegression(
        featuresCol="_features", labelCol="_label", weightCol="_w",
        regParam=1.0 / max(n_rows, 1), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=max_iter, tol=1e-12, family="binomial",
    ).fit(vec.withColumn("_label", F.col("is_bad").cast("double")))
    weights = tuple(float(w) for w in model.coefficients.toArray())
    centred = math.fsum(w * m / s for w, m, s in zip(weights[n:], means[n:], scales[n:]))
    return Scorecard(tuple(names), tuple(sources), tuple(means), tuple(scales), weights,
                     float(model.intercept) + centred)


def coefficients_frame(spark, card: Scorecard) -> DataFrame:
    rows = [(f, w) for f, w in zip(card.features, card.coefficients)]
    rows.append(("intercept", card.intercept))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def predict(z_table: DataFrame, card: Scorecard, policy: Policy = DEFAULT) -> DataFrame:
    """Holdout probability of default and the 0/1 prediction (≥ threshold is bad)."""
    test = z_table.filter(F.col("is_test"))
    return card.with_probability(test).select("loan_id", "is_bad", "default_prob").withColumn(
        "predicted_bad", (F.col("default_prob") >= policy.decision_threshold).cast("int"))


def score_counts(pred: DataFrame) -> DataFrame:
    """Bad and good rows per distinct probability."""
    return pred.groupBy("default_prob").agg(
        F.count_if(F.col("is_bad") == 1).cast("long").alias("bad"),
        F.count_if(F.col("is_bad") != 1).cast("long").alias("good"),
    )


def roc_points(pred: DataFrame) -> DataFrame:
    """(fpr, tpr) at each distinct threshold, from (0, 0) at +infinity."""
    counts = score_counts(pred)
    n_bad = pred.agg(F.count_if(F.col("is_bad") == 1)).scalar()
    n_good = pred.agg(F.count_if(F.col("is_bad") != 1)).scalar()
    cum = cumulative_sums(counts, [F.desc("default_prob")], ["bad", "good"])
    points = cum.select(
        F.col("default_prob").alias("threshold"),
        F.try_divide(F.col("cum_good").cast("double"), n_good.cast("double")).alias("fpr"),
        F.try_divide(F.col("cum_bad").cast("double"), n_bad.cast("double")).alias("tpr"),
    )
    start = pred.sparkSession.createDataFrame(
        [(math.inf, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(points).orderBy(F.desc("threshold"))


def roc_auc(pred: DataFrame) -> DataFrame:
    """P(a random bad row scores above a random good row), ties counting half."""
    counts = score_counts(pred)
    n_bad = pred.agg(F.count_if(F.col("is_bad") == 1)).scalar()
    n_good = pred.agg(F.count_if(F.col("is_bad") != 1)).scalar()
    cum = cumulative_sums(counts, ["default_prob"], ["good"], inclusive=False)
    wins = F.col("bad").cast("double") * (F.col("cum_good") + F.col("good") * 0.5)
    total = cum.agg(F.sum(wins).alias("_w"))
    denom = (n_bad * n_good).cast("double")
    return total.select(
        F.when(denom > 0, F.coalesce(F.col("_w"), F.lit(0.0)) / denom).alias("auc"))


def confusion(pred: DataFrame) -> DataFrame:
    """Confusion counts with precision and recall (0 on a zero denominator)."""
    bad, hit = F.col("is_bad") == 1, F.col("predicted_bad") == 1
    agg = pred.agg(
        F.count_if(~bad & ~hit).alias("tn"), F.count_if(~bad & hit).alias("fp"),
        F.count_if(bad & ~hit).alias("fn"), F.count_if(bad & hit).alias("tp"),
    )

    def ratio(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(F.col(a).cast("double"),
                                       (F.col(a) + F.col(b)).cast("double")), F.lit(0.0))

    return agg.select("tn", "fp", "fn", "tp", ratio("tp", "fp").alias("precision"),
                      ratio("tp", "fn").alias("recall"))


def class_report(conf: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    def safe(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    base = conf.select(
        safe(tn, tn + fn).alias("p0"), safe(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"),
        safe(tp, tp + fp).alias("p1"), safe(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
        (tn + tp).alias("correct"), (tn + fp + fn + tp).alias("total"),
    )

    def f1(p: str, r: str) -> Column:
        return F.coalesce(F.try_divide(2 * F.col(p) * F.col(r), F.col(p) + F.col(r)),
                          F.lit(0.0))

    base = base.withColumn("f0", f1("p0", "r0")).withColumn("f1", f1("p1", "r1"))
    w0, w1, tot = F.col("s0").cast("double"), F.col("s1").cast("double"), F.col("total")

    def weighted(a: str, b: str) -> Column:
        return safe(F.col(a) * w0 + F.col(b) * w1, tot)

    def row(label: str, p, r, f, s) -> Column:
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    null = F.lit(None)
    return base.select(F.inline(F.array(
        row("Good", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("Bad", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", null, null, safe(F.col("correct"), tot), tot),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, tot),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"),
            weighted("f0", "f1"), tot),
    )))


def coefficient_ranking(coefs: DataFrame) -> DataFrame:
    """Feature coefficients ranked by magnitude (1 = weakest), with the
    strongest risk-raising and risk-lowering factor flagged.  One row per
    feature, so a global window over it is cheap."""
    feats = coefs.filter(F.col("feature") != "intercept").withColumn(
        "abs_coefficient", F.abs("coefficient"))
    everything = Window.partitionBy()
    top_pos = F.max(F.when(F.col("coefficient") > 0, F.struct(
        F.col("coefficient"), F.col("feature")))).over(everything)
    top_neg = F.min(F.when(F.col("coefficient") < 0, F.struct(
        F.col("coefficient"), F.col("feature")))).over(everything)
    rank = F.row_number().over(Window.orderBy("abs_coefficient", "feature"))
    return feats.select(
        "feature", "coefficient", "abs_coefficient", rank.cast("int").alias("rank"),
        F.coalesce(top_pos["feature"] == F.col("feature"), F.lit(False))
        .alias("is_strongest_positive"),
        F.coalesce(top_neg["feature"] == F.col("feature"), F.lit(False))
        .alias("is_strongest_negative"),
    )


def risk_grade(prob: Column, policy: Policy = DEFAULT) -> Column:
    a, b, c = policy.grade_edges
    labels = policy.grade_labels
    return (F.when(prob <= a, labels[0]).when(prob <= b, labels[1])
            .when(prob <= c, labels[2]).otherwise(labels[3]))


def score_portfolio(table: DataFrame, card: Scorecard, policy: Policy = DEFAULT) -> DataFrame:
    """Every distinct loan row scored (null features as 0 before scaling) and graded."""
    return card.with_probability(table, card.z(fill_zero=True)).select(
        "loan_id", "disbursement_id", "loan_status", "is_bad", "disbursement_amount",
        "interest_rate", "term_months", "source_system", "region",
        "default_prob",
    ).withColumn("risk_grade", risk_grade(F.col("default_prob"), policy))


def grade_stats(scored: DataFrame) -> DataFrame:
    return scored.groupBy("risk_grade").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("disbursement_amount").alias("total_exposure"),
        F.avg(F.col("is_bad").cast("double")).alias("bad_rate"),
        F.avg(F.col("interest_rate").cast("double")).alias("avg_interest_rate"),
        F.avg("default_prob").alias("avg_default_prob"),
    ).orderBy("risk_grade")


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Mean prediction against the actual bad rate in equal-width probability
    bins (right-closed; the first also holds the minimum); empty bins dropped."""
    lo = scored.agg(F.min("default_prob")).scalar()
    hi = scored.agg(F.max("default_prob")).scalar()
    width = (hi - lo) / bins
    pos = F.ceil(F.try_divide(F.col("default_prob") - lo, width))
    b = F.when(width > 0, F.least(F.greatest(pos, F.lit(1)), F.lit(bins))).otherwise(1)
    return scored.groupBy(b.cast("int").alias("bin")).agg(
        F.avg("default_prob").alias("mean_predicted"),
        F.avg(F.col("is_bad").cast("double")).alias("actual_bad_rate"),
        F.count(F.lit(1)).alias("loan_count"),
    ).orderBy("bin")


RISK_FEATURES_SQL = """
WITH l AS (SELECT DISTINCT * FROM loan_transactions),
lv AS (SELECT coalesce(list(region ORDER BY region)[2:], []) AS levels
       FROM (SELECT DISTINCT region FROM l WHERE region IS NOT NULL))
SELECT loan_id,
       CASE WHEN loan_status IN ('defaulted', 'written_off') THEN 1 ELSE 0 END AS is_bad,
       disbursement_amount::DOUBLE AS disbursement_amount,
       interest_rate::DOUBLE AS interest_rate, term_months,
       disbursement_amount::DOUBLE / nullif(term_months, 0)::DOUBLE AS monthly_payment,
       CASE WHEN source_system = 'partner_platform' THEN 1 ELSE 0 END AS is_partner,
       map_from_entries(list_transform(levels, lambda x: {'k': x,
         'v': CASE WHEN region = x THEN 1 ELSE 0 END})) AS region_dummies,
       disbursement_amount IS NOT NULL AND interest_rate IS NOT NULL
         AND term_months IS NOT NULL AND nullif(term_months, 0) IS NOT NULL AS trainable
FROM l, lv
"""
