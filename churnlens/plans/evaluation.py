"""Classification quality of churn predictions against observed churn.

All metrics come from counts gathered in one aggregate (confusion cells,
per-threshold or per-bin counts), so the data is read once and only a few
numbers are shuffled.  Class 1 (churn) is positive and any 0/0 gives 0.0.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import ratio_or_zero
from churnlens.operators.ordering import running_sum_before
from churnlens.sources.tables import read_table

MODELS = (("xgb", "churn_prediction_xgb", "churn_probability_xgb"),
          ("rf", "churn_prediction_rf", "churn_probability_rf"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_customers")


def confusion_counts(label: Column, pred: Column) -> list[Column]:
    """Aggregate columns tp, fp, fn, tn for 0/1 label and prediction."""
    return [F.count(F.when((label == 1) & (pred == 1), 1)).alias("tp"),
            F.count(F.when((label == 0) & (pred == 1), 1)).alias("fp"),
            F.count(F.when((label == 1) & (pred == 0), 1)).alias("fn"),
            F.count(F.when((label == 0) & (pred == 0), 1)).alias("tn")]


def metrics_from_counts(counts: DataFrame, keep=()) -> DataFrame:
    """n, accuracy, precision, recall and F1 from columns tp, fp, fn, tn."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    return (counts.select(*keep, n.cast("bigint").alias("n"),
                          ratio_or_zero(tp + tn, n).alias("accuracy"),
                          precision.alias("precision"), recall.alias("recall"))
            .withColumn("f1", ratio_or_zero(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                            F.col("precision") + F.col("recall"))))


def binary_metrics_frame(df: DataFrame, label: str = "churned",
                         pred: str = "churn_prediction_xgb") -> DataFrame:
    rows = df.where(F.col(label).isNotNull() & F.col(pred).isNotNull())
    return metrics_from_counts(rows.agg(*confusion_counts(F.col(label), F.col(pred))))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the boosted class against observed churn."""
    return binary_metrics_frame(_scored(spark, data_dir))


def _metrics_sql(where: str, pred: str, label: str = "churned", table: str = "scored_customers",
                 select_extra: str = "") -> str:
    return f"""
WITH c AS (SELECT count(*) FILTER (WHERE {label} = 1 AND {pred} = 1)::DOUBLE AS tp,
                  count(*) FILTER (WHERE {label} = 0 AND {pred} = 1)::DOUBLE AS fp,
                  count(*) FILTER (WHERE {label} = 1 AND {pred} = 0)::DOUBLE AS fn,
                  count(*) FILTER (WHERE {label} = 0 AND {pred} = 0)::DOUBLE AS tn
           FROM {table} WHERE {where}),
m AS (SELECT *, tp + fp + fn + tn AS n,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r FROM c)
SELECT {select_extra} n::BIGINT AS n, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
       p AS precision, r AS recall, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1
FROM m"""


BINARY_METRICS_SQL = _metrics_sql("churned IS NOT NULL AND churn_prediction_xgb IS NOT NULL",
                                  "churn_prediction_xgb")


def report_from_counts(counts: DataFrame, keep=()) -> DataFrame:
    """Classification report rows from confusion cells tp, fp, fn, tn (one input row per report).

    Rows '0' and '1' treat that class as positive; 'accuracy' repeats the
    accuracy in all three metric columns; 'macro avg' and 'weighted avg'
    average the two classes.  Support is the class size, n for the others.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn

    def cls(tp_, fp_, fn_):
        p = ratio_or_zero(tp_, tp_ + fp_)
        r = ratio_or_zero(tp_, tp_ + fn_)
        return p, r, ratio_or_zero(F.lit(2.0) * p * r, p + r), (tp_ + fn_)

    p1, r1, f1, s1 = cls(tp, fp, fn)
    p0, r0, f0, s0 = cls(tn, fn, fp)
    acc = ratio_or_zero(tp + tn, n)

    def wavg(a, b):
        return ratio_or_zero(a * s0 + b * s1, n)

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    report = counts.select(*keep, F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n)).alias("rows"))
    return report.select(*keep, F.inline("rows"))


def classification_report_frame(df: DataFrame, label: str = "churned",
                                pred: str = "churn_prediction_xgb", keep=()) -> DataFrame:
    """Per-class precision/recall/F1/support plus accuracy, macro and weighted rows.

    ``keep`` columns of ``df`` (for example a model name) group the report.
    """
    rows = df.where(F.col(label).isNotNull() & F.col(pred).isNotNull())
    counts = rows.groupBy(*keep).agg(*confusion_counts(F.col(label), F.col(pred)))
    return report_from_counts(counts, keep)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of the boosted class against observed churn."""
    return classification_report_frame(_scored(spark, data_dir))


def _report_sql(where: str, pred: str, label: str = "churned", table: str = "scored_customers",
                extra: str = "") -> str:
    return f"""
WITH c AS (SELECT count(*) FILTER (WHERE {label} = 1 AND {pred} = 1)::DOUBLE AS tp,
                  count(*) FILTER (WHERE {label} = 0 AND {pred} = 1)::DOUBLE AS fp,
                  count(*) FILTER (WHERE {label} = 1 AND {pred} = 0)::DOUBLE AS fn,
                  count(*) FILTER (WHERE {label} = 0 AND {pred} = 0)::DOUBLE AS tn
           FROM {table} WHERE {where}),
k AS (SELECT *, tp + fp + fn + tn AS n,
        CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0 FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
               CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
               tp + fn AS s1, tn + fp AS s0,
               CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS acc FROM k)
SELECT {extra} '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT {extra} '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT {extra} 'accuracy', acc, acc, acc, n::BIGINT FROM f
UNION ALL SELECT {extra} 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT {extra} 'weighted avg',
       CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
       CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
       CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n::BIGINT FROM f"""


CLASSIFICATION_REPORT_SQL = _report_sql("churned IS NOT NULL AND churn_prediction_xgb IS NOT NULL",
                                        "churn_prediction_xgb")


def _every_model(by_model: DataFrame) -> DataFrame:
    """``by_model`` with a row for each model; counts of a model without usable rows are 0."""
    names = by_model.sparkSession.range(1).select(F.explode(F.array(*[F.lit(m[0]) for m in MODELS])).alias("model"))
    counts = [c for c, kind in by_model.dtypes if kind == "bigint"]
    return names.join(by_model, "model", "left").fillna(0, counts)


def _long_predictions(scored: DataFrame, with_prob: bool = False) -> DataFrame:
    """One row per (row, model): model name, label, class and optionally probability."""
    entries = []
    for name, pred, prob in MODELS:
        fields = [F.lit(name).alias("model"), F.col(pred).alias("pred")]
        if with_prob:
            fields.append(F.col(prob).alias("prob"))
        entries.append(F.struct(*fields))
    return scored.select(F.col("churned"), F.inline(F.array(*entries)))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 metrics of both models over the rows where both predicted and churn is known."""
    scored = _scored(spark, data_dir)
    both = scored.where(F.col("churned").isNotNull() & F.col("churn_prediction_xgb").isNotNull()
                        & F.col("churn_prediction_rf").isNotNull())
    counts = _long_predictions(both).groupBy("model").agg(
        *confusion_counts(F.col("churned"), F.col("pred")))
    return metrics_from_counts(_every_model(counts), keep=["model"])


MODEL_COMPARISON_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + _metrics_sql("churned IS NOT NULL AND churn_prediction_xgb IS NOT NULL "
                 "AND churn_prediction_rf IS NOT NULL", pred, select_extra=f"'{name}' AS model,") + ")"
    for name, pred, _ in MODELS)


RESAMPLES = 20_000


def metric_differences(counts: np.ndarray) -> np.ndarray:
    """Accuracy, precision, recall and F1 (rows) of both models and their difference (columns), for each set of counts.

    The last axis of ``counts`` has rows by (churned, first prediction, second prediction), each 0 or 1, as a binary number.
    """
    cells = counts.reshape(*counts.shape[:-1], 2, 2, 2).astype(float)

    def of(model: np.ndarray) -> np.ndarray:
        (tn, fp), (fn, tp) = np.moveaxis(model, (-2, -1), (0, 1))
        parts = [(tp + tn, tp + tn + fp + fn), (tp, tp + fp), (tp, tp + fn), (2 * tp, 2 * tp + fp + fn)]
        return np.stack([np.divide(a, b, out=np.zeros_like(a), where=b > 0) for a, b in parts], -1)

    first, second = of(cells.sum(-1)), of(cells.sum(-2))
    return np.stack([first, second, first - second], -1)


def comparison_intervals(scored: DataFrame, resamples: int = RESAMPLES, seed: int = 42) -> DataFrame:
    """Both models' metrics on ``scored``, and the 95% bootstrap interval of their difference.

    A metric depends only on how many rows fall into the eight combinations of outcome and
    predictions.  Drawing all rows with replacement draws these numbers from a multinomial distribution, so
    the table is read once and resampled as eight numbers.  Without rows, everything is 0.
    """
    churned, first, second = [(F.col(c) == 1).cast("int") for c in ("churned", "churn_prediction_xgb", "churn_prediction_rf")]
    rows = scored.where(F.col("churned").isNotNull() & F.col("churn_prediction_xgb").isNotNull()
                        & F.col("churn_prediction_rf").isNotNull())
    counts = np.zeros(8, np.int64)
    for cell, n in rows.groupBy((churned * 4 + first * 2 + second).alias("cell")).count().collect():
        counts[cell] = n
    total = counts.sum()
    drawn = np.random.default_rng(seed).multinomial(total, counts / total if total else np.full(8, 1 / 8), resamples)
    low, high = np.percentile(metric_differences(drawn)[..., 2], [2.5, 97.5], axis=0)
    table = np.column_stack([metric_differences(counts), low, high])
    return scored.sparkSession.createDataFrame(
        [(name, *map(float, row)) for name, row in zip(("accuracy", "precision", "recall", "f1"), table)],
        "metric string, xgb double, rf double, difference double, low double, high double")


def model_comparison_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model is really better than the other, or may just have been lucky with these customers."""
    return comparison_intervals(_scored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts per model, all four cells present."""
    scored = _scored(spark, data_dir)
    long = _long_predictions(scored).where(F.col("churned").isNotNull() & F.col("pred").isNotNull())
    counts = long.groupBy("model").agg(*confusion_counts(F.col("churned"), F.col("pred")))
    return _every_model(counts).select("model", F.expr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) as (actual, predicted, rows)")).select(
        "model", F.col("actual").cast("int"), F.col("predicted").cast("int"),
        F.col("rows").cast("bigint"))


CONFUSION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS model, a::INTEGER AS actual, p::INTEGER AS predicted, "
    f"(SELECT count(*) FROM scored_customers WHERE churned = a AND {pred} = p)::BIGINT AS rows "
    f"FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, p)"
    for name, pred, _ in MODELS)


def _prob_rows(scored: DataFrame) -> DataFrame:
    long = _long_predictions(scored, with_prob=True)
    return long.where(F.col("churned").isNotNull() & F.col("prob").isNotNull() & ~F.isnan("prob"))


THRESHOLDS = tuple(float(f"{j * 5 / 100:.2f}") for j in range(1, 20))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share, precision and recall per model at cut-offs 0.05, 0.10, ..., 0.95.

    Each row is counted once, in the bin of how many cut-offs it reaches; the
    per-cut-off counts are suffix sums over at most 20 bins per model.
    """
    rows = _prob_rows(_scored(spark, data_dir))
    reached = sum((F.col("prob") >= F.lit(t)).cast("int") for t in THRESHOLDS)
    bins = (rows.groupBy("model", reached.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("churned") == 1, 1)).alias("churners")))
    totals = _every_model(bins.groupBy("model").agg(F.sum("churners").alias("all_churners")))
    grid = totals.select(
        F.col("model").alias("g_model"), F.posexplode(F.array(*[F.lit(t) for t in THRESHOLDS])).alias("j", "threshold"))
    cells = bins.select(F.col("model").alias("b_model"), F.col("bin").alias("b_bin"),
                        F.col("rows").alias("b_rows"), F.col("churners").alias("b_churners"))
    # A row is flagged at cut-off j (1-based) when its bin is at least j.
    on = (F.col("g_model") == F.col("b_model")) & (F.col("b_bin") >= F.col("j") + 1)
    per = (grid.join(F.broadcast(cells), on, "left")
           .groupBy(F.col("g_model").alias("model"), "threshold")
           .agg(F.coalesce(F.sum("b_rows"), F.lit(0)).alias("flagged"),
                F.coalesce(F.sum("b_churners"), F.lit(0)).alias("hits")))
    return (per.join(F.broadcast(totals), "model", "left")
            .select("model", "threshold", F.col("flagged").cast("bigint"),
                    ratio_or_zero(F.col("hits"), F.col("flagged")).alias("precision"),
                    ratio_or_zero(F.col("hits"), F.col("all_churners")).alias("recall")))


THRESHOLD_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS model, t.threshold::DOUBLE AS threshold,
       count(s.churned)::BIGINT AS flagged,
       CASE WHEN count(s.churned) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE s.churned = 1)::DOUBLE / count(s.churned) END AS precision,
       CASE WHEN (SELECT count(*) FROM scored_customers WHERE churned = 1 AND {prob} IS NOT NULL
                  AND NOT isnan({prob})) = 0 THEN 0.0
            ELSE count(*) FILTER (WHERE s.churned = 1)::DOUBLE
                 / (SELECT count(*) FROM scored_customers WHERE churned = 1 AND {prob} IS NOT NULL
                    AND NOT isnan({prob})) END AS recall
FROM (SELECT (j * 5 / 100.0)::DECIMAL(4, 2) AS threshold FROM range(1, 20) r(j)) t
LEFT JOIN scored_customers s ON s.{prob} >= t.threshold AND s.churned IS NOT NULL
     AND s.{prob} IS NOT NULL AND NOT isnan(s.{prob})
GROUP BY t.threshold"""
    for name, _, prob in MODELS)


def roc_auc(spark: SparkSession, data_dir: str, buckets: int = 4096) -> DataFrame:
    """Exact ROC AUC per model: share of churner/non-churner pairs ranked correctly, ties 1/2.

    Rows collapse to counts per distinct probability; the count of
    non-churners below each value is a bucketed running sum, never a
    single-task global window.
    """
    rows = _prob_rows(_scored(spark, data_dir))
    per_value = (rows.groupBy("model", "prob")
                 .agg(F.count(F.when(F.col("churned") == 1, 1)).alias("pos"),
                      F.count(F.when(F.col("churned") == 0, 1)).alias("neg")))
    bucket = F.least(F.greatest(F.floor(F.col("prob") * buckets), F.lit(-1)), F.lit(buckets))
    ranked = running_sum_before(per_value, ["model"], ["prob"], bucket, "neg", "neg_below")
    pair_score = F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))
    agg = ranked.groupBy("model").agg(F.sum("pos").alias("positives"),
                                      F.sum("neg").alias("negatives"),
                                      F.sum(pair_score).alias("score"))
    return _every_model(agg).select("model", F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      F.try_divide(F.col("score"),
                                   F.col("positives").cast("double") * F.col("negatives")).alias("auc"))


ROC_AUC_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (WITH r AS (SELECT churned, {prob} AS p FROM scored_customers
                    WHERE churned IS NOT NULL AND {prob} IS NOT NULL AND NOT isnan({prob})),
     v AS (SELECT p, count(*) FILTER (WHERE churned = 1) AS pos,
                  count(*) FILTER (WHERE churned = 0) AS neg FROM r GROUP BY p),
     c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING
                                             AND 1 PRECEDING), 0) AS below FROM v)
SELECT '{name}' AS model, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE sum(pos * (below + 0.5 * neg))::DOUBLE / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM c)"""
    for name, _, prob in MODELS)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed churn in ten equal-width probability bins per model."""
    rows = _prob_rows(_scored(spark, data_dir))
    b = F.least(F.floor(F.col("prob") * 10), F.lit(9)).cast("int")
    return (rows.groupBy("model", b.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("prob").alias("mean_probability"),
                 F.avg(F.col("churned").cast("double")).alias("observed_rate")))


CALIBRATION_BINS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS model, least(floor({prob} * 10), 9)::INTEGER AS bin, count(*)::BIGINT AS rows,
       avg({prob}) AS mean_probability, avg(churned::DOUBLE) AS observed_rate
FROM scored_customers WHERE churned IS NOT NULL AND {prob} IS NOT NULL AND NOT isnan({prob})
GROUP BY 2"""
    for name, _, prob in MODELS)


def probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss (probabilities clipped to [1e-15, 1 - 1e-15]) and Brier score per model."""
    rows = _prob_rows(_scored(spark, data_dir))
    eps = 1e-15
    p = F.least(F.greatest(F.col("prob"), F.lit(eps)), F.lit(1 - eps))
    y = F.col("churned").cast("double")
    ll = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return _every_model(rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg(ll).alias("log_loss"),
        F.avg(F.pow(F.col("prob") - y, 2)).alias("brier")))


PROBABILITY_SCORES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS model, count(*)::BIGINT AS n,
       avg(-(churned * ln(least(greatest({prob}, 1e-15), 1 - 1e-15))
             + (1 - churned) * ln(1 - least(greatest({prob}, 1e-15), 1 - 1e-15)))) AS log_loss,
       avg(({prob} - churned) * ({prob} - churned)) AS brier
FROM scored_customers WHERE churned IS NOT NULL AND {prob} IS NOT NULL AND NOT isnan({prob})"""
    for name, _, prob in MODELS)
