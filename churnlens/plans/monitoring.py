"""Model monitoring: has the customer base drifted from the data the models learned on?

The population stability index (PSI) of each numeric feature compares the
share of current customers in each bin with the share of training rows,
with bins cut at the training deciles:
``PSI = sum_b (cur_b - ref_b) * ln(cur_b / ref_b)``.  Missing values form
their own bin.  A PSI above about 0.25 is the usual sign that a model should
be refitted.  Cut points come from one approximate-quantile pass per table
(nine numbers per feature reach the driver); the bin shares are one grouped
aggregate per table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import layout
from churnlens.functions.columns import signup_epoch, utc_day
from churnlens.sources.tables import read_table

# Share given to an empty bin so the logarithm stays finite.
EMPTY_BIN_SHARE = 1e-4
DRIFT_FEATURES = layout.NUMERIC_FEATURES + (layout.DATE_FEATURE,)


def _values(df: DataFrame, keep: dict[str, Column] | None = None) -> DataFrame:
    """The drift features as doubles, plus any ``keep`` columns (name -> expression)."""
    cols = [e.alias(n) for n, e in (keep or {}).items()]
    cols += [F.col(c).cast("double").alias(c) for c in layout.NUMERIC_FEATURES]
    cols.append(signup_epoch(layout.DATE_FEATURE).alias(layout.DATE_FEATURE))
    return df.select(*cols)


def _bin(value: Column, cuts: list[float]) -> Column:
    """Bin index 0..len(cuts) of a value (-1 for missing)."""
    b = F.lit(0)
    for c in cuts:
        b = b + (value > F.lit(c)).cast("int")
    return F.when(value.isNull() | F.isnan(value), F.lit(-1)).otherwise(b)


def _shares(df: DataFrame, cuts: dict[str, list[float]], side: str, groups=()) -> DataFrame:
    """Share of rows per (groups, feature, bin); one grouped aggregate, partially combined."""
    groups = list(groups)
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), _bin(F.col(f), cuts[f]).alias("bin"))
                        for f in DRIFT_FEATURES])
    counts = (df.select(*groups, F.inline(entries))
              .groupBy(*groups, "feature", "bin").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy(*groups, "feature").agg(F.sum("n").alias("total"))
    return (counts.join(totals, groups + ["feature"])
            .select(*groups, "feature", "bin", (F.col("n") / F.col("total")).alias(side)))


def _cuts(reference: DataFrame) -> dict[str, list[float]]:
    qs = [i / 10 for i in range(1, 10)]
    quantiles = reference.approxQuantile(list(DRIFT_FEATURES), qs, 0.001)
    return {f: sorted(set(q)) for f, q in zip(DRIFT_FEATURES, quantiles)}


def _psi_terms(joined: DataFrame) -> Column:
    r = F.greatest(F.coalesce("ref", F.lit(0.0)), F.lit(EMPTY_BIN_SHARE))
    c = F.greatest(F.coalesce("cur", F.lit(0.0)), F.lit(EMPTY_BIN_SHARE))
    return (c - r) * F.log(c / r)


def feature_drift_frame(reference: DataFrame, current: DataFrame) -> DataFrame:
    """PSI of every numeric model feature of ``current`` against ``reference``."""
    ref, cur = _values(reference), _values(current)
    cuts = _cuts(ref)
    joined = _shares(ref, cuts, "ref").join(_shares(cur, cuts, "cur"), ["feature", "bin"], "full")
    psi = joined.groupBy("feature").agg(F.sum(_psi_terms(joined)).alias("psi"),
                                        F.count(F.lit(1)).alias("bins"))
    return psi.select("feature", "psi", F.col("bins").cast("int"),
                      (F.col("psi") > 0.25).alias("refit_suggested"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each numeric feature: current subscribers against the labelled training table."""
    return feature_drift_frame(read_table(spark, data_dir, "churn_training"),
                               read_table(spark, data_dir, "subscribers"))


def feed_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each numeric feature per UTC event day of the feed, against the training table.

    Each event counts once (redelivered copies dropped).  A reference bin a
    day never reaches still counts, as the term for an empty bin.  Writing
    the day's PSI as the sum over the bins it reaches of (term - empty-bin
    term) plus the feature's total empty-bin term avoids a day x bin grid.
    The reference shares (features x bins) are a small broadcast table.
    """

    ref = _values(read_table(spark, data_dir, "churn_training"))
    cuts = _cuts(ref)
    feed = read_table(spark, data_dir, "score_feed").dropDuplicates(["event_id"])
    cur = _shares(_values(feed, {"day": utc_day("event_time")}), cuts, "cur", ["day"])
    ref_shares = _shares(ref, cuts, "ref")
    eps = F.lit(EMPTY_BIN_SHARE)
    r = F.greatest(F.col("ref"), eps)
    empty_term = (eps - r) * F.log(eps / r)
    empty_total = ref_shares.groupBy("feature").agg(F.sum(empty_term).alias("empty_total"))
    per_bin = cur.join(F.broadcast(ref_shares), ["feature", "bin"], "left")
    delta = _psi_terms(per_bin) - F.coalesce(empty_term, F.lit(0.0))
    psi = (per_bin.groupBy("day", "feature").agg(F.sum(delta).alias("reached"))
           .join(F.broadcast(empty_total), "feature", "left")
           .select("day", "feature",
                   (F.col("reached") + F.coalesce("empty_total", F.lit(0.0))).alias("psi")))
    return psi.select("day", "feature", "psi", (F.col("psi") > 0.25).alias("refit_suggested"))
