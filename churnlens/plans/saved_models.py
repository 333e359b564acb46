"""Scoring and explaining customers with the saved tree ensembles.

The saved models are a node table (``model_trees``) holding a boosted
ensemble (log-odds leaves, logistic link) and a forest (churn-fraction
leaves whose weighted sum is the probability), both fitted on the 13-feature
layout.  Scoring is one narrow projection over the customer rows in which a
vectorised UDF walks both ensembles; explanation is a ``mapInPandas`` pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens import layout
from churnlens.functions.columns import risk_tier
from churnlens.functions.features import feature_columns
from churnlens.operators.treeshap import shap_frame
from churnlens.operators.trees import (TreeEnsemble, ensembles_from_table, probability_column,
                                       raw_scores_udf)
from churnlens.sources.tables import bounded_broadcast, read_table

BOOSTED = "boosted"
FOREST = "forest"


def load_saved_ensembles(model_trees: DataFrame) -> tuple[TreeEnsemble, TreeEnsemble]:
    """The boosted and forest ensembles of a node table."""
    models = ensembles_from_table(model_trees, {BOOSTED: "logistic", FOREST: "identity"},
                                  layout.MODEL_FEATURES)
    return models[BOOSTED], models[FOREST]


def _feature_frame(df: DataFrame, prefix: str = "_f") -> tuple[DataFrame, dict]:
    """``df`` with the 13 features as extra columns (null when absent, so they route as missing)."""
    cols = feature_columns(df, layout.MODEL_FEATURES, zero_fill_absent=False)
    names = {f: f"{prefix}{i}" for i, f in enumerate(layout.MODEL_FEATURES)}
    out = df.select("*", *[cols[f].cast("double").alias(names[f]) for f in layout.MODEL_FEATURES])
    return out, {f: F.col(n) for f, n in names.items()}


def score_frame(df: DataFrame, boosted: TreeEnsemble, forest: TreeEnsemble | None) -> DataFrame:
    """``df`` with both models' class and probability appended (columns unchanged, rows 1:1).

    The two models are never blended.  A prediction is 1 exactly when its
    probability exceeds 0.5.  Only the 13 feature values cross to Python.
    """
    base_cols = df.columns
    ensembles = {"xgb": boosted} if forest is None else {"xgb": boosted, "rf": forest}
    feats = feature_columns(df, layout.MODEL_FEATURES, zero_fill_absent=False)
    udf = raw_scores_udf(df.sparkSession, ensembles, layout.MODEL_FEATURES)
    raw = df.select("*", udf(*[feats[f].cast("double") for f in layout.MODEL_FEATURES]).alias("_raw"))
    probs = raw.select(*base_cols, *[probability_column(e, F.col("_raw")[k]).alias(f"_p_{k}")
                                     for k, e in ensembles.items()])
    outs = [F.col(c) for c in base_cols]
    for k in ensembles:
        outs += [(F.col(f"_p_{k}") > 0.5).cast("int").alias(f"churn_prediction_{k}"),
                 F.col(f"_p_{k}").alias(f"churn_probability_{k}")]
    return probs.select(*outs)


def shap_values_frame(df: DataFrame, boosted: TreeEnsemble,
                      key_cols=("customer_id",), extra_cols=()) -> DataFrame:
    """Per-row path-dependent SHAP values of the boosted model's log-odds score."""
    feats_df, feats = _feature_frame(df)
    names = [f"_f{i}" for i in range(len(layout.MODEL_FEATURES))]
    return shap_frame(feats_df, boosted, layout.MODEL_FEATURES, names, key_cols, extra_cols)


def feature_names_array():
    return F.array(*[F.lit(f) for f in layout.MODEL_FEATURES])


def mean_abs_shap(shap: DataFrame, group_cols=()) -> DataFrame:
    """Mean absolute SHAP per feature (and per group), as (groups..., feature, importance, customers)."""
    aggs = [F.avg(F.abs(F.col("shap")[i])).alias(f"m{i}") for i in range(len(layout.MODEL_FEATURES))]
    grouped = (shap.groupBy(*group_cols) if group_cols else shap.groupBy()).agg(
        F.count(F.lit(1)).alias("customers"), *aggs)
    stack = ", ".join(f"'{f}', m{i}" for i, f in enumerate(layout.MODEL_FEATURES))
    return grouped.select(*group_cols, "customers",
                          F.expr(f"stack({len(layout.MODEL_FEATURES)}, {stack}) as (feature, importance)"))


def top_shap_factors(shap_col: str = "shap", k: int = 3):
    """Names of the ``k`` features with the largest |SHAP|, largest first, ties by name."""
    names = feature_names_array()
    pairs = F.transform(F.sequence(F.lit(0), F.lit(len(layout.MODEL_FEATURES) - 1)),
                        lambda i: F.struct((-F.abs(F.col(shap_col)[i])).alias("neg"),
                                           names[i].alias("name")))
    return F.transform(F.slice(F.array_sort(pairs), 1, k), lambda s: s["name"])


# ---------------------------------------------------------------------------
# Jobs over a data folder.


def _models(spark: SparkSession, data_dir: str):
    return load_saved_ensembles(read_table(spark, data_dir, "model_trees"))


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber scored by the saved boosted and forest ensembles."""
    boosted, forest = _models(spark, data_dir)
    return score_frame(read_table(spark, data_dir, "subscribers"), boosted, forest)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subscriber SHAP attributions of the saved boosted model (log-odds)."""
    boosted, _ = _models(spark, data_dir)
    subs = read_table(spark, data_dir, "subscribers")
    return shap_values_frame(subs, boosted).select("customer_id", "base_value", "shap", "raw_score")


def global_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean |SHAP| per feature over all subscribers, for the saved boosted model."""
    boosted, _ = _models(spark, data_dir)
    shap = shap_values_frame(read_table(spark, data_dir, "subscribers"), boosted)
    return mean_abs_shap(shap).select("feature", "importance")


def ranked_drivers(importance: DataFrame, top: int = 10, method: str = "shap") -> DataFrame:
    """The ``top`` features by importance, ranked 1.., ties by feature name.

    The importance table has one row per feature (13 rows), so the ranking
    runs on a tiny input.
    """
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return (importance.select("feature", "importance")
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top)
            .select("rank", "feature", "importance", F.lit(method).alias("method")))


def explanation_method(ensemble: TreeEnsemble) -> str:
    """'shap' when every node carries a positive training cover, else 'gain'.

    Path-dependent SHAP weighs unvisited branches by their cover, so it
    needs covers; average split gain needs only the split gains.  The choice
    is made from the model alone, before any job runs.
    """
    cover = ensemble.nodes["cover"]
    return "shap" if bool((cover.notna() & (cover > 0)).all()) else "gain"


def churn_drivers(customers: DataFrame, ensemble: TreeEnsemble, top: int = 10) -> DataFrame:
    """Top churn drivers of a tree ensemble over ``customers``, with the method used."""
    method = explanation_method(ensemble)
    if method == "shap":
        return ranked_drivers(mean_abs_shap(shap_values_frame(customers, ensemble)), top, "shap")
    spark = customers.sparkSession
    nodes = spark.createDataFrame(ensemble.nodes[["tree_id", "node_id", "feature", "gain"]],
                                  "tree_id int, node_id int, feature string, gain double")
    return ranked_drivers(gain_importance_frame(nodes).select("feature", "importance"), top, "gain")


def explain_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 churn drivers of the saved boosted model by mean |SHAP| over subscribers.

    The method is chosen from the model before anything runs (tree SHAP when
    the trees carry covers, average split gain otherwise) and reported in
    the ``method`` column.
    """
    boosted, _ = _models(spark, data_dir)
    return churn_drivers(read_table(spark, data_dir, "subscribers"), boosted, 10)


def top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features moving each subscriber's boosted score most."""
    boosted, _ = _models(spark, data_dir)
    shap = shap_values_frame(read_table(spark, data_dir, "subscribers"), boosted)
    return shap.select("customer_id", top_shap_factors().alias("top_factors"))


def shap_drivers_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean |SHAP| per feature within each risk tier of the boosted probability."""
    boosted, _ = _models(spark, data_dir)
    shap = shap_values_frame(read_table(spark, data_dir, "subscribers"), boosted)
    tiered = shap.withColumn("risk_category",
                             risk_tier(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("raw_score")))))
    return mean_abs_shap(tiered, ["risk_category"]).select(
        "risk_category", "feature", "customers", "importance")


def customer_churn_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber: churn probability, revenue at risk, tier, top factors and recommendation."""
    boosted, _ = _models(spark, data_dir)
    subs = read_table(spark, data_dir, "subscribers")
    shap = shap_values_frame(subs, boosted, extra_cols=["monthly_revenue"])
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("raw_score")))
    profiled = shap.select(
        "customer_id", prob.alias("churn_probability"), "monthly_revenue",
        top_shap_factors().alias("top_factors"))
    profiled = profiled.select(
        "*",
        F.when(F.col("monthly_revenue").isNull(), F.lit(None).cast("double"))
        .when(F.col("churn_probability") > 0.5, F.col("monthly_revenue"))
        .otherwise(F.lit(0.0)).alias("revenue_at_risk"),
        risk_tier("churn_probability").alias("risk_category"))
    first_action = bounded_broadcast(
        read_table(spark, data_dir, "playbook").where(F.col("action_rank") == 1)
        .select("risk_category", F.col("action").alias("recommendation")))
    return (profiled.join(first_action, "risk_category", "left")
            .select("customer_id", "churn_probability", "revenue_at_risk", "risk_category",
                    "top_factors", "recommendation"))


def gain_importance_frame(nodes: DataFrame) -> DataFrame:
    """Average split gain per layout feature, normalised to sum to one, ranked.

    ``nodes`` is a node table of one model.  Features never split on get 0.
    """
    spark = nodes.sparkSession
    expected = spark.createDataFrame([(f,) for f in layout.MODEL_FEATURES], "feature string")
    avg_gain = (nodes.where(F.col("feature").isNotNull())
                .groupBy("feature").agg(F.avg("gain").alias("avg_gain")))
    per = (expected.join(avg_gain, "feature", "left")
           .select("feature", F.coalesce("avg_gain", F.lit(0.0)).alias("avg_gain")))
    total = Window.partitionBy()
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return (per.withColumn("importance",
                           F.coalesce(F.try_divide(F.col("avg_gain"), F.sum("avg_gain").over(total)),
                                      F.lit(0.0)))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "feature", "importance"))


def gain_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-gain importance of the saved boosted model, normalised and ranked."""
    nodes = read_table(spark, data_dir, "model_trees").where(F.col("model_name") == BOOSTED)
    return gain_importance_frame(nodes)


def model_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved model: splits and trees on each expected feature, and any unexpected one."""
    trees = read_table(spark, data_dir, "model_trees")
    used = (trees.where(F.col("feature").isNotNull())
            .groupBy("model_name", "feature")
            .agg(F.count(F.lit(1)).alias("splits"), F.countDistinct("tree_id").alias("trees")))
    expected = (trees.select("model_name").distinct()
                .select("model_name", F.explode(feature_names_array()).alias("feature")))
    keys = expected.unionByName(used.select("model_name", "feature")).distinct()
    return (keys.join(used, ["model_name", "feature"], "left")
            .select("model_name", "feature",
                    F.coalesce("splits", F.lit(0)).cast("bigint").alias("splits"),
                    F.coalesce("trees", F.lit(0)).cast("bigint").alias("trees"),
                    F.col("feature").isin(*layout.MODEL_FEATURES).alias("expected")))


def churn_drivers_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean |SHAP| per feature of the saved boosted model within each plan type.

    Shows what drives predicted churn on each plan; plan text is grouped
    exactly as stored and null plans are left out.
    """
    boosted, _ = _models(spark, data_dir)
    subs = read_table(spark, data_dir, "subscribers").where(F.col("plan_type").isNotNull())
    shap = shap_values_frame(subs, boosted, extra_cols=["plan_type"])
    return mean_abs_shap(shap, ["plan_type"]).select("plan_type", "feature", "customers", "importance")


def forest_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-subscriber tree SHAP of the saved forest's churn probability.

    The forest's output is already a probability (the weighted sum of leaf
    churn fractions), so base value plus SHAP values equals it.
    """
    _, forest = _models(spark, data_dir)
    subs = read_table(spark, data_dir, "subscribers")
    out = shap_values_frame(subs, forest)
    return out.select("customer_id", "base_value", "shap",
                      F.col("raw_score").alias("churn_probability"))
