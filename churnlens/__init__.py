"""churnlens: customer churn analytics on Spark.

From tables of subscription customers the package prepares model features,
trains and evaluates boosted-tree and random-forest churn classifiers with
MLlib, scores customers in batch or from a live feed, explains scores with
distributed tree SHAP values, and reports churn rates, revenue at risk,
signup cohorts and risk tiers with recommended actions.

Every job is a function from DataFrames (or a data folder) to a DataFrame,
so Catalyst plans the work and nothing but small model metadata reaches the
Spark driver.
"""

__version__ = "0.1.0"
