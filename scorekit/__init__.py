"""scorekit: credit-risk scorecard building and monitoring on Spark DataFrames.

The library profiles and cleans raw columns, bins features, computes weight of
evidence (WoE) and information value (IV), encodes categories and event
sequences, evaluates scores (AUC, KS, lift, losses), measures population drift
(PSI) and fits MLlib models for selection and blending.  Every pass over the
rows is a Spark job; only bounded summaries (cut points, per-bin counts, model
coefficients) ever reach the Spark driver.
"""

__version__ = "0.1.0"
