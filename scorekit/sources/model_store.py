"""Storing fitted scorecard models as small Spark tables.

A WoE model is a bounded table of (feature, bin, lower, upper, woe) rows; it is
written with Spark to any shared folder (so every executor and a later session
can read it) and read back into an identical model.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from scorekit.operators.woe import WoeModel

MODEL_SCHEMA = "feature string, bin int, lower double, upper double, woe double"


def save_woe_model(spark: SparkSession, model: WoeModel, path: str, extra: dict | None = None) -> None:
    """Write the model's bins and WoE values (and optional scalar parameters) under ``path``."""
    spark.createDataFrame(model.to_rows(), MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/bins")
    params = {"sentinel": "" if model.bins.sentinel is None else repr(float(model.bins.sentinel)),
              "features": ",".join(model.bins.features)}
    params.update({k: repr(v) for k, v in (extra or {}).items()})
    spark.createDataFrame(sorted(params.items()), "key string, value string").coalesce(1) \
        .write.mode("overwrite").parquet(f"{path}/params")


def load_woe_model(spark: SparkSession, path: str) -> tuple[WoeModel, dict[str, str]]:
    """Read a model written by :func:`save_woe_model`; returns (model, parameters)."""
    params = {r["key"]: r["value"] for r in spark.read.parquet(f"{path}/params").collect()}
    sentinel = float(params["sentinel"]) if params.get("sentinel") else None
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/bins").collect()]
    model = WoeModel.from_rows(rows, sentinel)
    order = [f for f in params.get("features", "").split(",") if f]
    if order:
        for f in order:
            model.bins.cuts.setdefault(f, [])
            model.woe.setdefault(f, {})
        model.bins.features = order
    return model, params
