"""Declared configurations from keyed tables to saved feature matrices.

A configuration names feature groups (features, their parameters and the
group's preprocessing), the users to fit on, an optional train/test split and
the outputs. ``run`` computes the features (through the feature store when
caching is on), joins them once, selects users, fits preprocessing on the
training users only, applies it to every split, and writes each split, the
profile and a run record. Only per-column statistics reach the driver.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdsift.operators import matrix as mx
from crowdsift.operators import preprocess as pp
from crowdsift.plans.feature_store import FeatureStore, default_data_version
from crowdsift.session import materialize


def _group(name, features, scaling, null_pct, log=False, params=None):
    return {
        "name": name,
        "features": features,
        "params": params or {"min_comments": 5},
        "preprocessing": {
            "log_transform": log,
            "scaling_method": scaling,
            "impute_strategy": "median",
            "drop_if_null_pct": null_pct,
        },
    }


def _config(version: str, description: str, groups: list[dict], clear_first: bool = False) -> dict:
    return {
        "name": "basic_pipeline",
        "version": version,
        "description": description,
        "cache": {"enabled": True, "clear_before_run": clear_first},
        "data": {"min_comments": 5, "user_ids": None, "sample_size": None},
        "feature_groups": groups,
        "split": {"enabled": False, "test_size": 0.2, "random_state": 42, "stratify": None},
        "output": {"formats": ["csv"], "save_metadata": True, "save_profile": True},
    }


# The five shipped configurations (feature groups top to bottom).
CONFIGS: dict[str, dict] = {
    "v1": _config("1.0", "Counting, latency, text and behaviour features", [
        _group("counting_features", ["comment_count"], "robust", 0.5),
        _group("latency_mean", ["comment_latency"], "robust", 0.5,
               params={"min_comments": 5, "stats": ["mean", "counts"]}),
        _group("latency_variance_score", ["comment_latency_variance_score"], "robust", 0.5),
        _group("text_features", ["text_length_stats", "text_repetition_stats"], "standard", 0.5),
        _group("behavioral_features", ["channel_diversity"], "minmax", 0.5),
    ]),
    "v2": _config("2.0", "As v1, with a larger variance-score epsilon", [
        _group("counting_features", ["comment_count"], "robust", 0.5),
        _group("latency_mean", ["comment_latency"], "robust", 0.5,
               params={"min_comments": 5, "stats": ["mean", "counts"]}),
        _group("latency_variance_score", ["comment_latency_variance_score"], "robust", 0.5,
               params={"min_comments": 5, "eps": 10.0}),
        _group("text_features", ["text_length_stats", "text_repetition_stats"], "standard", 0.5),
        _group("behavioral_features", ["channel_diversity"], "minmax", 0.5),
    ]),
    "v3": _config("3.0", "Adds hour-of-day statistics, drops mean latency", [
        _group("counting_features", ["comment_count"], "robust", 0.5),
        _group("latency_variance_score", ["comment_latency_variance_score"], "robust", 0.5),
        _group("text_features", ["text_length_stats", "text_repetition_stats"], "standard", 0.5),
        _group("temporal_features", ["comment_hour_stats"], "standard", 0.5),
        _group("behavioral_features", ["channel_diversity"], "minmax", 0.5),
    ], clear_first=True),
    "v4": _config("4.0", "Adds reply features at two comments", [
        _group("counting_features", ["comment_count"], "robust", 0.5),
        _group("latency_variance_score", ["comment_latency_variance_score"], "robust", 0.5),
        _group("text_features", ["text_repetition_stats"], "robust", 0.9),
        _group("temporal_features", ["comment_hour_stats"], "robust", 0.9),
        _group("behavioral_features", ["channel_diversity"], "minmax", 0.5),
        _group("replies", ["reply_ratio"], "minmax", 0.5, params={"min_comments": 2}),
    ]),
    "v5": _config("5.0", "Adds log transforms; NULL threshold 0.9", [
        _group("counting_features", ["comment_count"], "robust", 0.9, log=True),
        _group("latency_variance_score", ["comment_latency_variance_score"], "robust", 0.9),
        _group("text_features", ["text_repetition_stats"], "robust", 0.9, log=True),
        _group("temporal_features", ["comment_hour_stats"], "robust", 0.9),
        _group("behavioral_features", ["channel_diversity"], "minmax", 0.9),
        _group("replies", ["reply_ratio"], "minmax", 0.9, params={"min_comments": 2}),
    ], clear_first=True),
}


def load_config(path: str) -> dict:
    """A configuration from a YAML or JSON file."""
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    if path.endswith((".yaml", ".yml")):
        try:
            import yaml
        except ImportError as exc:
            raise RuntimeError("reading YAML configurations needs PyYAML") from exc
        return yaml.safe_load(text)
    return json.loads(text)


def group_specs(config: Mapping, columns_of: Mapping[str, list[str]]) -> list[pp.GroupSpec]:
    specs = []
    for g in config["feature_groups"]:
        pre = g.get("preprocessing", {})
        cols: list[str] = []
        for f in g["features"]:
            cols += [c for c in columns_of[f] if c != "userId" and c not in cols]
        # The inverse scalers' own settings; latencies are weighted by the comments behind them.
        inverse = {k: pre[k] for k in ("epsilon", "inverse_column", "weight_column", "log_weight") if k in pre}
        if "valid_comment_count" in cols:
            inverse.setdefault("weight_column", "valid_comment_count")
        specs.append(
            pp.GroupSpec(
                name=g["name"],
                columns=cols,
                drop_if_null_pct=pre.get("drop_if_null_pct"),
                impute_strategy=pre.get("impute_strategy"),
                log_transform=bool(pre.get("log_transform", False)),
                scaling_method=pre.get("scaling_method"),
                **inverse,
            )
        )
    return specs


@dataclass
class BuildResult:
    matrices: dict[str, DataFrame]
    profile: DataFrame
    record: dict


def run(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    config: Mapping,
    out_dir: str,
    store_root: str | None = None,
    at: dt.datetime | None = None,
    source: str | None = None,
) -> BuildResult:
    """Run one configuration and write its outputs under ``out_dir``.

    ``source`` names the state of the tables for stored features (see ``FeatureStore``).
    """
    config = copy.deepcopy(dict(config))
    at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    split_cfg = config.get("split", {}) or {}
    if split_cfg.get("stratify") is not None:
        raise ValueError("stratified splits are not supported; set split.stratify to null")
    version = default_data_version(config.get("name", "matrix"), str(config.get("version", "1")), at)
    cache = config.get("cache", {}) or {}
    store = FeatureStore(spark, store_root, tables, version, source) if store_root and cache.get("enabled") else None
    if store is not None and cache.get("clear_before_run"):
        store.invalidate()

    frames, columns_of = [], {}
    for g in config["feature_groups"]:
        for f in g["features"]:
            params = g.get("params", {}) or {}
            if store is not None:
                df = store.compute(f, **params)
            else:
                d = mx.FEATURES[f]
                df = d.compute(tables, **{k: v for k, v in params.items() if k in d.defaults})
            columns_of.setdefault(f, df.columns)
            frames.append(df)
    joined = mx.join_features(frames)

    data = config.get("data", {}) or {}
    users = mx.user_selection(
        tables["comments"], data.get("user_ids"), data.get("sample_size"), data.get("min_comments", 5) or 5,
        seed=split_cfg.get("random_state", 42),
    )
    if data.get("user_ids") is not None or data.get("sample_size") is not None:
        joined = joined.join(users, "userId", "left_semi")
    joined = materialize(joined)

    specs = group_specs(config, columns_of)
    matrices: dict[str, DataFrame] = {}
    all_model = pp.FeatureGroupPreprocessor(specs).fit(joined)
    matrices["all"] = all_model.transform(joined)
    if split_cfg.get("enabled"):
        split = mx.train_test_split(joined.select("userId"), split_cfg.get("test_size", 0.2),
                                    split_cfg.get("random_state", 42))
        train = joined.join(split.where(F.col("split") == "train"), "userId", "left_semi")
        test = joined.join(split.where(F.col("split") == "test"), "userId", "left_semi")
        model = pp.FeatureGroupPreprocessor(specs).fit(train)
        matrices["train"] = model.transform(train)
        matrices["test"] = model.transform(test)

    name = f"{config.get('name', 'matrix')}_v{str(config.get('version', '1')).lstrip('v').replace('.', '_')}"
    output = config.get("output", {}) or {}
    formats = output.get("formats", ["csv"])
    shapes = {}
    for split_name, df in matrices.items():
        if not df.columns or df.isEmpty():
            continue
        target = f"{out_dir.rstrip('/')}/{name}_{split_name}"
        for fmt in formats:
            writer = df.write.mode("overwrite")
            if fmt == "csv":
                writer.option("header", True).csv(target + ".csv")
            elif fmt == "parquet":
                writer.parquet(target + ".parquet")
            else:
                raise ValueError(f"unknown output format {fmt!r}")
        shapes[split_name] = [df.count(), len(df.columns)]
    profile = mx.feature_profile(joined)
    if output.get("save_profile", True):
        profile.write.mode("overwrite").option("header", True).csv(f"{out_dir.rstrip('/')}/{name}_profile.csv")
    record = {
        "name": config.get("name"),
        "version": config.get("version"),
        "description": config.get("description"),
        "created_at": at.isoformat(),
        "data_version": version,
        "groups": [s.name for s in specs],
        "shapes": shapes,
    }
    if output.get("save_metadata", True):
        spark.createDataFrame([(json.dumps(record),)], "record string").write.mode("overwrite").text(
            f"{out_dir.rstrip('/')}/{name}_metadata.json"
        )
    return BuildResult(matrices, profile, record)
