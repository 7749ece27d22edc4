"""Materialization of intermediate results so that they are computed once and survive executor loss."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame

from gaugespark.sources.folders import create_scratch_folder, get_checkpoint_root


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the cluster's shared checkpoint folder."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect aggregate metrics with no extra job. Timestamps are ISO strings."""
    observation_name = f"facts_{uuid.uuid4().hex}"
    observed_df = rows.observe(
        observation_name,
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    materialized_df = materialize(observed_df)
    # Read metrics from the executed plan: an Observation would block forever if the listener bus dropped its event.
    return materialized_df, json.loads(
        observed_df._jdf.queryExecution()
        .observedMetrics()
        .apply(observation_name)
        .json()
    )


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet: slower to start, much smaller, and with accurate size statistics.

    Use this in iterative algorithms. A checkpoint inherits its plan's size estimate, which every join squares,
    so after a dozen iterations the planner spends most of its time multiplying those estimates.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
