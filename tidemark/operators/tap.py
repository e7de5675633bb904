"""Collect DataFrame metrics with the Observation API, without an extra scan."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, from_json, inline, lit, struct, to_json

# Serialize metrics as JSON to keep timestamps exact; Python's local datetimes can be ambiguous.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class MetricsObserver:
    """Collects aggregate metrics while an action, such as a write, runs on ``rows``."""

    def __init__(self, df: DataFrame, **aggregates: Column):
        self._named = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        self._observation = Observation()
        metrics_json = to_json(struct(*self._named), _JSON_OPTIONS).alias("figures")
        self.rows = df.observe(self._observation, metrics_json)

    def __getitem__(self, name: str) -> Any:
        """Return one metric as parsed JSON. Blocks until the first action on ``rows`` completes."""
        return json.loads(self._observation.get["figures"]).get(name)

    def figures(self) -> DataFrame:
        """Return all metrics as one row. Blocks until the first action on ``rows`` completes."""
        schema = self.rows.agg(*self._named).schema
        metrics = from_json(
            lit(self._observation.get["figures"]), schema, _JSON_OPTIONS
        )
        return self.rows.sparkSession.range(1, numPartitions=1).select(
            inline(array(metrics))
        )
