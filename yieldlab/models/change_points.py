"""Change point detection using binary segmentation of each fab's daily yield."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from yieldlab.functions.metrics import pass_count, row_count
from yieldlab.operators.selection import drop_nulls

_SEGMENT_SCHEMA = "fab string, start_date date, end_date date, tests long, passes long"


def yield_change_points(tests: DataFrame, min_gain: float = 8.0) -> DataFrame:
    """Split each fab's history into segments of stable yield.

    A segment is split at the point that maximises the binomial log-likelihood, provided the gain
    exceeds ``min_gain``. Tests are pre-aggregated, so a task receives one row per fab and day
    regardless of test volume.
    """

    def log_likelihood(counts: np.ndarray) -> np.ndarray:
        """Compute the binomial log-likelihood of (passes, non-passes) counts on the last axis."""
        proportions = np.maximum(counts, 1) / counts.sum(axis=-1, keepdims=True)
        return (counts * np.log(proportions)).sum(axis=-1)

    def find_best_split(counts: np.ndarray) -> int | None:
        if len(counts) < 2:
            return None
        total = counts.sum(axis=0)
        left = counts.cumsum(axis=0)[:-1]
        scores = log_likelihood(left) + log_likelihood(total - left)
        return (
            int(scores.argmax()) + 1
            if scores.max() - log_likelihood(total) > min_gain
            else None
        )

    def segment_daily_yield(daily_pdf: pd.DataFrame) -> pd.DataFrame:
        segments = []
        pending = [daily_pdf.sort_values("event_date")]
        while pending:
            segment = pending.pop()
            split_index = find_best_split(
                np.column_stack([segment.passes, segment.tests - segment.passes])
            )
            if split_index is None:
                dates = segment.event_date.iloc[[0, -1]]
                segments.append(
                    (
                        segment.fab.iloc[0],
                        *dates,
                        segment.tests.sum(),
                        segment.passes.sum(),
                    )
                )
            else:
                pending += [segment.iloc[split_index:], segment.iloc[:split_index]]
        return pd.DataFrame(segments)

    return (
        drop_nulls(tests, "event_date")
        .groupBy("fab", "event_date")
        .agg(row_count().alias("tests"), pass_count().alias("passes"))
        .groupBy("fab")
        .applyInPandas(segment_daily_yield, _SEGMENT_SCHEMA)
    )
