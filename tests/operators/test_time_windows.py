import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import timestamp_at, create_df, collect_sorted_rows
from tidemark.functions.time import MINUTE, SECOND
from tidemark.operators.time_windows import (
    PaneAggregate,
    fill_missing_periods,
    sliding_windows,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize(
    "size, slide", [(60, 10), (60, 60), (6, 2), (60, 25), (120, 5)]
)
def test_sliding_windows_match_brute_force(spark, size, slide):
    rng = random.Random(size)
    events = [
        (rng.randrange(-3000, 3000), rng.choice(["a", None]), rng.choice([None, 1, 5]))
        for _ in range(300)
    ]
    values_by_window = defaultdict(list)
    for second, key, value in events:
        for start in range(second - second % slide, second - size, -slide):
            values_by_window[start, key] += [] if value is None else [value]

    rows = [(EPOCH + second * SECOND, key, value) for second, key, value in events]
    windows_df = sliding_windows(
        create_df(spark, rows, "ts timestamp, key string, value int"),
        "ts",
        ["key"],
        size * SECOND,
        slide * SECOND,
        total=PaneAggregate(F.sum("value")),
        highest=PaneAggregate(F.max("value"), F.max),
    )
    result = collect_sorted_rows(windows_df)
    assert len(result) == len(values_by_window)
    for start, end, key, total, highest in result:
        values = values_by_window.pop(((start - EPOCH) // SECOND, key))
        assert (total, highest) == (sum(values) or None, max(values, default=None))
        assert end - start == size * SECOND


def test_rejects_slide_longer_than_window(spark):
    with pytest.raises(ValueError, match="slide"):
        sliding_windows(
            create_df(spark, [], "plays"), "ts", [], MINUTE, timedelta(minutes=2)
        )


def test_fills_missing_periods_with_zeros(spark):
    counts_df = create_df(
        spark,
        [(timestamp_at(0), 4, 0), (timestamp_at(120), 0, 1)],
        "start timestamp, a long, b long",
    )
    filled_df = fill_missing_periods(counts_df, "start", MINUTE)
    assert collect_sorted_rows(filled_df) == [
        (timestamp_at(0), 4, 0),
        (timestamp_at(60), 0, 0),
        (timestamp_at(120), 0, 1),
    ]
