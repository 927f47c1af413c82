"""Builders for small synthetic inputs shared across test modules."""

import json
import random
from datetime import datetime

from pyspark.sql import DataFrame

from sluicework.plans.recommender import FEATURES
from sluicework.schemas import API_RESPONSES, TRACKS
from tests.support import table

LEAD_CSV_ROW = '2011-10-30,Ann,"Big,\nCo ",Enterprise,West,,10.005,Lead,1,TRUE,false,'


def make_token_requests(spark, *pages: tuple[int, object]) -> DataFrame:
    """Build recorded API requests from (run hour, payload) pairs. A payload of ``...`` means no response."""
    rows = (
        {
            "request_id": request_id,
            "run_at": datetime(2025, 5, 1, hour),
            "answers": [] if payload is ... else [(200, None, json.dumps(payload))],
        }
        for request_id, (hour, payload) in enumerate(pages)
    )
    return table(spark, API_RESPONSES, *rows)


def catalogue(spark, *tracks: tuple) -> DataFrame:
    """Build a tracks DataFrame from tuples of an ID and the four recommender features, numbered in input order."""
    columns = ("row_no", "id", *FEATURES)
    return table(
        spark,
        TRACKS,
        *(
            dict(zip(columns, (i, *track), strict=True))
            for i, track in enumerate(tracks)
        ),
    )


def random_tracks(count: int, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (f"t{n}", rng.random(), rng.random(), rng.uniform(60, 200), rng.random())
        for n in range(count)
    ]
