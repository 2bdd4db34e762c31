"""The whole pipeline: fetch every planned chunk, land it, then prepare the stored table.

The person API cannot be replayed, so the attempts are landed first and every later
stage reads the landed bodies; a task retried after an executor loss re-reads landed
data instead of asking the API again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame

from rosterkit.plans.prepare import PreparedTables, prepare_persons_from_responses
from rosterkit.schema import MASK_TOKEN
from rosterkit.sources.http_fetch import RetryPolicy, fetch_and_land, read_landed


def process_pipeline(runs: DataFrame, landing_path: str, out_dir: str, transport=None,
                     policy: RetryPolicy | None = None, as_of=None, start_id: int = 1,
                     max_concurrent: int = 5, token: str = MASK_TOKEN,
                     sleep=time.sleep) -> PreparedTables:
    """Fetch and land ``runs``, then build the stored table and its side tables from the landing."""
    spark = runs.sparkSession
    fetch_and_land(runs, landing_path, transport, policy, max_concurrent, sleep)
    return prepare_persons_from_responses(read_landed(spark, landing_path), out_dir, as_of,
                                          start_id, token)
