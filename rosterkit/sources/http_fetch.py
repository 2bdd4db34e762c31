"""Fetch planned chunks from the person API on executors and land every attempt.

The chunk plan is a DataFrame, so requests are spread over Spark tasks; the number of
tasks caps how many requests hit the API at once.  Each request is retried on
connection errors, timeouts and 500/502/503/504 with exponential backoff, and every
attempt becomes one landed row (the api_responses layout), failures included, so a
chunk that never succeeded stays visible instead of silently missing.

The transport is injectable: anything with ``get(url, params, timeout) -> (status,
body)`` works, which lets tests and replays run without a network.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.operators.fetch import chunk_plan, chunks_to_resume
from rosterkit.schema import API_RESPONSES
from rosterkit.session import checkpointed
from rosterkit.sources.sinks import new_version, write_table

# Statuses worth another try, as the API documents them as transient.
RETRY_STATUSES = (500, 502, 503, 504)


class UrllibTransport:
    """Plain HTTP GET with the standard library; a timeout is reported as status 504."""

    def get(self, url: str, params: dict, timeout: float) -> tuple[int, str | None]:
        full = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
        try:
            with urllib.request.urlopen(full, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (TimeoutError, urllib.error.URLError):
            return 504, None


@dataclass
class RetryPolicy:
    retries: int = 3
    backoff_factor: float = 0.3
    retry_statuses: tuple = RETRY_STATUSES
    timeout: float = 30.0

    def delay(self, attempt: int) -> float:
        """Seconds to wait before try ``attempt`` (2, 3, ...)."""
        return self.backoff_factor * (2 ** (attempt - 2))


def response_id(run_id: int, chunk_no: int, attempt: int, fetched_at: dt.datetime) -> int:
    """Time-ordered 64-bit attempt key: milliseconds since the epoch, then 22 hash bits."""
    millis = int(fetched_at.timestamp() * 1000)
    low = xxhash.xxh64_intdigest(f"{run_id}:{chunk_no}:{attempt}") & ((1 << 22) - 1)
    return (millis << 22) | low


def fetch_attempts(transport, policy: RetryPolicy, url: str, run_id: int, chunk_no: int,
                   quantity: int, sleep=time.sleep):
    """Request one chunk until it succeeds or retries run out; yield every attempt as a row."""
    for attempt in range(1, policy.retries + 2):
        if attempt > 1:
            sleep(policy.delay(attempt))
        try:
            status, body = transport.get(url, {"_quantity": int(quantity)}, policy.timeout)
        except Exception:
            status, body = 504, None
        now = dt.datetime.now(dt.timezone.utc)
        yield {"response_id": response_id(run_id, chunk_no, attempt, now), "run_id": run_id,
               "chunk_no": chunk_no, "attempt": attempt, "requested_quantity": quantity,
               "status_code": status, "fetched_at": now, "body": body}
        if status not in policy.retry_statuses:
            return


def _fetch_partition(transport, policy: RetryPolicy, sleep):
    columns = [f.name for f in API_RESPONSES.fields]

    def run(batches):
        for plan in batches:
            for row in plan.itertuples(index=False):  # one frame a chunk, as bodies are large
                frame = pd.DataFrame(
                    fetch_attempts(transport, policy, row.api_url, row.run_id, row.chunk_no,
                                   row.quantity, sleep), columns=columns)
                frame["fetched_at"] = pd.to_datetime(frame["fetched_at"], utc=True)
                yield frame
    return run


def fetch_chunks(plan: DataFrame, transport=None, policy: RetryPolicy | None = None,
                 max_concurrent: int = 5, sleep=time.sleep) -> DataFrame:
    """Request every planned chunk (run_id, chunk_no, quantity, api_url); one row per attempt."""
    transport = transport or UrllibTransport()
    policy = policy or RetryPolicy()
    spread = plan.select("run_id", "chunk_no", "quantity", "api_url").repartition(max_concurrent)
    return spread.mapInPandas(_fetch_partition(transport, policy, sleep), API_RESPONSES)


def land_in_slices(plan: DataFrame, landing_path: str, transport=None,
                   policy: RetryPolicy | None = None, max_concurrent: int = 5,
                   sleep=time.sleep, chunks_per_batch: int = 5000) -> list[str]:
    """Fetch the planned chunks in slices of about ``chunks_per_batch``, each landed as its own
    batch folder; returns the folders.

    The API cannot be replayed, so every later step reads the landed bodies.  If a slice fails,
    the other slices are still fetched and stay landed, and the first error is raised at the
    end; ``resume`` then fetches only what is missing.
    """
    plan = checkpointed(plan.select("run_id", "chunk_no", "quantity", "api_url"))
    slices = -(-plan.count() // chunks_per_batch) or 1
    landed, errors = [], []
    for number in range(slices):
        part = plan.filter(F.pmod(F.xxhash64("run_id", "chunk_no"), F.lit(slices)) == number)
        attempts = fetch_chunks(part, transport, policy, max_concurrent, sleep)
        try:
            landed.append(write_table(attempts, f"{landing_path.rstrip('/')}/batch={new_version()}"))
        except Exception as error:
            errors.append(error)
    if errors:
        raise errors[0]
    return landed


def fetch_and_land(runs: DataFrame, landing_path: str, transport=None,
                   policy: RetryPolicy | None = None, max_concurrent: int = 5,
                   sleep=time.sleep, chunks_per_batch: int = 5000) -> list[str]:
    """Fetch every planned chunk of ``runs`` and land the attempts; see ``land_in_slices``."""
    return land_in_slices(chunk_plan(runs, keep=["api_url"]), landing_path, transport, policy,
                          max_concurrent, sleep, chunks_per_batch)


def resume(runs: DataFrame, landed: DataFrame, landing_path: str, transport=None,
           policy: RetryPolicy | None = None, max_concurrent: int = 5,
           sleep=time.sleep, chunks_per_batch: int = 5000) -> list[str]:
    """Fetch only planned chunks without a succeeded response; land them as new batches.

    Earlier landed batches are left exactly as they are.
    """
    todo = chunks_to_resume(runs, landed).join(
        runs.select("run_id", "api_url"), "run_id")
    return land_in_slices(todo, landing_path, transport, policy, max_concurrent, sleep,
                          chunks_per_batch)


def read_landed(spark, landing_path: str) -> DataFrame:
    """All landed batches of a landing folder, in the api_responses layout.

    Each fetch or resume lands its own batch folder; a batch whose write did not commit
    holds only Spark's hidden temporary files, which readers skip.
    """
    return spark.read.schema(API_RESPONSES).parquet(f"{landing_path.rstrip('/')}/batch=*")


__all__ = ["UrllibTransport", "RetryPolicy", "fetch_chunks", "fetch_and_land", "resume",
           "read_landed"]
