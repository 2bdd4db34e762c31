"""``spark.read.format("person_api")``: one fetch run of the person API as a Data Source.

Options: ``url``, ``total_quantity``, ``chunk_size`` (required); ``run_id`` (default 0),
``retries`` (3), ``backoff_factor`` (0.3), ``timeout`` (30 s), ``max_partitions`` (5,
which also caps concurrent requests) and ``transport`` (``module:Class`` of an object
with ``get(url, params, timeout)``, default plain HTTP).  Chunks are spread over at most
``max_partitions`` input partitions, each fetching its chunks on an executor; every
attempt is one row in the api_responses layout.  Land the result before using it: the
API is not replayable.
"""

from __future__ import annotations

import importlib
import math

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from rosterkit.schema import API_RESPONSES
from rosterkit.sources.http_fetch import RetryPolicy, UrllibTransport, fetch_attempts


class ChunkRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


def _transport(spec: str | None):
    if not spec:
        return UrllibTransport()
    module, _, cls = spec.partition(":")
    return getattr(importlib.import_module(module), cls)()


class PersonApiReader(DataSourceReader):
    def __init__(self, options):
        self.url = options["url"]
        self.total = int(options["total_quantity"])
        self.chunk = int(options["chunk_size"])
        self.run_id = int(options.get("run_id", 0))
        self.policy = RetryPolicy(retries=int(options.get("retries", 3)),
                                  backoff_factor=float(options.get("backoff_factor", 0.3)),
                                  timeout=float(options.get("timeout", 30)))
        self.max_partitions = int(options.get("max_partitions", 5))
        self.transport_spec = options.get("transport")

    def partitions(self):
        chunks = math.ceil(self.total / self.chunk) if self.total > 0 and self.chunk > 0 else 0
        if chunks == 0:
            return [ChunkRange(0, -1)]
        per = math.ceil(chunks / min(self.max_partitions, chunks))
        return [ChunkRange(i, min(chunks, i + per) - 1) for i in range(0, chunks, per)]

    def read(self, partition: ChunkRange):
        transport = _transport(self.transport_spec)
        for chunk_no in range(partition.first, partition.last + 1):
            quantity = min(self.chunk, self.total - chunk_no * self.chunk)
            for row in fetch_attempts(transport, self.policy, self.url, self.run_id, chunk_no,
                                      quantity):
                yield tuple(row[f.name] for f in API_RESPONSES.fields)


class PersonApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "person_api"

    def schema(self):
        return API_RESPONSES

    def reader(self, schema):
        return PersonApiReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("person_api")`` available in this session."""
    spark.dataSource.register(PersonApiDataSource)
