"""The source API as a Spark data source, readable as a table and as a stream.

Every producer has a line of requests, numbered from 0. A stream's offset is the next place in each
line, so a restarted query asks for nothing that it has landed. Tasks fetch ranges of places, several
producers at the same time.
"""

import sys
import time
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from tidewater.sources.http import Fetcher

# Executors receive this module's classes with the task, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "producer string, place long, request_id long, status int, body string, error string"


@dataclass
class Places(InputPartition):
    """Requests ``first`` to ``last`` - 1 of one producer."""

    producer: str
    first: int
    last: int


def split_places(start: dict, end: dict, per_task: int) -> list[Places]:
    """The requests from one offset to the next, in ranges of at most ``per_task``."""
    return [Places(producer, first, min(first + per_task, last))
            for producer, last in sorted(end.items()) for first in range(start.get(producer, 0), last, per_task)]


def fetch_places(client, places: Places):
    for place in range(places.first, places.last):
        yield (places.producer, place, *client.fetch(places.producer, place))


class TableReader(DataSourceReader):
    """All requests that can be made by now."""

    def __init__(self, client, per_task: int):
        self.client, self.per_task = client, per_task

    def partitions(self) -> list[Places]:
        return split_places({}, self.client.ends(), self.per_task)

    def read(self, partition: Places):
        return fetch_places(self.client, partition)


class StreamReader(DataSourceStreamReader):
    """The requests that have become due since the last offset."""

    def __init__(self, client, per_task: int):
        self.client, self.per_task = client, per_task

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.client.ends()

    def partitions(self, start: dict, end: dict) -> list[Places]:
        return split_places(start, end, self.per_task)

    def read(self, partition: Places):
        return fetch_places(self.client, partition)


def response_source(client, name: str = "profile_api", per_task: int = 100) -> type[DataSource]:
    """A data source over ``client``, to be registered with ``spark.dataSource.register``.

    ``client.ends()`` gives the number of requests that each producer can make by now, and
    ``client.fetch(producer, place)`` makes one: (request_id, status, body, error). A failed request is
    an answer with a null status. The client is sent to the tasks."""

    class ResponseSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return TableReader(client, per_task)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return StreamReader(client, per_task)

    return ResponseSource


@dataclass
class ScheduledRequests:
    """A client that asks the URL of each producer on a schedule: every ``interval`` seconds a run of at
    most ``budget`` requests, ``pause`` seconds apart, from the time ``start`` on."""

    urls: dict
    start: float
    interval: float = 300
    budget: int = 12
    pause: float = 10
    timeout: float = 10
    make_fetch: type = Fetcher

    def ends(self, now: float | None = None) -> dict:
        passed = (time.time() if now is None else now) - self.start
        runs, within = divmod(passed, self.interval)
        due = int(runs) * self.budget + min(self.budget, int(within // self.pause) + 1) if passed >= 0 else 0
        return dict.fromkeys(self.urls, due)

    def fetch(self, producer: str, place: int) -> tuple:
        try:
            status, body = self.make_fetch(self.timeout)(self.urls[producer])
            return place, status, body, None
        except Exception as error:  # a failed request is a row, never a failed task
            return place, None, None, f"{type(error).__name__}: {error}"
