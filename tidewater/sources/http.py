"""Fetching API responses on the executors.

Each task fetches the requests of its partition, reusing one connection per host, and
returns one row per request with its status, body, error and elapsed time. A failed
request becomes a row with NULL status and the error text, never a failed task, so a
retried task only repeats its own requests. Concurrency is the number of partitions.

The source returns different records on every call, so land the fetched rows before
using them twice (see ``plans.fetch``).
"""

import http.client
import ssl
import sys
import time
import urllib.parse

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Functions of this module run on executors (mapInPandas). They are pickled by value,
# so executors need pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_COLUMNS = "request_id long, url string, status int, body string, error string, elapsed_ms int"


class Fetcher:
    """GET with a timeout over kept-alive connections, one per (scheme, host, port)."""

    def __init__(self, timeout: float = 10.0):
        self.timeout = timeout
        self._conns = {}
        self._tls = None

    def _conn(self, parts):
        key = (parts.scheme, parts.hostname, parts.port)
        conn = self._conns.get(key)
        if conn is None:
            if parts.scheme == "https":
                conn = http.client.HTTPSConnection(parts.hostname, parts.port, timeout=self.timeout,
                                                   context=self._tls_context())
            else:
                conn = http.client.HTTPConnection(parts.hostname, parts.port, timeout=self.timeout)
            self._conns[key] = conn
        return key, conn

    def _tls_context(self):
        """One for all connections: reading the trusted certificates takes longer than many requests."""
        if self._tls is None:
            self._tls = ssl.create_default_context()
            self._tls.set_alpn_protocols(["http/1.1"])
            self._tls.post_handshake_auth = True
        return self._tls

    def __call__(self, url: str):
        parts = urllib.parse.urlsplit(url)
        target = parts.path or "/"
        if parts.query:
            target += "?" + parts.query
        key, conn = self._conn(parts)
        try:
            conn.request("GET", target, headers={"Accept": "application/json"})
            resp = conn.getresponse()
            return resp.status, resp.read().decode("utf-8", "replace")
        except Exception:
            conn.close()
            self._conns.pop(key, None)
            raise

    def close(self):
        for conn in self._conns.values():
            conn.close()


def fetch_batches(make_fetch, timeout: float):
    """mapInPandas function: fetches every (request_id, url) of a partition."""
    def run(batches):
        fetch = make_fetch(timeout) if make_fetch else Fetcher(timeout)
        try:
            for batch in batches:
                out = []
                for rid, url in zip(batch["request_id"], batch["url"]):
                    start = time.monotonic()
                    try:
                        status, body = fetch(url)
                        out.append((rid, url, int(status), body, None, int((time.monotonic() - start) * 1000)))
                    except Exception as exc:
                        out.append((rid, url, None, None, f"{type(exc).__name__}: {exc}", None))
                yield pd.DataFrame(out, columns=["request_id", "url", "status", "body", "error", "elapsed_ms"]) \
                    .astype({"status": "Int32", "elapsed_ms": "Int32"})
        finally:
            close = getattr(fetch, "close", None)
            if close:
                close()
    return run


def fetch_responses(requests: DataFrame, make_fetch=None, timeout: float = 10.0,
                    partitions: int | None = None) -> DataFrame:
    """One response row per request row (``request_id``, ``url``).

    ``make_fetch(timeout)`` returns a callable ``url -> (status, body)``; the default
    makes a ``Fetcher``. ``partitions`` is the number of concurrent connections against
    the API (default: the session's cores); set it to what the API's rate limit allows.
    Requests are spread round robin so no task waits on a long run of slow requests.
    """
    concurrency = partitions or requests.sparkSession.sparkContext.defaultParallelism
    src = requests.select("request_id", "url").repartition(concurrency)
    return src.mapInPandas(fetch_batches(make_fetch, timeout), RESPONSE_COLUMNS)
