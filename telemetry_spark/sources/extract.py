"""Parallel extraction of payloads from the remote monitoring services.

Requests (one per application, metric pattern and window) are spread over
the cluster and executed inside tasks with Arrow-batched ``mapInPandas``.
The caller supplies ``fetch(request, cursor) -> (body, next_cursor)``; it
is retried on failure, and scroll cursors are followed page by page.  Each
page becomes one captured payload row with a status, so failed requests are
kept (and can be fetched again) rather than lost.  ``partitions`` bounds
the number of concurrent requests, which protects the remote service.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

Fetch = Callable[[dict, "str | None"], "tuple[str | None, str | None]"]

RESULT_FIELDS = ("page_no int, status string, attempts int, body string, error string, fetched_at timestamp")


def extract_partitioned(requests: DataFrame, fetch: Fetch, partitions: int = 50, attempts: int = 3,
                        backoff_s: float = 0.5) -> DataFrame:
    """Run every request through ``fetch`` to the end of its scroll; one output row per fetched page."""
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in requests.schema.fields] + [RESULT_FIELDS])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            columns = [*pdf.columns, "page_no", "status", "attempts", "body", "error", "fetched_at"]
            for req in pdf.to_dict("records"):
                cursor, page = None, 0
                while True:
                    body, nxt, err, tries = None, None, None, 0
                    for tries in range(1, attempts + 1):
                        try:
                            body, nxt = fetch(req, cursor)
                            err = None
                            break
                        except Exception as exc:
                            err = f"{type(exc).__name__}: {exc}"
                            time.sleep(backoff_s * tries)
                    row = {**req, "page_no": page, "status": "ok" if err is None else "failed",
                           "attempts": tries, "body": body, "error": err, "fetched_at": pd.Timestamp.now(tz="UTC")}
                    yield pd.DataFrame([row], columns=columns)
                    if err is not None or not nxt:
                        break
                    cursor, page = nxt, page + 1

    return requests.repartition(partitions).mapInPandas(run, schema)
