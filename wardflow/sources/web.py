"""HTTP sink that posts rows to a web service from the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf

# Sends a request body with an idempotency key and returns the HTTP status, or raises if there is no response.
Transport = Callable[[str, bytes], int]

REQUESTS_PER_TASK = 8


@dataclass(frozen=True)
class JsonEndpoint:
    """A transport that posts JSON to a URL."""

    url: str
    timeout_seconds: float = 10

    def __call__(self, key: str, body: bytes) -> int:
        headers = {"Content-Type": "application/json", "Idempotency-Key": key}
        request = urllib.request.Request(
            self.url, data=body, headers=headers, method="POST"
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status
        except urllib.error.HTTPError as http_error:
            http_error.close()
            return http_error.code


def post_rows(
    df: DataFrame,
    key: str,
    body: str,
    transport: Transport,
    tasks: int,
    attempts: int,
    pause_seconds: float,
) -> DataFrame:
    """Post each row's `body` column and add `nr_status`, `qt_tentativas` and `ds_erro` (null on success).

    Concurrency is capped at `tasks * REQUESTS_PER_TASK` requests, regardless of cluster size. Transient failures
    (no response, 429, 5xx) are retried with exponential backoff. Spark task retries can send a request twice, so the
    `key` column is sent as an idempotency key. Materialize the result, as every action on it resends the requests.
    """

    def post_with_retry(
        idempotency_key: str, payload: str
    ) -> tuple[int | None, int, str | None]:
        for attempt in range(1, attempts + 1):
            try:
                status = transport(idempotency_key, payload.encode())
                error = None if 200 <= status < 300 else f"HTTP {status}"
            except Exception as exc:
                status, error = None, f"{type(exc).__name__}: {exc}"
            if attempt == attempts or not (
                status is None or status == 429 or status >= 500
            ):
                break
            time.sleep(pause_seconds * 2 ** (attempt - 1))
        return status, attempt, error

    @pandas_udf("nr_status int, qt_tentativas int, ds_erro string")
    def post_batches(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            for keys, bodies in batches:
                yield pd.DataFrame(
                    pool.map(post_with_retry, keys, bodies),
                    columns=["nr_status", "qt_tentativas", "ds_erro"],
                )

    result_col = post_batches.asNondeterministic()(col(key).cast("string"), body)
    return (
        df.repartition(tasks, key)
        .withColumn("_outcome", result_col)
        .select(*df.columns, "_outcome.*")
    )
