"""Transports that send API requests over HTTP or replay recorded responses."""

import math
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.json_text import is_json_object
from hazeline.operators.dedup import first_per_key, precedence_order
from hazeline.operators.requests import REQUEST_KEY, query_string

# A request is sent once and then retried up to three times.
MAX_ATTEMPTS = 4


def is_valid_response() -> Column:
    """Check that a response has status 200 and exactly one well-formed JSON object as its body."""
    return F.col("http_status").eqNullSafe(200) & is_json_object(F.col("body"))


class Transport(Protocol):
    """Sends a batch of requests, making one attempt per request.

    Transports whose requests are costly to repeat define ``wave_requests``, a target batch size.
    """

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Return a row per request with ``response_id``, ``fetched_at``, ``http_status``, ``body``.

        A transport that has already applied ``is_valid_response`` returns the result as ``good``.
        """


@dataclass(frozen=True)
class RecordedTransport:
    """Replays a table of recorded HTTP exchanges, for test runs and for rebuilding a raw layer."""

    exchanges: DataFrame

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Join each request to its first recorded response for the attempt, preferring valid ones.

        Responses are deduplicated before the join.
        """
        responses = self.exchanges.where(F.col("attempt") == attempt).drop("attempt")
        order = precedence_order(["good"], ["response_id"])
        deduplicated = first_per_key(
            responses.withColumn("good", is_valid_response()), REQUEST_KEY, order
        )
        return requests.join(deduplicated, list(REQUEST_KEY), "left").fillna(
            {"good": False}
        )


@dataclass(frozen=True)
class HttpTransport:
    """Calls the API from the executors, limited by ``connections`` and ``requests_per_second``.

    The API key is added to the URL only inside the task, and is redacted from response bodies.
    Errors are returned as a status and never raised, since their messages may contain the URL.
    """

    endpoint: str
    api_key: str = field(repr=False)
    key_parameter: str = "appid"
    connections: int = 8
    requests_per_second: float = math.inf
    timeout_seconds: float = 30.0
    opener: Callable = urlopen
    wave_requests: int = 20_000

    def send(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Send every request. Timeouts and connection errors produce a null status."""
        endpoint = self.endpoint
        opener = self.opener
        timeout = self.timeout_seconds
        encoded_key = quote(self.api_key, safe="")
        auth_param = f"{self.key_parameter}={encoded_key}"
        secrets = {self.api_key, encoded_key} - {""}
        interval_seconds = self.connections / self.requests_per_second

        def send_request(query: str) -> tuple[int | None, str | None]:
            try:
                with opener(
                    f"{endpoint}?{query}&{auth_param}", timeout=timeout
                ) as response:
                    status, body = response.status, response.read().decode("utf-8-sig")
            except HTTPError as error:
                return error.code, None
            except (OSError, HTTPException, ValueError):
                return None, None
            for secret in secrets:
                body = body.replace(secret, "***")
            return status, body

        @F.pandas_udf("http_status INT, body STRING, fetched_at TIMESTAMP_NTZ")
        def fetch(queries: pd.Series) -> pd.DataFrame:
            rows = []
            for query in queries:
                next_request_at = time.monotonic() + interval_seconds
                rows.append(
                    (
                        *send_request(query),
                        datetime.now(timezone.utc).replace(tzinfo=None),
                    )
                )
                time.sleep(max(next_request_at - time.monotonic(), 0))
            return pd.DataFrame(rows, columns=["http_status", "body", "fetched_at"])

        repartitioned = requests.repartition(self.connections, *REQUEST_KEY)
        responses = repartitioned.withColumn(
            "_answer", fetch.asNondeterministic()(query_string())
        )
        response_id = F.xxhash64(*REQUEST_KEY, F.lit(attempt), "_answer.fetched_at")
        return responses.select(
            *requests.columns, response_id.alias("response_id"), "_answer.*"
        )
