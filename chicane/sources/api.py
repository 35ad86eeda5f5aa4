"""DataFrame interface to the timing API, returning one final response per request.

A *request* is an endpoint with parameters. It takes one or more *attempts*, the last of which is its final
*response*. The objects in a successful response are its *records*.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chicane import tables
from chicane.functions import ColumnOrName, to_column
from chicane.functions.conditions import Condition
from chicane.functions.json_text import decode_objects
from chicane.functions.times import format_timestamp_ntz, to_utc_ntz
from chicane.operators.keyed import repartition_by_size, semi_join
from chicane.sources.exports import Exports

# Maps each API endpoint to the table it serves.
ENDPOINTS = {
    "meetings": tables.MEETINGS,
    "sessions": tables.SESSIONS,
    "drivers": tables.DRIVERS,
    "laps": tables.LAPS,
    "stints": tables.STINTS,
    "pit": tables.PIT,
    "position": tables.POSITIONS,
    "intervals": tables.INTERVALS,
    "car_data": tables.CAR_DATA,
    "location": tables.LOCATION,
    "race_control": tables.RACE_CONTROL,
    "team_radio": tables.TEAM_RADIO,
    "weather": tables.WEATHER,
}
# Maps column names to API field names where they differ.
API_FIELDS = {"gap_ahead": "interval"}

PARAMETERS = ("page_number", "meeting_key", "session_key", "driver_number", "date_from")
REQUEST = ("endpoint", *PARAMETERS)
# Time range covered by one request for a high-frequency time series.
CHUNK_DURATION = timedelta(minutes=10)
OUTCOMES = ("loaded", "empty", "malformed", "refused", "exhausted")
OK = 200
RATE_LIMITED = 429
SERVER_ERRORS = range(500, 600)
# A task that ingests responses sorts all their records, which are several times larger than the raw JSON.
BODY_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy for connection errors, rate limits and server errors, allowing ``attempts`` attempts in total.

    The delay after attempt *n* is *n* times ``backoff_seconds``, unless a rate-limited response sets Retry-After.
    """

    attempts: int = 5
    backoff_seconds: int = 2


class Api(Protocol):
    """A source of API responses with the ``tables.ANSWERS`` schema."""

    def fetch(self, requests: DataFrame, endpoints: Sequence[str]) -> DataFrame:
        """Return one response per distinct request. ``endpoints`` lists the endpoints used in ``requests``."""

    def fetch_all(
        self, endpoints: Sequence[str], conditions: Sequence[Condition] = ()
    ) -> DataFrame:
        """Return responses containing all records from ``endpoints`` that match ``conditions``, and possibly others."""

    def finish(self) -> None:
        """End the run. Until then, a source may serve repeated requests from stored responses."""


def _encode_url_timestamp(timestamp: ColumnOrName) -> Column:
    return F.url_encode(
        F.concat(
            F.translate(format_timestamp_ntz(to_utc_ntz(timestamp)), " ", "T"),
            F.lit("+00:00"),
        )
    )


def request_url(endpoint: ColumnOrName, parameters: Sequence[str]) -> Column:
    """Build the relative URL for ``endpoint``, with a query string from the ``parameters`` columns.

    ``date_from`` and ``date_to`` bound the record date. Null parameters are omitted.
    """
    date_filters = {"date_from": "date>=", "date_to": "date<"}
    query_params = (
        (
            F.concat(F.lit(date_filters[name]), _encode_url_timestamp(name))
            if name in date_filters
            else F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        )
        for name in parameters
    )
    return F.concat(endpoint, F.lit("?"), F.concat_ws("&", *query_params))


def build_requests(
    df: DataFrame, endpoint: ColumnOrName, parameters: Sequence[str]
) -> DataFrame:
    """Build distinct requests and their URLs from the ``parameters`` columns of ``df``. Other parameters are null."""
    types = tables.API_RESPONSES.types
    return df.select(
        to_column(endpoint).alias("endpoint"),
        *(
            (F.col(name) if name in parameters else F.lit(None))
            .cast(types[name])
            .alias(name)
            for name in PARAMETERS
        ),
        request_url(endpoint, parameters).alias("url"),
    ).distinct()


def _is_retryable(status: Column) -> Column:
    return (
        status.isNull()
        | (status == RATE_LIMITED)
        | status.between(SERVER_ERRORS[0], SERVER_ERRORS[-1])
    )


def classify_responses(responses: DataFrame, record_count: Column) -> DataFrame:
    """Set ``outcome`` and ``records``. ``record_count`` is null if the body is not a JSON array of objects.

    The outcome is ``exhausted`` if the final attempt failed with a retryable error, ``refused`` for any other
    failure status, and otherwise ``malformed``, ``empty`` or ``loaded``.
    """
    outcome = (
        F.when(_is_retryable(F.col("status")), "exhausted")
        .when(F.col("status") != OK, "refused")
        .when(record_count.isNull(), "malformed")
        .when(record_count == 0, "empty")
        .otherwise("loaded")
    )
    return responses.withColumns(
        {
            "outcome": outcome,
            "records": F.coalesce(record_count, F.lit(0)).cast("bigint"),
        }
    )


def resolve_attempts(
    attempts: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Apply the retry policy to reduce recorded attempts to one final response per request.

    Attempts after the terminal one are ignored. Bodies are parsed only if the outcome is read.
    """
    status = F.col("status")
    attempt_number = F.col("attempts")
    retryable = _is_retryable(F.col("status"))
    delay = F.coalesce(
        F.when(status == RATE_LIMITED, F.col("retry_after")),
        attempt_number * policy.backoff_seconds,
    )
    request_window = Window.partitionBy(*REQUEST).orderBy("response_id")
    preceding_window = request_window.rowsBetween(Window.unboundedPreceding, -1)
    responses = (
        attempts.withColumn("attempts", F.row_number().over(request_window))
        .filter(attempt_number <= policy.attempts)
        .withColumns(
            {
                "_reached": F.count_if(~retryable).over(preceding_window) == 0,
                "_final": ~retryable
                | F.lead("response_id").over(request_window).isNull(),
                "wait_seconds": F.coalesce(
                    F.sum(delay).over(preceding_window), F.lit(0)
                ),
            }
        )
        .filter("_reached AND _final")
        .withColumn(
            "_size",
            F.array_size(
                decode_objects(F.when(status == OK, F.col("body")), "struct<>")
            ),
        )
    )
    return classify_responses(responses, F.col("_size")).select(*tables.ANSWERS.columns)


def summarize_request_outcomes(responses: DataFrame) -> DataFrame:
    """Return request counts by outcome, and total retries, wait time and records, for each endpoint."""
    return responses.groupBy("endpoint").agg(
        F.count("*").alias("requests"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ),
        F.sum(F.col("attempts") - 1).alias("retries"),
        F.sum("wait_seconds").alias("wait_seconds"),
        F.sum("records").alias("records"),
    )


@dataclass(frozen=True)
class RecordedApi:
    """Replays responses from a table of recorded attempts. Unrecorded requests get no response."""

    attempts: DataFrame
    policy: RetryPolicy = RetryPolicy()

    @classmethod
    def from_exports(
        cls,
        spark: SparkSession,
        folder: str,
        table: tables.Table = tables.API_RESPONSES,
    ) -> RecordedApi:
        return cls(Exports(spark, folder).raw(table))

    def answers(self) -> DataFrame:
        """Return the final response to every recorded request, across all endpoints."""
        return resolve_attempts(self.attempts, self.policy)

    def fetch(self, requests: DataFrame, endpoints: Sequence[str]) -> DataFrame:
        return self._settled(
            semi_join(self._of(endpoints), requests, REQUEST, PARAMETERS), endpoints
        )

    def fetch_all(
        self, endpoints: Sequence[str], conditions: Sequence[Condition] = ()
    ) -> DataFrame:
        return self._settled(self._of(endpoints), endpoints)

    def finish(self) -> None:
        """Do nothing, as there is no per-run state to clear."""

    @cached_property
    def _body_bytes(self) -> dict[str, int | None]:
        return dict(
            self._of(list(ENDPOINTS))
            .groupBy("endpoint")
            .agg(F.sum(F.octet_length("body")))
            .collect()
        )

    def _settled(self, attempts: DataFrame, endpoints: Sequence[str]) -> DataFrame:
        """Return the final responses, repartitioned for parsing based on the endpoints' total recorded body size."""
        total_bytes = sum(self._body_bytes.get(name) or 0 for name in endpoints)
        return repartition_by_size(
            resolve_attempts(attempts, self.policy),
            ["response_id"],
            total_bytes,
            BODY_BYTES_PER_TASK,
        )

    def _of(self, endpoints: Sequence[str]) -> DataFrame:
        return self.attempts.filter(F.col("endpoint").isin(*endpoints))
