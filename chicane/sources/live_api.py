"""Fetch data from the live timing API on the executors."""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from functools import cached_property, partial
from http.client import HTTPException
from itertools import count
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane.functions.conditions import Condition, all_of
from chicane.functions.json_text import decode_objects
from chicane.functions.times import shift_time, time_grid
from chicane.functions.values import parse_as
from chicane.operators.keyed import anti_join, semi_join, union_all
from chicane.scratch import materialize
from chicane.sources.api import (
    API_FIELDS,
    CHUNK_DURATION,
    ENDPOINTS,
    RATE_LIMITED,
    REQUEST,
    SERVER_ERRORS,
    RetryPolicy,
    build_requests,
    resolve_attempts,
)
from chicane.sources.store import Store
from chicane.tables import ATTEMPTS, CAR_KEY, DRIVER_SESSION

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ATTEMPT_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "retry_after": pa.int32(),
        "body": pa.string(),
    }
)
_ATTEMPT_DDL = "fetched_at timestamp, status int, retry_after int, body string"
_JOB_NAME = "live_api"
# An attempt ID is its wave's start time in milliseconds, followed by this many bits for a sequence number.
_WAVE_BITS = 21


class HttpResponse(NamedTuple):
    """The response to a GET request. ``status`` is None if the connection failed."""

    status: int | None
    retry_after: int | None = None
    body: str | None = None


def parse_retry_after(header: str | None) -> int | None:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds, or None if invalid."""
    text = (header or "").strip()
    if text.isdecimal() and len(text) < 10:
        return int(text)
    try:
        return max(ceil(parsedate_to_datetime(text).timestamp() - time.time()), 0)
    except ValueError:
        return None


def http_get(url: str, timeout: float = 30.0) -> HttpResponse:
    """GET a URL. Failures are returned, not raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return HttpResponse(
                response.status, body=response.read().decode("utf-8", errors="replace")
            )
    except urllib.error.HTTPError as error:
        return HttpResponse(
            error.code, parse_retry_after(error.headers.get("Retry-After"))
        )
    except (OSError, HTTPException):
        return HttpResponse(None)


def _fetch_with_retries(
    batches: Iterator[pa.RecordBatch],
    base_url: str,
    get: Callable[[str], HttpResponse],
    sleep: Callable[[float], None],
    attempts: int,
    backoff_seconds: int,
) -> Iterator[pa.RecordBatch]:
    """Send a partition's requests sequentially with retries, yielding each attempt as soon as it completes."""
    for batch in batches:
        for index, url in enumerate(batch["url"].to_pylist()):
            request = batch.slice(index, 1)
            for attempt in range(1, attempts + 1):
                status, retry_after, body = get(f"{base_url.rstrip('/')}/{url}")
                values = zip(
                    (datetime.now(UTC), status, retry_after, body),
                    _ATTEMPT_SCHEMA.types,
                )
                yield pa.record_batch(
                    [
                        *request.columns,
                        *(
                            pa.array([value], arrow_type)
                            for value, arrow_type in values
                        ),
                    ],
                    names=[*request.schema.names, *_ATTEMPT_SCHEMA.names],
                )
                if attempt == attempts or not (
                    status in (None, RATE_LIMITED) or status in SERVER_ERRORS
                ):
                    break
                use_retry_after = status == RATE_LIMITED and retry_after is not None
                sleep(
                    max(retry_after, 0)
                    if use_retry_after
                    else attempt * backoff_seconds
                )


@dataclass(frozen=True)
class LiveApi:
    """HTTP API client with at most ``connections`` concurrent requests across the cluster.

    Requests are batched into waves of about ``requests_per_task`` per connection, and each wave is written to
    ``store`` before it is read. A failed task repeats only its own requests. Until ``finish`` ends the run, a
    persisted request is never sent again, even by a new process. Without a store, waves are written to the
    shared scratch folder and reused only by this instance.
    """

    spark: SparkSession
    base_url: str
    connections: int = 4
    store: Store | None = None
    requests_per_task: int = 1000
    policy: RetryPolicy = RetryPolicy()
    get: Callable[[str], HttpResponse] = http_get
    sleep: Callable[[float], None] = time.sleep

    def record(self, requests: DataFrame) -> DataFrame:
        """Send the requests and return every attempt, in the format that ``RecordedApi`` replays."""
        unique_requests = materialize(
            requests.select(*REQUEST, "url").distinct(), "requests"
        )
        pending_requests = materialize(
            anti_join(unique_requests, self._landed(), ["url"]), "owed"
        )
        num_waves = ceil(
            pending_requests.count() / (self.connections * self.requests_per_task)
        )
        for wave_index in range(num_waves):
            self._land(
                pending_requests.filter(
                    F.pmod(F.xxhash64("url"), F.lit(num_waves)) == wave_index
                )
            )
        return semi_join(self._landed(), unique_requests, ["url"])

    def fetch(self, requests: DataFrame, endpoints: Sequence[str]) -> DataFrame:
        return resolve_attempts(self.record(requests), self.policy)

    def fetch_all(
        self, endpoints: Sequence[str], conditions: Sequence[Condition] = ()
    ) -> DataFrame:
        """Fetch each endpoint in small requests, pushing the conditions down to the server in every URL.

        Meetings are paginated. Sessions are discovered from meetings, and drivers and time chunks from sessions.
        """
        return union_all(self._scan(endpoint, conditions) for endpoint in endpoints)

    def finish(self) -> None:
        self._landing.note_progress(
            _JOB_NAME,
            {ATTEMPTS.name: max(self._landing.revisions(ATTEMPTS), default=0)},
        )

    @cached_property
    def _landing(self) -> Store:
        return self.store or Store.working(self.spark)

    def _landed(self) -> DataFrame:
        return self._landing.written_after(
            ATTEMPTS, self._landing.progress(_JOB_NAME).get(ATTEMPTS.name, 0)
        )

    def _land(self, requests: DataFrame) -> None:
        fetch_partition = partial(
            _fetch_with_retries,
            base_url=self.base_url,
            get=self.get,
            sleep=self.sleep,
            **asdict(self.policy),
        )
        attempts = requests.repartition(self.connections, "url").mapInArrow(
            fetch_partition, f"{requests.schema.toDDL()}, {_ATTEMPT_DDL}"
        )
        # The low 33 bits of monotonically_increasing_id() are the row number within the partition.
        sequence_number = (
            F.monotonically_increasing_id() % 2**33 * self.connections
            + F.spark_partition_id()
        )
        first_id = time.time_ns() // 1_000_000 << _WAVE_BITS
        self._landing.append(
            ATTEMPTS, attempts.withColumn("response_id", first_id + sequence_number)
        )

    def _scan(self, endpoint: str, conditions: Sequence[Condition]) -> DataFrame:
        if endpoint == "meetings":
            return self._walk_pages(endpoint, conditions)
        if endpoint == "sessions":
            params_df = self._listed("meetings", ["meeting_key"], conditions)
        elif endpoint in ("intervals", "car_data", "location"):
            params_df = self._listed("drivers", DRIVER_SESSION, conditions)
        else:
            params_df = self._listed("sessions", ["session_key"], conditions)
        if endpoint in ("car_data", "location"):
            session_ranges = self._listed(
                "sessions", ["session_key", "date_start", "date_end"], conditions
            )
            chunk_starts = time_grid("date_start", "date_end", CHUNK_DURATION)
            chunks = session_ranges.select(
                "session_key", F.explode(chunk_starts).alias("date_from")
            )
            params_df = params_df.join(chunks, "session_key").withColumn(
                "date_to", shift_time("date_from", CHUNK_DURATION)
            )
        return self._ask(endpoint, params_df, conditions)

    def _ask(
        self, endpoint: str, params_df: DataFrame, conditions: Sequence[Condition]
    ) -> DataFrame:
        query_filters = (
            replace(cond, name=API_FIELDS.get(cond.name, cond.name)).as_query()
            for cond in conditions
        )
        url = F.concat_ws("&", "url", *map(F.lit, query_filters))
        return self.fetch(
            build_requests(params_df, F.lit(endpoint), params_df.columns).withColumn(
                "url", url
            ),
            [endpoint],
        )

    def _walk_pages(self, endpoint: str, conditions: Sequence[Condition]) -> DataFrame:
        """Fetch pages in batches until a batch returns nothing new. A single failed page does not stop pagination."""
        pages_per_batch = max(self.connections, 2)
        distinct_count = 0
        for last_page in count(pages_per_batch, pages_per_batch):
            responses = self._ask(
                endpoint,
                self.spark.range(1, last_page + 1).toDF("page_number"),
                conditions,
            )
            distinct_count, previous_count = (
                responses.filter(F.col("outcome") == "loaded")
                .select(F.md5("body"))
                .distinct()
                .count(),
                distinct_count,
            )
            if distinct_count == previous_count:
                return responses

    def _listed(
        self, endpoint: str, columns: Sequence[str], conditions: Sequence[Condition]
    ) -> DataFrame:
        """Return the distinct values of an endpoint's ``columns``, filtered by the conditions on its keys."""
        types = ENDPOINTS[endpoint].types
        key_conditions = [
            cond for cond in conditions if cond.name in CAR_KEY and cond.name in types
        ]
        loaded = self._scan(endpoint, key_conditions).filter(
            F.col("outcome") == "loaded"
        )
        raw_df = loaded.select(
            F.explode(decode_objects("body", "map<string, string>")).alias("sent")
        )
        typed_df = raw_df.select(
            *(
                parse_as(F.col("sent")[name], types[name]).alias(name)
                for name in columns
            )
        )
        return (
            typed_df.filter(
                all_of(cond for cond in key_conditions if cond.name in columns)
            )
            .dropna()
            .distinct()
        )
