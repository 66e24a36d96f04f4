"""Send rate-limited search and page requests from the executors.

Responses are materialized to shared storage before they are read. Later actions therefore repeat no
requests, and losing an executor repeats only the requests of its running tasks.

Each host's requests are hash-partitioned into lanes, one per connection in its ``Budget``. A single
task owns and throttles each lane, so the rate limit holds across the cluster without coordination.
Keep Spark's speculative execution disabled, as it would run a lane twice.
"""

import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pairprep import storage
from pairprep.functions.urls import SearchEndpoint, search_url, url_host
from pairprep.operators.pages import Fetch, decode_responses
from pairprep.operators.search import Search
from pairprep.session import task_count
from pairprep.workers import ship_package

_LANE_KEY = ["request_host", "lane"]
_REQUESTS_PER_BATCH = 256
_RESPONSE = pa.schema(
    {
        "http_status": pa.int32(),
        "content": pa.binary(),
        "charset": pa.string(),
        "error": pa.string(),
    }
)


class Response(NamedTuple):
    """An HTTP status, the raw body, and the charset from the Content-Type header, if any."""

    http_status: int
    content: bytes
    charset: str | None = None


# A transport takes a URL and returns a response or raises. To render JavaScript, pass one that
# drives a browser.
Transport = Callable[[str], Response]


@dataclass(frozen=True)
class Budget:
    """Cluster-wide request limits per host; ``hosts`` maps lowercase hostnames to overrides.

    At most ``connections`` requests are in flight at once, and in any ``t`` seconds at most
    ``connections + t * per_second`` start. Excess requests are delayed, never dropped.
    """

    connections: int = 4
    per_second: float = 10
    hosts: Mapping[str, "Budget"] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.connections < 1 or not self.per_second > 0:
            raise ValueError(
                "A budget needs at least one connection, and a rate above zero"
            )

    def pause(self, host: str) -> float:
        """Return the minimum interval, in seconds, between request starts within a lane."""
        host_budget = self.hosts.get(host, self)
        return host_budget.connections / host_budget.per_second


@dataclass(frozen=True)
class HttpTransport:
    """Plain HTTP GET. Set ``max_bytes`` to abort a download before it exhausts worker memory.

    If ``key_variable`` is set, the executor's environment variable of that name is sent as the
    ``key`` query parameter, so the secret is never serialized with the job.
    """

    timeout_seconds: float = 20
    max_bytes: int | None = None
    key_variable: str | None = None

    def __call__(self, url: str) -> Response:
        if urllib.parse.urlsplit(url).scheme not in ("http", "https"):
            raise ValueError("only http and https links are fetched")
        url = urllib.parse.quote(url, safe="%/:?#[]@!$&'()*+,;=")
        if self.key_variable:
            url += "&" + urllib.parse.urlencode({"key": os.environ[self.key_variable]})
        try:
            response = urllib.request.urlopen(url, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            content = response.read(
                None if self.max_bytes is None else self.max_bytes + 1
            )
        if self.max_bytes is not None and len(content) > self.max_bytes:
            raise ValueError(f"the response has more than {self.max_bytes} bytes")
        return Response(
            response.status, content, response.headers.get_content_charset()
        )


def _request(transport: Transport, url: str) -> dict:
    try:
        return Response(*transport(url))._asdict()
    except Exception as error:
        return {"error": f"{type(error).__name__}: {error}"}


def partition_by_lane(requests: DataFrame, budget: Budget) -> DataFrame:
    """Derive ``request_host`` and ``lane`` from ``request_url``, and repartition by them.

    Lanes are interleaved within a partition, so that others can send while one is throttled.
    """
    url_without_userinfo = F.regexp_replace("request_url", "://[^/?#]*@", "://")
    host = F.rtrim(F.nvl(url_host(url_without_userinfo), F.lit("")), F.lit("."))
    host_overrides = F.map_from_arrays(
        F.lit(list(budget.hosts)).cast("array<string>"),
        F.lit([override.connections for override in budget.hosts.values()]).cast(
            "array<int>"
        ),
    )
    num_lanes = F.nvl(
        F.try_element_at(host_overrides, "request_host"), F.lit(budget.connections)
    )
    lane_position = F.row_number().over(
        Window.partitionBy(_LANE_KEY).orderBy("request_url")
    )
    return (
        requests.withColumn("request_host", host)
        .withColumn("lane", F.pmod(F.xxhash64("request_url"), num_lanes))
        .repartition(task_count(requests.sparkSession), *_LANE_KEY)
        .withColumn("turn", lane_position)
        .sortWithinPartitions("turn", F.xxhash64(*_LANE_KEY))
        .drop("turn")
    )


def _fetch_batches(
    batches: Iterator[pa.RecordBatch],
    transport: Transport,
    threads: int,
    budget: Budget,
) -> Iterator[pa.RecordBatch]:
    def fetch_lane(lane: tuple[str, int], indices: list[int]) -> float:
        ready_at = paused_until.get(lane, 0)
        for index in indices:
            time.sleep(max(ready_at - time.monotonic(), 0))
            ready_at = time.monotonic() + budget.pause(lane[0])
            responses[index] = _request(transport, urls[index])
        return ready_at

    paused_until: dict[tuple[str, int], float] = {}
    # Responses are far larger than their URLs, so return them in small batches.
    parts = (
        part
        for batch in batches
        for part in pa.table(batch).to_batches(_REQUESTS_PER_BATCH)
    )
    with ThreadPoolExecutor(threads) as pool:
        for part in parts:
            urls, responses = part["request_url"].to_pylist(), [None] * len(part)
            lanes = defaultdict(list)
            for index, lane in enumerate(
                zip(*(part[name].to_pylist() for name in _LANE_KEY))
            ):
                lanes[lane].append(index)
            paused = paused_until | dict(
                zip(lanes, pool.map(fetch_lane, lanes, lanes.values()))
            )
            paused_until = {
                lane: end for lane, end in paused.items() if end > time.monotonic()
            }
            fetched = pa.RecordBatch.from_pylist(responses, _RESPONSE)
            yield pa.record_batch(
                part.columns + fetched.columns, part.schema.names + _RESPONSE.names
            )


def _request_all(
    df: DataFrame, url: Column, transport: Transport, threads: int, budget: Budget
) -> DataFrame:
    """Fetch each URL and add the ``Response`` fields. Failures go in ``error``, without retries."""
    ship_package(df.sparkSession)
    requests = partition_by_lane(df.withColumn("request_url", url), budget)
    schema = f"{requests.schema.toDDL()}, {from_arrow_schema(_RESPONSE).toDDL()}"
    fetch_partition = partial(
        _fetch_batches, transport=transport, threads=threads, budget=budget
    )
    responses = requests.mapInArrow(fetch_partition, schema).drop(
        "request_url", *_LANE_KEY
    )
    return storage.materialize(responses, "responses")


def live_search(
    transport: Transport,
    endpoint: SearchEndpoint,
    threads: int = 4,
    budget: Budget = Budget(),
) -> Search:
    """Send one request per distinct keyword, within ``budget``, with ``threads`` per task."""

    def search(keywords: DataFrame) -> DataFrame:
        url = search_url(F.col("keyword"), endpoint)
        replies = decode_responses(
            _request_all(keywords, url, transport, threads, budget)
        )
        replies = replies.withColumnRenamed("html", "body")
        return replies.withColumn(
            "reply_id", F.when(F.isnull("error"), F.xxhash64("keyword"))
        )

    return search


def live_fetch(
    transport: Transport, threads: int = 8, budget: Budget = Budget()
) -> Fetch:
    """Send one request per distinct link, within ``budget``, with ``threads`` per task."""

    def fetch(links: DataFrame) -> DataFrame:
        pages = decode_responses(
            _request_all(links, F.col("url"), transport, threads, budget)
        )
        return pages.select(
            *links.columns, F.xxhash64("url").alias("fetch_id"), "html", "error"
        )

    return fetch
