import io
import json
import time
import urllib.error
import urllib.request
import uuid
from email.message import Message
from urllib.parse import parse_qs, urlsplit

import pandas as pd
import pytest
from pyspark import TaskContext
from pairprep.session import create_small_dataframe
from pairprep.sources.web import (
    Budget,
    HttpTransport,
    Response,
    live_fetch,
    live_search,
)
from tests.support.compare import collect_tuples
from tests.support.dataset import group_by
from tests.support.plain import FAILED, NOT_FOUND


def make_fake_transport(request_log_dir):
    """Return an in-process transport that writes one file per request to ``request_log_dir``."""
    request_log_dir.mkdir()
    links = {
        "a&b": ["http://good", "http://bare", None],
        "c": ["http://good", "http://down"],
    }
    pages = {
        "http://good": b"<meta charset=windows-1252><article>caf\xe9</article>",
        "http://bare": b"<p>No container</p>",
    }

    def transport(url):
        (request_log_dir / uuid.uuid4().hex).write_text(url)
        if url.startswith("https://search.example"):
            (keyword,) = parse_qs(urlsplit(url).query)["q"]
            items = [{"title": keyword, "link": link} for link in links[keyword]]
            return Response(200, json.dumps({"items": items}).encode())
        return Response(200, pages[url])

    return transport


@pytest.fixture
def keywords(tmp_path):
    keywords_dir = tmp_path / "keywords"
    keywords_dir.mkdir()
    for i, body in enumerate(['["a&b", null, "c", "c", "unknown"]', '["cut', ""]):
        (keywords_dir / f"{i}.json").write_text(body)
    return str(keywords_dir)


def test_http_transport_adds_api_key_and_returns_error_responses(monkeypatch):
    def fake_urlopen(url, timeout):
        assert (url, timeout) == ("https://a.example/%C3%A9%20?q=%26&key=made+up", 20)
        headers = Message()
        headers["Content-Type"] = "text/html; charset=latin-1"
        raise urllib.error.HTTPError(url, 429, "busy", headers, io.BytesIO(b"caf\xe9"))

    # Dummy API key for this test.
    monkeypatch.setenv("SEARCH_KEY", "made up")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    response = HttpTransport(key_variable="SEARCH_KEY")("https://a.example/é ?q=%26")
    assert response == (429, b"caf\xe9", "latin-1")
    with pytest.raises(ValueError, match="more than 3 bytes"):
        HttpTransport(max_bytes=3, key_variable="SEARCH_KEY")(
            "https://a.example/é ?q=%26"
        )


def test_http_transport_rejects_file_urls():
    with pytest.raises(ValueError, match="only http"):
        HttpTransport()("file:///etc/hostname")


def make_timed_transport():
    """Return an in-process transport that responds with request timings and the partition ID."""

    def transport(_url):
        start = time.monotonic()
        time.sleep(0.005)
        trace = {
            "start": start,
            "end": time.monotonic(),
            "task": TaskContext.get().partitionId(),
        }
        return Response(200, json.dumps(trace).encode())

    return transport


def assert_within_budget(budget, traces):
    starts = sorted(trace["start"] for trace in traces)
    for i, start in enumerate(starts):
        assert (
            sum(trace["start"] <= start < trace["end"] for trace in traces)
            <= budget.connections
        )
        for request_count, window_end in enumerate(starts[i:], start=1):
            # Allow for thread scheduling delay before the transport records its start time.
            assert (
                request_count
                <= budget.connections + (window_end - start + 0.1) * budget.per_second
            )


def test_fetches_all_urls_within_per_host_rate_limits_across_tasks(spark, configure):
    url_variants = [
        "http://hot.example",
        "https://HOT.example.:8443",
        "http://me:x@hot.example",
    ]
    hosts = {f"{url_variants[i % 3]}/{i}": "hot" for i in range(90)}
    hosts |= {f"http://big.example/{i}": "big" for i in range(300)}
    hosts |= {f"http://{i}.example/": "small" for i in range(200)} | {
        "no link": "small"
    }
    budget = Budget(2, 40, hosts={"big.example": Budget(16, 400)})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    urls_df = create_small_dataframe(spark, list(zip(hosts)), "url string").repartition(
        8
    )
    pages = live_fetch(make_timed_transport(), budget=budget)(urls_df).collect()

    assert sorted(page.url for page in pages) == sorted(hosts)
    traces = group_by(
        [json.loads(p.html) | {"of": hosts[p.url]} for p in pages], lambda t: t["of"]
    )
    assert_within_budget(budget, traces["hot"])
    assert_within_budget(budget.hosts["big.example"], traces["big"])
    task_counts = {
        name: len({trace["task"] for trace in group}) for name, group in traces.items()
    }
    assert task_counts["hot"] <= 2 < 5 < min(task_counts["big"], task_counts["small"])
