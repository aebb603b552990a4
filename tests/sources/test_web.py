import io
import urllib.request
from collections import Counter
from urllib.error import HTTPError
from urllib.response import addinfourl

from tests.support import make_df, collect_sorted_rows
from wardflow.sources.web import JsonEndpoint, post_rows

# Placeholder URL; these tests never open a network connection.
URL = "https://register.example/lookups"


def test_endpoint_posts_json_with_idempotency_key(monkeypatch):
    captured_requests = []

    def fake_urlopen(request, timeout):
        captured_requests.append(
            (
                request.get_method(),
                request.full_url,
                request.data,
                request.headers,
                timeout,
            )
        )
        return addinfourl(io.BytesIO(), {}, URL, 202)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert JsonEndpoint(URL, timeout_seconds=3)("7", b"{}") == 202
    assert captured_requests == [
        (
            "POST",
            URL,
            b"{}",
            {"Content-type": "application/json", "Idempotency-key": "7"},
            3,
        )
    ]


def test_endpoint_returns_status_code_on_http_error(monkeypatch):
    def raise_not_found(request, timeout):
        raise HTTPError(URL, 404, "Not Found", {}, io.BytesIO())

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    assert JsonEndpoint(URL)("7", b"{}") == 404


def test_post_rows_retries_only_transient_failures(spark):
    call_counts = Counter()

    def fake_endpoint(key: str, body: bytes) -> int:
        call_counts[key] += 1
        if body == b"silent":
            raise TimeoutError("no answer")
        return {
            "ação": 200,
            "refused": 422,
            "busy": 503 if call_counts[key] == 1 else 200,
        }[body.decode()]

    requests_df = make_df(
        spark,
        "id int, body string",
        list(enumerate(["ação", "refused", "busy", "silent"])),
    )
    assert collect_sorted_rows(
        post_rows(
            requests_df,
            "id",
            "body",
            fake_endpoint,
            tasks=2,
            attempts=3,
            pause_seconds=0,
        ).drop("id")
    ) == [
        ("ação", 200, 1, None),
        ("busy", 200, 2, None),
        ("refused", 422, 1, "HTTP 422"),
        ("silent", None, 3, "TimeoutError: no answer"),
    ]
