"""Tests for the HTTP transport with the connection stubbed out. All tokens are fake."""

import io
import pickle
import urllib.error
import urllib.request
import urllib.response

import pytest
from priceloom.sources.transport import HttpTransport, Request, Response, try_send

TRANSPORT = HttpTransport("https://market.invalid/v2/", timeout_seconds=5)


@pytest.fixture
def answer_with(monkeypatch):
    """Provide a helper that stubs HTTPS with a status or exception and returns the call list."""

    def install_stub(outcome):
        sent_requests = []

        def https_open(handler, request):
            sent_requests.append(request)
            if isinstance(outcome, Exception):
                raise outcome
            content = io.BytesIO("ответ".encode())
            headers = {"location": "https://other.invalid"}
            return urllib.response.addinfourl(
                content, headers, request.full_url, outcome
            )

        monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", https_open)
        return sent_requests

    return install_stub


def test_request_includes_query_params_headers_and_timeout(answer_with):
    sent_requests = answer_with(200)
    request = Request(
        "GET", "/a.json", {"page_token": "x&y", "limit": 1}, {"Authorization": "secret"}
    )
    assert TRANSPORT.send(request) == Response(200, "ответ")
    [sent_request] = sent_requests
    assert (
        sent_request.full_url
        == "https://market.invalid/v2/a.json?page_token=x%26y&limit=1"
    )
    assert sent_request.timeout == 5
    assert sent_request.get_header("Authorization") == "secret"
    assert "secret" not in repr(request)
    assert pickle.loads(pickle.dumps(TRANSPORT)) == TRANSPORT


@pytest.mark.parametrize(
    ("outcome", "response"),
    [
        (503, Response(503, "ответ")),
        (TimeoutError(), Response(error="TimeoutError")),
        (
            urllib.error.URLError(ConnectionRefusedError()),
            Response(error="ConnectionRefusedError"),
        ),
        (ValueError("Invalid header value b'secret'"), Response(error="ValueError")),
    ],
)
def test_try_send_returns_failures_without_exception_messages(
    answer_with, outcome, response
):
    answer_with(outcome)
    assert try_send(TRANSPORT, Request("GET", "/a.json")) == response


@pytest.mark.parametrize("address", ["", "file:///etc/hosts"])
def test_rejects_non_http_base_url(address):
    with pytest.raises(ValueError):
        HttpTransport(address)
