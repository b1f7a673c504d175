"""The two things that tie a fetch to the outside world, both replaceable: HTTP and the time."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple, Protocol
from urllib.parse import urlencode, urlsplit


@dataclass(frozen=True)
class Request:
    """One call. The headers hold credentials, so they are left out when it is printed."""

    method: str
    path: str
    params: Mapping[str, str | int] = field(default_factory=dict)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    body: bytes | Iterable[bytes] | None = None


class Response(NamedTuple):
    """An answer, or the ``error`` that prevented one."""

    status: int | None = None
    body: str | None = None
    error: str | None = None


class Transport(Protocol):
    """Makes calls inside tasks, so it must be picklable."""

    def send(self, request: Request) -> Response: ...


def try_send(transport: Transport, request: Request) -> Response:
    """Make a call, turning a failure of the connection into a response with an ``error``.

    Only the kind of failure is kept, since the message about a bad header would quote the token.
    """
    try:
        return transport.send(request)
    except (OSError, ValueError, http.client.HTTPException) as failure:
        cause = (
            failure.reason if isinstance(failure, urllib.error.URLError) else failure
        )
        return Response(
            error=type(cause if isinstance(cause, Exception) else failure).__name__
        )


class _PassthroughErrorProcessor(urllib.request.HTTPErrorProcessor):
    """Hands back every answer as it came. Following a redirect would turn a POST into a GET."""

    def http_response(self, request, response):
        return response

    https_response = http_response


@dataclass(frozen=True)
class HttpTransport:
    """Calls a JSON service under ``base_url``. Nothing is retried, and no call waits for ever."""

    base_url: str
    timeout_seconds: float = 60.0

    def __post_init__(self) -> None:
        if urlsplit(self.base_url).scheme not in ("http", "https"):
            raise ValueError("base_url must be an http or https address")

    def send(self, request: Request) -> Response:
        url = (
            self.base_url.rstrip("/") + request.path if request.path else self.base_url
        )
        if request.params:
            url += f"?{urlencode(request.params)}"
        headers = {"Content-Type": "application/json", **request.headers}
        call = urllib.request.Request(url, request.body, headers, method=request.method)
        with self._opener.open(call, timeout=self.timeout_seconds) as answer:
            return Response(answer.status, answer.read().decode(errors="replace"))

    @cached_property
    def _opener(self) -> urllib.request.OpenerDirector:
        """Built once per task, since loading the trusted certificates is slow."""
        return urllib.request.build_opener(_PassthroughErrorProcessor)

    def __reduce__(self) -> tuple:
        """An opener cannot be pickled, so only the settings travel to tasks."""
        return HttpTransport, (self.base_url, self.timeout_seconds)


class Clock(Protocol):
    """Tells the time as a naive UTC ``datetime``, and waits; ``real`` if waiting takes time."""

    real: bool

    def now(self) -> datetime: ...

    def wait_until(self, moment: datetime) -> None: ...


class SystemClock:
    """Real time."""

    real = True

    def now(self) -> datetime:
        return datetime.now(UTC).replace(tzinfo=None)

    def wait_until(self, moment: datetime) -> None:
        time.sleep(max(0.0, (moment - self.now()).total_seconds()))


@dataclass
class SimulatedClock:
    """Stands still, and jumps ahead instead of waiting. For replays."""

    moment: datetime = field(default_factory=SystemClock().now)
    real = False

    def now(self) -> datetime:
        return self.moment

    def wait_until(self, moment: datetime) -> None:
        self.moment = max(self.moment, moment)
