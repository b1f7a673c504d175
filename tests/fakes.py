"""Test doubles for the marketplace and storage service. They run in tasks, with no network I/O."""

import json
import sys
import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark import TaskContext, cloudpickle
from priceloom.sources.transport import SimulatedClock, Response

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _ok_response(**result):
    return Response(200, json.dumps({"status": "OK", "result": result}))


@dataclass
class FakeMarketplace:
    """Fake marketplace API in which campaign ``n`` has products 1 to ``n``.

    Requests must carry the campaign's dummy OAuth token. ``faults`` maps (campaign, endpoint,
    cursor or first key) to a response that overrides the default one.
    """

    faults: dict

    def send(self, request):
        _, _, campaign, endpoint = request.path.split("/", 3)
        auth_header = request.headers["Authorization"]
        if (
            auth_header
            != f"OAuth oauth_token=secret-{campaign}, oauth_client_id=app-{campaign}"
        ):
            return Response(401, f"refused: {auth_header}")
        if request.method == "GET":
            request_key = request.params["page_token"]
            default_response = self._page(int(campaign), endpoint, request.params)
        else:
            request_key, default_response = self._lookup(
                endpoint, json.loads(request.body)
            )
        return self.faults.get((campaign, endpoint, request_key), default_response)

    def _page(self, num_products, endpoint, params):
        start = int(params["page_token"] or 0)
        end = min(num_products, start + params["limit"])
        paging = {"nextPageToken": str(end)} if end < num_products else {}
        product_ids = range(start + 1, end + 1)
        if endpoint == "offer-prices.json":
            offers = [
                {"marketSku": n, "price": {"value": 10 * n, "vat": 7}}
                for n in product_ids
            ]
            return _ok_response(paging=paging, offers=offers)
        assert (endpoint, params["status"]) == ("offer-mapping-entries.json", "READY")
        entries = [
            {"offer": {"shopSku": str(n)}, "mapping": {"marketSku": n}}
            for n in product_ids
        ]
        return _ok_response(paging=paging, offerMappingEntries=entries)

    def _lookup(self, endpoint, payload):
        if endpoint == "stats/skus.json":
            tariffs = [{"type": "FEE", "percent": 5}]
            records = [
                {"shopSku": sku, "marketSku": int(sku), "tariffs": tariffs}
                for sku in payload["shopSkus"]
            ]
            return records[0]["shopSku"], _ok_response(shopSkus=records)
        assert endpoint == "offer-prices/suggestions.json"
        suggestions = [{"type": "BUYBOX", "price": 9}]
        records = [
            offer | {"priceSuggestion": suggestions} for offer in payload["offers"]
        ]
        return records[0]["marketSku"], _ok_response(offers=records)


class UnreachableTransport:
    """Transport that fails on any request, to verify that a step is not fetched again."""

    def send(self, request):
        raise AssertionError(f"unexpected call: {request}")


@dataclass
class RecordingTransport:
    """Transport wrapper that records each call to a file and raises on the ``fatal`` call."""

    wrapped: object
    folder: Path
    fatal: tuple | None = None

    def send(self, request):
        _, _, campaign, endpoint = request.path.split("/", 3)
        request_key = request.params.get("page_token")
        if request.body:
            [[request_key, *_]] = json.loads(request.body).values()
        call = (
            campaign,
            endpoint,
            request_key["marketSku"] if isinstance(request_key, dict) else request_key,
        )
        if call == self.fatal:
            raise RuntimeError("the cluster is lost")
        self.folder.mkdir(exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(call))
        return self.wrapped.send(request)

    def calls(self):
        """Return (campaign, endpoint, cursor or first key) per recorded call, with duplicates."""
        return [tuple(json.loads(file.read_text())) for file in self.folder.glob("*")]


class FakeClock(SimulatedClock):
    """Simulated clock that reports itself as real, so jobs throttle as they would in production."""

    real = True


@dataclass
class NonTransactionalSender:
    """Sender wrapper that, like a web service, cannot defer writes until a commit."""

    wrapped: object

    def send(self, key, payload):
        self.wrapped.send(key, payload)


@dataclass
class CrashAfterFirstSend:
    """Transport or sender wrapper that fails each task's first attempt after its first send."""

    wrapped: object

    def send(self, *args):
        result = self.wrapped.send(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")
        return result
