"""Feeds, rate limits and codes defined by the marketplace API and the account database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta


@dataclass(frozen=True)
class Feed:
    """An endpoint of the seller API.

    Paged feeds use cursor pagination with ``size`` records per page. The others are lookup feeds,
    which accept ``size`` keys per request. ``list_field`` is the response field holding the records.
    """

    name: str
    endpoint: str
    list_field: str
    size: int
    paged: bool


# The four feeds that make up a snapshot.
CATALOG = Feed(
    "catalog", "offer-mapping-entries.json", "offerMappingEntries", 100, paged=True
)
PRICES = Feed("prices", "offer-prices.json", "offers", 500, paged=True)
SUGGESTIONS = Feed(
    "suggestions", "offer-prices/suggestions.json", "offers", 1000, paged=False
)
TARIFFS = Feed("tariffs", "stats/skus.json", "shopSkus", 500, paged=False)

FEEDS = (CATALOG, PRICES, SUGGESTIONS, TARIFFS)
PAGED_FEEDS = tuple(feed for feed in FEEDS if feed.paged)
LOOKUP_FEEDS = tuple(feed for feed in FEEDS if not feed.paged)
FEED_BY_NAME = {feed.name: feed for feed in FEEDS}

# Templates for the request path, relative to the API base URL, and the Authorization header.
REQUEST_PATH_TEMPLATE = "/campaigns/{campaign_id}/{endpoint}"
AUTH_HEADER_TEMPLATE = "OAuth oauth_token={token}, oauth_client_id={oauth_client_id}"

# Status values for an account to refresh, an offer on sale, and a rejected request, respectively.
ACTIVE_STATUS = "Active"
READY = "READY"
ERROR = "ERROR"

# Ids of the account attributes that hold credentials.
TOKEN_ATTRIBUTE_ID = 3
OAUTH_CLIENT_ATTRIBUTE_ID = 4
CAMPAIGN_ATTRIBUTE_ID = 5
CREDENTIAL_ATTRIBUTES = {
    "token": TOKEN_ATTRIBUTE_ID,
    "oauth_client_id": OAUTH_CLIENT_ATTRIBUTE_ID,
    "campaign_id": CAMPAIGN_ATTRIBUTE_ID,
}

# VAT rate by VAT code.
VAT_RATES = {2: 0.1, 5: 0.0, 6: 0.0, 7: 0.2}

# Maps each snapshot fee column to its source tariff type and field.
FEE_MAPPING = {
    "sales_percent": ("FEE", "percent"),
    "fbo_fulfillment_amount": ("FULFILLMENT", "amount"),
    "equering_cost": ("AGENCY_COMMISSION", "percent"),
}

# Time zone used to derive snapshot dates.
TIME_ZONE = "Europe/Moscow"


@dataclass(frozen=True)
class SnapshotRules:
    """Rules for mapping feed values to snapshot columns. Override a field when the marketplace changes."""

    vat_rates: Mapping[int, float] = field(default_factory=VAT_RATES.copy)
    vat_without_code: float = 0.0
    recommended_type: str = "BUYBOX"
    fees: Mapping[str, tuple[str, str]] = field(default_factory=FEE_MAPPING.copy)
    shop_id: int = 2
    time_zone: str = TIME_ZONE


@dataclass(frozen=True)
class Quota:
    """A rate limit of ``products`` per account per ``period``, requested in batches of ``batch_size``.

    All runs of an account share the quota. With ``per_run``, each run gets its own, which is needed
    when runs recorded at different times are replayed together.
    """

    products: int = 100_000
    batch_size: int = SUGGESTIONS.size
    period: timedelta = timedelta(hours=1)
    per_run: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.batch_size <= self.products:
            raise ValueError("batch_size must be positive and fit within the quota")

    @property
    def batches(self) -> int:
        """Number of full batches per period. A batch is never split across periods."""
        return self.products // self.batch_size


DEFAULT_RULES = SnapshotRules()
SUGGESTION_QUOTA = Quota()
