"""Generate small random tables dense in key collisions, boundary values and malformed data.

All data here, including the credentials and the corrupted bodies, is synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from priceloom.marketplace import FEEDS
from tests.support import MONDAY

_ACCOUNT_IDS = [-(2**63), -7, 0, 1, 2, 3, 4, 5, 2**63 - 1]
_TENANT_IDS = [None, -1, 7, 8, 9]
_PRODUCT_IDS = [0, -3, 1, 2, 3, 4, 5, 6, 2**62 + 1]
_OFFER_IDS = ["", "a", "A", "a ", "007", 'q"\\', "ёж", "￮", "😀", "line\nbreak"]
_CAMPAIGN_IDS = ["", "007", "7", "a/b=c", "x y", "￮", "😀", "null"]
_RUN_IDS = ["r1", "R1", "r_2", "r/3%20+", "007", "ж.json"]
_AMOUNTS = [None, 0.0, -1.0, 0.1, 1 / 3, 90.0, 99.0, 100.0, 110.0, 1e-7, 12345678.9]
_VAT_CODES = [None, 2, 5, 6, 7, 7, 7, 7, 7, 7, 9]

# Midnight in the marketplace time zone, shortly before a DST transition in the session time zone.
_BASE_TIMESTAMP = datetime(2024, 3, 9, 21)
_OFFSET_SECONDS = [0, 300, 600, 900, 3600, 7200, 19800, 48 * 3600]

_MALFORMED_BODIES = [
    None,
    "",
    "<html>closed</html>",
    "[]",
    "null",
    "{}",
    '{"status":"OK"}',
    '{"status":"OK","result":{"paging":{}}}',
    '{"status":"OK","result":{"offers":[],"offerMappingEntries":[],"shopSkus":[]}}',
    '{"status":"ERROR","errors":[{"code":"BUSY"}]}',
    '{"status":"ERROR"',
    "{'status':'ERROR'}",
]
_SELECTORS = [
    *(
        "all",
        "ALL",
        "",
        "7",
        "007",
        "-1",
        " 7",
        "7\n",
        "٧",
        7,
        8,
        -1,
        7.0,
        1e30,
        True,
        None,
    ),
    *(2**63 - 1, 2**63, str(2**63), {"id": 7}),
    *(
        [],
        [7],
        [8, 7, "7"],
        [7, 8, 9],
        [7, None],
        [7, 7.5],
        [[7]],
        ["all"],
        [True],
        "[7]",
    ),
]


def generate_edge_case_tables(seed):
    """Return the rows of every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "account_list": generator.accounts(),
        "account_service_data": generator.repeat_some(generator.attributes()),
        "refresh_requests": generator.repeat_some(generator.requests()),
        "refresh_runs": generator.manifests(),
        "api_pages": generator.repeat_some(generator.pages()),
        "catalog_entries": generator.records(generator.catalog_entry),
        "price_records": generator.records(generator.price_record),
        "suggestion_records": generator.records(generator.suggestion_record),
        "tariff_records": generator.records(generator.tariff_record),
        "price_history": generator.history(),
    }


class _EdgeCaseGenerator(Random):
    def rarely(self):
        return self.random() < 0.08

    def or_none(self, value):
        return None if self.rarely() else value

    def several(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def repeat_some(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def moment(self):
        jitter = self.choice([0, 0, 0, 1, -1])
        return _BASE_TIMESTAMP + timedelta(
            seconds=self.choice(_OFFSET_SECONDS), microseconds=jitter
        )

    def accounts(self):
        statuses = ["Active"] * 12 + ["active", "Active ", None]
        return [
            {
                "id": account_id,
                "client_id": self.choice(_TENANT_IDS),
                "status_1": self.choice(statuses),
            }
            for account_id in _ACCOUNT_IDS
        ]

    def attributes(self):
        options_by_attribute = {
            3: ["", *"tuvwxyzTUVWXYZ"],
            4: ["", *"abcdefgAB"],
            5: _CAMPAIGN_IDS,
            9: ["note"],
        }
        for account_id in [*_ACCOUNT_IDS, 99]:
            for attribute_id, options in options_by_attribute.items():
                for value in self.sample(
                    [None, *options], self.choice([0, 1, 1, 1, 1, 1, 1, 2, 2])
                ):
                    yield {
                        "account_id": account_id,
                        "attribute_id": attribute_id,
                        "attribute_value": value,
                    }

    def requests(self):
        bodies = [json.dumps({"client_id": selector}) for selector in _SELECTORS * 2]
        bodies += [
            *_MALFORMED_BODIES,
            '{"client_id":7} x',
            '{"Client_Id":7}',
            ' {"client_id" : 8}\n',
        ]
        for request_id, body in enumerate(bodies):
            yield {"request_id": request_id, "received_at": self.moment(), "body": body}

    def manifests(self):
        request_ids = [
            None,
            None,
            _SELECTORS.index("all"),
            _SELECTORS.index([7, 8, 9]),
            1,
        ]
        return [
            {
                "run_id": run_id,
                "run_ts": self.moment(),
                "request_id": request_id,
                "landed_at": _BASE_TIMESTAMP,
            }
            for run_id, request_id in zip(
                self.sample(_RUN_IDS, len(request_ids)), request_ids
            )
        ]

    def product(self):
        return self.or_none(self.choice(_PRODUCT_IDS))

    def offer(self):
        return self.or_none(
            self.choice(_OFFER_IDS if self.random() < 0.4 else _OFFER_IDS[:2])
        )

    def catalog_entry(self):
        status = self.choice([None, "ready", "HIDDEN"]) if self.rarely() else "READY"
        return {
            "status": status,
            "shop_sku": self.offer(),
            "market_sku": self.product(),
        }

    def price_record(self):
        value, discount_base = self.choices(_AMOUNTS, k=2)
        price = {
            "value": value,
            "discount_base": discount_base,
            "vat": self.choice(_VAT_CODES),
        }
        return {"market_sku": self.product(), "price": self.or_none(price)}

    def items(self, item_types, *fields):
        def make_item():
            amounts = {field: self.choice(_AMOUNTS) for field in fields}
            return self.or_none(
                {"type": self.or_none(self.choice(item_types)), **amounts}
            )

        return self.or_none(self.several(make_item, 4))

    def suggestion_record(self):
        suggestions = self.items(["BUYBOX", "BUYBOX", "buybox", "LOWEST"], "price")
        return {"market_sku": self.product(), "price_suggestion": suggestions}

    def tariff_record(self):
        fees = self.items(
            ["FEE", "FULFILLMENT", "AGENCY_COMMISSION", "fee"], "percent", "amount"
        )
        return {"shop_sku": self.offer(), "market_sku": self.product(), "tariffs": fees}

    def records(self, factory):
        seq_values = [-9000, -1, *range(12), 8191, 8192, 10**6, 2**63 - 1]
        return self.repeat_some(
            {
                "run_id": run_id,
                "account_id": account_id,
                "seq": seq,
                "fetched_at": self.moment(),
                **factory(),
            }
            for run_id in _RUN_IDS
            for account_id in _ACCOUNT_IDS
            for seq in self.sample(seq_values, self.choice([0, 1, 6, 12]))
        )

    def element(self, feed_name):
        product_id = self.product()
        product_id = str(product_id) if self.rarely() else product_id
        if feed_name == "catalog":
            fields = {
                "offer": {"shopSku": self.offer()},
                "mapping": {"marketSku": product_id},
            }
        elif feed_name == "prices":
            value, discount_base = self.choices(_AMOUNTS, k=2)
            price = {
                "value": value,
                "discountBase": discount_base,
                "vat": self.choice(_VAT_CODES),
                "x": [{}],
            }
            price_keys = self.sample(sorted(price), self.randint(0, 4))
            fields = {
                "marketSku": product_id,
                "price": {key: price[key] for key in price_keys},
            }
        elif feed_name == "suggestions":
            suggestions = self.suggestion_record()["price_suggestion"]
            fields = {
                "marketSku": product_id,
                "priceSuggestion": suggestions,
                "price": 5,
            }
        else:
            fees = self.tariff_record()["tariffs"]
            fields = {"shopSku": self.offer(), "marketSku": product_id, "tariffs": fees}
        keys = self.sample(sorted(fields), len(fields) - self.rarely())
        return self.or_none({key: fields[key] for key in keys})

    def body(self, feed, next_token):
        if self.rarely():
            return self.choice(_MALFORMED_BODIES)
        result = {
            feed.list_field: self.several(lambda: self.element(feed.name), 5),
            "paging": {"nextPageToken": next_token},
        }
        payload = {"result": result, "status": self.choice(["OK", "OK", "error", ""])}
        text = json.dumps(
            payload, ensure_ascii=self.rarely(), indent=self.choice([None, 1])
        )
        if self.rarely():
            return self.choice(
                [text[: self.randrange(len(text))], text + "}", text + text]
            )
        return text

    def pages(self):
        for run_id, account_id, feed in (
            (r, a, f) for r in _RUN_IDS for a in _ACCOUNT_IDS for f in FEEDS
        ):
            page_numbers = sorted(
                self.sample([0, 1, 2, 3, 127, 128, 10**6], self.randint(0, 4))
            )
            page_tokens = ["", *(f"c{i}" for i in range(1, len(page_numbers))), None]
            for page_no, page_token, next_token in zip(
                page_numbers, page_tokens, page_tokens[1:]
            ):
                if self.random() < 0.2:
                    page_token, next_token = self.choices(
                        [None, "", "c1", "c2", "lost"], k=2
                    )
                yield {
                    "run_id": run_id,
                    "account_id": account_id,
                    "feed": "stock" if self.random() < 0.02 else feed.name,
                    "page_no": page_no,
                    "page_token": page_token if feed.paged else None,
                    "fetched_at": self.moment(),
                    "http_status": (
                        self.choice([None, 304, 399, 400]) if self.rarely() else 200
                    ),
                    "body": self.body(feed, next_token),
                    "transport_error": (
                        self.choice(["", "reset"]) if self.random() < 0.03 else None
                    ),
                }

    def history(self):
        row_ids = self.sample(range(-500, 5000), 900)
        price_columns = ("price", "old_price", "recommended_price")
        fee_columns = ("sales_percent", "fbo_fulfillment_amount", "equering_cost")
        return [
            {
                "row_id": row_id,
                "product_id": (product_id := self.choice(_PRODUCT_IDS)),
                "offer_id": (
                    self.choice(_OFFER_IDS)
                    if self.random() < 0.03
                    else f"offer-{product_id}"
                ),
                **{name: self.choice(_AMOUNTS) for name in price_columns},
                **{name: self.choice([None, 0.0, 1.5, 1.5]) for name in fee_columns},
                "vat": self.choice([None, 0.0, 0.1, 0.2, 0.2]),
                "api_id": self.choice(_CAMPAIGN_IDS[: 2 + product_id % 7]),
                "shop_id": 2,
                "date": MONDAY
                + timedelta(self.choice([0, 1, 2, 3, 6, 7, 14, 15, 16, 23, 24, 25])),
            }
            for row_id in row_ids
        ]
