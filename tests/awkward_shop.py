"""A small synthetic shop dataset that covers the warehouse's boundary conditions.

All devices, users, texts and malformed messages are synthetic test data. Timestamps cluster around
two midnights with frequent ties, keys are skewed so that a third of all rows belong to one device,
user or SKU, and every nullable column contains some nulls.
"""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

from tests.support import make_message, make_routing_rule

MIDNIGHT_MS = 1_708_992_000_000
DAY_MS = 86_400_000

SAMPLE_KEYWORDS = [
    "中国",
    "中国人",
    "国人",
    "人民",
    "手机",
    "手机壳",
    "机壳",
    "𠀀𠀁",
    "",
    " 手机",
    "red",
    "我",
    "手机",
]
SAMPLE_TEXTS = [
    "我是中国人民",
    "Red red-2.5L",
    "手机壳red手机",
    "𠀀𠀁𠀂是不",
    "是不是 是不",
    "ＲＥＤ 😀 rëd",
    "中国" * 150 + "人",
    "  ",
    "",
    None,
]
PAGES = [
    "home",
    "good_list",
    "good_detail",
    "good_detail",
    "cart",
    "trade",
    "payment",
    "?",
    None,
]
GAPS_MS = [0, 0, 1, 700, 1_000, 4_999, 5_000, 59_999, 60_000, 1_800_000, 1_800_001]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:15:00",
    "2024-02-26T10:15:00",
    "2024-2-26 10:15:00",
]
MALFORMED_MESSAGES = [
    None,
    "",
    "ping",
    "[]",
    "null",
    '{"ts":',
    "{} {}",
    '{"a":1},',
    "two\nlines",
]
EDGE_CASE_ENVELOPES = [
    {"data": {}},
    {"data": []},
    {"database": None},
    {"type": "delete"},
]
EDGE_CASE_LOG_FIELDS = [
    {"start": {}},
    {"start": None},
    {"common": {"mid": 7}},
    {"displays": "x"},
]
ACTION_TABLES = {
    "favor": "favor_info",
    "cart": "cart_info",
    "refund": "order_refund_info",
    "comment": "comment_info",
}

_ORDER_COLUMNS = (
    "id,province_id,order_status,user_id,total_amount,feight_fee,create_time"
)
_ORDER_DETAIL_COLUMNS = "id,order_id,sku_id,sku_num,create_time,split_total_amount"
ROUTING_RULES = [
    make_routing_rule(1, "order_info", "kafka", "dwd_order_info", _ORDER_COLUMNS, "id"),
    make_routing_rule(
        2, "order_detail", "kafka", "dwd_order_detail", _ORDER_DETAIL_COLUMNS
    ),
    make_routing_rule(
        3, "payment_info", "kafka", "dwd_payment_info", "id,order_id,create_time"
    ),
    make_routing_rule(
        4, "cart_info", "kafka", "dwd_cart_info", " id,sku_id,create_time"
    ),
    make_routing_rule(5, "favor_info", "kafka", None, "id"),
    make_routing_rule(
        6,
        "sku_info",
        "hbase",
        "dim_sku_info",
        "id,sku_name,price,spu_id,tm_id,category3_id",
    ),
    make_routing_rule(
        7, "sku_info", "hbase", "dim_sku_info", "id,price,note", on="update"
    ),
    make_routing_rule(
        8,
        "sku_attr",
        "hbase",
        "../odd name",
        "sku_id,kind,Value,value, x",
        "sku_id,kind",
    ),
    make_routing_rule(9, "comment_info", "clickhouse", "comments", "id"),
    make_routing_rule(
        1001, "comment_info", "kafka", "dwd_comment_info", "sku_id,appraise,create_time"
    ),
    make_routing_rule(1501, "cart_info", None, None, None, op="delete"),
    make_routing_rule(
        2001, "order_refund_info", "kafka", "dwd_order_refund_info", None
    ),
    make_routing_rule(3001, "gift_card", "kafka", "dwd_gift_card", "id", op="delete"),
]


def format_timestamp(epoch_ms):
    """Format epoch milliseconds as the UTC timestamp string used in the fact tables."""
    return datetime.fromtimestamp(epoch_ms // 1000, UTC).strftime("%Y-%m-%d %H:%M:%S")


class _ShopDataGenerator(random.Random):
    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases or [None]) if self.random() < 0.08 else default

    def skewed(self, max_id):
        return self.rarely(1 if self.random() < 1 / 3 else self.randint(2, max_id))

    def money(self):
        return self.rarely(
            Decimal(self.choice([0, -150, 1000, 1050, 1999, 250_000])) / 100
        )

    def time(self, epoch_ms):
        return self.rarely(format_timestamp(epoch_ms), *INVALID_TIMESTAMPS)

    def item(self):
        return self.rarely(str(self.skewed(9)), "01", "12a", "", None)

    def twice_at_times(self, rows):
        return rows + self.sample(rows, len(rows) // 10)

    def page_event(self, mid, ts):
        page_id = self.choice(PAGES)
        common = {
            "mid": mid,
            "uid": self.rarely(str(self.skewed(40)), "x", None),
            "vc": self.rarely("v1"),
            "ch": self.choice(["web", "Web", None]),
            "ar": self.rarely("1", "2", None),
            "is_new": self.choice(["0", "1"]),
        }
        page = {
            "page_id": page_id,
            "last_page_id": self.choice(["home", "home", "home", " ", "", None]),
            "item": (
                self.choice(SAMPLE_TEXTS) if page_id == "good_list" else self.item()
            ),
            "during_time": self.rarely(self.randint(-5, 9000)),
        }
        displays = [
            self.rarely(
                {
                    "display_type": self.rarely("ranked"),
                    "item": self.item(),
                    "item_type": self.rarely("sku_id", "activity_id"),
                    "display_order": self.rarely(position),
                }
            )
            for position in range(self.randint(0, 3))
        ]
        fields = {"common": common, "page": page, "displays": displays, "ts": ts}
        return {
            name: value if self.random() > 0.03 else None
            for name, value in fields.items()
        }

    def page_events(self):
        events = []
        for mid in ["busy"] * 8 + ["", None, *"abcdefghijklmn"]:
            ts = MIDNIGHT_MS - self.choice([0, DAY_MS]) - self.choice([6_000, 70_000])
            for _ in range(25 if mid == "busy" else self.choice([2, 4, 30])):
                ts += self.choice(GAPS_MS[:6] if mid == "busy" else GAPS_MS)
                events.append(self.page_event(mid, ts))
        events = self.twice_at_times(events)
        return sorted(
            events, key=lambda event: (event["ts"] or 0) + self.rarely(0, 4_000, DAY_MS)
        )

    def sku(self, sku_id):
        foreign_keys = {
            name: self.skewed(4) for name in ("spu_id", "tm_id", "category3_id")
        }
        return {
            "id": sku_id,
            "sku_name": self.choice(SAMPLE_TEXTS),
            "price": self.money(),
            **foreign_keys,
        }

    def fact(self, row_id, order_ms, offsets_sec, **fields):
        create_time = self.time(order_ms + 1000 * self.choice(offsets_sec))
        return {"id": row_id, "create_time": create_time, **fields}

    def facts(self):
        orders = []
        details = []
        payments = []
        actions = []
        for order_id in range(1, 81):
            order_ms = MIDNIGHT_MS + self.choice(
                [-DAY_MS, -5_000, -1_000, 0, 4_000, 5_000, 3_600_000]
            )
            order = {
                "user_id": self.skewed(12),
                "province_id": self.skewed(4),
                "order_status": self.rarely("placed"),
                "total_amount": self.money(),
                "original_total_amount": self.money(),
                "feight_fee": self.money(),
            }
            orders.append(self.fact(order_id, order_ms, [0], **order))
            for _ in range(60 if order_id == 1 else self.randint(0, 6)):
                detail = {
                    "order_id": self.rarely(order_id, 999, None),
                    "sku_id": self.skewed(9),
                    "sku_num": self.rarely(2),
                    "sku_name": self.rarely("as purchased"),
                    "split_total_amount": self.money(),
                }
                details.append(
                    self.fact(
                        len(details),
                        order_ms,
                        [-301, -300, 0, 0, 0, 300, 301],
                        **detail,
                    )
                )
            for _ in range(self.randint(0, 2)):
                payment = {
                    "order_id": self.rarely(order_id),
                    "user_id": self.skewed(12),
                    "total_amount": self.money(),
                    "payment_type": self.choice(["card", None]),
                }
                payments.append(
                    self.fact(
                        len(payments), order_ms, [-6, -5, 0, 60, 2700, 2701], **payment
                    )
                )
            for topic in self.sample(list(ACTION_TABLES), 3):
                action = {
                    "topic": topic,
                    "user_id": order["user_id"],
                    "sku_id": self.skewed(9),
                    "sku_num": self.rarely(3),
                    "order_id": self.rarely(order_id),
                    "refund_amount": self.money(),
                    "appraise": self.choice(["1201", "1204", "1205", " 1205", None]),
                }
                actions.append(
                    self.fact(
                        order_id, order_ms, [-86_401, -86_400, -1, 0, 1], **action
                    )
                )
        table_names = ["order_info", "order_detail", "payment_info", "sku_action"]
        return dict(
            zip(
                table_names,
                map(self.twice_at_times, [orders, details, payments, actions]),
            )
        )

    def changes(self, facts):
        cdc_records = [
            (ACTION_TABLES.get(row.get("topic"), table), "insert", row)
            for table, rows in facts.items()
            for row in rows
        ]
        for _ in range(90):
            status = {
                "order_status": self.choice(["paid", "done", None]),
                "id": self.skewed(20),
            }
            attribute = {
                "sku_id": self.skewed(3),
                "kind": self.rarely("size", ""),
                "Value": "A",
            }
            attribute["value"] = self.choice([True, [1], {"a": 1}, None])
            sku = self.sku(self.skewed(12))
            cdc_records.append(("order_info", self.rarely("update", "delete"), status))
            cdc_records.append(
                ("sku_info", self.choice(["bootstrap-insert", "update"]), sku)
            )
            cdc_records.append(("sku_attr", "insert", attribute))
        self.shuffle(cdc_records)
        for table, change_type, row in [
            ("sku_info", "insert", self.sku(1))
        ] * 3 + cdc_records:
            stringified_ints = {
                key: str(value) for key, value in row.items() if type(value) is int
            }
            envelope = {
                "database": "shop",
                "table": table,
                "type": change_type,
                "ts": self.randint(1, 30),
            }
            envelope["data"] = row | self.rarely({}, stringified_ints)
            yield envelope | self.rarely({}, *EDGE_CASE_ENVELOPES)

    def app_messages(self):
        for event in self.page_events():
            event = event | self.rarely(
                {}, {"ts": str(event["ts"])}, *EDGE_CASE_LOG_FIELDS
            )
            yield event | self.rarely({}, {"unknown": {"deep": [1.5]}})

    def raw_topic(self, payloads, start_ms, every_ms):
        json_formats = [{"separators": (",", ":")}] * 3 + [{}, {"indent": 1}]
        rows = []
        for index, payload in enumerate(payloads):
            ensure_ascii = self.random() < 0.2
            text = json.dumps(
                payload,
                default=float,
                ensure_ascii=ensure_ascii,
                **self.choice(json_formats),
            )
            arrival_time = datetime.fromtimestamp(
                (start_ms + index * every_ms) / 1000, UTC
            )
            rows.append(
                make_message(
                    10 * (index + 1),
                    self.rarely(text, *MALFORMED_MESSAGES),
                    arrival_time,
                )
            )
        return rows

    def base_dimensions(self):
        return [
            {"id": index, "dim": dim, "name": self.choice([f"{dim} {index}", "", None])}
            for dim in ("province", "spu", "trademark", "category3")
            for index in (1, 2, 3)
        ]


def tables(seed=7):
    """Generate the rows of every source table, keyed by table name."""
    generator = _ShopDataGenerator(seed)
    facts = generator.facts()
    birthdays = [
        "2000-01-01",
        "2014-02-28",
        "2024-02-27",
        "2030-06-01",
        "2001-02-30",
        "",
        None,
    ]
    return {
        **facts,
        "page_log": [
            {"seq": 3 * index, **event}
            for index, event in enumerate(generator.page_events())
        ],
        "ods_log": generator.raw_topic(
            generator.app_messages(), MIDNIGHT_MS - DAY_MS, every_ms=400_000
        ),
        "ods_db": generator.raw_topic(
            generator.changes(facts), MIDNIGHT_MS, every_ms=1_000
        ),
        "table_process": ROUTING_RULES,
        "user_info": [
            {
                "id": index,
                "gender": generator.choice(["F", "f", "", None]),
                "birthday": birthday,
            }
            for index, birthday in enumerate(birthdays, start=1)
        ],
        "sku_info": [generator.sku(sku_id) for sku_id in range(1, 9)],
        "base_dim": generator.base_dimensions(),
        "word_dict": [{"word": word} for word in SAMPLE_KEYWORDS],
    }
