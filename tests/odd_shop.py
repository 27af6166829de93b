"""A small synthetic shop dataset for testing edge cases.

Values have low cardinality, so nulls, ties, duplicates and conflicts are common. Keys are skewed:
one customer, one order ID and one product each account for about a third of the rows.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import order

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_ORDER_FIELDS = {
    "order_id": _TEXT,
    "customer_id": _TEXT,
    "products": pa.list_(_TEXT),
    "quantities": pa.list_(pa.int32()),
    "price_map": pa.map_(_TEXT, pa.int32()),
    "order_date": _TEXT,
}
_PRODUCT_FIELDS = {"product_id": _TEXT, "product_name": _TEXT, "category": _TEXT}
_REVISION_FIELDS = {"revision_id": pa.int64(), "revised_at": _TIME}
_UPLOAD_FIELDS = {
    "file_id": pa.int64(),
    "file_name": _TEXT,
    "received_at": _TIME,
    "body": _TEXT,
}
SCHEMAS = {
    "nested_orders": {**_ORDER_FIELDS, "received_at": _TIME},
    "order_files": _UPLOAD_FIELDS,
    "order_feed": {"line_id": pa.int64(), "received_at": _TIME, "payload": _TEXT},
    "order_revisions": _REVISION_FIELDS | _ORDER_FIELDS,
    "product_catalog": _PRODUCT_FIELDS,
    "product_files": _UPLOAD_FIELDS,
    "product_revisions": _REVISION_FIELDS | _PRODUCT_FIELDS,
    "shoppers": {
        "customer_id": _TEXT,
        "shopper_name": _TEXT,
        "shopper_location": _TEXT,
    },
    "shopper_files": _UPLOAD_FIELDS,
    "orders": {"o_orderkey": pa.int64(), "o_custkey": pa.int64(), "o_orderdate": _TIME},
    "lineitem": {
        "l_orderkey": pa.int64(),
        "l_linenumber": pa.int32(),
        "l_partkey": pa.int64(),
        "l_quantity": pa.float64(),
    },
    "part": {"p_partkey": pa.int64(), "p_retailprice": pa.float64()},
}

PRODUCTS = ["P003"] * 6 + [
    "P1",
    "P10",
    "P2",
    "P4",
    "P5",
    "p1",
    " P2",
    "",
    "ß",
    "Ｐ",
    "🌿",
    None,
]
CATEGORIES = ["Tools", "tools", "Tools ", "Toys, Games", "Café", "", None]
QUANTITIES = [1, 1, 1, 2, 3, 7, 0, -2, None]
PRICES = [5, 5, 5, 25, 250, 1000, 1, 0, -4, 999_999_999, None]
DATES = [
    *(
        "2023-02-28",
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
        "2024-03-04",
        "2024-03-10",
    ),
    *(
        "2024-03-11",
        "2024-09-30",
        "2024-10-01",
        "2024-12-31",
        "2025-01-01",
        "1970-01-01",
    ),
]
BAD_DATES = [
    "2023-02-29",
    "2024-1-5",
    " 2024-01-01",
    "2024-01-01\n",
    "2024-01-01T00:00",
    "",
    None,
]
# The last timestamp falls in the America/New_York DST gap.
BASE_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 40),
    datetime(2024, 7, 1),
    datetime(2024, 3, 10, 2, 10),
]
OFFSET_SECONDS = [
    0,
    0,
    0.999999,
    1.5,
    599.5,
    600,
    600.000001,
    1200,
    1800,
    3600.000001,
    5400,
    4 * 86400,
]

# Synthetic payloads that are deliberately malformed or unusual.
EDGE_CASE_JSON = [
    "",
    " \t\r\n",
    "[]",
    " [ ]\n",
    "{}",
    "[{}, {}]",
    "null",
    "17",
    '"text"',
    "not json",
    "[1]",
    '[{"OrderID": "A"}, null]',
    '[{"OrderID": "A"}, "{}"]',
    '[[{"OrderID": "A"}]]',
    '[{"OrderID": "A"}, {"OrderID": "B"',
    '[{"OrderID": "A"}',
    '{"OrderID": "A"} trailing',
    '{"OrderID": "A"}, {"OrderID": "B"}',
    '[{"OrderID": "A"}], [{"OrderID": "B"}]',
    '[{"OrderID": "A"}]]',
    '{"OrderID": "A"}\n{"OrderID": "B"}\r[]\r\n',
    "{'OrderID': 'A'}",
    '{"OrderID": "A", "Quantities": [1 2], "OrderDate": "d"}',
    '{"orderid": "A", "Products": "P1", "Quantities": 1, "PriceMap": [1]}',
    '{"OrderID": 7, "CustomerID": true, "Products": [1, null, "P1"], "Quantities": [1, null, 2]}',
    '{"OrderID": "A", "Products": ["P1"], "Quantities": [1.0], "PriceMap": {"P1": 1}}',
    '{"OrderID": "A", "Products": ["P1"], "Quantities": ["1"], "PriceMap": {"P1": 2147483648}}',
    '{"OrderID": "A", "Products": "", "Quantities": [""], "PriceMap": {"P1": {"OrderID": "Z"}}}',
    '{"OrderID": "A", "Products": ["P1"], "Quantities": [3], "PriceMap": {"P1": 900, "P1": 1}}',
    '{"OrderID": "B", "PriceMap": {"P10": null, "P1": 2, "P10": 3, "🌿": 1, "Ｐ": -2147483648}}',
    '{"OrderID": "C", "Note": "a \\"quote\\" },{ [", "Extra": {"Deep": [[1, 2.5], {"x": null}]}}',
]
EDGE_CASE_PRODUCT_FILES = [
    'ProductID,ProductName,Category\nP003,"Desk, ""oak""",Office\nP1,,""\n\n007,Pen\n',
    'ProductID,ProductName,Category\r\nP003,Desk,"Toys, Games",surplus\r\n P2 ,a\\b,Café\r\n,x,y',
    "ProductID,ProductName,Category\n",
]
EDGE_CASE_SHOPPER_FILES = [
    "id,name,location\n007,Ann,123\n+8,Bo,\n",
    'id,name,location\r\n2147483648,"Cy, Jr.",1e3,surplus\r\n\r\n-1',
    "id,name,location\n9223372036854775808, 1,.5\n3.0,NaN,1d",
    "id,name,location",
    "location,score\n5,2147483647\n6,-2147483648\n",
    "",
]


def generate_edge_case_tables(seed=0):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        return choice(BASE_TIMESTAMPS) + timedelta(seconds=choice(OFFSET_SECONDS))

    def random_order():
        products = [choice(PRODUCTS) for _ in range(choice([0, 1, 1, 1, 2, 3, 5]))]
        quantities = [
            choice(QUANTITIES)
            for _ in range(len(products) + choice([0, 0, 0, 0, 1, -1]))
        ]
        keys = [key for key in [*products, choice(PRODUCTS)] if key is not None]
        prices = {
            key: choice(PRICES)
            for key in rng.sample(keys, len(keys))
            if rng.random() < 0.9
        }
        order_id = choice(["O-hot", f"O{rng.randrange(250)}", f"O{rng.randrange(250)}"])
        customer_id = choice(
            ["guest", f"C{rng.randrange(30)}", f"C{rng.randrange(30)}"]
        )
        fields = (
            order_id,
            customer_id,
            products,
            quantities,
            prices,
            choice(DATES * 3 + BAD_DATES),
        )
        return tuple(None if rng.random() < 0.04 else field for field in fields)

    def random_order_json(indent=None):
        names = (
            "OrderID",
            "CustomerID",
            "Products",
            "Quantities",
            "PriceMap",
            "OrderDate",
        )
        objects = [
            dict(zip(names, random_order(), strict=True))
            for _ in range(choice([1, 1, 4]))
        ]
        return json.dumps(
            choice([objects, objects[0]]), indent=indent, ensure_ascii=False
        )

    def random_product(ids):
        return choice([*ids, None]), choice(["a", "b", None]), choice(CATEGORIES)

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 5)

    def make_uploads(bodies):
        return [
            (n, f"file{rng.randrange(20)}", random_timestamp(), body)
            for n, body in enumerate(bodies)
        ]

    boundary_orders = [
        order("at-threshold", ["P9"], [4], {"P9": 250}),
        order("above-threshold", ["P9"], [1], {"P9": 1001}),
        order("all-zero", ["P9"], [0], {"P9": 3}, customer=""),
        order("wide", [f"W{n}" for n in range(300)]),
        *(order(f"wide{size}", [f"W{n}" for n in range(size)]) for size in (2, 40, 50)),
    ]
    catalog_ids = [*PRODUCTS[:10], "SS", "unsold"]
    revised_ids = ["P003", "P1", "p1", "new"]
    payloads = [None, *EDGE_CASE_JSON, *(random_order_json() for _ in range(60))]
    line_quantities = [
        1.0,
        2.9,
        -2.9,
        2147483647.5,
        3e9,
        -3e9,
        float("nan"),
        float("inf"),
        None,
    ]
    retail_prices = [0.125, -0.125, 9.99, 1.005, 3e7, float("nan"), None]
    return {
        "nested_orders": boundary_orders
        + with_duplicates([(*random_order(), random_timestamp()) for _ in range(600)]),
        "order_files": make_uploads(
            [
                *EDGE_CASE_JSON,
                *(random_order_json(choice([None, 2])) for _ in range(40)),
            ]
        ),
        "order_feed": with_duplicates(
            [(n, random_timestamp(), text) for n, text in enumerate(payloads)]
        ),
        "order_revisions": with_duplicates(
            [(n, random_timestamp(), *random_order()) for n in range(120)]
        ),
        "product_catalog": with_duplicates(
            [random_product(catalog_ids) for _ in range(16)]
        ),
        "product_files": make_uploads(EDGE_CASE_PRODUCT_FILES),
        "product_revisions": with_duplicates(
            [(n, random_timestamp(), *random_product(revised_ids)) for n in range(40)]
        ),
        "shoppers": [
            (
                choice(["guest", f"C{rng.randrange(30)}", None]),
                "name",
                choice(["Ax", "ax", None]),
            )
            for _ in range(60)
        ],
        "shopper_files": make_uploads(EDGE_CASE_SHOPPER_FILES),
        "orders": [
            (key, choice([1, None]), choice([random_timestamp(), None]))
            for key in range(12)
        ],
        "lineitem": [
            (
                rng.randrange(2, 14),
                choice([1, 2, None]),
                choice([*range(12), None]),
                choice(line_quantities),
            )
            for _ in range(200)
        ],
        "part": [(key + 4, price) for key, price in enumerate(retail_prices)],
    }


def write_tables(data_dir, tables):
    """Write each table to a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        records = [dict(zip(SCHEMAS[name], row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
