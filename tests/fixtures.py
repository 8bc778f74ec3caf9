"""A small hand-made dataset with known answers, written as the raw CSV feeds a store sends.

All names, addresses and emails here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

CUSTOMERS_CSV = """customer_id,first_name,last_name,city,state,zip,address1,address2,email,birthdate
1,Ann,Lee,Houston,TX,77002,1 Main St,,ann@example.com,01/05/1990
2,Bo,Diaz,Holtsville,NY,00501,2 Oak Ave,Apt 4,bo@example.com,
10,Cy,Lee,Houston,TX,77002,"3 Elm St, Rear",,cy@example.com,7/4/1985
11,Di,Park,Austin,TX,73301,4 Pine Rd,,di@example.com,00/00/0000
12,Ed,de Wit,Austin,TX,73301,5 Ash Ln,,ed@example.com,12/31/1970
"""

PRODUCTS_CSV = """product_id,name,price,qty_on_hand
1,Pen,$2.50,10
2,Desk,"$1,200.00",3
10,Lamp,$10.00,5
11,Mug,$4.00,0
"""

ORDERS_CSV = """order_id,customer_id,date_placed,date_shipped
100,1,2023-01-05,2023-01-07
101,2,2023-01-20,Cancelled
102,10,2023-02-01,2023-02-03
103,1,2023-02-10,2023-02-11
104,2,2023-03-01,2023-03-02
105,12,2023-03-05,2023-03-06
"""

ORDER_LINES_CSV = """order_id,product_id
100,1
100,1
100,2
101,10
102,1
102,10
103,1
105,1
"""

TAX_CSV = """State,ZipCode,Region,Combined,StateRate,County,City,Special,Risk
TX,77002,HOUSTON,0.0825,0.0625,0,0.01,0.01,1
State,ZipCode,Region,Combined,StateRate,County,City,Special,Risk
NY,501,SUFFOLK,0.0725,0.04,0.0325,0,0,1
"""

# (seq, op or price, order, product, quantity or new price)
CHANGE_SCRIPT = [
    (1, "insert", 100, 10, 4),
    (2, "insert", 103, 10, 3),
    (3, "insert", 104, 10, None),
    (4, "update", 100, 10, 2),
    (5, "delete", 101, 10, None),
    (6, "price", None, 1, Decimal("3.00")),
    (7, "price", None, 1, Decimal("3.00")),
    (8, "insert", 104, 1, 2),
    (9, "update", 102, 1, 4),
    (10, "update", 105, 1, 2),
    (11, "insert", 100, 2, 1),
    (12, "insert", 999, 2, 1),
    (13, "delete", 103, 10, None),
]

EXPECTED_STATUS = {
    1: "accepted", 2: "insufficient_stock", 3: "accepted", 4: "insufficient_stock", 5: "accepted",
    8: "accepted", 9: "accepted", 10: "accepted", 11: "duplicate_key", 12: "orphan", 13: "no_such_line",
}


def _ts(seq: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=seq * 20)


def write_golden(folder: str) -> str:
    """Write the raw CSV feeds and the two typed change feeds into `folder`."""
    os.makedirs(folder, exist_ok=True)
    for name, text in [
        ("raw_customers", CUSTOMERS_CSV),
        ("raw_products", PRODUCTS_CSV),
        ("raw_orders", ORDERS_CSV),
        ("raw_order_lines", ORDER_LINES_CSV),
        ("tax_rates", TAX_CSV),
    ]:
        with open(os.path.join(folder, name + ".csv"), "w") as f:
            f.write(text)
    prices = [r for r in CHANGE_SCRIPT if r[1] == "price"]
    lines = [r for r in CHANGE_SCRIPT if r[1] != "price"]
    ts_type = pa.timestamp("us", tz="UTC")
    pq.write_table(pa.table({
        "seq": pa.array([r[0] for r in prices], pa.int64()),
        "ts": pa.array([_ts(r[0]) for r in prices], ts_type),
        "product_id": pa.array([r[3] for r in prices], pa.int64()),
        "new_price": pa.array([r[4] for r in prices], pa.decimal128(6, 2)),
    }), os.path.join(folder, "price_updates.parquet"))
    pq.write_table(pa.table({
        "seq": pa.array([r[0] for r in lines], pa.int64()),
        "ts": pa.array([_ts(r[0]) for r in lines], ts_type),
        "op": pa.array([r[1] for r in lines], pa.string()),
        "order_id": pa.array([r[2] for r in lines], pa.int64()),
        "product_id": pa.array([r[3] for r in lines], pa.int64()),
        "quantity": pa.array([r[4] for r in lines], pa.int32()),
    }), os.path.join(folder, "line_changes.parquet"))
    pq.write_table(pa.table({
        "lookup_id": pa.array([1, 2, 3], pa.int64()),
        "email": pa.array(["ann@example.com", "ANN@example.com", None], pa.string()),
    }), os.path.join(folder, "email_lookups.parquet"))
    return folder
