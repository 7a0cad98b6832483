"""Small raw tables of edge-case rows. All data, including the malformed text, is synthetic."""

import datetime
import json
import math
import random

from tests.support import day, utc_timestamp

STORES = ["S1", "s1", "М-2", " 007 "]
SKUS = [
    "0042",
    "A",
    "A ",
    "",
    'q"uote,comma',
    "ХЛ-1",
    "line\nbreak",
    "\\N",
    "😀",
    "\uffee",
]

_DATE_FORMATS = ["{:%d.%m.%Y}", "{:%Y-%m-%d}", " {:%Y/%m/%d} ", "{:%Y-%m-%d}T23:59:59"]
_INVALID_DATES = [
    None,
    "",
    "n/a",
    "31.02.2024",
    "00.00.0000",
    "01.01.0000",
    "2024-1",
    "٠١.٠١.٢٠٢٤",
]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -0.0, 0.0, -3.0, 900.0]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every raw table."""
    rng = random.Random(7)
    return {
        "till_sales": _generate_sales(rng),
        "stock_balances": _generate_stock(rng),
        "product_master": _generate_products(rng),
        "write_offs": _generate_losses(rng),
        "feed_responses": _generate_feed_responses(),
        "csv_exports": _generate_csv_exports(),
        "forecast_responses": _generate_forecast_responses(rng),
        "order_policies": _generate_policies(),
    }


def _generate_movement_rows(
    rng: random.Random, day_number: int, sku: str | None, **columns
) -> list[dict]:
    """Generate a row for ``day_number``, randomly corrupted, duplicated or resent weeks later."""
    base_time = utc_timestamp(f"{day(day_number)}T23:30")
    row = {
        "date": rng.choice(_DATE_FORMATS).format(day(day_number)),
        "product_id": sku,
        "sku": None if rng.random() < 0.1 else sku,
        "quantity": rng.randint(1, 120) / 8,
        "received_at": base_time
        + datetime.timedelta(days=rng.choice([0] * 8 + [1, 40])),
        **columns,
    }
    if rng.random() < 0.05:
        row["date"] = rng.choice(_INVALID_DATES)
    if rng.random() < 0.12:
        row["quantity"] = rng.choice(_EDGE_CASE_NUMBERS)
    reformatted_date = rng.choice(_DATE_FORMATS).format(day(day_number))
    late_duplicate = {
        **row,
        "date": reformatted_date,
        "received_at": base_time + datetime.timedelta(days=35),
    }
    return [row, *rng.choice([[]] * 8 + [[row], [late_duplicate]])]


def _generate_sales(rng: random.Random) -> list[dict]:
    sales = []
    for store in [*STORES, None]:
        for sku in [*SKUS, None]:
            for day_number in rng.sample(
                range(1, 71), rng.choice([1, 2, 3, 4, 6, 25, 50])
            ):
                for _ in range(rng.choice([1, 1, 2])):
                    sales += _generate_movement_rows(
                        rng, day_number, sku, store_id=store, amount=9.5
                    )
    base_row = {"date": "05.01.2024", "store_id": "S1", "sku": "A", "quantity": 1.0}
    return [
        *sales,
        {**base_row, "name": "x"},
        {**base_row, "category": "x"},
        {**base_row, "name": ""},
        base_row,
    ]


def _generate_stock(rng: random.Random) -> list[dict]:
    balances = [
        {"sku": SKUS[0], "quantity": 2.5},
        {"sku": SKUS[0], "warehouse_id": "W"},
    ]
    for sku in [*SKUS[1:-1], None]:
        for day_number in rng.sample(range(1, 71), 50):
            for warehouse in rng.sample(["W1", "W2", None], rng.randint(1, 2)):
                quantity = rng.choice([-2.0, 0.0, 0.0, 1.5, 4.0])
                balances += _generate_movement_rows(
                    rng, day_number, sku, warehouse_id=warehouse, quantity=quantity
                )
    return balances


def _generate_products(rng: random.Random) -> list[dict]:
    shelf_lives = ["0.5", "1", " 1.5 ", "2.00", "0", "-1", "3e1", "2d", "nan", "1,5"]
    return [
        {
            "product_id": sku,
            "sku": rng.choice([sku, None]),
            "name": rng.choice([None, "Bun", "bun"]),
            "category": rng.choice([None, None, "Bread", "Хлеб"]),
            "expiration_days": shelf_life,
            "received_at": utc_timestamp(
                rng.choice(["2024-01-31T23:30", "2024-02-01T00:00"])
            ),
        }
        for sku, sku_shelf_life in zip([*SKUS[:-1], None], shelf_lives, strict=True)
        for shelf_life in (sku_shelf_life, sku_shelf_life, None, "10")
    ]


def _generate_losses(rng: random.Random) -> list[dict]:
    reasons = [None, "", "  ", " Expired", "expired", "ИСТЁК СРОК"]
    return [
        row
        for sku in [*SKUS, "never sold", None]
        for day_number in rng.sample(range(1, 120), 12)
        for row in _generate_movement_rows(
            rng, day_number, sku, reason=rng.choice(reasons)
        )
    ]


def _generate_forecast_responses(rng: random.Random) -> list[dict]:
    responses = []
    for store in [*STORES, "closed"]:
        for sku in SKUS:
            for request_day in (50, 53, 53, 68):
                points = [
                    {
                        "date": rng.choice(
                            [f"{day(request_day + horizon)}"] * 9 + ["soon", None]
                        ),
                        "value": rng.choice(
                            [4.25, 7.5, 11, 0, -1.5, " 6 ", "6d", None, True]
                        ),
                        "lower": rng.choice([2, 2, None]),
                        "upper": 9.5,
                    }
                    for horizon in (-1, 0, 1, 2, 2, 3, 4, 5, 6)
                ]
                method = rng.choice(["ets", "ets", "Naive", 5, None])
                body = json.dumps(
                    {"method": method, "forecast": [None, *points, 3, {}]}
                )
                response = {
                    "request_id": len(responses),
                    "store_id": store,
                    "sku": sku,
                    "requested_at": utc_timestamp(f"{day(request_day)}T02:00"),
                    "http_status": rng.choice([200] * 9 + [None, 500]),
                    "body": rng.choice(
                        [body] * 12 + [body[:-9], f"{body} x", None, "[]", "{}"]
                    ),
                }
                responses += [response] * rng.choice([1, 1, 2])
    return responses


def _generate_feed_responses() -> list[dict]:
    sales = [
        {"Период": f"{n}.12.2024", "Код": "007", "Количество": n, "Сумма": "1.5"}
        for n in (28, 29, 30, 30)
    ]
    sales += [
        {" DATE ": "2024-01-01", "SKU": "B", "Qty": "2d", "Product Group": "Süß"},
        {
            "date": "2024-12-31",
            "sku": "B",
            "product_id": None,
            "menge": None,
            "qty": 1e1,
        },
        {"date": "2025-01-01", "sku": "too late"},
        {"date": "31.12.2024", "quantity": True},
        None,
        "text",
        [],
        {},
    ]
    stock = [
        {"Date": f"{n}.12.2024", "Code": "007", "balance": n - 28.5} for n in (30, 31)
    ]
    loss = {
        "Date": "31.12.2024",
        "item_id": "007",
        "loss": 1,
        "totalloss": None,
        "reason": " X ",
    }
    attributes = [
        {"ExpirationDays": "9", "DaysCount": 2, "ProductGroup": "Хлеб", "Other": {}},
        7,
        {
            "ExpirationDays": 0.5,
            "DaysCount": None,
            "Needfridge": True,
            "Needfreezer": "true",
        },
    ]
    items = [
        {"item_code": "007", "item_name": "Bun", "item_information": attributes},
        None,
        {"item_code": 8, "item_information": {"ExpirationDays": 1}},
    ]
    products = json.dumps({"success": True, "items": items}, indent=1)
    responses = [
        (1, "sales", 503, ""),
        (
            1,
            "inventory",
            200,
            json.dumps({"data": "none", "result": [], "records": stock}),
        ),
        (1, "losses", 200, json.dumps(loss)),
        (1, "products", 200, products),
        (2, "sales", 200, json.dumps(sales)[:-5]),
        (2, "inventory", 200, json.dumps(stock)),
        (2, "losses", None, json.dumps([loss])),
        (2, "products", 200, f"{products} trailing"),
        (3, "sales", 200, json.dumps({"data": [], "items": sales})),
        (3, "inventory", 204, "null"),
        (3, "losses", 399, "12"),
        (3, "products", 200, json.dumps(items)),
        (5, "Sales", 200, json.dumps(sales)),
        (5, "losses", 400, "[]"),
        (5, "products", 200, "<html>"),
        (5, "inventory", 200, None),
        (1, "sales", 200, json.dumps(sales[:2], ensure_ascii=False)),
        (1, "sales", 200, json.dumps({"results": sales})),
        (1, "losses", 200, '[{"note": 1, "note": 2}]'),
    ]
    return [
        {
            "response_id": response_id,
            "load_id": load_id,
            "feed": feed,
            "http_status": status,
            "body": body,
        }
        for response_id, (load_id, feed, status, body) in enumerate(responses)
    ]


def _generate_csv_exports() -> list[dict]:
    sales = (
        '\ufeff Datum ,Код,Menge,QTY,"Номер чека",Название\r\n'
        '01.03.2024,007,2,9,1,"Bun, ""soft""\r\nfresh"\r\n'
        '1.3.2024,007,2.0,8,1,"Bun, ""soft""\r\nfresh"\r\n'
        "\r\n"
        "02.03.2024,007,,4,1,back\\slash\r\n"
        "02.03.2024,007,,4,2,back\\slash\r\n"
        "03.03.2024,007\r\n"
        "04.03.2024,007,1,1,1,too,long\r\n"
        ",,,,,"
    )
    files = [
        (1, "sales.csv", sales),
        (2, "sales.csv", sales),
        (2, "inventory.csv", "SKU,Lager ID,balance\n007,W1,1\n007,W2,-0.5\n"),
        (2, "products.csv", "product_id,sku,ExpirationDays\n007,,0.5\n,B,n/a\n"),
        (2, "losses.csv", "date,sku,loss\n"),
        (2, "sales.csv.bak", sales),
        (
            4,
            "sales.csv",
            "\nstore_id,date,sku,sum\nS,2024-03-01,A,7\n,2024-03-01,A,1\n",
        ),
        (4, "inventory.csv", ""),
        (4, "products.csv", None),
        (5, "notes.txt", "nothing to load"),
        (6, "sales.csv", "date,sku\n2024-03-01,A\n"),
        (
            6,
            "series_1.csv",
            "x,QTY,Day,demand\na,5,1.3.2024\nb,6,1.3.2024,1,1\nc,x,?\n,7,2.3.2024",
        ),
        (
            6,
            "series_2.csv",
            "when,units\n" + "".join(f"{n % 9}.3.2024,{n}\n" for n in range(20)),
        ),
        (6, "series_3.csv", "date\n01.03.2024\n"),
        (6, "series_4.csv", "demand\n3\n"),
    ]
    return [
        {"file_id": file_id, "load_id": load_id, "file_name": name, "body": body}
        for file_id, (load_id, name, body) in enumerate(files)
    ]


def _generate_policies() -> list[dict]:
    return [
        {"policy_id": 1},
        {
            "policy_id": 2,
            "policy_mode": "WASTE_FIRST",
            "min_order_quantity": 0,
            "initial_stock": 0,
        },
        {"policy_id": 3, "policy_mode": " service_first", "round_to_pallet": True},
        {
            "policy_id": 4,
            "min_order_quantity": 9,
            "max_order_quantity": 3,
            "lead_time_days": -2,
        },
        {
            "policy_id": 5,
            "policy_mode": "Service_First",
            "round_to_pallet": True,
            "pallet_size": 0,
        },
        {"policy_id": 6, "lead_time_days": 3, "initial_stock": -4.5},
    ]
