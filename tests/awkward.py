"""Generator for a small database of edge cases that still satisfies the declared keys.

All data is synthetic, including the malformed GUIDs and corrupt text lines.
Values are drawn from short lists, so ties, duplicates and skewed keys are common.
"""

import random
from datetime import datetime, timedelta

from tests.rows import make_change_record, make_guid, header, line

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "\\N",
    "é😀",
]
AMOUNTS = ["0", "0.0001", "1.2345", "-7.5", "100", "100", "99999999999.9999"]
DISCOUNTS = ["0", "0", "0.0125", "0.5", "1", "-0.3333", "2"]
ORDER_TIMES = [
    "2009-12-31 23:59:59.999999",
    "2010-01-01",
    "2019-03-01 08:00",
    "2020-02-28 13:14:15",
    "2020-02-29",
    "2020-02-29",
    "2020-03-08 02:30",
    "2020-12-31 23:59:59.997",
    "2021-01-01",
]
CHANGE_TIMES = [
    "2021-03-13 02:30",
    "2021-03-14 02:30",
    "2021-03-15 02:30:00.000001",
    "2021-11-06 01:30",
    "2021-11-07 01:30",
]
DELAYS = [
    timedelta(0),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
    timedelta(days=9),
]
DATE_KEYS = [
    None,
    -5,
    0,
    20100101,
    20200000,
    20200229,
    20200230,
    20200300,
    20201399,
    2**31 - 1,
]
BAD_FIELDS = [
    *[
        "",
        " 1",
        "1 ",
        "+1",
        "1,5",
        "1.",
        ".5",
        "1.23456",
        "1e3",
        "-",
        "-0",
        "007",
        "１",
        "1\n",
    ],
    *[
        "32768",
        "-32768",
        "9223372036854775808",
        "1000000000000000",
        "0" * 60 + "1",
        "x" * 26,
    ],
    *[
        "2021-02-29 00:00:00",
        "1752-12-31 23:59:59",
        "2020-01-01 24:00:00",
        "2020-01-01 00:00:60",
    ],
    *[
        "2020-01-01 00:00:00.12",
        "2020-01-01T00:00:00",
        "2020-03-08 02:30:00",
        "a|b",
        "😀" * 25,
    ],
]

ORDER_IDS = [-3, 0, *range(1, 30), 4095, 4097, 10**12]
LINE_IDS = [-70, *range(-2, 130), 8191, 8192, 2**53 + 1]
CUSTOMER_IDS = [-1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 2**53 + 1, 2**53 + 3]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def make_customer(customer_id: int | None) -> dict:
        return {
            "customer_id": customer_id,
            "customer_name": choice(TEXTS),
            "segment": choice([None, "a", "A"]),
            "territory_id": choice([None, 1]),
            "parent_customer_id": choice([None, 99, customer_id, *CUSTOMER_IDS]),
        }

    def make_header(order_id: int | None, timestamps: list[str]) -> dict:
        return header(
            order_id,
            choice(timestamps),
            due_date=choice(timestamps),
            ship_date=choice([None, None, "2030-01-01", *timestamps]),
            status=choice([1, 4, 5, 5, 6]),
            account_number=choice([None, "", "AC-001", "AC-2\n"]),
            purchase_order_number=choice(TEXTS),
            customer_id=choice([1, 1, 1, 1, 1, 99, *CUSTOMER_IDS]),
            sales_person_id=choice([None, 1, 2, 3]),
            territory_id=choice([None, 1, 2, 3, 99]),
            credit_card_id=choice([None] * 9 + list(range(9))),
            sub_total=choice(AMOUNTS),
            tax_amt=choice(AMOUNTS),
            freight=choice(AMOUNTS),
            comment=choice([*TEXTS, "😀" * 128, "x" * 129]),
        )

    def make_line(line_id: int | None, order_ids: list[int | None]) -> dict:
        return line(
            line_id,
            choice(order_ids),
            carrier_tracking_number=choice(TEXTS),
            order_qty=choice([-32768, -1, 0, 1, 1, 3, 32767]),
            product_id=choice([1, 1, 1, 2, 2, 3, 4, 5, 10, -9]),
            special_offer_id=choice([1, 2]),
            unit_price=choice(AMOUNTS),
            unit_price_discount=choice(DISCOUNTS),
        )

    def make_feed(row_images: list[dict], invalid_overrides: list[dict]) -> list[dict]:
        changes = []
        for change_id, row_image in enumerate(row_images, -3):
            if rng.random() < 0.3:
                row_image = row_image | choice(
                    [choice(invalid_overrides), {choice(list(row_image)): None}]
                )
            changed_at = choice(CHANGE_TIMES)
            received_at = datetime.fromisoformat(changed_at) + choice(DELAYS)
            row = make_change_record(
                change_id,
                choice("IIIUUDX"),
                row_image,
                changed_at,
                received_at=received_at,
            )
            changes += [row] * choice([1, 1, 3])
        return rng.sample(changes, len(changes))

    def make_export_line(line_id: int) -> str | None:
        fields = ["1", str(line_id), choice(["", "T 1"]), "-2", "3", "4", "5.5", "0"]
        fields += [make_guid(line_id).upper(), "2020-02-29 23:59:59.997"]
        fields[line_id % 10] = choice([fields[line_id % 10], *BAD_FIELDS])
        non_data_lines = [None, "", "sales_order_id|x", "sales_order_id", "|" * 9]
        return choice(["|".join(fields)] * 20 + non_data_lines)

    feed_order_ids = [None, *ORDER_IDS[:12], *range(100, 130)]
    feed_line_ids = [None, *LINE_IDS[:25], *range(500, 560)]
    skewed_order_ids = [7] * 12 + ORDER_IDS[:28] + [100, 10**12 + 2]
    guid_overrides = [
        {"rowguid": text}
        for text in ("", "É", "é", make_guid(1).upper(), make_guid(5) + "\n")
    ]
    earliest_shipped_order = header(31, ship_date="2009-01-01", territory_id=2)
    return {
        "order_header": [
            *(make_header(i, ORDER_TIMES) for i in ORDER_IDS),
            earliest_shipped_order,
        ],
        "order_detail": [make_line(line_id, skewed_order_ids) for line_id in LINE_IDS],
        "sales_customer": [make_customer(customer_id) for customer_id in CUSTOMER_IDS],
        "sales_product": [
            {
                "product_id": i,
                "product_name": choice(TEXTS),
                "subcategory_id": s,
                "list_price": 3,
            }
            for i, s in {1: 1, 2: 2, 3: 3, 4: 99, 5: None, 6: 1, -9: 4}.items()
        ],
        "product_subcategory": [
            {"subcategory_id": i, "category_id": c, "subcategory": choice(TEXTS)}
            for i, c in {1: 1, 2: 2, 3: 99, 4: None}.items()
        ],
        "product_category": [
            {"category_id": i, "category": name} for i, name in {1: "a", 2: ""}.items()
        ],
        "sales_territory": [
            {"territory_id": i, "territory_name": choice(TEXTS), "region": region}
            for i, region in {1: "a", 2: "a ", 3: None}.items()
        ],
        "order_header_feed": make_feed(
            [make_header(choice(feed_order_ids), CHANGE_TIMES) for _ in range(70)],
            [*guid_overrides, {"status": 256}, {"revision_number": 70000}],
        ),
        "order_detail_feed": make_feed(
            [make_line(choice(feed_line_ids), feed_order_ids) for _ in range(90)],
            [
                *guid_overrides,
                {"order_qty": 32768},
                {"carrier_tracking_number": "x" * 26},
            ],
        ),
        "sales_customer_feed": make_feed(
            [
                make_customer(choice([None, 1, 1, 1, 50, 51, 99, *CUSTOMER_IDS[:6]]))
                for _ in range(60)
            ],
            [{"segment": ""}],
        ),
        "order_detail_export": [
            {
                "export_line_id": i,
                "file_name": "lines.txt",
                "line_text": make_export_line(i),
            }
            for i in range(900)
        ],
        "report_request": [
            {
                "request_id": i,
                "from_date_key": choice(DATE_KEYS),
                "to_date_key": choice(DATE_KEYS),
                "customer_id": choice([None, 1, 1, 2, 77, 2**53 + 1]),
                "sales_person_id": choice([None, None, 2]),
                "product_id": choice([None, None, 1, 10]),
            }
            for i in range(150)
        ],
        "stored_fact_sales": [
            make_line(line_id, ORDER_IDS)
            | {
                "order_date_key": choice(
                    [20190301, 20191231, 20210101, *DATE_KEYS[1:]]
                ),
                "customer_id": 1,
                "territory_id": choice([None, 1, 2, 3, 99]),
                "sales_amount": choice([None, "0.000001", *AMOUNTS]),
            }
            for line_id in range(400)
        ],
        "stored_dim_product": [
            {
                "product_id": i,
                "category": choice(TEXTS[:4]),
                "subcategory": choice(TEXTS),
            }
            for i in (1, 2, 3, 4, 5, 6, -9)
        ],
    }
