"""Small marketplace test datasets. All sellers, transactions and malformed CSV lines are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from typing import Any

RECORDED_AT = "2024-07-01T00:00:00"

# Orders o1 to o5 fall on window boundaries. Return r1 is within 90 days of the cutoff although its order is not,
# and r3 comes after the cutoff. Seller c has no activity and joined after the cutoff.
THREE_SELLERS = {
    "sellers": [
        ("a", "Twin", "Shoes", "Eastport", "2023-01-01", "Gold", 1),
        ("b", "Twin", "Scarves", "Westport", "2023-06-15", "Silver", 0),
        ("c", "Empty", "Sports", "Eastport", "2024-04-10", "Bronze", 1),
    ],
    "seller_orders": [
        ("o1", "a", "2024-01-01", "100.00", 1, "Shoes", RECORDED_AT),
        ("o2", "a", "2024-03-01", "200.00", 1, "Shoes", RECORDED_AT),
        ("o3", "a", "2024-03-31", "300.00", 1, "Shoes", RECORDED_AT),
        ("o4", "a", "2024-05-31", "400.00", 1, "Shoes", RECORDED_AT),
        ("o5", "a", "2024-06-30", "500.00", 1, "Shoes", RECORDED_AT),
        ("o6", "b", "2023-12-30", "600.00", 1, "Scarves", RECORDED_AT),
        ("o7", "b", "2024-02-10", "50.00", 1, "Scarves", RECORDED_AT),
        ("o8", "b", "2024-05-05", "70.00", 1, "Scarves", RECORDED_AT),
    ],
    "order_returns": [
        ("r1", "o6", "b", "2024-01-05", "quality issue", RECORDED_AT),
        ("r2", "o7", "b", "2024-02-15", "size issue", RECORDED_AT),
        ("r3", "o3", "a", "2024-04-04", "damaged", RECORDED_AT),
    ],
    "product_listings": [
        ("l1", "a", "Boot", "Shoes", "110.00", "100.00"),
        ("l2", "a", "Clog", "Shoes", "200.00", "250.00"),
        ("l3", "a", "Mule", "Shoes", "50.00", "50.00"),
        ("l4", "b", "Shawl", "Scarves", "900.00", "900.00"),
    ],
    "dashboard_filters": [(1, [], None)],
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  padded  ",
    "NA",
    "null",
    "#hash",
    "a,b",
    '"',
    '""',
    'say "hi"',
    '"quoted", he said',
    "back\\slash\\",
    'back\\"quote',
    "tab\tbed",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends\n",
    "\r",
    "Crêpe",
    "Crêpe",
    "\U0001f9f6 yarn",
    "﻿marked",
    "long, " * 2000,
]

_CATEGORIES = [
    "Knit",
    "Knit",
    "Knit",
    "knit",
    "Knit ",
    "Crêpe",
    "Crêpe",
    "A, `b`.c",
    "*",
    "",
    None,
]
_CATEGORIES += ["Ａ", "\U0001f9f6"]
_CITIES = ["Port", "port", None]
_PRICES = [
    "0.00",
    "0.01",
    "1.01",
    "1.02",
    "10.00",
    "10.00",
    "20.00",
    "30.00",
    "33.33",
    "-5.00",
    "999.99",
    None,
]
_EDGE_DATES = [
    "2024-01-01",
    "2024-01-02",
    "2024-02-01",
    "2024-03-01",
    "2024-03-02",
    "2024-03-31",
    "2024-04-01",
    None,
]

_ORDER_HEADER = "order_id,seller_id,order_date,gmv,num_items,category"

_FEED_LINES = {
    "seller_orders": [
        "",
        'broken"header',
        _ORDER_HEADER,
        "o1,s1,2024-07-01,10.5,1,Knit",
        "o2,s1,2024-07-01,1,1,first",
        '"o2","s2","2023-02-01","-0.10","-3","a, ""b"""',
        "n1,,,,,",
        'n2,"","","","",""',
        'n3, s1 ,2024-02-29,9999999999.99,999999999,"two\nlines"',
        "n4,NA,0001-01-01,007,007,null",
        "n5,s1,1582-10-10,1,1,Knit",
        _ORDER_HEADER,
        ",s1,2024-07-01,1,1,Knit",
        '"",s1,bad,1,1,Knit',
        "x1,s1,2024-06-31,1,1,Knit",
        "x2,s1,2023-02-29,1,1,Knit",
        "x3,s1,2024-7-1,1,1,Knit",
        "x4,s1,2024-07-01,1e3,1,Knit",
        'x5,s1,2024-07-01,"1,249.50",1,Knit',
        "x6,s1,2024-07-01,1.234,1,Knit",
        "x7,s1,2024-07-01,1.,1,Knit",
        "x8,s1,2024-07-01,1,1234567890,Knit",
        "x9,s1,2024-07-01,1,٣,Knit",
        'y1,s1,2024-07-01,1,"1\n",Knit',
        "y2,s1,2024-07-01, 1,1,Knit",
        "y3,s1,2024-07-01,1,1",
        "y4,s1,2024-07-01,1,1,Knit,",
        'y5,s1,2024-07-01,1,1,"open',
        'y6,s1,2024-07-01,1,1,in"side',
        'y7,s1,2024-07-01,1,1,"after"wards',
        "o3,s1,2024-07-01,1,1," + '"' + 'x""' * 20_000 + '"',
    ],
    "sellers": [
        "seller_id,seller_name,category,city,join_date,account_tier,is_active",
        "same,Same,,,,Gold,1",
        "s1,Early,Knit,Port,2023-01-01,Gold,1",
        "s1,Late,,,,,",
        "s2,Bad,Knit,Port,01/02/2023,Gold,1",
        'fresh,"New, Ltd.",Knit,Port,2024-07-01,Bronze,1',
    ],
    "product_listings": [
        "listing_id,seller_id,product_name,category,listed_price,competitor_price"
    ],
    "unknown_feed": [
        '"id",big,blank,id',
        "1,1234567890123456789,,-0.5",
        "-2,1,,3",
        "3,4",
    ],
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple[Any, ...]]]:
    """Generate tables with nulls, ties, duplicates, late rows, spelling variants and a third of activity on one seller."""
    rng = random.Random(seed)
    choice = rng.choice
    seller_ids = [f"s{i}" for i in range(60)]

    def random_seller_id() -> str | None:
        return (
            "s0"
            if rng.random() < 1 / 3
            else choice([*seller_ids[:56], "", "stranger", None])
        )

    def random_order_id() -> str | None:
        return choice([f"o{rng.randrange(950)}"] * 6 + ["o0", None])

    def random_date() -> date | None:
        if rng.random() < 0.2:
            return (edge_date := choice(_EDGE_DATES)) and date.fromisoformat(edge_date)
        return date(2024, 6, 10) - timedelta(int(rng.expovariate(1 / 150)))

    def random_recorded_at(event_date: date | None) -> datetime:
        return datetime.fromordinal(
            (event_date or date(2024, 3, 1)).toordinal()
        ) + timedelta(choice([0, 0, 1, 40]))

    def add_duplicates(rows: list[tuple[Any, ...]]) -> list[tuple[Any, ...]]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
        return rng.sample(all_rows, len(all_rows))

    def make_listing(i: int) -> tuple[Any, ...]:
        return (
            f"l{i}",
            random_seller_id(),
            choice([*EDGE_CASE_TEXTS, None]),
            choice(_CATEGORIES),
            choice(_PRICES),
            choice(_PRICES),
        )

    tiers = ["Gold", "Silver", "Bronze", "gold", " Silver", None]
    sellers = [
        (
            seller_id,
            choice(EDGE_CASE_TEXTS),
            choice(_CATEGORIES),
            choice(_CITIES),
            random_date(),
            choice(tiers),
            int(i % 6 > 0),
        )
        for i, seller_id in enumerate([*seller_ids, ""], start=1)
    ]
    orders = [
        (
            f"o{i}",
            random_seller_id(),
            order_date,
            choice(_PRICES),
            choice([1, 2, None]),
            choice(_CATEGORIES),
            random_recorded_at(order_date),
        )
        for i, order_date in enumerate(random_date() for _ in range(900))
    ]
    # The latest order has a null seller ID but still determines the as-of date.
    orders.append(("last", None, date(2024, 6, 17), "1.00", 1, None, RECORDED_AT))
    reasons = [
        "quality issue",
        "size issue",
        "damaged",
        "Damaged",
        "quality issue ",
        "",
        None,
    ]
    returns = [
        (
            f"r{i}",
            random_order_id(),
            random_seller_id(),
            return_date,
            choice(reasons),
            random_recorded_at(return_date),
        )
        for i, return_date in enumerate(random_date() for _ in range(300))
    ]
    changes = []
    for change_id in range(300):
        operation = choice(["upsert", "upsert", "upsert", "delete", "UPSERT"])
        row = make_listing(rng.randrange(150, 290))
        changed_at = datetime(2024, 6, 28) + timedelta(
            days=rng.randrange(0, 38, 3), hours=choice([0, 23])
        )
        changes.append(
            (
                change_id,
                changed_at,
                operation,
                *(row[:1] if operation == "delete" else row),
            )
        )
    lines = [
        (name, line) for name, feed_lines in _FEED_LINES.items() for line in feed_lines
    ]
    return {
        "sellers": [*sellers, ("same", "Same", None, None, None, "Gold", 1)],
        "seller_orders": add_duplicates(orders),
        "order_returns": add_duplicates(returns),
        "product_listings": [
            *map(make_listing, range(250)),
            ("#unpriced", "s1", "Blank", "Unpriced"),
        ],
        "listing_changes": add_duplicates(changes),
        "csv_lines": [
            (line_id, name, f"{name}.csv", line)
            for line_id, (name, line) in enumerate(lines)
        ][::-1],
        "dashboard_filters": [
            (1, [], []),
            (2, None, ["High"]),
            (3, ["Knit", "Knit", None], ["Medium", "Medium", "low", None]),
            (4, [None], None),
            (5, ["*"], None),
            (6, ["", "Crêpe", "Unpriced"], ["Low", "High"]),
            (7, ["Umbrellas"], []),
            (8, None, [None]),
        ],
    }


def make_extreme_value_tables() -> dict[str, list[tuple[Any, ...]]]:
    """Return `THREE_SELLERS` extended with amounts, dates and IDs at the limits of their types."""
    max_amount = "9999999999999999.99"
    order_values = [
        *[("2024-03-20", max_amount, RECORDED_AT)] * 12,
        *[("2024-06-02", max_amount, "0001-01-01T00:00:00")] * 3,
        ("2024-05-02", "0.01", "9999-12-31T23:59:59"),
        ("2024-02-20", "0.01", RECORDED_AT),
        ("0001-03-01", f"-{max_amount}", RECORDED_AT),
        ("1582-10-10", "1.00", RECORDED_AT),
    ]
    prices = [
        *[(max_amount, "0.01")] * 12,
        ("0.01", max_amount),
        (f"-{max_amount}", max_amount),
    ]
    extra_rows = {
        "sellers": [
            ("huge", "Huge", "Gold Bars", "Port", "0001-01-01", "Gold", 2),
            ("", "Blank", "Gold Bars", "Port", "9999-12-31", "Gold", -1),
        ],
        "seller_orders": [
            *(
                (f"x{i}", "huge", order_date, gmv, 2**31 - 1, "Gold Bars", recorded_at)
                for i, (order_date, gmv, recorded_at) in enumerate(order_values)
            ),
            ("", "", "2024-01-20", f"-{max_amount}", -(2**31), "", RECORDED_AT),
        ],
        "order_returns": [
            ("", "", "", "9999-12-31", "", RECORDED_AT),
            ("old", "x0", "huge", "0001-01-01", "", RECORDED_AT),
        ],
        "product_listings": [
            (f"x{i}", "huge", "\x00", "Gold Bars", *pair)
            for i, pair in enumerate(prices)
        ],
        "listing_changes": [
            (
                -5,
                "0001-01-01T00:00:00",
                "upsert",
                "x0",
                "huge",
                "Bar",
                "Gold Bars",
                max_amount,
                max_amount,
            ),
            (2**62, "9999-12-31T00:00:00", "delete", "x1"),
        ],
        "csv_lines": [
            (
                2**62,
                "seller_orders",
                "late.csv",
                f"z,a,9999-12-31,{max_amount},1,Shoes",
            ),
            (-3, "", "", ","),
        ],
    }
    return {
        **THREE_SELLERS,
        **{
            name: THREE_SELLERS.get(name, []) + rows
            for name, rows in extra_rows.items()
        },
    }
