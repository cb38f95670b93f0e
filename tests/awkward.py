"""Synthetic input tables for a small retail chain, covering edge cases and malformed records."""

import random
from datetime import datetime, timedelta

from tests.tables import INF, NAN

LARGE_ITEM_ID = 2**40 + 1
SHOPS = (0, 1, 17, -3)
ITEMS = (1, 2, 3, 4, 5, 6, LARGE_ITEM_ID)

WHOLESALE_SHOP = 30
LATE_SHOP = 31
NEW_SHOP = 32
UNREQUESTED_SHOP = 33
UNCATEGORISED_ITEM = 20
UNLISTED_ITEM = 21
LATE_ITEM = 22
NEW_ITEM = 23
UNREQUESTED_ITEM = 24

SALES_HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"


def make_sale(month, shop, item, price, units, days_late=1.0, day=10):
    """Build a daily sales row received ``days_late`` days after the sale date."""
    sale_date = datetime(2013 + (month or 0) // 12, (month or 0) % 12 + 1, day)
    return (
        f"{sale_date:%Y-%m-%d}",
        month,
        shop,
        item,
        price,
        units,
        sale_date + timedelta(days_late),
    )


def make_edge_case_tables():
    """Return the rows of every input table, keyed by table name."""
    requested_shops = (*SHOPS, WHOLESALE_SHOP, LATE_SHOP, NEW_SHOP)
    requested_items = (*ITEMS, UNCATEGORISED_ITEM, UNLISTED_ITEM, LATE_ITEM, NEW_ITEM)
    pairs = [(shop, item) for shop in requested_shops for item in requested_items]
    pairs = [pair for pair in pairs if pair != (1, 2)] + [
        (0, 1),
        (0, 1),
        (17, NEW_ITEM),
    ]
    return {
        "daily_sales": _make_typical_sales() + _make_edge_case_sales(),
        "item_catalog": [
            (1, 'Box, 12" "deluxe"\nsecond line', 7),
            (2, " padded \\ ", 0),
            (3, None, 7),
            (4, "Чай 🎁", 99),
            (5, "", 8),
            (6, "NA", 0),
            (LARGE_ITEM_ID, "x" * 5000, 8),
            (UNCATEGORISED_ITEM, "no category", None),
            (LATE_ITEM, "late", 7),
            (NEW_ITEM, "new", 8),
            (UNREQUESTED_ITEM, "unwanted", 8),
        ],
        "shops": [
            (0, "Mall"),
            (1, None),
            (17, 'The "Big" one'),
            (NEW_SHOP, "opening soon"),
        ],
        "item_categories": [(8, "Books"), (0, "Misc"), (7, None)],
        "forecast_requests": [
            (2**33 + index, *pair) for index, pair in enumerate(pairs)
        ],
        "submission_template": [
            (2**33 + index, 0.5) for index in range(2, len(pairs) + 3)
        ],
        "csv_files": _make_csv_files(),
        "ad_spend": _make_markets(),
    }


def _make_typical_sales():
    rng = random.Random(7)
    return [
        make_sale(
            month,
            shop,
            item,
            price=rng.choice([49.99, 100.0, 1250.5]),
            units=rng.choice([1.0, 1.0, 2.0, 0.25, 3.75, 6.0, -1.0]),
            days_late=rng.choice([1, 1, 1, 25, 400]) + rng.random(),
            day=rng.randint(1, 28),
        )
        for month in range(35)
        for rank, shop in enumerate(SHOPS, start=1)
        for item in ITEMS
        if item != 5 and rng.random() < 0.17 * rank
        for _ in range(rng.randint(1, 4))
    ]


def _make_edge_case_sales():
    invalid_dates = [
        "",
        None,
        "2014-02-30",
        "10.03.2014",
        "2014-3-10",
        " 2014-03-10",
        "0000-00-00",
    ]
    return [
        *(
            (text, *make_sale(14, 0, 1, 10.0, 1.0)[1:])
            for text in [*invalid_dates, "2014-03-10\n", "é"]
        ),
        ("2013-01-05", *make_sale(20, 1, 3, 10.0, 1.0)[1:]),
        *[make_sale(8, 1, 1, 20.0, 1.0)] * 3,
        make_sale(None, 0, 1, 10.0, 1.0),
        make_sale(5, None, 1, 10.0, 1.0),
        make_sale(5, 0, None, 10.0, 1.0),
        (None, None, None, None, None, None, datetime(2015, 9, 1)),
        make_sale(-1, 0, 1, 10.0, 1.0),
        make_sale(5, UNREQUESTED_SHOP, 1, 10.0, 1.0),
        make_sale(5, 0, UNREQUESTED_ITEM, 10.0, 1.0),
        make_sale(33, 0, UNCATEGORISED_ITEM, 10.0, 2.0),
        make_sale(33, 0, UNLISTED_ITEM, 10.0, 30.0),
        make_sale(34, LATE_SHOP, LATE_ITEM, 10.0, 1.0),
        # Received exactly at, and just before, the month-close cutoff.
        make_sale(0, 0, 1, 10.0, 1.0, days_late=23),
        make_sale(0, 0, 1, 10.0, 2.0, days_late=23 - 1e-9),
        # Item 5 has no other sales, so these cells contain only the rows below.
        make_sale(3, 0, 5, NAN, NAN),
        make_sale(4, 0, 5, None, 2.0),
        make_sale(5, 0, 5, 30.0, None),
        make_sale(6, 0, 5, 399999.99, 20.0),
        make_sale(7, 0, 5, 400000.0, 1.0),
        make_sale(8, 0, 5, -1.0, 3.0),
        make_sale(9, 0, 5, INF, 1.0),
        make_sale(10, 0, 5, -INF, 1.0),
        make_sale(11, 0, 5, INF, INF),
        make_sale(11, 0, 5, -INF, -INF),
        make_sale(12, 0, 5, 10.0, 25.0, days_late=1),
        make_sale(12, 0, 5, 10.0, -10.0, days_late=2),
        make_sale(13, 0, 5, 10.0, 25.0),
        make_sale(13, 0, 5, 10.0, -10.0),
        make_sale(20, 0, 5, 10.0, 15.0),
        make_sale(20, 0, 5, 10.0, 15.0, days_late=400),
        make_sale(32, 0, 5, 50.0, 1.0),
        make_sale(32, 0, 5, 50.0, -1.0),
        make_sale(32, 1, 5, -1.0, 0.0),
        # One pair with no valid months, and one with none after the training period.
        *(make_sale(month, 17, 5, 5.0, 48.0) for month in range(34)),
        *(make_sale(month, -3, 5, 5.0, 48.0) for month in range(26, 34)),
        # One pair and one entire shop with no training rows.
        *(make_sale(month, 1, 4, 5.0, 48.0) for month in range(3, 28)),
        *(
            make_sale(
                month,
                WHOLESALE_SHOP,
                item,
                5.0,
                24.0,
                days_late=1 + 900 * (item == LATE_ITEM),
            )
            for month in range(3, 28)
            for item in (*ITEMS, LATE_ITEM)
        ),
    ]


def _make_csv_files():
    """Build synthetic CSV downloads, both valid and deliberately malformed."""
    valid_sales = f"{SALES_HEADER}\n2013-01-02,0,1,2,9.5,1\n2013-01-02,0,1,2,9.5,1\n"
    contents = [
        ("sales", valid_sales),
        ("sales", valid_sales),
        ("sales", valid_sales.replace("\n", "\r\n")),
        ("sales", None),
        ("sales", ""),
        ("sales", "\N{BYTE ORDER MARK}\r\n\n"),
        ("sales", SALES_HEADER),
        ("sales", "<html><body>404 Not Found</body></html>"),
        ("sales", valid_sales.replace(",", ";")),
        ("sales", f"{SALES_HEADER},note,note\nx,0,1,2,9.5,1,a,b\n"),
        (
            "sales",
            '\N{BYTE ORDER MARK}"item_cnt_day",extra,"date",item_price,item_id,shop_id,'
            'date_block_num\n\n-1.25,a,"Jan 2, 2013","7",NA,NaN,""\n1,b,,1.,2,1,0\n'
            "1,c,x,1e3,2,1,0\n1,d,x,5, 2,1,0\n1,e,x,5,2.0,1,0\n1,f,x,5,1234567890123456789,1,0\n"
            '1,g,x,5,-123456789012345678,1,0\n1,h,x,5,٢,1,0\n1,i,x,5,2,1,"0\n"\n'
            "1,j,x,5,2,1\n1,k,x,5,2,1,0,\n \n,,,,,,",
        ),
        ("weather", valid_sales),
        (
            "items",
            'item_name,item_id,item_category_id\r\n"Two\r\n\r\nlines, ""quoted""",1,7\r\n'
            'ends in \\,50,8\r\n"""",51,\r\nlone\rreturn,52,8\r\nnameless,,8\r\n'
            "first,53,1\r\nsecond,53,2\r\n,3,7\r\nbad,x,1\r\n",
        ),
        (
            "items",
            "item_id,item_category_id,item_name\n50,9,tie won by file id\n4,NA,\n",
        ),
        ("shops", 'shop_name,shop_id,item_id\n" Cafe\u0301 ",1,not a number\n🎁,1,\n'),
        ("categories", "item_category_name,item_category_id\nBooks,8\nshort\n"),
        (
            "requests",
            "ID,shop_id,item_id\n1,0,1\n1,0,1\n2,0,1\n3,0,2\n4,,2\n4,0,2\n,0,1\n5,0,x\n",
        ),
        ("requests", "item_id,shop_id,ID\n3,0,3\n1,0,1\n"),
        ("submission", "ID,item_cnt_month\n1,0.5\n2,half\n"),
    ]
    fetched_at = datetime(2015, 11, 2)
    files = [
        (file_id, kind, fetched_at, text)
        for file_id, (kind, text) in enumerate(contents)
    ]
    stale_items = "item_name,item_id,item_category_id\nolder,52,1\n"
    return [*files, (99, "items", fetched_at - timedelta(days=1), stale_items)]


def _make_markets():
    rng = random.Random(3)
    spends = [[round(rng.uniform(0, 300), 1) for _ in range(3)] for _ in range(40)]
    rows = [
        (*spend, 3 + spend[0] / 20 + spend[1] / 5 + rng.random()) for spend in spends
    ]
    rows += [(None, 1.0, 1.0, 5.0), (1.0, NAN, 1.0, 5.0), (1.0, 1.0, -INF, 5.0)]
    rows += [(1.0, 1.0, 1.0, None), (1.0, 1.0, 1.0, INF)]
    return [(market_id, *row) for market_id, row in enumerate(rows)]
