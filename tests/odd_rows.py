"""A small marketplace dataset in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted values. Rows may omit trailing columns,
which default to null.
"""

from datetime import date, datetime

from tallymart.schema import extracts

EARLY, RECENT = date(2017, 6, 1), date(2018, 1, 1)
REVIEW_MESSAGE = 'veio "quebrado", C:\\temp\\\r\nsegunda linha\rterceira\n📦 NULL\\'


def make_order(
    order_id, purchase, delivery=None, estimate=None, status="delivered", customer="c1"
):
    return order_id, customer, status, purchase, purchase, purchase, delivery, estimate


def items(order_id, *prices, product="p1", seller="s1"):
    ship_by = "2017-11-01 12:00:00"
    return [
        (order_id, str(n), product, seller, ship_by, p, "5.5")
        for n, p in enumerate(prices, 1)
    ]


def make_change(update_id, day, received_month, *payload):
    return (
        update_id,
        datetime(2018, 10, day),
        datetime(2018, received_month, 28),
        *payload,
    )


ORDERS = [
    make_order(
        "split", "2017-11-01 23:59:00", "2017-11-02 00:01:00", "2017-11-10 00:00:00"
    ),
    make_order(
        "thirds", "2017-11-03 08:00:00", "2017-11-10 10:00:00", "2017-11-10 00:00:00"
    ),
    make_order(
        "halves", "2017-11-03 09:00:00", "2017-11-10 00:00:00", "2017-11-10 00:00:00"
    ),
    make_order(
        "tie", "2018-01-31 10:00:00\t", " 2018-01-30 10:00:00", "", customer="c2"
    ),
    make_order("free", "2016-02-29 10:00:00", status="canceled", customer="c3"),
    make_order(
        "blank", "2017-01-01 10:00:00", "sem data", "2017-01-09 00:00:00", customer="c4"
    ),
    make_order(
        "skipped_hour",
        "2017-10-15 00:30:00",
        "2017-10-16 00:10:00",
        "2017-10-14 00:00:00",
    ),
    make_order(
        "refund",
        "2018-05-01 10:00:00",
        "2018-05-09 10:00:00",
        None,
        "Delivered",
        "too_long",
    ),
    make_order(
        "overflow",
        "2018-05-02 10:00:00",
        None,
        "2018-05-01 00:00:00",
        None,
        "late_comer",
    ),
    make_order(
        "unpaid", "2019-12-31 23:59:59", None, "2099-12-31 00:00:00", " shipped ", None
    ),
    make_order(
        "itemless", "2018-02-01 10:00:00", None, "2018-02-10 00:00:00", "created", "c5"
    ),
    make_order("too_early", "2015-12-31 23:59:59", "2016-01-05 10:00:00"),
    make_order("too_late", "2019-12-20 10:00:00", "2020-01-01 00:00:00"),
    make_order(
        "undated", "2018-02-30 10:00:00", "2018-03-01T10:00:00", "2018-03-01 24:00:00"
    ),
]

ITEMS = [
    *items("split", "60"),
    ("split", "2", "p2", "s2", "2017-13-01 00:00:00", " 40.0 ", "1e3"),
    *items("thirds", "10", "10"),
    ("thirds", "3", "p2", "s2", None, "10", "0.01"),
    *items("halves", "1", "1", product="p3", seller="s3"),
    *items("tie", "1", "11", product="p4"),
    *items("free", "0", "0.00", product="late_comer", seller="late_comer"),
    *items("blank", "", "10", "12,50", "100000000.00", product=" p1\t", seller=None),
    *items("skipped_hour", "75.5", product="too_long", seller="too_long"),
    *items("refund", "-3", "10", "-1.01", product="N/A"),
    *items("overflow", "99999999.99", "-99999999.98"),
    *items("unpaid", None, product="p5"),
    *items("too_early", "7"),
    *items("too_late", "8"),
    *items("undated", "9"),
    *items("orphan", "11", "+5"),
]

PAYMENTS = [
    ("split", "1", "voucher", "1", "30"),
    ("split", "2", "voucher", "6", "30"),
    ("split", "3", "credit_card ", "3", "50"),
    ("thirds", "10", "voucher", "1", "50"),
    ("thirds", "9", "boleto", "1", "50"),
    ("halves", None, "boleto", "1", "0.05"),
    ("halves", "1", "debit_card", "3x", "R$ 40"),
    ("tie", "1", "pix", "2", "0.03"),
    ("tie", "1", "pix", "2", "0.03"),
    ("free", "1", None, "1", "10"),
    ("free", "1", "not_defined", "1", "10"),
    ("blank", "1", "debit_card", "", "20"),
    ("skipped_hour", "1", "boleto", "1", " "),
    ("refund", "1", "credit_card", "0", "-0.07"),
    ("overflow", "1", "credit_card", "1", "99999999.99"),
    ("overflow", "2", "credit_card", "1", "99999999.99"),
    ("nowhere", "1", "boleto", "1", "5"),
]

REVIEWS = [
    ("r1", "split", "5", None, None, "2017-11-03 00:00:00", "2017-11-03 10:00:00"),
    (
        "r2",
        "split",
        "1",
        "\r\n",
        REVIEW_MESSAGE,
        "2017-11-05 00:00:00",
        "2017-11-05 10:00:00",
    ),
    (
        "r3",
        "thirds",
        "2",
        "NULL",
        "atraso " * 4000,
        "2017-11-10 00:00:00",
        "2017-11-10 00:00:00",
    ),
    (
        "r3",
        "thirds",
        " 2",
        "NULL",
        "atraso " * 4000,
        "2017-11-10 00:00:00",
        "2017-11-10 00:00:00",
    ),
    ("r4", "thirds", "1", "N/A", None, "ontem", "2017-12-10 10:00:00"),
    ("r5", "thirds", "1", None, "N/A", "ontem", "2017-12-10 10:00:01"),
    ("r1", "halves", "10", "", "#1", None, None),
    ("r6", "tie", "cinco"),
    ("r7", "skipped_hour", "1", None, None, None, "2017-10-15 00:30:00"),
    ("r8", "nowhere", "0"),
]

CUSTOMERS = [
    ("c1", "ana", "1037", " são paulo ", "SP"),
    ("c2", "ana", "2000", "rio", "rj"),
    ("c3", None, "30000123", None, ""),
    ("c4", "bia", "0", "📦" * 100, "SP"),
    ("c5", "N/A", "40000", "longe", "AM"),
    ("too_long", "caio", "1037", "são paulo", "ABC"),
]

SELLERS = [
    ("s1", "30000", 'vila "alta", norte', "MG"),
    ("s2", "01037", "são paulo", "SP"),
    ("s3", "centro", None, None),
    ("too_long", "1037", "x" * 101, "SP"),
]

PRODUCTS = [
    ("p1", "velas ", 40, 300, 1, 500, 10, 10, 10),
    ("p2", None, None, None, None, 0),
    ("p3", "VELAS", 40, 300, 1, 900, 10, 10, 10),
    ("p4", "redes", 20, 900, 2, 2500, 60, 20, 20),
    ("p5", "pipas"),
    ("too_long", "y" * 101),
]

GEOLOCATION_POINTS = [
    (7, "01037", -40.0, -46.0, "sao  paulo", "SP", EARLY),
    (3, "01037", -10.0, -46.0, "São Paulo", None, EARLY),
    (9, "01037", -10.0, -46.0, "sa\u0303o paulo", "RJ", RECENT),
    (1, "01037", None, None, None, None, EARLY),
    (10, "01037", None, None, "osasco", "SP", RECENT),
    (11, "01037", None, None, "osasco", "SP", RECENT),
    (12, "2000", -22.9, -43.2, "rio", "RJ", None),
    (13, "30000", -19.9, -43.9, "vila alta", "ES", RECENT),
    (14, "30000", float("nan"), -43.9, "vila alta", "MG", EARLY),
    (15, "30000", -999999.9999999999, float("inf"), "vila alta", "MG", EARLY),
    (16, "40000", -3.0, -460.0, "longe", "AM", EARLY),
    (17, "00000", 0.0, 0.0, "nada", "SP", EARLY),
    (18, " ", -1.0, -1.0, "nada", "SPX", RECENT),
]

ORDER_CHANGES = [
    make_change(
        5, 9, 10, *make_order("split", "2017-12-01 10:00:00", status="canceled")
    ),
    make_change(
        6, 2, 11, *make_order("split", "2017-11-01 10:00:00", status="shipped")
    ),
    make_change(7, 3, 10, *make_order("thirds", "2020-06-01 10:00:00")),
    make_change(7, 3, 10, *make_order("thirds", "2020-06-01 10:00:00")),
    make_change(
        9,
        4,
        10,
        *make_order("orphan", "2018-09-01 10:00:00", "", "2018-10-06 00:00:00", None),
    ),
    make_change(
        8, 4, 11, *make_order("orphan", "2018-09-01 10:00:00", "2018-10-04 10:00:00")
    ),
    make_change(
        10,
        5,
        10,
        *make_order(
            " new", "2018-10-01 10:00:00", "", "2018-10-20 00:00:00", "shipped"
        ),
    ),
    make_change(
        11,
        20,
        11,
        *make_order(
            None, "2018-10-01 10:00:00", None, "2018-10-02 00:00:00", "shipped"
        ),
    ),
    make_change(
        12, 6, 11, *make_order("free", "1970-01-01 00:00:00", status="unavailable")
    ),
]

PROFILE_CHANGES = [
    make_change(1, 9, 10, "customer", "c1", "bia", "1037", None, "SP"),
    make_change(2, 1, 11, "customer", "c1", "dora", "1037", "antiga", "SP"),
    make_change(3, 2, 10, "customer", "c2", "ana", "2000", "rio\t", "rj"),
    make_change(4, 9, 10, "customer", "c2", "eva", "2000", "rio", "RJX"),
    make_change(
        5, 2, 10, " customer", "late_comer", "fabi", "30000", "vila alta", "MG"
    ),
    make_change(
        5, 2, 10, " customer", "late_comer", "fabi", "30000", "vila alta", "MG"
    ),
    make_change(6, 2, 10, "customer", "N/A", "gil"),
    make_change(7, 2, 10, "customer", None, "gil"),
    make_change(8, 2, 10, "courier", "c4", "hugo"),
    make_change(9, 2, 10, "seller", "too_long", None, "1037", "curta", "SP"),
    make_change(10, 2, 10, "seller", "s1", "z" * 51, "1037", "outra", "SP"),
    make_change(11, 2, 10, "seller", "s2"),
]

PRODUCT_CHANGES = [
    make_change(2, 5, 10, "p1", "redes", 40, 300, 1, 500, 10, 10, 10),
    make_change(1, 5, 11, "p1", "pipas", 40, 300, 1, 500, 10, 10, 10),
    make_change(3, 5, 10, "p4", " "),
    make_change(4, 5, 10, "p5", "pipas"),
    make_change(5, 5, 10, "late_comer", "novos"),
    make_change(6, 5, 10, "N/A", "nada"),
    make_change(7, 6, 10, "late_comer", "y" * 101),
]

EDGE_CASE_ROWS = {
    extracts.ORDERS: ORDERS,
    extracts.ORDER_ITEMS: ITEMS,
    extracts.ORDER_PAYMENTS: PAYMENTS,
    extracts.ORDER_REVIEWS: REVIEWS,
    extracts.CUSTOMERS: CUSTOMERS,
    extracts.SELLERS: SELLERS,
    extracts.PRODUCTS: PRODUCTS,
    extracts.GEOLOCATION: GEOLOCATION_POINTS,
    extracts.CATEGORY_TRANSLATION: [
        ("velas", " candles"),
        ("redes", ""),
        ("unused", "unused"),
    ],
    extracts.ORDER_UPDATES: ORDER_CHANGES,
    extracts.PROFILE_UPDATES: PROFILE_CHANGES,
    extracts.PRODUCT_UPDATES: PRODUCT_CHANGES,
}
