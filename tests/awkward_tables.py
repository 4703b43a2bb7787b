"""Small edge-case tables covering ties, zero totals, invalid values and skewed keys.

All of the data, including the deliberately corrupted XML, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

from tallyhouse import schemas
from tests.support import (
    ARRIVAL_TIME,
    make_xml_document,
    make_record,
    rep_xml,
    make_sale_xml,
)

LONG_NAMES = ["x" * 256, "😀" * 255]
PRODUCT_NAMES = [
    "Dorvexamol",
    "dorvexamol",
    " Dorvexamol ",
    "Zorvex",
    "Mendax",
    *LONG_NAMES,
]
CUSTOMER_NAMES = [
    *["Acme", "acme", " Acme  ", "Acne", "Acnes", "cnes"],
    *["O'Brien & Co", "O'Brien  & co", "Zénith", "Ze\u0301nith", "薬局", "薬😀局"],
    *["a", "b", " ", "ab", "ba", 'The "<Night>" Counter', "y" * 300],
]
COUNTRIES = ["Arvenia", "Arvenia", "Arvenia", "arvenia", "Île Galdoria", "z" * 256]

EDGE_CASE_TEXTS = {
    "txn_date": [
        None,
        "",
        "2/30/2020",
        "1/5/20",
        " 02/29/2020 ",
        "1/5/2020 x",
        "13/1/2020",
    ],
    "cust": [None, "", " ", "Nowhere Ltd"],
    "prod": [None, "", "Novex", "novex"],
    "qty": [None, "", "n/a", "-3", " 4", "2.9"],
    "amount": [
        None,
        "",
        "NaN",
        "$5",
        "1,5",
        "-0.75",
        "1.25e3",
        "+7",
        "9" * 24,
        "3000000000",
    ],
    "country": [None, None, None, ""],
    "rep_id": [None, "", "r100", "0100", "200 ", "-1", "999"],
}

EDGE_CASE_DOCUMENTS = {
    "pharmaSalesTxn-empty.xml": "",
    "pharmaSalesTxn-prose.xml": "export finished",
    "pharmaSalesTxn-no-records.xml": "<txns>  <!-- none today --> </txns>",
    "pharmaSalesTxn-cut-after.xml": "<txns>" + make_sale_xml() * 4,
    "pharmaSalesTxn-cut-inside.xml": "<txns>" + make_sale_xml()[:40],
    "pharmaSalesTxn-mismatch.xml": make_xml_document(
        make_sale_xml(), "<salestxn><a></b></salestxn>", make_sale_xml()
    ),
    "pharmaSalesTxn-ampersand.xml": make_xml_document(
        "<salestxn><cust>A & B</cust></salestxn>"
    ),
    "pharmaSalesTxn-two-roots.xml": make_xml_document(make_sale_xml()) + "<txns/>",
    "pharmaSalesTxn-trailing.xml": make_xml_document(make_sale_xml()) + " done",
    "pharmaSalesTxn-other-tag.xml": make_xml_document(
        make_sale_xml("sale"), make_sale_xml("SalesTxn")
    ),
    "pharmaSalesTxn-some-other.xml": make_xml_document(
        make_sale_xml("sale"), make_sale_xml(), root="batch"
    ),
    "pharmaSalesTxn-dtd.xml": '<?xml version="1.0" encoding="ISO-8859-1"?>\r\n'
    '<!DOCTYPE txns SYSTEM "missing.dtd">\r\n'
    + make_xml_document(*[make_sale_xml(cust="Zénith")] * 4),
    "pharmaSalesTxn-entity.xml": '<!DOCTYPE txns [<!ENTITY co "Ac&#109;e">]>'
    + make_xml_document(*[make_sale_xml().replace("Acme", "&co;")] * 5),
    "pharmaSalesTxn-markup.xml": make_xml_document(
        make_sale_xml().replace("Acme", "<![CDATA[A<]]>c<!-- no -->m<b kind='x'>e</b>"),
        make_sale_xml().replace("<prod>", "<prod/><prod>"),
        make_sale_xml().replace(
            "<cust>", "<shipTo><cust>Far</cust><country/></shipTo><cust>"
        ),
        f"<salestxn>{make_sale_xml() * 3}</salestxn>",
        "<salestxn/>",
    ),
    "pharmaSalesTxn-decoys.xml": make_xml_document(
        *[
            f"{make_sale_xml(amount=str(n))}<!-- {make_sale_xml() * n} --><?x <salestxn ?>"
            for n in range(6)
        ],
        f"<note><![CDATA[{make_sale_xml() * 4}]]></note>",
    ).replace("<txns>", '<txns office="a>b">')
    + f"<!-- {make_sale_xml() * 4} -->",
    "pharmaSalesTxn-loose.xml": make_xml_document(
        "<cust>Loose</cust>",
        *[make_sale_xml()] * 6,
        "<country>Near</country><cust>Later</cust>",
        *[make_sale_xml()] * 6,
        "<country>Far</country><cust>Last</cust>",
    ),
    "pharmaSalesTxn-root-name.xml": make_xml_document(
        *[make_sale_xml(qty="7")] * 5, root="cust"
    ),
    "pharmaSalesTxn-absent.xml": make_xml_document(
        make_sale_xml(amount="77", country=None)
    ),
    "pharmaSalesTxn-blank.xml": make_xml_document(
        make_sale_xml(amount="77", country="")
    ),
    "pharmaSalesTxn-swap-1.xml": make_xml_document(
        make_sale_xml(qty="5"), make_sale_xml(qty="6")
    ),
    "pharmaSalesTxn-swap-2.xml": make_xml_document(
        make_sale_xml(qty="6"), make_sale_xml(qty="5")
    ),
    "old_pharmaSalesTxn-1.xml": make_xml_document(
        make_sale_xml(cust="Early", country=None)
    ),
    "pharmaSalesTxn-1.xml.bak": make_xml_document(make_sale_xml(cust="Early")),
    "pharmaSalesTxn-é.xml": make_xml_document(make_sale_xml(cust="Early")),
    "pharmasalestxn-1.xml": make_xml_document(make_sale_xml()),
    "archive/pharmaSalesTxn-1.xml": make_xml_document(make_sale_xml()),
}

ROSTER = make_xml_document(
    '<rep rID="r100"><firstName>Only</firstName></rep>',
    rep_xml("r100"),
    rep_xml("r0100", "Second"),
    rep_xml("200", "Ben", "Oak", "Moved"),
    rep_xml("r600", " Fay ", "Stone &amp; Co"),
    *map(rep_xml, ["R300", "rr300", "r300b", "r", " r300", "r" + "9" * 20]),
    "<rep><firstName>No</firstName><lastName>Key</lastName><territory>East</territory></rep>",
    rep_xml("r700", territory=""),
    root="roster",
)


def _generate_fields(rng):
    """Generate random sale fields, skewing a third of the records to one customer and product."""
    fields = {
        "txn_date": f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.choice([2020, 2022, 2023])}",
        "qty": str(rng.randint(1, 9)),
        "amount": str(rng.choice([-10, 10, 10, 25])),
        "country": rng.choice([*COUNTRIES[:5], None, None]),
        "rep_id": str(rng.randrange(100, 900, 100)),
    }
    if rng.random() > 1 / 3:
        fields["cust"] = rng.choice([*CUSTOMER_NAMES, *(f"New {n}" for n in range(60))])
        fields["prod"] = rng.choice(PRODUCT_NAMES)
    if rng.random() < 0.3:
        field_name = rng.choice(list(EDGE_CASE_TEXTS))
        fields[field_name] = rng.choice(EDGE_CASE_TEXTS[field_name])
    return fields


def _generate_sales(rng):
    months = [
        (2019, 11),
        (2020, 1),
        (2020, 3),
        (2020, 4),
        (2020, 12),
        (2021, 7),
        (2022, 8),
    ]
    sales = []
    for txn_id in [-5, 0, *range(3, 64), *range(65, 300), *range(400, 700), 2**40]:
        is_hot_key = rng.random() < 1 / 3
        cust_id = 2 if is_hot_key else rng.randint(1, 24)
        rep_id = (
            100 * rng.randint(1, 8)
            if is_hot_key
            else 100 * (cust_id // 4 + rng.randint(1, 2))
        )
        txn_date = date(*rng.choice(months), rng.choice([1, 1, 28]))
        amount = rng.choice([-100, 0, 25, 100, 100, 100, 400, 401])
        sales.append(
            (
                txn_id,
                rng.randint(1, 10),
                cust_id,
                rep_id,
                txn_date,
                rng.randint(0, 2),
                amount,
            )
        )
    int32_boundaries = [2**31 - 1, 2**31, -(2**31), -(2**31) - 1]
    sales += [
        (800 + n, 4, 5, 100, date(2021, n + 1, 1), 1, value)
        for n, value in enumerate(int32_boundaries)
    ]
    # A year that nets to zero, and a customer whose transactions are 89, 90 and 91 days apart.
    sales += [
        (900, 1, 1, 100, date(2018, 5, 5), 1, 9),
        (901, 1, 3, 200, date(2018, 8, 3), -1, -9),
    ]
    txn_dates = [date(2020, 1, 1) + timedelta(days) for days in (0, 89, 179, 270)]
    return sales + [
        (910 + n, 1, 30, 100, txn_date, 2 - 2 * n, 5)
        for n, txn_date in enumerate(txn_dates)
    ]


def build_edge_case_tables():
    rng = random.Random(7)
    record_counts = {
        f"pharmaSalesTxn-{n}.xml": 150 if n == 2 else 25 for n in range(1, 13)
    }
    documents = {
        name: make_xml_document(
            *(make_sale_xml(**_generate_fields(rng)) for _ in range(count))
        )
        for name, count in record_counts.items()
    }
    documents["pharmaSalesTxn-again.xml"] = documents["pharmaSalesTxn-3.xml"].replace(
        "\n  ", ""
    )
    files = [
        (name, ARRIVAL_TIME + timedelta(rng.randint(0, 2)), text)
        for name, text in (documents | EDGE_CASE_DOCUMENTS).items()
    ]

    records = []
    for name, count in record_counts.items():
        arrived_at = datetime(2023, rng.randint(1, 3), 28, 23, 59, 59)
        records += [
            make_record(name, 3 * n, arrived_at, **_generate_fields(rng))
            for n in range(count)
        ]
    # One fully valid file, which a strict load accepts.
    records += [
        make_record("pharmaSalesTxn-13.xml", n, cust=name)
        for n, name in enumerate(["a", "Fresh"])
    ]
    records += rng.sample(records, 30) + [records[0]] * 200
    rng.shuffle(records)

    return {
        schemas.TXN_FILES: files,
        schemas.REP_FILES: [
            ("pharmaReps.xml", ARRIVAL_TIME, ROSTER),
            (
                "archive/pharmaReps.xml",
                ARRIVAL_TIME,
                make_xml_document(rep_xml("r800")),
            ),
        ],
        schemas.TXN_RECORDS: records,
        schemas.PRODUCTS: [*enumerate(PRODUCT_NAMES, 1), (128, "Never sold")],
        schemas.CUSTOMERS: [
            (cust_id, name, rng.choice(COUNTRIES))
            for cust_id, name in enumerate(CUSTOMER_NAMES, 2)
        ],
        schemas.REPS: [
            (100, "Ada", "North", "East"),
            (200, "Ben", "Oak", "West"),
            (300, "Ada", "North", "east"),
            (400, "w" * 256, "Long", "West"),
            (950, "Never", "Sold", "West"),
        ],
        schemas.SALES: _generate_sales(rng),
        schemas.TXN_CORRECTIONS: [
            (
                key,
                *make_record(
                    name,
                    position,
                    ARRIVAL_TIME + timedelta(key % 3),
                    **_generate_fields(rng),
                ),
            )
            for key, (name, position, *_) in enumerate(
                [*rng.choices(records, k=700), ("none", 1)]
            )
        ],
    }
