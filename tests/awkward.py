"""Test data for a small station chain, covering every edge case the source schemas allow.

All data is synthetic, including the deliberately corrupted invoices.
"""

import random
from collections import Counter
from datetime import datetime, timedelta

from tests.builders import (
    file,
    folder,
    followup,
    invoice,
    line,
    product,
    purchase,
    registry_entry,
    sale,
    daily_sales_series,
    snapshot,
    station,
)

HUGE_ID = 2**40 + 7
STATION_IDS = [1, 1, 1, 2, 3, 4, 5, 6, HUGE_ID, 99]
PRODUCT_IDS = [1, 1, 1, 2, 4, HUGE_ID, 77]
TAX_IDS = [None, "", " ", "WALK-IN", "WALK-IN", "WALK-IN", "walk-in", "WALK-IN "]
NAMES = [None, "", "Ávila", "Zamora", "zamora", "～", "🚚 Fletes"]
FIRST_DAY = datetime(2024, 10, 20)


def generate_tables(seed=7):
    rng = random.Random(seed)
    sales = _facts(rng, sale, "customer", 2500, 90)
    purchases = _facts(rng, purchase, "supplier", 400, 560)
    sales += daily_sales_series([50] * 70, "2025-01-05", station_id=7)
    sales += daily_sales_series([10, 20] * 10, "2025-05-01", station_id=7, product_id=2)
    sales += [sale("2025-03-09 02:30:00", 5)]
    sales += [sale("2025-06-27", 3, total=0, station_id=7, product_id=5)]
    sales += [
        sale(row["received_at"], 7, 1, **_get_station_product_key(row))
        for row in purchases[:20]
    ]
    sales += [sale("2024-10-02", 9, loaded_at="2025-07-01 02:00:00")]
    purchases += [
        purchase(row["received_at"], 5, 23, **_get_station_product_key(row))
        for row in purchases[:10]
    ]
    return {
        "stations": [
            station(1, 3333.333337),
            station(2, None, name=None),
            station(3, 0),
            station(4, 900, active=False),
            station(5, 900, active=None),
            station(6, -50),
            station(7, 5000),
            station(8, 700, name="Never opened"),
            station(HUGE_ID, 1777.7),
        ],
        "products": [
            product(1, "Regular"),
            product(2, "Etanol"),
            product(4, "Retirado", active=None),
            product(HUGE_ID, "Premium", active=False),
        ],
        "folders": [
            folder(9, "in/sales", "compra", 2),
            folder(3, "in/sales"),
            folder(2, "in/z [norte]/ventas 100%", station_id=HUGE_ID),
            folder(4, "in/purchases", "compra"),
            folder(5, "in/other", "Venta", 99),
            folder(6, "in/nothing"),
        ],
        "files": _files(rng, sales[0]["uuid"], purchases[0]["uuid"]),
        "registry": _generate_registry(rng, sales, purchases),
        "sales": sales,
        "purchases": purchases,
        "snapshots": _generate_snapshots(rng),
        "followups": _generate_followups(rng),
    }


def _get_station_product_key(row):
    return {"station_id": row["station_id"], "product_id": row["product_id"]}


def _random_station_product_key(rng):
    return {
        "station_id": rng.choice(STATION_IDS),
        "product_id": rng.choice(PRODUCT_IDS),
    }


def _random_timestamp(rng):
    seconds = rng.randrange(254 * 86400)
    microseconds = rng.choice([0, 0, 17])
    return FIRST_DAY + timedelta(seconds=seconds, microseconds=microseconds)


def _facts(rng, build_row, party_role, count, max_litres):
    rows = []
    for i in range(count):
        event_time = _random_timestamp(rng)
        load_delay = timedelta(days=rng.choice([0, 1, 1, 1, 1, 2, 30, 150]))
        fields = _random_station_product_key(rng) | {
            # Skewed key: a third of the rows share one uuid, across stations, months and both tables.
            "uuid": "hot" if i % 3 == 2 else f"{party_role}-{i // 2}",
            "line_no": rng.choice([1, 1, 2, 3, 70, 500]),
            f"{party_role}_tax_id": rng.choice(
                [*TAX_IDS, *[f"ID{rng.randrange(300)}"] * 6]
            ),
            f"{party_role}_name": rng.choice(NAMES),
        }
        litres = rng.uniform(1, max_litres) * rng.choice([1] * 40 + [6])
        price = rng.choice([0, -3, 200, *[rng.uniform(18, 23)] * 40])
        total = rng.choice([0, -150.005, *[None] * 20])
        rows.append(
            build_row(
                event_time, litres, price, total, event_time + load_delay, **fields
            )
        )
    duplicates = [
        row | {"loaded_at": row["loaded_at"] + timedelta(days=i % 2)}
        for i, row in enumerate(rows[50:90])
    ]
    return rows + duplicates


def _generate_registry(rng, sales, purchases):
    unregistered_uuids = {sales[0]["uuid"], purchases[0]["uuid"]}
    line_counts = Counter(row["uuid"] for row in sales + purchases)
    metadata_by_uuid = {
        row["uuid"]: (kind, row["station_id"])
        for kind, facts in (("venta", sales), ("compra", purchases))
        for row in facts
    }
    rows = [registry_entry("only-registered"), registry_entry("no-fuel", 0)]
    for uuid, (kind, station_id) in metadata_by_uuid.items():
        if uuid not in unregistered_uuids:
            line_count = line_counts[uuid] + rng.choice([-1, 1, *[0] * 30])
            registered_kind = rng.choice(["compra", *[kind] * 30])
            rows.append(registry_entry(uuid, line_count, registered_kind, station_id))
    return rows


def _generate_snapshots(rng):
    fixed_dates = [
        "2024-09-01",
        "2024-10-01",
        "2024-10-02",
        "2024-10-10",
        "2025-01-01",
        "2025-03-31",
    ]
    snapshot_dates = [
        rng.choice([*fixed_dates, *[_random_timestamp(rng)] * 6]) for _ in range(200)
    ]
    rows = [
        snapshot(date, rng.uniform(-100, 1500), **_random_station_product_key(rng))
        for date in snapshot_dates
    ]
    rows.append(snapshot("2023-02-28", 400))
    return list(
        {
            (*_get_station_product_key(row).values(), row["business_date"]): row
            for row in rows
        }.values()
    )


def _generate_followups(rng):
    rows = []
    for _ in range(900):
        alert_date = _random_timestamp(rng).replace(
            hour=0, minute=0, second=0, microsecond=0
        )
        hours = rng.choice([None, 3, 26, 30, 30.000001, 50, 74, 200])
        rows.append(
            followup(
                alert_date,
                hours and alert_date + timedelta(hours=hours),
                **_random_station_product_key(rng),
            )
        )
    return rows + rows[:50]


def _files(rng, sale_uuid, purchase_uuid):
    xml_declaration = '<?xml version="1.0" encoding="{}"?>'.format
    other_xmlns = 'xmlns:o="http://fleet.example/vouchers"'
    tax_stamp = '<t:TimbreFiscalDigital xmlns:t="http://tax.example/TimbreFiscalDigital" UUID="first"/>'
    contents = {
        "empty": b"",
        "cut off": invoice("cut")[:150],
        "binary": b"%PDF-1.4\n\xe6\xff",
        "bare ampersand": invoice("amp").replace("&amp;", "&"),
        "trailing text": invoice("trail") + "more",
        "undeclared latin": invoice("latin-0").encode("latin-1"),
        "unknown encoding": xml_declaration("no-such-code") + invoice("code"),
        "external entity": '<!DOCTYPE x [<!ENTITY e SYSTEM "file:///no/such/file">]><x>&e;</x>',
        "web page": "<html><body/></html>",
        "latin": (xml_declaration("ISO-8859-1") + invoice("latin-1")).encode("latin-1"),
        "wide": (xml_declaration("UTF-16") + invoice("wide")).encode("utf-16"),
        "_marked": (xml_declaration("UTF-8") + invoice("marked")).encode("utf-8-sig"),
        ".no prefix": invoice("plain").replace("xmlns:c", "xmlns").replace("c:", ""),
        "old (1) ñ+%20:#": invoice("old", version="3.3"),
        "no version": invoice("unversioned", version=None),
        "wrong namespace": invoice("wrong", namespace="http://tax.example/cfdi/3"),
        "no uuid": invoice(None),
        "empty uuid": invoice(""),
        "two complements": invoice(
            "second", first=f"<c:Complemento>{tax_stamp}</c:Complemento>"
        ),
        "empty first complement": invoice("hidden", first="<c:Complemento/>"),
        "empty first list": invoice(
            "nothing sold", first="<c:Conceptos/><c:Receptor/>"
        ),
        "look-alikes": invoice(
            "alike",
            f'<o:Concepto {other_xmlns} Cantidad="x"/><!-- {line()} --><c:Grupo>{line()}</c:Grupo>',
            line("\tmagna\n"),
            first=f'<o:Conceptos {other_xmlns}>{line()}</o:Conceptos><o:Emisor {other_xmlns} Rfc="NO"/>',
        ),
        "no list": invoice("listless").replace("Conceptos", "Otros"),
        "bad shop number": invoice("shop", line(), line("Café ☕", "12,50")),
        "mixed": invoice(
            "mixed",
            line(None),
            line("Diésel"),
            line("gasoil"),
            line("Diesel", "0"),
            line("Diesel ticket 18700", amount="-5"),
            line("premıum", " +1.5E1 ", None, None),
            line(quantity=None),
            line(quantity="0.0000004"),
            line(quantity="0.0000005"),
        ),
        "long": invoice("long", *[line(f"Magna {n}") for n in range(500)]),
        "skipped hour": invoice("dst", issued="2025-03-09T02:30:00.25-06:00"),
        "early": invoice("early", issued="2024-09-15"),
        "in registry": invoice("only-registered", issued="never"),
        "in sales": invoice(sale_uuid),
        "in purchases": invoice(purchase_uuid),
        "other case": invoice("ONLY-REGISTERED"),
    }
    rows = [file(f"in/sales/{name}.xml", content) for name, content in contents.items()]
    ignored_names = ["a.XML", "a.xml.tmp", "sub/a.xml", "procesados/latin.xml"]
    ignored_paths = [
        "top.xml",
        "in/Sales/a.xml",
        *[f"in/sales/{name}" for name in ignored_names],
    ]
    rows += [file(path, invoice(path)) for path in ignored_paths]

    folders = ["in/sales", "in/z [norte]/ventas 100%", "in/purchases", "in/other"]
    for i in range(120):
        uuid = "copied" if i % 2 else f"new-{rng.randrange(25)}"
        issued_at = rng.choice(
            ["2025-02-30", None, "2025-07-03 14:00:00", "2025-01-09T22:00:00Z"]
        )
        content = invoice(
            uuid, line(rng.choice(["Magna", "Premium"])), issued=issued_at
        )
        modified_at = datetime(2025, 7, 1) + timedelta(days=rng.randrange(9))
        path = f"{rng.choice(folders)}/{rng.choice('aZñ～🚚')}{i}.xml"
        rows.append(file(path, content, modified_at))
    return rows
