"""Builders for test rows and invoices. All names, tax IDs and identifiers are synthetic."""

import itertools
import os
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tankbook import schemas
from tankbook.sources.books import Books
from tankbook.streaming.batches import read_parquet_stream

TABLES = {
    "stations": ("stations", schemas.STATIONS),
    "products": ("fuel_products", schemas.PRODUCTS),
    "folders": ("inbox_folders", schemas.INBOX_FOLDERS),
    "files": ("invoice_files", schemas.INVOICE_FILES),
    "registry": ("invoice_registry", schemas.REGISTRY),
    "sales": ("fuel_sales", schemas.SALES),
    "purchases": ("fuel_purchases", schemas.PURCHASES),
    "snapshots": ("stock_snapshots", schemas.SNAPSHOTS),
    "followups": ("alert_followups", schemas.FOLLOWUPS),
}

_id_counter = itertools.count(1)


def day(iso_date):
    return date.fromisoformat(iso_date)


def dec(value):
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.000001"))


def _to_datetime(value):
    return datetime.fromisoformat(str(value))


def station(station_id, capacity=1000, active=True, name="Centro"):
    return {
        "station_id": station_id,
        "station": name,
        "capacity": dec(capacity),
        "active": active,
    }


def product(product_id, name, active=True):
    return {"product_id": product_id, "product": name, "active": active}


def folder(entry_id, path, kind="venta", station_id=1):
    return {
        "entry_id": entry_id,
        "folder": path,
        "kind": kind,
        "station_id": station_id,
    }


def file(path, content, modified_at="2025-07-01"):
    content = content.encode() if isinstance(content, str) else content
    return {
        "file_path": path,
        "modified_at": _to_datetime(modified_at),
        "content": content,
    }


def snapshot(on, closing, station_id=1, product_id=1):
    key = {
        "station_id": station_id,
        "product_id": product_id,
        "business_date": _to_datetime(on).date(),
    }
    return key | {"closing": dec(closing)}


def followup(on, attended_at=None, station_id=1, product_id=1):
    key = {
        "station_id": station_id,
        "product_id": product_id,
        "business_date": _to_datetime(on).date(),
    }
    return key | {"attended_at": attended_at and _to_datetime(attended_at)}


def registry_entry(uuid, line_count=1, kind="venta", station_id=1):
    return {
        "uuid": uuid,
        "kind": kind,
        "station_id": station_id,
        "file_name": f"{uuid}.xml",
        "status": "procesado",
        "line_count": line_count,
        "loaded_at": datetime(2025, 1, 1),
    }


def shift_at(event_time):
    shift_by_hour = (
        ["Nocturno"] * 6 + ["Matutino"] * 8 + ["Vespertino"] * 8 + ["Nocturno"] * 2
    )
    return shift_by_hour[event_time.hour]


def _make_fact(event_time, litres, price, total, loaded_at):
    total = dec(dec(litres) * dec(price) if total is None else total)
    default_loaded_at = datetime.combine(event_time.date() + timedelta(days=1), time(2))
    return {
        "uuid": f"fact-{next(_id_counter)}",
        "line_no": 1,
        "station_id": 1,
        "product_id": 1,
        "business_date": event_time.date(),
        "litres": dec(litres),
        "subtotal": total,
        "total": total,
        "loaded_at": _to_datetime(loaded_at or default_loaded_at),
    }


def sale(at, litres, price=20, total=None, loaded_at=None, **fields):
    issued_at = _to_datetime(at)
    sale_fields = {
        "issued_at": issued_at,
        "time_of_day": f"{issued_at:%H:%M:%S}",
        "shift": shift_at(issued_at),
        "unit_price": dec(price),
        "customer_tax_id": "CCC010101CCC",
    }
    return _make_fact(issued_at, litres, price, total, loaded_at) | sale_fields | fields


def purchase(at, litres, cost=18, total=None, loaded_at=None, **fields):
    received_at = _to_datetime(at)
    purchase_fields = {
        "received_at": received_at,
        "unit_cost": dec(cost),
        "supplier_tax_id": "SSS010101SSS",
    }
    return (
        _make_fact(received_at, litres, cost, total, loaded_at)
        | purchase_fields
        | fields
    )


def daily_sales_series(litres, start="2024-01-01", **fields):
    """Build one sale per day from ``start``, skipping days whose ``litres`` entry is None."""
    dates = (day(start) + timedelta(days=offset) for offset in itertools.count())
    return [
        sale(sale_date, volume, **fields)
        for sale_date, volume in zip(dates, litres)
        if volume is not None
    ]


def _format_xml_attributes(**attributes):
    return "".join(
        f" {k}={quoteattr(str(v))}" for k, v in attributes.items() if v is not None
    )


def line(description="Magna", quantity="10", price="20", amount="200"):
    numeric_attributes = _format_xml_attributes(
        Cantidad=quantity, ValorUnitario=price, Importe=amount
    )
    return f"<c:Concepto{_format_xml_attributes(Descripcion=description)}{numeric_attributes}/>"


def invoice(
    uuid, *lines, issued="2025-07-01T08:00:00", version="4.0", namespace=None, first=""
):
    """Build an invoice's XML. ``first`` is inserted before the root's standard child elements."""
    namespace = namespace or f"http://tax.example/cfdi/{4 if version == '4.0' else 3}"
    return (
        f'<c:Comprobante xmlns:c="{namespace}"{_format_xml_attributes(Version=version, Fecha=issued)}>{first}'
        '<c:Emisor Rfc="AAA010101AAA" Nombre="ESTACIÓN UNO"/>'
        '<c:Receptor Rfc="BBB010101BBB" Nombre=" Peña &amp; Hijos "/>'
        f"<c:Conceptos>{''.join(lines or [line()])}</c:Conceptos>"
        '<c:Complemento><t:TimbreFiscalDigital xmlns:t="http://tax.example/TimbreFiscalDigital"'
        f"{_format_xml_attributes(UUID=uuid)}/></c:Complemento></c:Comprobante>"
    )


DEFAULT_ROWS = {
    "stations": [station(1)],
    "products": [product(1, "Regular")],
    "folders": [folder(1, "in/sales"), folder(2, "in/purchases", "compra")],
}


def write_rows(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_source_tables(directory, **tables):
    for table, (name, schema) in TABLES.items():
        rows = tables.pop(table, DEFAULT_ROWS.get(table, []))
        write_rows(Path(directory) / f"{name}.parquet", rows, schema)
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(directory)


def create_appendable_sources(spark, directory):
    """Create source tables with the default rows, stored as directories so files can be appended."""
    sources = Books(spark, str(directory))
    for table in TABLES:
        Path(sources.path_of(table)).mkdir(parents=True)
    for table, rows in DEFAULT_ROWS.items():
        add_file(sources, table, "all", rows)
    return sources


def add_file(sources, table, name, rows):
    path = Path(sources.path_of(table), f"{name}.parquet")
    write_rows(path, list(rows), TABLES[table][1])
    return path


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{TABLES[table][0]}.parquet").to_pylist()


def write_files(root, files):
    for row in files:
        path = root / row["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"])
    return str(root)


def read_file_tree(root):
    return {
        str(p.relative_to(root)): p.read_bytes()
        for p in Path(root).rglob("*")
        if p.is_file()
    }


class LandingZone:
    """A landing directory for Parquet files and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.rows = []
        self.stream = read_parquet_stream(spark, str(folder), schema, files_per_batch=1)

    def deliver(self, rows, mtime=None):
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        write_rows(path, rows, self.schema)
        os.utime(path, mtime and (mtime, mtime))
        self.rows += rows
