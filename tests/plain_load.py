"""Sequential pure-Python reference implementation of the load, used to verify the Spark job.

It shares no code with the library and parses XML through a different API.
"""

import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.builders import read_rows, shift_at


def number(text):
    if text is None:
        return Decimal(0)
    if set(text.strip(" ")) - set("0123456789+-.eE"):
        return None
    try:
        value = Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    except ArithmeticError:
        return None
    return value if abs(value) < 10**12 else None


def parse_issue_time(text):
    digit_mask = re.sub("[0-9]", "9", text or "")
    if not re.fullmatch(
        r"9999-99-99([T ]99:99:99(\.9{1,6})?(Z|[+-]99:99)?)?", digit_mask
    ):
        return None
    try:
        return datetime.fromisoformat(text).replace(tzinfo=None)
    except ValueError:
        return None


def classify_fuel(description):
    patterns = {
        "Regular": "MAGNA|REGULAR|87",
        "Premium": "PREMIUM|92|93",
        "Diesel": "DIESEL|GASOIL",
    }
    return next(
        (name for name in patterns if re.search(patterns[name], description.upper())),
        None,
    )


def _find_children(node, ns_suffix, name):
    children = node.childNodes if node else []
    return [
        c
        for c in children
        if c.localName == name and (c.namespaceURI or "").endswith(ns_suffix)
    ]


def _find_first_child(node, ns_suffix, name):
    return next(iter(_find_children(node, ns_suffix, name)), None)


def _get_attribute(node, name):
    return node.getAttribute(name) if node and node.hasAttribute(name) else None


def decode(content):
    try:
        root = minidom.parseString(content).documentElement
        readable = not re.search(rb"<!ENTITY \w+ SYSTEM", content)
    except (ExpatError, LookupError):
        root, readable = None, False
    ns_suffix = "/cfdi/4" if _get_attribute(root, "Version") == "4.0" else "/cfdi/3"
    tags = ("Emisor", "Receptor", "Conceptos", "Complemento")
    issuer, receiver, lines_node, complement = (
        _find_first_child(root, ns_suffix, tag) for tag in tags
    )
    stamp = _find_first_child(complement, "/TimbreFiscalDigital", "TimbreFiscalDigital")
    lines = [
        {
            "line_no": line_no,
            "description": _get_attribute(node, "Descripcion") or "",
            "quantity": number(_get_attribute(node, "Cantidad")),
            "unit_price": number(_get_attribute(node, "ValorUnitario")),
            "amount": number(_get_attribute(node, "Importe")),
        }
        for line_no, node in enumerate(
            _find_children(lines_node, ns_suffix, "Concepto"), 1
        )
    ]
    return {
        "readable": readable,
        "version": _get_attribute(root, "Version"),
        "uuid": _get_attribute(stamp, "UUID") or None,
        "issued_at": parse_issue_time(_get_attribute(root, "Fecha")),
        "issuer_tax_id": _get_attribute(issuer, "Rfc"),
        "issuer_name": _get_attribute(issuer, "Nombre"),
        "receiver_tax_id": _get_attribute(receiver, "Rfc"),
        "receiver_name": _get_attribute(receiver, "Nombre"),
        "line_count": len(lines) if lines_node else None,
        "lines": lines,
    }


class ReferenceLoad:
    """Expected load results. ``files`` and ``lines`` hold row dicts with every queryable column."""

    def __init__(self, data_dir, order):
        self.listings = {}
        for row in sorted(
            read_rows(data_dir, "folders"), key=lambda row: row["entry_id"]
        ):
            kind = "venta" if row["kind"] == "venta" else "compra"
            self.listings.setdefault(row["folder"], row | {"kind": kind})
        products = read_rows(data_dir, "products")
        self.product_ids = {row["product"]: row["product_id"] for row in products}
        self.seen = {
            row["uuid"]: table
            for table in ("purchases", "sales", "registry")
            for row in read_rows(data_dir, table)
        }
        self.files, self.lines, self._winners = [], [], {}
        for row in read_rows(data_dir, "files"):
            folder, _, name = row["file_path"].rpartition("/")
            if folder in self.listings and name.endswith(".xml"):
                metadata = {"file_name": name, "byte_count": len(row["content"])}
                self.files.append(
                    row | self.listings[folder] | metadata | decode(row["content"])
                )
        for file in sorted(
            self.files, key=lambda file: (file[order], file["file_path"])
        ):
            self._judge(file)

    def _judge(self, file):
        failures = {
            "unreadable": not file["readable"],
            "no_uuid": not file["uuid"],
            "bad_date": not file["issued_at"],
            "no_lines": file["line_count"] is None,
            "bad_number": any(None in line.values() for line in file["lines"]),
        }
        first_loaded = self._winners.get(file["uuid"])
        file["reason"] = next(
            (reason for reason, failed in failures.items() if failed), None
        )
        file["seen_in"] = self.seen.get(file["uuid"])
        file["first_path"] = first_loaded and first_loaded["file_path"]
        file["same_bytes"] = first_loaded and first_loaded["content"] == file["content"]
        outcome_if_new = "error" if file["reason"] else "procesado"
        file["outcome"] = "duplicado" if file["seen_in"] else outcome_if_new
        if file["outcome"] == "procesado":
            self.seen[file["uuid"]], self._winners[file["uuid"]] = "batch", file
        lines = [self._judge_line(file | line) for line in file["lines"]]
        accepted = [line for line in lines if line["accepted"]]
        file["fact_count"] = len(accepted)
        file["litres"] = sum(line["quantity"] for line in accepted)
        file["amount"] = sum(line["amount"] for line in accepted)
        self.lines += lines

    def _judge_line(self, line):
        line["product"] = classify_fuel(line["description"])
        line["product_id"] = self.product_ids.get(line["product"])
        line["reason"] = None
        if line["outcome"] == "procesado":
            failures = {
                "unclassified": not line["product"],
                "quantity": line["quantity"] <= 0,
                "unknown_product": line["product_id"] is None,
            }
            line["reason"] = next(
                (reason for reason, failed in failures.items() if failed), None
            )
        return line | {
            "accepted": line["outcome"] == "procesado" and not line["reason"]
        }

    def with_outcome(self, outcome):
        return [file for file in self.files if file["outcome"] == outcome]

    def facts(self, kind):
        return [
            line
            | {
                "received_at": line["issued_at"],
                "business_date": line["issued_at"].date(),
                "time_of_day": f"{line['issued_at']:%H:%M:%S}",
                "shift": shift_at(line["issued_at"]),
                "litres": line["quantity"],
                "unit_cost": line["unit_price"],
                "subtotal": line["amount"],
                "total": line["amount"],
                "customer_tax_id": line["receiver_tax_id"],
                "customer_name": line["receiver_name"],
                "supplier_tax_id": line["issuer_tax_id"],
                "supplier_name": line["issuer_name"],
            }
            for line in self.lines
            if line["accepted"] and line["kind"] == kind
        ]

    def registry(self):
        return [
            file | {"status": "procesado", "line_count": file["fact_count"]}
            for file in self.with_outcome("procesado")
        ]

    def folder_counts(self):
        rows = []
        for folder, listing in self.listings.items():
            files = [file for file in self.files if file["folder"] == folder]
            outcomes = [file["outcome"] for file in files]
            counts = {
                "file_count": len(files),
                "processed": outcomes.count("procesado"),
                "duplicates": outcomes.count("duplicado"),
                "errors": outcomes.count("error"),
                "fact_count": sum(file["fact_count"] for file in files),
                "error_pct": (
                    100 * outcomes.count("error") / len(files) if files else None
                ),
            }
            rows.append(listing | counts)
        return rows


@cache
def plain_load(data_dir, order="entry_id"):
    return ReferenceLoad(data_dir, order)
