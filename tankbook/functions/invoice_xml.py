"""Extract attributes as strings from the raw XML of a CFDI 3.3 or 4.0 invoice.

Parsing runs in Python because Spark's ``from_xml`` can't distinguish elements with the same name in
different namespaces, and it ignores the declared encoding.
"""

import re
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from tankbook.schemas import FLAG, TEXT, columns
from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)

# Namespace URI suffixes for each CFDI version and for the tax stamp.
NAMESPACE_V4 = "/cfdi/4"
NAMESPACE_V3 = "/cfdi/3"
NAMESPACE_STAMP = "/TimbreFiscalDigital"

_DECLARED_ENCODING = re.compile(rb"""<\?xml[^>]*encoding\s*=\s*["']([\w.-]+)""")

_PARTY_SCHEMA = columns(Rfc=TEXT, Nombre=TEXT)
_LINE_ITEM_SCHEMA = columns(
    Descripcion=TEXT, Cantidad=TEXT, ValorUnitario=TEXT, Importe=TEXT
)
DOCUMENT_SCHEMA = columns(
    readable=FLAG,
    root=columns(Version=TEXT, Fecha=TEXT),
    stamp=columns(UUID=TEXT),
    issuer=_PARTY_SCHEMA,
    receiver=_PARTY_SCHEMA,
    lines=ArrayType(_LINE_ITEM_SCHEMA),
)
_DOCUMENT_ARROW_TYPE = to_arrow_type(DOCUMENT_SCHEMA)
_FILES_PER_CHUNK = 256

Element = ElementTree.Element


def parse_invoice_xml(content: Column) -> Column:
    """Parse invoice XML into a ``DOCUMENT_SCHEMA`` struct. Missing fields are null.

    ``readable`` is false unless the bytes are well-formed XML. External entities are never fetched.
    """
    # Marked as nondeterministic so that Spark doesn't parse a file again for each filter on it.
    return arrow_udf(_parse_batch, DOCUMENT_SCHEMA).asNondeterministic()(content)


def with_parsed_xml(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Append the parsed struct as ``xml``, for tasks that have already loaded ``content``."""
    return batch.append_column("xml", _parse_batch(batch["content"]))


def _parse_batch(contents: pa.Array) -> pa.Array:
    # Parse in chunks, since attributes use far more memory as Python objects than in Arrow.
    starts = range(0, len(contents) or 1, _FILES_PER_CHUNK)
    chunks = (contents.slice(start, _FILES_PER_CHUNK).to_pylist() for start in starts)
    return pa.concat_arrays(
        [pa.array(map(_read, chunk), _DOCUMENT_ARROW_TYPE) for chunk in chunks]
    )


def _read(content: bytes | None) -> dict:
    try:
        root = _parse_xml(content or b"")
    except (ElementTree.ParseError, LookupError, ValueError):
        return {"readable": False}
    namespace = NAMESPACE_V4 if root.get("Version") == "4.0" else NAMESPACE_V3
    complement = _find_first_child(root, namespace, "Complemento")
    lines_element = _find_first_child(root, namespace, "Conceptos")
    lines = [
        line.attrib for line in _find_children(lines_element, namespace, "Concepto")
    ]
    return {
        "readable": True,
        "root": root.attrib,
        "stamp": _get_attributes(
            _find_first_child(complement, NAMESPACE_STAMP, "TimbreFiscalDigital")
        ),
        "issuer": _get_attributes(_find_first_child(root, namespace, "Emisor")),
        "receiver": _get_attributes(_find_first_child(root, namespace, "Receptor")),
        "lines": None if lines_element is None else lines,
    }


def _parse_xml(content: bytes) -> Element:
    try:
        return ElementTree.fromstring(content)
    except ValueError:
        # UTF-8 and UTF-16 are the only multi-byte encodings that the parser supports natively.
        encoding_match = _DECLARED_ENCODING.match(content)
        if not encoding_match:
            raise
        return ElementTree.fromstring(content.decode(encoding_match[1].decode()))


def _find_children(
    parent: Element | None, namespace: str, name: str
) -> Iterator[Element]:
    tag_suffix = f"{namespace}}}{name}"
    return (
        child
        for child in (() if parent is None else parent)
        if child.tag.endswith(tag_suffix)
    )


def _find_first_child(
    parent: Element | None, namespace: str, name: str
) -> Element | None:
    return next(_find_children(parent, namespace, name), None)


def _get_attributes(element: Element | None) -> dict[str, str] | None:
    return None if element is None else element.attrib
