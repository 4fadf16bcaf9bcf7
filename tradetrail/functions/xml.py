"""Extract raw text from XML documents into a nested column.

This is the only Python code that runs per row. It has no filing-specific logic: callers declare
the fields to extract, then cast and validate the text with Spark expressions.

Spark's built-ins are unsuitable. `xpath` fails the job on one malformed document. `from_xml`
accepts invalid content after the root element, matches tags case-insensitively, doesn't expose the
root tag, and keeps the last occurrence of a repeated field.

Readers are closures over plain values, so they are serialized by value with each task and
executors don't need this package installed.
"""

from collections.abc import Callable
from typing import Any, NamedTuple
from xml.etree.ElementTree import Element, ParseError, XMLParser, fromstring

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_type


class Field(NamedTuple):
    """A function that reads a value from an XML element, paired with the value's Spark type."""

    kind: DataType
    read: Callable[[Element], Any]


def tag() -> Field:
    """Read the element's tag, prefixed with '{namespace}' if it has one."""
    return Field(StringType(), lambda element: element.tag)


def attribute(name: str) -> Field:
    return Field(StringType(), lambda element: element.get(name))


def text_content() -> Field:
    """Read the trimmed text of the element and its descendants, or null if it is empty."""
    return Field(
        StringType(), lambda element: "".join(element.itertext()).strip() or None
    )


def text(wrapper_tag: str) -> Field:
    """Read the trimmed text of the `wrapper_tag` child if present, else of the element itself."""

    def read(element: Element) -> str | None:
        return element.findtext(wrapper_tag, element.text or "").strip() or None

    return Field(StringType(), read)


def record(**fields: Field) -> Field:
    """Read several fields of one element into a struct."""
    readers = [field.read for field in fields.values()]
    schema = StructType(
        [StructField(name, field.kind) for name, field in fields.items()]
    )
    return Field(schema, lambda element: tuple([read(element) for read in readers]))


def first(path: str, field: Field) -> Field:
    """Read `field` from the element at `path`, taking the first matching child at each level."""
    segments, read_field = path.split("/"), field.read

    def read(element: Element) -> Any:
        for segment in segments:
            element = element.find(segment)
            if element is None:
                return None
        return read_field(element)

    return Field(field.kind, read)


def children(name: str, field: Field) -> Field:
    """Read `field` from every child with tag `name`, in document order."""
    read = field.read
    return Field(
        ArrayType(field.kind), lambda element: list(map(read, element.findall(name)))
    )


def descendants(name: str, field: Field) -> Field:
    """Read `field` from every element with tag `name` at any depth, in document order."""
    read = field.read
    return Field(
        ArrayType(field.kind), lambda element: list(map(read, element.iter(name)))
    )


def extract(document: Column, field: Field) -> Column:
    """Extract `field` from each document's root element, returning null for malformed XML."""
    read = field.read
    arrow_type = to_arrow_type(field.kind)

    def parse_document(body: bytes | None) -> Any:
        try:
            # The column is already decoded, so override the document's declared encoding.
            return read(fromstring(body or b"", XMLParser(encoding="utf-8")))
        except ParseError:
            return None

    def read_xml(bodies: pa.Array) -> pa.Array:
        return pa.array([parse_document(body.as_py()) for body in bodies], arrow_type)

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters and parse twice.
    return F.arrow_udf(read_xml, field.kind).asNondeterministic()(
        document.cast("binary")
    )
