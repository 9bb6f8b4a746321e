"""Extract values from columns that contain XML documents.

Spark's ``xpath`` fails the job on the first malformed document, and ``from_xml`` cannot search at
arbitrary depth. An Arrow UDF therefore extracts the element text, and built-ins do the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.functions.numeric import array_mean

_PADDED_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"


def _texts_type(tags: Sequence[str]) -> pa.DataType:
    return pa.struct([(tag, pa.list_(pa.string())) for tag in tags])


def _texts(element: ElementTree.Element, tags: Sequence[str]) -> dict[str, list[str]]:
    return {tag: [node.text or "" for node in element.iter(tag)] for tag in tags}


def _parse(text: str) -> ElementTree.Element:
    """Parse a document without namespace processing and return its root element."""
    builder = ElementTree.TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(text, True)
    return builder.close()


def _read_documents(
    document: ColumnOrName,
    extract: Callable[[ElementTree.Element], object],
    return_type: pa.DataType,
) -> Column:
    def parse_document(text: str | None) -> object:
        try:
            return extract(_parse(text)) if text else None
        except expat.ExpatError:
            return None

    def read_xml(texts: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(text) for text in texts.to_pylist()], return_type
        )

    return F.arrow_udf(read_xml, from_arrow_type(return_type))(as_column(document))


def xml_texts(document: ColumnOrName, tags: Sequence[str]) -> Column:
    """Return a struct with one array per tag, holding its elements' text in document order.

    Elements are matched at any depth. Returns null for a null, empty or malformed document.
    """
    return _read_documents(document, lambda root: _texts(root, tags), _texts_type(tags))


def xml_records(document: ColumnOrName, record_tag: str, tags: Sequence[str]) -> Column:
    """Like :func:`xml_texts`, but return one struct per direct ``record_tag`` child of the root."""
    return _read_documents(
        document,
        lambda root: [
            _texts(record, tags) for record in root if record.tag == record_tag
        ],
        pa.list_(_texts_type(tags)),
    )


def count_matching_texts(texts: Column, target: ColumnOrName) -> Column:
    """Count the elements of ``texts`` that exactly match ``target`` cast to a string."""
    unmatched = F.array_remove(texts, as_column(target).cast("string"))
    return F.array_size(texts) - F.array_size(unmatched)


def mean_of_integer_texts(texts: Column) -> Column:
    """Average the elements of ``texts`` that parse as integers. Returns null if there are none."""
    integers = F.filter(texts, lambda text: text.rlike(_PADDED_INTEGER))
    return array_mean(F.transform(integers, lambda text: text.try_cast("double")))
