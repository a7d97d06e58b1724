"""Column builders over parsed MARC records.

A parsed record is the struct that ``from_xml`` gives for one MARCXML
``<record>``::

    struct<leader string,
           controlfield array<struct<_tag string, _VALUE string>>,
           datafield array<struct<_tag, _ind1, _ind2,
                                  subfield array<struct<_code, _VALUE>>>>>

Fields keep document order and repeats (a map would lose both). Empty and
white-space-only subfields parse to NULL and count as absent. All readings
are built from higher-order array functions, so they run inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBFIELD = "struct<_code:string,_VALUE:string>"
DATAFIELD = f"struct<_tag:string,_ind1:string,_ind2:string,subfield:array<{SUBFIELD}>>"
CONTROLFIELD = "struct<_tag:string,_VALUE:string>"
RECORD_FIELDS = (
    f"leader string, controlfield array<{CONTROLFIELD}>, datafield array<{DATAFIELD}>"
)
RECORD = f"struct<{RECORD_FIELDS.replace(' string', ':string').replace(' array', ':array')}>"

# Wrapped in <collection>, as stored records mostly are, or bare, as some are harvested.
COLLECTION_SCHEMA = f"record {RECORD}, {RECORD_FIELDS}, _corrupt_record string"
# A bare <record> root, as OAI-PMH metadata and ILS-DI payloads carry it.
BARE_RECORD_SCHEMA = f"{RECORD_FIELDS}, _corrupt_record string"

# from_xml would otherwise trim values (shifting leader positions and blanking
# indicators) and return NULL for prefixed elements such as <marc:record>.
XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def utrim(c: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def nonblank(c: Column) -> Column:
    return c.isNotNull() & c.rlike(r"(?U)\S")


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def parse_collection(xml: Column) -> Column:
    """The text of a record, in a ``<collection>`` or on its own, to (record, _corrupt_record)."""
    def of_either(parsed: Column) -> Column:
        bare = F.when(parsed["leader"].isNotNull() | parsed["controlfield"].isNotNull() | parsed["datafield"].isNotNull(),
                      bare_to_record(parsed))
        return F.when(parsed.isNotNull(), F.struct(F.coalesce(parsed["record"], bare).alias("record"), parsed["_corrupt_record"].alias("_corrupt_record")))

    return once(F.from_xml(xml, COLLECTION_SCHEMA, XML_OPTIONS), of_either)


def parse_bare_record(xml: Column) -> Column:
    """``<record>…</record>`` text to the record struct plus ``_corrupt_record``."""
    return F.from_xml(xml, BARE_RECORD_SCHEMA, XML_OPTIONS)


def bare_to_record(parsed: Column) -> Column:
    """Drop the corrupt-record column of a bare parse, giving a RECORD struct."""
    return F.struct(
        parsed["leader"].alias("leader"),
        parsed["controlfield"].alias("controlfield"),
        parsed["datafield"].alias("datafield"),
    )


def datafields(rec: Column) -> Column:
    return F.coalesce(rec["datafield"], F.array().cast(f"array<{DATAFIELD}>"))


def controlfields(rec: Column) -> Column:
    return F.coalesce(rec["controlfield"], F.array().cast(f"array<{CONTROLFIELD}>"))


def subfields(field: Column) -> Column:
    return F.coalesce(field["subfield"], F.array().cast(f"array<{SUBFIELD}>"))


def fields_with_tag(rec: Column, tag: str) -> Column:
    return F.filter(datafields(rec), lambda f: f["_tag"] == tag)


def control_value(rec: Column, tag: str) -> Column:
    """Raw text of the first control field with ``tag``."""
    return F.try_element_at(F.filter(controlfields(rec), lambda c: c["_tag"] == tag), F.lit(1))["_VALUE"]


def record_id(rec: Column) -> Column:
    """Field 001, trimmed; NULL when absent or blank."""
    return F.nullif(utrim(control_value(rec, "001")), F.lit(""))


def marc_timestamp(text: Column) -> Column:
    """Field 005 (``yyyyMMddHHmmss[.f]``) to a timestamp; NULL when malformed."""
    cut = F.substring_index(utrim(text), ".", 1)
    return F.try_to_timestamp(cut, F.lit("yyyyMMddHHmmss"))


def first_of_code(field: Column, code: str) -> Column:
    """Trimmed text of the field's first subfield with ``code``; NULL if absent or blank."""
    sub = F.try_element_at(F.filter(subfields(field), lambda s: s["_code"] == code), F.lit(1))
    return F.nullif(utrim(sub["_VALUE"]), F.lit(""))


def first_nonblank_of_code(field: Column, code: str) -> Column:
    """Trimmed text of the field's first non-blank subfield with ``code``; NULL if none."""
    sub = F.try_element_at(
        F.filter(subfields(field), lambda s: (s["_code"] == code) & nonblank(s["_VALUE"])), F.lit(1))
    return utrim(sub["_VALUE"])


def _join_nonempty(texts: Column) -> Column:
    return F.array_join(F.filter(texts, lambda t: t.isNotNull() & (t != "")), " ")


def field_text_first(field: Column, codes: Sequence[str] | None) -> Column:
    """One field read in 'first' mode: the first subfield of each code, in list order.

    With no code list, every non-blank subfield in document order.
    """
    if codes:
        return _join_nonempty(F.array(*[first_of_code(field, c) for c in codes]))
    return _join_nonempty(F.transform(subfields(field), lambda s: utrim(s["_VALUE"])))


def read_first(rec: Column, tag: str, codes: Sequence[str] | None = None) -> Column:
    """'First' reading across all fields with ``tag``: space-joined, NULL when empty."""
    per_field = F.transform(fields_with_tag(rec, tag), lambda f: field_text_first(f, codes))
    return F.nullif(_join_nonempty(per_field), F.lit(""))


def values_of_code(field: Column, code: str) -> Column:
    """Non-NULL texts of every subfield with ``code``, in document order."""
    return F.transform(F.filter(subfields(field), lambda s: (s["_code"] == code) & s["_VALUE"].isNotNull()),
                       lambda s: s["_VALUE"])


def field_text_all(field: Column, codes: Sequence[str]) -> Column:
    """One field read in 'all' mode: every subfield of each code, code by code; joined text trimmed."""
    parts = [values_of_code(field, c) for c in codes]
    return utrim(F.array_join(F.flatten(F.array(*parts)), " "))


def read_all(rec: Column, tag: str, codes: Sequence[str]) -> Column:
    """'All' reading: non-empty per-field texts space-joined; '' when none."""
    per_field = F.transform(fields_with_tag(rec, tag), lambda f: field_text_all(f, codes))
    return _join_nonempty(per_field)


def field_text_document(field: Column, codes: Sequence[str]) -> Column:
    """'Document' reading: listed codes in document order, each trimmed, non-empty ones joined."""
    wanted = F.filter(subfields(field), lambda s: s["_code"].isin(list(codes)))
    return _join_nonempty(F.transform(wanted, lambda s: utrim(s["_VALUE"])))


def last_of_code(field: Column, code: str) -> Column:
    """'Last' reading: trimmed text of the field's last subfield with ``code``; NULL if none."""
    sub = F.try_element_at(F.filter(subfields(field), lambda s: s["_code"] == code), F.lit(-1))
    return utrim(sub["_VALUE"])
