"""MARCXML records for tests, from plain tuples."""

from html import escape

NS = "http://www.loc.gov/MARC21/slim"


def record(fields, key="1", leader="00000nam a2200000 a 4500"):
    """``fields`` are (tag, (code, value), ...); the record's own id is field 001."""
    data = "".join(f'<datafield tag="{tag}" ind1=" " ind2=" ">' + "".join(f'<subfield code="{c}">{escape(v)}</subfield>' for c, v in subs) + "</datafield>"
                   for tag, *subs in fields)
    control = f'<controlfield tag="001">{key}</controlfield>' if key else ""
    return f'<record xmlns="{NS}"><leader>{leader}</leader>{control}{data}</record>'


def collection(fields, key="1"):
    return f"<collection>{record(fields, key)}</collection>"
