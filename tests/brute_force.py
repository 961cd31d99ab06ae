"""Straightforward single-process parsers used only to check the Spark jobs."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

BANNER = re.compile(r"^=====.*=====$")
BANNER_FIELDS = re.compile(r"^===== (?:(.*) - )?Page (\d+) =====$")
ITEM = re.compile(r"([A-Z0-9-]+)\s+(.+?)\s+(\d+)\s+([\d.,]+)\s+([\d.,]+)\s+(\d+ ?%)")


def pages(text: str):
    """[(page_index, banner, body)] of one dump."""
    out, cur, banner = [], None, None
    for line in text.replace("\r", "").split("\n"):
        if BANNER.match(line):
            if banner is not None:
                out.append((banner, "\n".join(cur)))
            banner, cur = line, []
        elif banner is not None:
            cur.append(line)
    if banner is not None:
        out.append((banner, "\n".join(cur)))
    return [(i + 1, b, body) for i, (b, body) in enumerate(out)]


def money(s: str):
    try:
        d = Decimal(s.replace(",", "."))
    except InvalidOperation:
        return None
    d = d.quantize(Decimal("0.001"))
    return d if len(d.as_tuple().digits) <= 18 else None


def supplier_fields():
    return [
        ("num_facture", None, re.compile(r"N° VF\s*([A-Z]*\d+/\d+|[A-Z]+\d+|\d+/\d+)"), "latest", False),
        ("fournisseur", None, re.compile(r"Fournisseur[:\s]+(.+)"), "first", True),
        ("date", "Date", re.compile(r"Date\s+(\d{1,2}\.?\s*[^\W\d_]+\s*\d{4})", re.I), "latest", False),
        ("code_client", None, re.compile(r"Code Client\s+([A-Z0-9]+)"), "latest", False),
        ("tel_fournisseur", None, re.compile(r"N° téléphone\s*[:\-]?\s*(\d{2}[\s.]?\d{3}[\s.]?\d{3,4})"), "latest", False),
        ("adresse_F", None, re.compile(r"Adresse\s*[:\-]?\s*(.+)"), "latest", True),
        ("fax_fournisseur", None, re.compile(r"Fax\s*[:\-]?\s*(\d{2}[\s.]?\d{3}[\s.]?\d{3,4})"), "latest", False),
    ]


def client_fields():
    f = supplier_fields()
    return [f[0], f[2], f[3],
            ("nom_client", None, re.compile(r"Nom Client\s*:?\s*(.*)"), "latest", True),
            ("adresse", None, re.compile(r"Adresse\s*[:\-]?\s*(.+)"), "latest", True),
            ("mat_fiscal", None, re.compile(r"Mat\. Fiscal\s*:?\s*(\S+)"), "latest", False)]


def item_rows(path, modified, text, fields):
    rows = []
    for page_index, _, body in pages(text):
        state = {name: None for name, *_ in fields}
        for line_no, line in enumerate(body.strip().split("\n"), start=1):
            for name, guard, pat, mode, strip in fields:
                if guard and guard not in line:
                    continue
                m = pat.search(line)
                v = m.group(1) if m else ""
                if strip:
                    v = v.strip()
                if not v:
                    continue
                if mode == "latest" or state[name] is None:
                    state[name] = v
            m = ITEM.search(line)
            if m:
                q = int(m.group(3))
                rows.append((path, modified, page_index, line_no,
                             *[state[name] for name, *_ in fields],
                             m.group(1).strip(), m.group(2).strip(),
                             q if q < 2 ** 31 else None,
                             money(m.group(4)), money(m.group(5)), m.group(6).strip()))
    return rows
