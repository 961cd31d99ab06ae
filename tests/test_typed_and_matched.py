"""Typed CSV loads and product matching, on invented records."""

import datetime
import random
from decimal import Decimal

from docmine.operators import typed_load as tl
from docmine.operators.product_match import match_products


def test_values_are_repaired_or_set_aside(spark):
    rules = {"amount": tl.AMOUNT, "day": tl.DATE, "n": tl.QUANTITY, "level": tl.LEVEL}
    rows = [("1", " 2.5 ", "2024-02-29", "3", "Weak"), ("2", " 1,5", "05/03/2024", None, "STRONG\t"), ("3", "", " 5. mai 2023 ", "-4", None),
            ("4", "1,2,3", "2024-01-01", "1", "weak"), ("5", "1O.0", "30/02/2024", "3.0", "expert"), ("6", "7", "N/A", "99999999999", "  ")]
    checked = tl.check_records(spark.createDataFrame(rows, "id string, amount string, day string, n string, level string"), rules)
    found = {(r.id, m.column_name): (m.value, m.repaired) for r in checked.collect() for m in r.misfits}
    assert found == {("2", "amount"): (" 1,5", "1.5"), ("2", "day"): ("05/03/2024", "2024-03-05"), ("3", "day"): (" 5. mai 2023 ", "2023-05-05"),
                     ("4", "amount"): ("1,2,3", None), ("5", "amount"): ("1O.0", None), ("5", "day"): ("30/02/2024", None),
                     ("5", "n"): ("3.0", None), ("5", "level"): ("expert", None), ("6", "day"): ("N/A", None), ("6", "n"): ("99999999999", None)}
    typed = {r.id: tuple(r)[1:] for r in tl.typed_records(checked, rules).collect()}
    assert typed == {"1": (Decimal("2.5"), datetime.date(2024, 2, 29), 3, "Weak"), "2": (Decimal("1.5"), datetime.date(2024, 3, 5), None, "STRONG"),
                     "3": (None, datetime.date(2023, 5, 5), -4, None)}
    assert sorted(r.id for r in tl.quarantined_records(checked).collect()) == ["4", "5", "6"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_products_match_brute_force(spark):
    rand = random.Random(3)
    word = lambda n: "".join(rand.choice("abc1") for _ in range(n))
    known = [(word(rand.randint(0, 3)), word(rand.randint(0, 9))) for _ in range(150)] + [("AB-1", "Stylo Éclair"), ("AA-1", "x"), (None, "abc")]

    def damaged(text):
        for _ in range(rand.randint(0, 5)):
            k = rand.randint(0, len(text))
            text = text[:k] + rand.choice(["", "a", "cb", "1"]) + text[k + rand.randint(0, 1):]
        return text

    scanned = [(damaged(r or ""), damaged(d)) for r, d in known] + [("ab 1", "STYLO ÉCLAIR."), ("zzzz", "zzzzzzz")] * 2
    pairs = lambda rows: spark.createDataFrame(rows, "ref string, designation string")
    plain = lambda r, d: "".join(c for c in (r + d).lower().replace("é", "e") if c.isalnum() and c.isascii())
    products = [(plain(r, d), r) for r, d in known if r is not None]
    want = {}
    for r, d in scanned:
        best = min((edits(plain(r, d), text), ref) for text, ref in products)
        want[r, d] = (scanned.count((r, d)), *(best[::-1] if best[0] <= 3 else (None, None)))
    got = {(r.ref, r.designation): (r.n_lines, r.product_ref, r.distance) for r in match_products(pairs(scanned), pairs(known)).collect()}
    assert got == want
