from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from docmine.operators import recovery

# Invented item lines in the noisy shapes OCR produces (made up for the tests).
LINES = [
    ("CB-7 CARTE NEXRAANLO 35 2 5,174 7%", "recovered", 2, None, "5.174", "7%"),
    ("AB-100 CABLE RESEAU 5 M 2 12,500 25,000 19 %", "strict", 2, "12.500", "25.000", "19 %"),
    ("ZX-9 ECRAN 24 POUCES 3 400,000 1 200,000 7 %", "recovered", 3, "400.000", "1200.000", "7 %"),
    ("Q-83 CLASSEUR QUICAL 48 GO 1 14,066 14,066! 13 %", "recovered", 1, "14.066", "14.066", "13 %"),
    ("IJ-67 CLAVIER DORADO 73 POUCES 3 12,679 3O,037 19 %", "recovered", 3, "12.679", "38.037", "19 %"),
    ("XN-15 SOURIS TAGAR 8 POUCES 1 5,854 5O854 19 %", "recovered", 1, "5.854", "5.854", "19 %"),
    ("LS-83 DISQUE SSD 11 CM 4 305,630 1O222,520 19 %", "recovered", 4, "305.630", "1222.520", "19 %"),
    ("F-45 CLE USB VIRIVIMO 84 1 298,996 298,996! 19%", "recovered", 1, "298.996", "298.996", "19%"),
    ("A75 CLE USB GARLUBA 92 12 110,043 1 320,516 13 %", "recovered", 12, "110.043", "1320.516", "13 %"),
    ("BRI-27 CASQUE MARKORI 12 GO 2 8,508 7%", "recovered", 2, None, "8.508", "7%"),
    ("|PAP-A4-80| RAMETTE PAPIER A4| 2 |12,500| |25,000| 19 %|", "recovered", 2, "12.500", "25.000", "19 %"),
    ("|HR-83| AGRAFEUSE 87 POUCES| 2 | | |13,020| 0 %|", "recovered", 2, None, "13.020", "0 %"),
    ("|MK-73| ROUTEUR 92 POUCES| 2 |17,916| |35,832|", "recovered", 2, "17.916", "35.832", None),
    ("SN:XYZ123**GARANTIE 1AN** 0%", "rejected", None, None, None, None),
]


@pytest.mark.parametrize("line,status,qte,price,amount,tva", LINES, ids=[l[0][:20] for l in LINES])
def test_recover_one_line(spark, line, status, qte, price, amount, tva):
    r = recovery.recover_candidates(spark.createDataFrame([(line,)], ["line"])).first()
    assert r.status == status
    assert (r.qte, r.prix_unit, r.montant, r.tva) == (
        qte, None if price is None else Decimal(price), None if amount is None else Decimal(amount), tva)


def test_candidates_in_a_dump(spark):
    text = "===== Page 1 =====\nN° VF 24/0001\n" + "\n".join(l[0] for l in LINES) + "\nTotal TVA 82,497\n"
    d = spark.createDataFrame([("d.txt", text)], "path string, text string") \
        .withColumn("modified", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    rows = recovery.recover_item_lines(d).orderBy("line_no").collect()
    assert [r.status for r in rows] == [l[1] for l in LINES]
    assert all(r.num_facture == "24/0001" for r in rows)


def test_spend_with_recovered_on_invented_dump(spark):
    # Two invented pages of one dump, one per supplier (made up for the test).
    text = ("===== a.pdf - Page 1 =====\nFournisseur: ALPHA\nN° VF 24/0001\n"
            "AB-100 CABLE RESEAU 5 M 2 12,500 25,000 19 %\nZX-9 ECRAN 24 POUCES 3 400,000 1 200,000 7 %\n"
            "SN:XYZ123**GARANTIE 1AN** 0%\n"
            "===== a.pdf - Page 2 =====\nFournisseur: BETA\nN° VF 24/0002\n"
            "CD-7 STYLO BLEU 10 1,000 10,000 19 %\n")
    d = spark.createDataFrame([("d.txt", text), ("d.txt", text)], "path string, text string") \
        .withColumn("modified", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    got = [tuple(r) for r in recovery.spend_with_recovered(recovery.recover_item_lines(d)).collect()]
    assert got == [("ALPHA", Decimal("25.000"), 1, Decimal("1225.000"), 1, 1),
                   ("BETA", Decimal("10.000"), 1, Decimal("10.000"), 0, 0)]
