import math
from decimal import Decimal

import pytest
from docmine.operators.dumps import latest_versions
from docmine.operators.search import search_documents

LINES = "id long, num_facture string, ref string, qte string, prix_unit string, montant string, tva string"


def test_only_the_latest_version_of_a_dump_counts(spark):
    rows = spark.sql("""SELECT * FROM VALUES ('p', TIMESTAMP_NTZ '2024-01-01', 'old'), ('p', TIMESTAMP_NTZ '2024-01-02', 'new'),
                     ('q', TIMESTAMP_NTZ '2024-01-01', 'only') AS t(path, modified, text)""")
    assert sorted(r.text for r in latest_versions(rows).collect()) == ["new", "only"]


def test_search_ignores_case_and_accents(spark):
    texts = ["Câble RÉSEAU réseau", "cable, cable; souris", "souris clavier", "", "réseau " + "x " * 400]
    frame = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "path string, text string")
    found = search_documents(frame, "cable Reseau cable").collect()
    assert {r.path for r in found} == {"d0", "d1", "d4"} and found[0].path == "d0"
    lengths = [3, 3, 2, 0, 401]
    rarity, norm = math.log(1 + 3.5 / 2.5), 0.25 + 0.75 * 3 / (sum(lengths) / 5)
    assert found[0].score == pytest.approx(rarity * 2.2 * (1 / (1 + 1.2 * norm) + 2 / (2 + 1.2 * norm)))
    assert {r.path: r.preview for r in found}["d4"] == texts[4][:300]
    assert search_documents(frame, "absent").count() == search_documents(frame, " ").count() == 0
