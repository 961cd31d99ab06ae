from pyspark.sql import functions as F

from docmine.operators import dumps as dm
from docmine.operators import invoice_lines as il
from tests import brute_force as bf
from tests.compare import rows_equal

# Invented invoice pages in the two printed layouts (made up for the tests).
SPACE_LAYOUT = (
    "\r\n\r\n===== demo_0001.pdf - Page 1 =====\r\n"
    " Fournisseur: Atelier Exemple\r\n"
    "Adresse:  1 Rue des Essais 1000 Ville\r\n"
    "N° téléphone 70 000 001\r\n"
    "Fax: 70 000 002\r\n"
    "N° VF 24/0001\r\n"
    "Code Client CL0001\r\n"
    "Nom Client: CLIENT DEMO\r\n"
    "Mat. Fiscal: 0000000/A/A/M/000 Date 5. février 2024\r\n"
    "| Réf. | Désignation | Qté | Prix Unit. |Rem.| Montant | Tva |\r\n"
    "AB-100 CABLE RESEAU 5 M 2 12,500 25,000 19 %\r\n"
    "ZX-9 ECRAN 24 POUCES 3 400,000 1 200,000 7 %\r\n"
    "SN:XYZ123**GARANTIE 1AN** 0%\r\n"
    "Total H. Taxes TND 1 142,503\r\n"
    "Net à Payer 1 226,000\r\n"
    "\r\n===== Page 2 =====\r\n"
    "   \r\n"
)


def _dumps(spark, text, path="ocr/x.txt"):
    return spark.createDataFrame(
        [(path, "2024-03-01 10:00:00", text)], "path string, modified string, text string"
    ).withColumn("modified", F.col("modified").cast("timestamp_ntz"))


def test_strict_item_pattern_on_space_layout(spark):
    rows = il.extract_invoice_lines(_dumps(spark, SPACE_LAYOUT)).collect()
    assert [r.ref for r in rows] == ["AB-100"]
    r = rows[0]
    assert (r.num_facture, r.fournisseur, r.date, r.code_client) == (
        "24/0001", "Atelier Exemple", "5. février 2024", "CL0001")
    assert (r.tel_fournisseur, r.fax_fournisseur, r.adresse_F) == (
        "70 000 001", "70 000 002", "1 Rue des Essais 1000 Ville")
    assert (r.qte, str(r.prix_unit), str(r.montant), r.tva) == (2, "12.500", "25.000", "19 %")


def test_client_layout_fields(spark):
    r = il.extract_invoice_lines_client(_dumps(spark, SPACE_LAYOUT)).collect()[0]
    assert (r.nom_client, r.adresse, r.mat_fiscal) == (
        "CLIENT DEMO", "1 Rue des Essais 1000 Ville", "0000000/A/A/M/000")


def test_header_below_item_does_not_reach_it(spark):
    text = "===== Page 1 =====\nAB-1 X 1 1,000 1,000 19 %\nN° VF 1/2\nCD-2 Y 1 1,000 1,000 19 %\n"
    rows = il.extract_invoice_lines(_dumps(spark, text)).orderBy("line_no").collect()
    assert [(r.ref, r.num_facture) for r in rows] == [("AB-1", None), ("CD-2", "1/2")]


def test_values_reset_per_page(spark):
    text = ("===== Page 1 =====\nN° VF 1/2\n===== Page 2 =====\nCD-2 Y 1 1,000 1,000 19 %\n")
    rows = il.extract_invoice_lines(_dumps(spark, text)).collect()
    assert [(r.page_index, r.num_facture) for r in rows] == [(2, None)]


def test_unreadable_price_is_null(spark):
    text = "===== Page 1 =====\nAB-1 X 2 1.234,5 2,000 19 %\n"
    r = il.extract_invoice_lines(_dumps(spark, text)).collect()[0]
    assert r.prix_unit is None and str(r.montant) == "2.000"


def test_pages_banners_and_blank_pages(spark):
    pages = dm.split_dump_pages(_dumps(spark, SPACE_LAYOUT)).orderBy("page_index").collect()
    assert [(p.page_index, p.source_file, p.page_no) for p in pages] == [
        (1, "demo_0001.pdf", 1), (2, None, 2)]
    assert pages[1].text == "" and pages[0].text.startswith("Fournisseur: Atelier")


def _brute_items(spark, folder, fields):
    files = {}
    for r in spark.read.parquet(f"{folder}/invoice_dumps.parquet").collect():
        files[(r.path, r.modified)] = r.text
    out = []
    for (p, m), t in files.items():
        out.extend(bf.item_rows(p, m, t, fields))
    return out


def test_extract_invoice_lines_matches_brute_force(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        got = il.extract_invoice_lines(spark.read.parquet(f"{folder}/invoice_dumps.parquet")).collect()
        ok, why = rows_equal([tuple(r) for r in got], _brute_items(spark, folder, bf.supplier_fields()))
        assert ok, f"{scale}: {why}"


def test_extract_invoice_lines_client_matches_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    got = il.extract_invoice_lines_client(spark.read.parquet(f"{folder}/invoice_dumps.parquet")).collect()
    ok, why = rows_equal([tuple(r) for r in got], _brute_items(spark, folder, bf.client_fields()))
    assert ok, why


def test_pages_and_lines_match_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    files = {(r.path, r.modified): r.text
             for r in spark.read.parquet(f"{folder}/invoice_dumps.parquet").collect()}
    want_pages, want_lines = [], []
    for (p, m), t in files.items():
        for i, banner, body in bf.pages(t):
            f = bf.BANNER_FIELDS.match(banner)
            want_pages.append((p, m, i, f.group(1) if f else None,
                               int(f.group(2)) if f else None, body.strip()))
            for n, line in enumerate(body.strip().split("\n"), start=1):
                want_lines.append((p, m, i, n, line))
    d = spark.read.parquet(f"{folder}/invoice_dumps.parquet")
    ok, why = rows_equal([tuple(r) for r in dm.split_dump_pages(d).collect()], want_pages)
    assert ok, why
    ok, why = rows_equal([tuple(r) for r in dm.explode_page_lines(d).collect()], want_lines)
    assert ok, why


def test_dimensions_take_earliest_row(spark):
    text = ("===== Page 1 =====\nFournisseur: ACME\nAdresse: A1\nN° VF 1/1\nCode Client C1\n"
            "Mat. Fiscal: 1 Date 31. février 2024\nAB-1 X 1 1,000 1,000 19 %\n"
            "===== Page 2 =====\nFournisseur: ACME\nAdresse: A2\nN° VF 1/1\nCode Client C2\n"
            "Mat. Fiscal: 1 Date 5. MARS 2024\nAB-1 X 1 1,000 1,000 19 %\n")
    from docmine.operators import purchase_model as pm
    lines = il.extract_invoice_lines(_dumps(spark, text))
    sup = pm.derive_supplier_dimension(lines).collect()
    assert [(r.fournisseur, r.adresse_f) for r in sup] == [("ACME", "A1")]
    inv = pm.derive_invoice_dimension(lines).collect()
    assert [(r.num_facture, r.code_client, r.date) for r in inv] == [("1/1", "C1", None)]


def test_purchase_fact_ids_follow_source_order_across_page_blocks(spark):
    from docmine.operators import purchase_model as pm

    # Invented extracted lines: one file with pages spread over three blocks of pages
    # (many pages without items), and a second, small file with a line lacking an invoice.
    # Each reference names its source position so the ids can be checked against it.
    rows = []
    for page in range(0, 2600, 3):
        for line in (2, 5, 9)[: 1 + page % 3]:
            rows.append(("big.txt", page, line, "24/0001", f"big:{page:05d}:{line}"))
    rows += [("small.txt", 0, 4, "24/0002", "small:00000:4"), ("small.txt", 1, 1, None, "small:00001:1")]
    df = (spark.createDataFrame(rows, "path string, page_index int, line_no int, num_facture string, ref string")
          .withColumn("modified", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
          .withColumn("designation", F.lit("X"))
          .withColumn("qte", F.lit(1))
          .withColumn("prix_unit", F.lit(None).cast("decimal(18,3)"))
          .withColumn("montant", F.lit(None).cast("decimal(18,3)"))
          .withColumn("tva", F.lit(None).cast("string")))
    facts = pm.derive_purchase_facts(df).collect()
    assert len(facts) == len(rows) - 1
    by_source = [r.id for r in sorted(facts, key=lambda r: r.ref)]
    assert all(a < b for a, b in zip(by_source, by_source[1:]))
    assert sorted(r.id for r in facts) == sorted(r.id for r in pm.derive_purchase_facts(df).collect())
