import pytest
from pyspark.sql import functions as F

from docmine.operators import graph, students
from docmine.plans import quality, students as student_plans
from tests.compare import assert_matches_sql, rows_equal

CASES = [
    ("orphan_purchase_lines", quality.orphan_purchase_lines, quality.ORPHAN_PURCHASE_LINES_SQL, False),
    ("invoices_without_lines", quality.invoices_without_lines, quality.INVOICES_WITHOUT_LINES_SQL, False),
    ("conflicting_invoice_headers", quality.conflicting_invoice_headers, quality.CONFLICTING_INVOICE_HEADERS_SQL, False),
    ("duplicate_purchase_lines", quality.duplicate_purchase_lines, quality.DUPLICATE_PURCHASE_LINES_SQL, False),
    ("supplier_name_variants", quality.supplier_name_variants, quality.SUPPLIER_NAME_VARIANTS_SQL, False),
    ("product_spellings", quality.product_spellings, quality.PRODUCT_SPELLINGS_SQL, False),
    ("clean_student_table", student_plans.clean_student_table, student_plans.CLEAN_STUDENT_TABLE_SQL, False),
    ("skill_level_distribution", student_plans.skill_level_distribution, student_plans.SKILL_LEVEL_DISTRIBUTION_SQL, False),
    ("preview_students", student_plans.preview_students, student_plans.PREVIEW_STUDENTS_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, scale, name, job, sql, ordered):
    folder = f"{data_root}/{scale}"
    assert_matches_sql(job(spark, folder), folder, sql, ordered=ordered)


def test_clean_table_rules(spark):
    rows = [(1, "A", " Weak ", "average", "STRONG\t", 1.0), (1, "A", "weak", "Average", "strong", 1.0),
            (2, "B", "Expert", "weak", "weak", 2.0), (3, "C", "weak", "weak", "weak", float("nan")),
            (4, "D", None, "weak", "weak", 3.0)]
    df = spark.createDataFrame(rows, "student_id long, full_name string, python string, sql string, java string, gpa double")
    out = students.clean_table(df).collect()
    assert [tuple(r) for r in out] == [(1, "A", 1.0, 1, 2, 3)]
    assert students.clean_table(df).columns == ["student_id", "full_name", "gpa", "python_level", "sql_level", "java_level"]


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], ["a b", "a_b"])
    with pytest.raises(ValueError):
        students.normalize_columns(df)
    assert students.normalize_columns(spark.createDataFrame([(1,)], [" my col "])).columns == ["my_col"]


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ref, des in rows:
        if ref is not None:
            find(("r", ref))
        if des is not None:
            find(("s", des))
        if ref is not None and des is not None:
            a, b = find(("r", ref)), find(("s", des))
            if a != b:
                parent[a] = b
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = []
    for members in comps.values():
        refs = sorted(n for k, n in members if k == "r")
        des = sorted(n for k, n in members if k == "s")
        n_lines = sum(1 for r, _ in rows if r is not None and r in set(refs))
        out.append((refs[0] if refs else None, tuple(refs), tuple(des), n_lines))
    return out


def test_product_clusters_match_union_find(spark, data_root):
    for scale in ("sf0.001", "odd"):
        folder = f"{data_root}/{scale}"
        rows = [(r.ref, r.designation) for r in
                spark.read.parquet(f"{folder}/purchase_lines.parquet").select("ref", "designation").collect()]
        got = [(r.cluster_id, tuple(r.refs), tuple(r.designations), r.n_lines)
               for r in quality.product_name_clusters(spark, folder).collect()]
        ok, why = rows_equal(got, _union_find_clusters(rows))
        assert ok, f"{scale}: {why}"


def test_components_of_a_long_chain(spark):
    n = 200
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n)], ["src", "dst"])
    comp = graph.connected_components(edges)
    assert comp.select("component").distinct().collect()[0].component == "n0000"
    assert comp.count() == n + 1


def test_directory_drift_on_invented_suppliers(spark):
    from docmine.operators import quality as q

    cols = "fournisseur string, adresse_f string, tel_fournisseur string, fax_fournisseur string"
    # Invented suppliers (made up for the test).
    extracted = spark.createDataFrame([
        ("Alpha SA", "1 Rue A", "70 000 001", None),         # fax not printed: agrees
        ("Beta SARL", "2 Rue  B", "70 000 002", "71 000 002"),  # matches the second entry
        ("Gamma", "3 Rue C", "70 000 003", None),            # directory lacks the address
        ("Delta", "4 Rue D", "70 000 009", None),            # other phone in the directory
        ("Epsilon", "5 Rue E", None, None),                  # not in the directory
        ("zeta  shop", "6 Rue F", None, None),               # directory spells it otherwise
    ], cols)
    directory = spark.createDataFrame([
        ("Alpha SA", "1 Rue A", "70 000 001", "71 000 001"),
        ("Beta SARL", "2 Rue B", "70 000 002", "79 999 999"),
        ("Beta SARL", "2 Rue B", "70 000 002", "71 000 002"),
        ("Beta SARL", "2 Rue B", "70 000 002", "71 000 002"),
        ("Gamma", None, "70 000 003", None),
        ("Delta", "4 Rue D", "70 000 004", None),
        ("Zeta Shop", "6 Rue F", None, None),
        (None, "7 Rue G", None, None),
    ], cols)
    got = {r.fournisseur: (r.status, r.differing, r.directory_names)
           for r in q.supplier_directory_drift(extracted, directory).collect()}
    assert got == {
        "Gamma": ("contacts_differ", ["adresse_f"], ["Gamma"]),
        "Delta": ("contacts_differ", ["tel_fournisseur"], ["Delta"]),
        "Epsilon": ("missing", None, None),
        "zeta  shop": ("name_differs", [], ["Zeta Shop"]),
    }


def test_directory_drift_matches_a_plain_recount(spark, data_root):
    import unicodedata

    from docmine.operators import invoice_lines, purchase_model
    from docmine.operators import quality as q

    def key(s):
        return " ".join(unicodedata.normalize("NFC", s).lower().split())

    def norm(s):
        return None if s is None else " ".join(s.split())

    fields = ["adresse_f", "tel_fournisseur", "fax_fournisseur"]
    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        extracted = purchase_model.derive_supplier_dimension(
            invoice_lines.extract_invoice_lines(spark.read.parquet(f"{folder}/invoice_dumps.parquet")))
        directory = spark.read.parquet(f"{folder}/supplier_contacts.parquet")
        entries = {}
        for r in directory.collect():
            if r.fournisseur is not None:
                entries.setdefault(key(r.fournisseur), []).append(r)
        want = {}
        for r in extracted.collect():
            es = entries.get(key(r.fournisseur))
            if es is None:
                want[r.fournisseur] = "missing"
                continue
            if any(r[f] is not None and all(norm(e[f]) != norm(r[f]) for e in es) for f in fields):
                want[r.fournisseur] = "contacts_differ"
            elif all(e.fournisseur != r.fournisseur for e in es):
                want[r.fournisseur] = "name_differs"
        got = {r.fournisseur: r.status for r in q.supplier_directory_drift(extracted, directory).collect()}
        assert got == want, scale
