import re

from pyspark.sql import functions as F

from docmine.operators import cv
from docmine.operators import documents as docs
from docmine.plans import documents as plans
from tests.compare import rows_equal


def _files(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/scan_files.parquet").collect()]


def _decode(content):
    if not content:
        return None
    try:
        return bytes(content).decode("utf-8").split("\x0c")
    except UnicodeDecodeError:
        return None


def test_extract_pages_matches_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    want = []
    for path, _, _, content in _files(spark, folder):
        if not path.lower().endswith(".pdf"):
            continue
        pages = _decode(content)
        if pages is None:
            want.append((path, None, None, "x"))
        else:
            want.extend((path, i + 1, t, None) for i, t in enumerate(pages))
    got = plans.extract_pages(spark, folder).collect()
    assert all(r.error for r in got if r.page_no is None)
    got = [(r.path, r.page_no, r.text, None if r.error is None else "x") for r in got]
    ok, why = rows_equal(got, want)
    assert ok, why


def test_assemble_and_csv_texts_match_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    files = _files(spark, folder)
    for sep in (" ", ""):
        want = [(p, sep.join(_decode(c))) for p, _, _, c in files
                if p.lower().endswith(".pdf") and _decode(c) is not None]
        ok, why = rows_equal([tuple(r) for r in plans.assemble_documents(spark, folder, sep).collect()], want)
        assert ok, why
    want = [(p, "".join(_decode(c)).replace("\n", " ")) for p, _, _, c in files
            if p.startswith("facture/") and p.lower().endswith(".pdf") and _decode(c) is not None]
    ok, why = rows_equal([tuple(r) for r in plans.ocr_documents_to_csv(spark, folder).collect()], want)
    assert ok, why


def test_listing_count_and_duplicates(spark, data_root):
    folder = f"{data_root}/odd"
    files = _files(spark, folder)
    want = [f for f in files if f[0].startswith("facture/") and f[0].lower().endswith(".pdf")]
    got = [tuple(r) for r in plans.list_pdf_documents(spark, folder).collect()]
    ok, why = rows_equal(got, want)
    assert ok, why
    n = sum(1 for f in files if f[0].startswith("cv/") and f[0].lower().endswith(".pdf"))
    assert plans.documents_processed(spark, folder).collect()[0].n == n
    groups = {}
    for p, _, length, c in files:
        if length:
            groups.setdefault(bytes(c), []).append(p)
    want = [(len(c), len(ps), tuple(sorted(ps))) for c, ps in groups.items() if len(ps) > 1]
    got = [tuple(r) for r in plans.duplicate_documents(spark, folder).collect()]
    ok, why = rows_equal(got, want)
    assert ok, why


def test_dump_blocks_round_trip_through_page_splitter(spark, data_root, scratch_dir):
    from docmine.operators import dumps as dm
    folder = f"{data_root}/sf0.001"
    blocks = plans.ocr_invoice_folder_to_dump(spark, folder)
    text = "".join(r.block for r in blocks.orderBy("path", "page_no").collect())
    d = spark.createDataFrame([("dump.txt", text)], "path string, text string") \
        .withColumn("modified", F.current_timestamp().cast("timestamp_ntz"))
    pages = dm.split_dump_pages(d).orderBy("page_index").collect()
    want = blocks.orderBy("path", "page_no").collect()
    assert [(p.source_file, p.page_no) for p in pages] == [
        (b.path.rsplit("/", 1)[1], b.page_no) for b in want]


def _whole_word(text, skill):
    pat = (r"(?<![^\W_]|[0-9+#.])" + re.escape(skill) + r"(?![^\W_]|[0-9+#])(?!\.[^\W\d_])")
    return re.search(pat, text, re.IGNORECASE) is not None


def test_whole_word_skills_match_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    want = []
    for p, _, _, c in _files(spark, folder):
        if p.startswith("cv/") and p.lower().endswith(".pdf") and _decode(c) is not None:
            text = " ".join(_decode(c))
            want.append((p, tuple(s for s in cv.SKILLS if _whole_word(text, s))))
    got = [(r.Fichier, tuple(r.skills)) for r in plans.cv_skill_tags_whole_word(spark, folder).collect()]
    ok, why = rows_equal(got, want)
    assert ok, why


def test_skill_modes_on_invented_text(spark):
    # invented CV text for the test
    df = spark.createDataFrame([("JavaScript, C#, Node.js et Java. Power BI; R",)], ["t"])
    sub, tok = df.select(cv.skill_tags(F.col("t"), "substring"), cv.skill_tags(F.col("t"), "token")).first()
    assert "Java" in sub and "C" in sub
    assert tok == ["Java", "R", "Power BI", "Node.js"]


def test_cv_profiles_fields(spark):
    # invented CV, bytes made up for the test
    text = ("Amel TEST\nEmail : amel.test@mail.example\nTél : +216 22 333 444\n"
            "https://www.linkedin.com/in/amel-test, https://github.com/amel-test\n"
            "  Licence en informatique  \nCycle ingénieur\nDiploma in Applied X\nUniversité Y\n")
    d = spark.createDataFrame([("cv/a.pdf", text, None), ("cv/b.pdf", None, "empty file")],
                              "path string, text string, error string")
    a, b = cv.cv_profiles(d).orderBy("Fichier").collect()
    assert (a.Email, a["Téléphone"], a.LinkedIn, a.GitHub) == (
        "amel.test@mail.example", "+216 22 333 444", "https://www.linkedin.com/in/amel-test",
        "https://github.com/amel-test")
    assert a.Formations == "Licence en informatique | Cycle ingénieur | Diploma in Applied X"
    assert b.Texte_Complet == "Erreur: empty file" and b.Email is None


def test_python_decoder_keeps_going_after_a_bad_file(spark):
    def decode(b: bytes):
        if b.startswith(b"BAD"):
            raise ValueError("cannot render")
        return b.decode().split("|")
    d = spark.createDataFrame([("a.pdf", bytearray(b"p1|p2")), ("b.pdf", bytearray(b"BAD"))],
                              "path string, content binary")
    rows = docs.extract_pages(d, docs.python_decoder(decode)).orderBy("path", "page_no").collect()
    assert [(r.path, r.page_no, r.text) for r in rows] == [
        ("a.pdf", 1, "p1"), ("a.pdf", 2, "p2"), ("b.pdf", None, None)]
    assert "cannot render" in rows[2].error


def test_python_decoder_runs_once_per_document(spark):
    calls = spark.sparkContext.accumulator(0)

    def decode(b: bytes):
        calls.add(1)
        if b == b"EMPTY":
            return []
        if b.startswith(b"BAD"):
            raise ValueError("cannot render")
        return b.decode().split("|")
    d = spark.createDataFrame([("a.pdf", bytearray(b"p1|p2|p3")), ("b.pdf", bytearray(b"BAD")),
                               ("c.pdf", bytearray(b"EMPTY")), ("d.pdf", bytearray(b"only"))],
                              "path string, content binary")
    # Sorted here rather than with orderBy, whose range sampling would run the plan again.
    rows = sorted(docs.extract_pages(d, docs.python_decoder(decode)).collect(),
                  key=lambda r: (r.path, r.page_no or 0))
    assert calls.value == 4
    assert [(r.path, r.page_no, r.text, r.error is None) for r in rows] == [
        ("a.pdf", 1, "p1", True), ("a.pdf", 2, "p2", True), ("a.pdf", 3, "p3", True),
        ("b.pdf", None, None, False), ("c.pdf", None, None, False), ("d.pdf", 1, "only", True)]


def test_duplicate_candidates_follow_chains_of_contacts(spark):
    # Invented CV contacts (made up for the test).
    profiles = spark.createDataFrame([
        ("cv/a.pdf", "Amel@Mail.example", "+216 20 000 001"),
        ("cv/b.pdf", "amel@mail.example ", None),
        ("cv/c.pdf", None, "+216 20 000 001"),
        ("cv/d.pdf", "other@mail.example", "+216 20 000 002"),
        ("cv/e.pdf", None, None),
        ("cv/f.pdf", None, None),
        ("cv/g.pdf", "", "+216-20-000-002"),
    ], "Fichier string, Email string, `Téléphone` string")
    got = sorted((r.candidate, r.Fichier, r.n_documents) for r in cv.duplicate_candidates(profiles).collect())
    assert got == [("cv/a.pdf", "cv/a.pdf", 3), ("cv/a.pdf", "cv/b.pdf", 3), ("cv/a.pdf", "cv/c.pdf", 3),
                   ("cv/d.pdf", "cv/d.pdf", 2), ("cv/d.pdf", "cv/g.pdf", 2)]


def test_duplicate_candidates_match_union_find(spark, data_root):
    for scale in ("sf0.01", "odd"):
        rows = plans.cv_duplicate_candidates(spark, f"{data_root}/{scale}").collect()
        profiles = cv.cv_profiles(docs.document_texts(docs.pdf_documents(
            spark.read.parquet(f"{data_root}/{scale}/scan_files.parquet"), "cv/"), sep=" ")).collect()
        parent = {}

        def find(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x

        for p in profiles:
            keys = []
            if p.Email and p.Email.strip():
                keys.append("e" + p.Email.strip().lower())
            digits = re.sub(r"[^0-9]", "", p["Téléphone"] or "")
            if digits:
                keys.append("t" + digits)
            for k in keys:
                parent[find("d" + p.Fichier)] = find(k)
        groups = {}
        for p in profiles:
            if ("d" + p.Fichier) in parent:
                groups.setdefault(find("d" + p.Fichier), []).append(p.Fichier)
        want = sorted((min(g), f, len(g)) for g in groups.values() if len(g) >= 2 for f in g)
        assert sorted((r.candidate, r.Fichier, r.n_documents) for r in rows) == want, scale
        assert len(want) > 0 or scale == "odd"


def test_cv_profile_run_is_written_and_reads_back(spark, data_root):
    import uuid

    from docmine.session import work_path

    folder = f"{data_root}/odd"
    run_id = f"test-{uuid.uuid4().hex}"
    rows = plans.extract_cv_profiles(spark, folder, run_id=run_id)
    got = rows.collect()
    n_docs = plans.documents_processed(spark, folder).first().n
    assert len(got) == n_docs == len({r.Fichier for r in got})
    assert all(r.Texte_Complet.startswith("Erreur: ") for r in got if r.Email is None and r.Compétences is None)
    written = spark.read.csv(f"{work_path(spark, 'cv_profiles')}/run_id={run_id}", header=True, escape='"',
                             multiLine=True)

    def norm(r):
        return tuple("" if v is None else str(v) for v in r)
    assert sorted(norm(r) for r in written.select(*rows.columns).collect()) == sorted(norm(r) for r in got)


def test_pages_read_before_a_failure_are_kept(spark):
    def decode(data: bytes):
        yield "first"
        yield "second"
        raise ValueError("page 3 is damaged")

    files = spark.createDataFrame([("a.pdf", bytearray(b"x"))], "path string, content binary")
    rows = docs.extract_pages(files, docs.python_decoder(decode)).collect()
    assert [(r.page_no, r.text, r.error) for r in rows] == [
        (1, "first", None), (2, "second", None), (None, None, "ValueError: page 3 is damaged")]
    assert docs.assemble_documents(files, decoder=docs.python_decoder(decode)).count() == 0
