"""What is written to files and tables comes back unchanged."""

import os

import pytest

from docmine.operators.dumps import PAGE_KEY
from docmine.operators.invoice_lines import extract_invoice_lines, page_item_lines
from docmine.operators.rules import SUPPLIER_RULES
from docmine.plans.database import export_tables, restore_tables
from docmine.session import shared_folder
from docmine.sinks.database import CatalogDatabase
from docmine.sources.files import  scan_documents, scan_dump_pages, scan_text

# Values made up to be hard on CSV files.
HARD = [("1", "  padded\t"), ("2", 'a "quoted", text'), ("3", "two\nlines"), ("4", "back\\slash;é"), ("5", None),
        ("5", None), ("6", "cr\r\nlf")]


def test_exported_tables_come_back_value_by_value(spark, scratch_dir):
    db = CatalogDatabase(spark, "hard_values")
    db.write(spark.createDataFrame(HARD, "id string, note string"), "notes")
    for _ in range(2):  # the second run replaces the first
        back = [tuple(r.fields) for r in restore_tables(db, ["notes"], scratch_dir + "/restored").collect()]
        assert sorted(back, key=str) == sorted(HARD, key=str)
    assert export_tables(db, ["notes"], scratch_dir + "/report").first()["n_rows"] == len(HARD)


def test_tables_are_written_again_while_old_files_stay(spark):
    for value in ("old", "new"):
        db = CatalogDatabase(spark, "twice")
        db.write(spark.createDataFrame([(value,)], "v string"), "t")
        spark.sql("DROP TABLE IF EXISTS twice.other")
        assert [r.v for r in db.read("t").collect()] == [value]
    spark.sql("DROP TABLE twice.t")  # as for a new session: the catalog forgets, the folders stay
    db.write(spark.createDataFrame([("third",)], "v string"), "t")
    assert [r.v for r in db.read("t").collect()] == ["third"]
    assert shared_folder(spark)


def test_documents_are_found_in_any_letter_case(spark, scratch_dir):
    os.makedirs(scratch_dir + "/in/deep")
    for name in ("a.pdf", "deep/b.PDF", "deep/c.pdf.bak", "d.txt"):
        with open(f"{scratch_dir}/in/{name}", "wb") as f:
            f.write(b"page")
    found = scan_documents(spark, scratch_dir + "/in").collect()
    assert sorted(r.path.rsplit("/", 1)[1] for r in found) == ["a.pdf", "b.PDF"]
    assert {bytes(r.content) for r in found} == {b"page"} and {r.length for r in found} == {4}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_tasks_share_a_large_dump_of_any_line_end(spark, scratch_dir, end):
    """Invented invoices; some pages hold lines that look like half a banner."""
    page = lambda k: [f"===== scan {k} - Page {k % 7} =====", f"N° VF 24/{k:04}", "===== no banner", *["x" * 80] * (k % 50), "=====",
                      f"AB-{k} STYLO {k} 1,000 {k},500 19 %", "", ""]
    for name, first, pages in (("a", ["", ""], range(900)), ("b", ["=== cover =====", "AB-1 LOST 1 1,0 1,0 19%"], range(3)), ("c", [], range(2))):
        with open(f"{scratch_dir}/{name}.txt", "w", encoding="utf-8", newline="") as file:
            file.write(end.join([*first, *[line for k in pages for line in page(k)]]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        parts = spark.read.text(f"{scratch_dir}/a.txt", lineSep="\n=====").rdd.getNumPartitions()
        got = page_item_lines(scan_dump_pages(spark, scratch_dir + "/*.txt"), PAGE_KEY, SUPPLIER_RULES).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = extract_invoice_lines(scan_text(spark, scratch_dir + "/*.txt")).collect()
    assert parts > 5 and len(want) == 905
    assert sorted(map(str, got)) == sorted(map(str, want))
