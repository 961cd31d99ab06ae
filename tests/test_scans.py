import os
import zlib

import numpy as np
import pytest

from docmine.operators.print_recognition import recognize_pdf_scans, recover_scans
from docmine.operators.profile import profile_columns
from docmine.plans.scans import load_scanned_invoices
from docmine.sinks.database import CatalogDatabase, JdbcDatabase
from docmine.streaming.scans import ingest_scans, scan_stream

FONT = {g: np.random.default_rng(ord(g)).integers(0, 2, 35).tolist()
        for g in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789°:/,%-="}


def page_image(text: str, color: bool, speck: bool = True) -> tuple[int, int, bytes]:
    """Invented print: dark dots on paper with a shadow band, and one wrong pixel in every dot."""
    lines = text.split("\n")
    rows, columns = len(lines) + 2, max(map(len, lines)) + 2
    ink = np.zeros((rows * 18, columns * 12), bool)
    for y, line in enumerate(lines):
        for x, c in enumerate(line):
            if c != " ":
                ink[y * 18:y * 18 + 14, x * 12:x * 12 + 10] = np.kron(np.array(FONT[c]).reshape(7, 5), np.ones((2, 2))) > 0
    if speck:
        ink[::2, ::2] ^= True
    paper = np.full(ink.shape, 230)
    paper[10:40] = 180
    grey = np.pad(np.where(ink, paper - 140, paper), 24, constant_values=230).astype(np.uint8)
    samples = np.repeat(grey[..., None], 3, axis=2) if color else grey
    return grey.shape[1], grey.shape[0], zlib.compress(samples.tobytes()), color


def pdf(pages: list[str], **options) -> bytes:
    """An invented PDF file whose page objects lie in reverse order."""
    count, objects = len(pages), {}
    objects[1] = b"<< /Type /Catalog /Pages 2 0 R >>"
    objects[2] = b"<< /Type /Pages /Kids [%s] /Count %d >>" % (b" ".join(b"%d 0 R" % (3 + k) for k in range(count)), count)
    for k, text in enumerate(pages):
        width, height, data, color = page_image(text, color=k % 2 == 1, **options)
        objects[3 + k] = b"<< /Type /Page /Parent 2 0 R /Resources << /XObject << /Im0 %d 0 R >> >> >>" % (3 + count + k)
        objects[3 + count + k] = (b"<< /Subtype /Image /Width %d /Height %d /ColorSpace /%s /Length %d >>\nstream\n%s\nendstream"
                                  % (width, height, b"DeviceRGB" if color else b"DeviceGray", len(data), data))
    out, places = b"%PDF-1.4\n", {}
    for number in sorted(objects, reverse=True):
        places[number] = len(out)
        out += b"%d 0 obj\n%s\nendobj\n" % (number, objects[number])
    entries = b"".join(b"%010d 00000 n \n" % places[k] for k in sorted(objects))
    return out + (b"xref\n0 %d\n0000000000 65535 f \n%strailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n"
                  % (len(objects) + 1, entries, len(objects) + 1, len(out)))


@pytest.fixture()
def font(spark):
    return spark.createDataFrame(list(FONT.items()), "glyph string, dots array<smallint>")


def scans(spark, files: dict):
    return spark.createDataFrame([(p, bytearray(c) if c is not None else None) for p, c in files.items()], "path string, content binary")


def test_pages_are_read_in_order_and_bad_files_reported(spark, font):
    whole = pdf(["First page 1\n\n  indented", "", "Last: 3"])
    found = recognize_pdf_scans(scans(spark, {
        "a.pdf": whole, "cut.PDF": whole[:len(whole) // 2], "empty.Pdf": b"", "none.pdf": None, "note.txt": whole}), font).collect()
    texts = {(r.path, r.page_no): r.text for r in found}
    assert texts == {("a.pdf", 1): "First page 1\n\n  indented", ("a.pdf", 2): "", ("a.pdf", 3): "Last: 3",
                     ("cut.PDF", None): None, ("empty.Pdf", None): None, ("none.pdf", None): None}
    assert all(bool(r.error) == (r.page_no is None) for r in found)
    clean = recognize_pdf_scans(scans(spark, {"b.pdf": pdf(["", "x"], speck=False)}), font).collect()
    assert {r.page_no: r.text for r in clean} == {1: "", 2: "x"}


def test_scanned_invoices_reach_the_staging_table(spark, font):
    item = "AB-1 Cable 2 1,500 3,000 19 %"
    files = {"x/a.pdf": pdf([f"N° VF 23/0001\n{item}\n{item}", item]), "x/b.pdf": b"%PDF-"}
    rows = load_scanned_invoices(scans(spark, files), font).collect()
    assert sorted((r.num_facture or "", r.ref, r.qte, str(r.montant), r.tva) for r in rows) == [
        ("", "AB-1", 2, "3.000", "19 %"), *[("23/0001", "AB-1", 2, "3.000", "19 %")] * 2]


def test_column_profiles(spark):
    rows = [("1", "1.5", "2024-02-29", "007", None, "1"), ("-20", "NaN", "2024-01-01", "8", "", "2024-01-01"),
            ("1", "3e-2", None, "8", None, "2"), (None, "", "2024-01-01", "8", None, " 1")]
    table = spark.createDataFrame(rows, "`whole` string, `part` string, `day.of` string, id string, none string, mixed string")
    assert {r[0]: tuple(r)[1:] for r in profile_columns(table).collect()} == {
        "whole": ("integer", 4, 1, 2), "part": ("decimal", 4, 1, 3), "day.of": ("date", 4, 1, 2),
        "id": ("text", 4, 0, 2), "none": ("text", 4, 4, 0), "mixed": ("text", 4, 0, 4)}
    assert profile_columns(table.where("false")).where("type = 'text' AND n_rows = 0").count() == 6


def test_pages_of_a_broken_off_file_are_saved(spark, font):
    whole = pdf(["FIRST", "SECOND", "THIRD"])  # images lie in reverse page order, the list of pages behind them
    last = whole.index(b"endstream", whole.index(b"endstream", whole.index(b"/Subtype /Image") + 1) + 1)
    files = {"a.pdf": whole[:last], "b.pdf": whole, "c.pdf": b"no pdf", "d.pdf": b"", "e.pdf": None, "f.pdf": whole[:whole.index(b"endstream") - 9]}
    got = sorted(map(tuple, recover_scans(scans(spark, files), font).where("error IS NULL").collect()))
    assert got[0] == ("a.pdf", 1, None, "THIRD", None) and {r[3] for r in got if r[0] == "a.pdf"} == {"THIRD", "SECOND"}
    assert [r[1:4] for r in got if r[0] == "b.pdf"] == [(1, 3, "THIRD"), (2, 2, "SECOND"), (3, 1, "FIRST")]
    errors = recover_scans(scans(spark, files), font).where("error IS NOT NULL").collect()
    assert sorted(r.path for r in errors) == sorted(files) and {r.image_no for r in errors} == {None}


ITEM = "N° VF 24/0001\nAB-1 STYLO %d 2,000 4,000 19%%"


def written(folder: str, name: str, content: bytes) -> None:
    with open(f"{folder}/{name}", "wb") as file:
        file.write(content)


@pytest.mark.parametrize("kind", ["catalog", "jdbc"])
def test_arriving_scans_are_loaded_once(spark, font, scratch_dir, kind):
    inbox, files, checkpoint = (f"{scratch_dir}/{name}" for name in ("inbox", "files", "checkpoint"))
    os.mkdir(inbox)
    table = "lines_" + os.path.basename(scratch_dir).replace("-", "_")
    db = (CatalogDatabase(spark) if kind == "catalog" else
          JdbcDatabase(spark, f"jdbc:derby:memory:{table};create=true", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}))
    numbers, load = [], db.load_batch

    def load_twice(df, name, batch_id, path):  # as after a crash between loading and the checkpoint
        numbers.append(batch_id)
        for _ in range(2):
            load(df, name, batch_id, path)

    db.load_batch = load_twice
    run = lambda: ingest_scans(scan_stream(spark, inbox, 2), font, db, files, checkpoint, table)
    written(inbox, "one.pdf", pdf([ITEM % 1, "REST"]))
    written(inbox, "bad.PDF", b"%PDF- cut")
    written(inbox, "note.txt", b"no scan")
    run()
    written(inbox, "two.Pdf", pdf([ITEM % 2, ITEM % 2]))
    run()
    run()
    rows = db.read(table).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.page_no or 0, r.qte or 0, r.error is None) for r in rows) == [
        ("bad.PDF", 0, 0, False), ("one.pdf", 1, 1, True), ("two.Pdf", 1, 2, True), ("two.Pdf", 2, 2, True)]
    assert len(set(numbers)) == len(numbers) == 3
