"""Recognise the print of scanned PDF files, page by page.

A file is first cut into its page images, still compressed, so that pages rather than
files are dealt out over the cluster; each page is then unpacked, binarised and read by itself. The
print stands on a grid of cells, and every cell is compared with the glyphs of a font.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmine.operators.documents import is_pdf

MARGIN, CELL_WIDTH, CELL_HEIGHT, DOT = 24, 12, 18, 2
DOT_ROWS, DOT_COLUMNS = 7, 5
LEAST_CONTRAST = 40  # between ink and paper, of 255
IMAGE = "path string, image_no int, page_no int, width int, height int, samples binary, error string"
NUMBERS = ("image_no", "page_no", "width", "height")


def page_images(data: bytes) -> list[tuple[int, int, bytes]]:
    """``width, height, compressed samples`` of each page's image, in page order."""
    if not data.startswith(b"%PDF-") or not data.rstrip().endswith(b"%%EOF"):
        raise ValueError("not a complete PDF file")
    table = int(re.findall(rb"startxref\s+(\d+)", data)[-1])
    entries = re.findall(rb"(\d{10}) \d{5} [nf]", data[table:data.index(b"trailer", table)])

    def head(number: bytes) -> tuple[bytes, int]:
        start = int(entries[int(number)])
        end = re.compile(rb"stream\r?\n|endobj").search(data, start)
        return data[start:end.start()], end.end()

    def pages(number: bytes) -> Iterator[bytes]:
        node = head(number)[0]
        kids = re.search(rb"/Kids\s*\[(.*?)\]", node, re.S)
        if kids is None:
            yield node
        else:
            for kid in re.findall(rb"(\d+)\s+\d+\s+R", kids[1]):
                yield from pages(kid)

    root = re.search(rb"/Root\s+(\d+)", data[table:])[1]
    images = []
    for page in pages(re.search(rb"/Pages\s+(\d+)", head(root)[0])[1]):
        image, start = head(re.search(rb"/XObject\s*<<\s*/\w+\s+(\d+)", page)[1])
        width, height, length = (int(re.search(rb"/%s\s+(\d+)" % key, image)[1]) for key in (b"Width", b"Height", b"Length"))
        images.append((width, height, data[start:start + length]))
    return images


def surviving_images(data: bytes) -> list[tuple[int, int | None, int, int, bytes]]:
    """``image_no, page_no, width, height, compressed samples`` of the images that a broken-off file still holds whole.

    Objects are read from the start, as the table that lists them stands at the end of a file. Images count in file order; the
    page number is null if the list of pages, or the page that shows the image, is cut off.
    """
    heads, images, at = {}, [], 0
    opening, closing = re.compile(rb"(\d+)\s+\d+\s+obj\b"), re.compile(rb"stream\r?\n|endobj")
    while (start := opening.search(data, at)) and (end := closing.search(data, start.end())):
        head, at = data[start.end():end.start()], end.end()
        heads[int(start[1])] = head
        if end[0] == b"endobj":
            continue
        at += int(re.search(rb"/Length\s+(\d+)", head)[1])
        if re.search(rb"/Subtype\s*/Image\b", head):
            width, height = (int(re.search(rb"/%s\s+(\d+)" % key, head)[1]) for key in (b"Width", b"Height"))
            images.append((int(start[1]), width, height, data[end.end():at], at <= len(data)))

    def leaves(number: int) -> Iterator[int]:
        kids = re.search(rb"/Kids\s*\[(.*?)\]", heads.get(number, b""), re.S)
        if kids is None:
            yield number
        else:
            for kid in re.findall(rb"(\d+)\s+\d+\s+R", kids[1]):
                yield from leaves(int(kid))

    top = [n for n, head in heads.items() if b"/Kids" in head and b"/Parent" not in head]
    shown = {}
    for page_no, number in enumerate(leaves(top[0]) if top else (), 1):
        image = re.search(rb"/XObject\s*<<\s*/\w+\s+(\d+)", heads.get(number, b""))
        if image:
            shown.setdefault(int(image[1]), page_no)
    return [(k, shown.get(number), width, height, samples)
            for k, (number, width, height, samples, whole) in enumerate(images, 1) if whole]


def ink(grey: np.ndarray) -> np.ndarray:
    """Which pixels of ``rows, 18, columns, 12`` cells are ink.

    Paper is measured beside each glyph, so shadows don't count as ink. The threshold is the one that best separates
    ink from paper over the whole page (Otsu), but never below ``LEAST_CONTRAST``.
    """
    paper = grey[..., DOT * DOT_COLUMNS:].max(axis=3, keepdims=True)
    depth = np.clip(paper - grey, 0, 255).astype(np.int64)
    count = np.bincount(depth.ravel(), minlength=256)
    below, total = np.cumsum(count)[:-1], np.cumsum(count * np.arange(256))
    above = count.sum() - below
    means = total[:-1] / np.maximum(below, 1) - (total[-1] - total[:-1]) / np.maximum(above, 1)
    return depth > max(int(np.argmax(below * above * means ** 2)), LEAST_CONTRAST)


def read_page(width: int, height: int, samples: bytes, glyphs: list[str], dots: np.ndarray) -> str:
    """The text of one page; ``dots`` holds a row for each of ``glyphs``, the space among them."""
    pixels = np.frombuffer(zlib.decompress(samples), np.uint8).reshape(height, width, -1)
    grey = pixels.astype(np.int32) @ np.array([299, 587, 114]) // 1000 if pixels.shape[2] == 3 else pixels[..., 0].astype(np.int32)
    rows, columns = (height - MARGIN) // CELL_HEIGHT, (width - MARGIN) // CELL_WIDTH
    if rows < 1 or columns < 1:
        return ""
    cells = grey[MARGIN:MARGIN + rows * CELL_HEIGHT, MARGIN:MARGIN + columns * CELL_WIDTH]
    dark = ink(cells.reshape(rows, CELL_HEIGHT, columns, CELL_WIDTH))[:, :DOT * DOT_ROWS, :, :DOT * DOT_COLUMNS]
    filled = dark.reshape(rows, DOT_ROWS, DOT, columns, DOT_COLUMNS, DOT).sum(axis=(2, 5)) * 2 >= DOT * DOT
    seen = filled.transpose(0, 2, 1, 3).reshape(rows * columns, -1).astype(np.float32)
    best = np.argmin(dots.sum(axis=1) - 2 * seen @ dots.T, axis=1).reshape(rows, columns)
    return "\n".join("".join(glyphs[k] for k in row).rstrip(" ") for row in best).rstrip("\n")


def _image_rows(path: str, content: bytes | None) -> list[tuple]:
    """The pages of a readable file, or its error."""
    try:
        rows = [(path, None, k, *image, None) for k, image in enumerate(page_images(bytes(content or b"")), 1)]
        if not rows:
            raise ValueError("no pages")
        return rows
    except Exception as e:  # a bad file must not stop the others
        return [(path, None, None, None, None, None, f"{type(e).__name__}: {e}")]


def _surviving_rows(path: str, content: bytes | None) -> list[tuple]:
    """The pages left of a damaged file, and what is wrong with it."""
    try:
        rows = [(path, *image, None) for image in surviving_images(bytes(content or b""))]
        error = "file is damaged" if content else "empty file"
    except Exception as e:
        rows, error = [], f"{type(e).__name__}: {e}"
    return [*rows, (path, None, None, None, None, None, error)]


def _read_images(docs: DataFrame, font: DataFrame, rows_of: Callable[[str, bytes | None], list[tuple]]) -> DataFrame:
    """``path, image_no, page_no, text, error`` of the images that ``rows_of`` finds in each file."""
    known = font.select("glyph", "dots").collect()
    glyphs = [" ", *[row["glyph"] for row in known]]
    dots = np.array([[0] * (DOT_ROWS * DOT_COLUMNS), *[row["dots"] for row in known]], np.float32)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in IMAGE.split(", ")]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame(rows_of(path, content), columns=names).astype({c: "Int32" for c in NUMBERS})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, errors = [], []
            for width, height, samples, error in zip(*[batch[c] for c in ("width", "height", "samples", "error")]):
                text = None
                if error is None:
                    try:
                        text = read_page(int(width), int(height), samples, glyphs, dots)
                    except Exception as e:
                        error = f"{type(e).__name__}: {e}"
                texts.append(text)
                errors.append(error)
            yield pd.DataFrame({"path": batch["path"], "image_no": batch["image_no"].astype("Int32"),
                                "page_no": batch["page_no"].astype("Int32"), "text": texts, "error": errors})

    images = docs.select("path", "content").mapInPandas(cut, IMAGE)
    return images.repartition("path", "image_no", "page_no").mapInPandas(
        read, "path string, image_no int, page_no int, text string, error string")


def recognize_scans(docs: DataFrame, font: DataFrame) -> DataFrame:
    """``path, page_no, text, error``: a row for each page, and one for each file that can't be read.

    ``docs`` has ``path`` and ``content``; ``font`` has ``glyph`` and its ``dots``, one row for each character of
    the print, and is read by the driver. Blank pages have an empty text. An unreadable file has
    no page number; a page whose image is damaged has an error beside its number.
    """
    return _read_images(docs, font, _image_rows).drop("image_no")


def recover_scans(docs: DataFrame, font: DataFrame) -> DataFrame:
    """``path, image_no, page_no, text, error``: the pages that damaged files still hold, and one row with the error of each file.

    Images count in file order. ``page_no`` is null if the file no longer tells it.
    """
    return _read_images(docs, font, _surviving_rows)


def recognize_pdf_scans(docs: DataFrame, font: DataFrame) -> DataFrame:
    """``recognize_scans`` of the files whose name ends in ``.pdf``, in any letter case."""
    return recognize_scans(docs.where(is_pdf(F.col("path"))), font)
