"""Remove repeated passages of lines, found by overlapping windows of consecutive lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from ledgerlink.llm import frames, repeats

WINDOW = 3

_LINE = re.compile(r"[^\n]*\n|[^\n]+")


def split_lines(text: str) -> list[str]:
    """Lines with their line feeds; joined, they give the text again."""
    return _LINE.findall(text)


def windows(text: str, size: int = WINDOW):
    """Each run of ``size`` lines that hold more than white space; blank lines between them belong to the run.

    A text with fewer such lines is one run.
    """
    every = split_lines(text)
    lines = [(i, stripped) for i, x in enumerate(every) if (stripped := x.strip())]
    prints = [repeats.fingerprint(x) for _, x in lines]
    for k in range(len(lines) - size + 1):
        yield b"".join(prints[k:k + size]), lines[k][0], lines[k + size - 1][0] + 1
    if 0 < len(lines) < size:
        yield b"".join(prints), 0, len(every)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW) -> DataFrame:
    """``docs`` without the lines covered by a window that occurred before.

    Occurrences are ordered by document id, then position; the first keeps its
    lines. Lines are compared without surrounding white space. A text of fewer
    than ``size`` non-blank lines goes if an earlier one has the same lines. Null
    and blank texts and rows without an id stay as they are; rows that share an id
    count as one document. Adds ``n_units`` (lines) and ``n_removed``.
    """
    texts = frames.texts_only(docs, id_col, text_col)
    spans = repeats.covered(texts, lambda text: windows(text, size))
    return repeats.cut_out(docs, spans, id_col, text_col, split_lines)
