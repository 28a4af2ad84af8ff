"""Remove repeated passages inside texts, found by sliding spans of consecutive sentences."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from ledgerlink.llm import frames, repeats

#: A span has at least this many sentences and this many words.
SENTENCES, WORDS = 2, 12

#: A sentence ends with its closing marks, or with its line, and takes the white space after it along.
_SENTENCE = re.compile(r"[^.!?。！？\n]*(?:[.!?。！？]+|\n|$)\s*")


def split_sentences(text: str) -> list[str]:
    """Sentences with what separates them; joined, they give the text again."""
    return [x for x in _SENTENCE.findall(text) if x]


def spans(text: str, sentences: int = SENTENCES, words: int = WORDS):
    """For each sentence, the shortest spans from it and up to it that have enough sentences and enough words.

    The passage alone fixes both, so equal passages have equal spans, and together
    they cover every sentence of a passage. The least number of words keeps chance
    repeats of very short sentences apart. A text too short for a span is one span.
    """
    parts = split_sentences(text)
    units = [(i, held) for i, x in enumerate(parts) if (held := x.split())]
    prints = [repeats.fingerprint(" ".join(x)) for _, x in units]
    begin = words_held = 0
    for end, (_, x) in enumerate(units, 1):
        words_held += len(x)
        first = begin
        while end - begin >= sentences and words_held >= words:
            yield b"".join(prints[begin:end]), units[begin][0], units[end - 1][0] + 1
            words_held -= len(units[begin][1])
            begin += 1
        if begin == first > 0:  # no span from a sentence ends here, so the one up to here is still missing
            yield b"".join(prints[begin - 1:end]), units[begin - 1][0], units[end - 1][0] + 1
    if units and not begin:
        yield b"".join(prints), 0, len(parts)


def dedup_sentences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    sentences: int = SENTENCES, words: int = WORDS) -> DataFrame:
    """``docs`` without the sentences covered by a span that occurred before.

    Occurrences are ordered by document id, then position; the first keeps its
    sentences. White space does not count in comparisons. A text too short for a
    span goes if an earlier one equals it as a whole. Null and blank texts and rows
    without an id stay as they are; rows that share an id count as one document.
    Adds ``n_units`` (sentences) and ``n_removed``.
    """
    texts = frames.texts_only(docs, id_col, text_col)
    found = repeats.covered(texts, lambda text: spans(text, sentences, words))
    return repeats.cut_out(docs, found, id_col, text_col, split_sentences)
