"""Count the tokens of whole texts with a byte-level BPE tokenizer.

A byte-level BPE tokenizer first cuts a text into pre-tokens and encodes each by
itself, so a text's token count is the sum of its pre-tokens' lengths. Lengths
are looked up on the map side in two tiers: a broadcast table of the pre-tokens
so frequent that they are in the tokenizer's own vocabulary (its size bounds the
table), then a cache that each Python worker keeps between tasks. Only what
misses both is encoded. Nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The tokenizers' published split pattern for byte-level BPE.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters whose classes are the same in every Unicode version, so that ``PATTERN`` cuts as the library does.
#: Texts with others are cut by the library itself.
_OTHERS = regex.compile(r"[^\x00-\x1b\x20-\x84\x86-ȳ‐-‧€]")

#: How byte-level vocabularies write bytes: printable Latin-1 characters stand for themselves, the rest, in order,
#: for the characters from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_NAMES = {b: 0x100 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

#: A worker's cache starts anew beyond so many entries; longer pre-tokens are not kept.
CACHE_ENTRIES, CACHE_LENGTH = 1 << 20, 64


class _Lengths(dict):
    """Both tiers: the broadcast table, and above it the pre-tokens that this worker has had to encode."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self.frequent, self.model = frequent, tokenizer.model

    def __missing__(self, word: str) -> int:
        n = len(self.model.tokenize(word.encode().decode("latin-1").translate(_BYTE_NAMES)))
        if len(word) <= CACHE_LENGTH:
            if len(self) >= len(self.frequent) + CACHE_ENTRIES:
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n


def frequent_lengths(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of the vocabulary's strings that are whole pre-tokens."""
    words = {tokenizer.decode([i]) for i in tokenizer.get_vocab(with_added_tokens=False).values()}
    words = sorted(w for w in words if w and not _OTHERS.search(w) and PATTERN.fullmatch(w) and PATTERN.findall(w) == [w])
    return {w: len(e.ids) for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False))}


class _Counter:
    def __init__(self, definition: str, lengths: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.length = _Lengths(lengths, self.tokenizer).__getitem__

    def count(self, text: str) -> int:
        if any(s in text for s in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if _OTHERS.search(text):
            return sum(self.length(text[a:b]) for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))
        return sum(map(self.length, PATTERN.findall(text)))


#: This worker's counters, by tokenizer, kept between tasks.
_counters: dict[str, _Counter] = {}


def token_count(spark: SparkSession, tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function that gives the number of tokens of a text; null counts as empty.

    ``tokenizer_file`` is read here and sent along, so executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    model = json.loads(definition)
    if model["model"]["type"] != "BPE" or model["normalizer"] or (model["pre_tokenizer"] or {}) != {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    table = spark.sparkContext.broadcast((definition, frequent_lengths(Tokenizer.from_str(definition))))
    key = hashlib.sha256(definition.encode()).hexdigest()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if key not in _counters:
            _counters[key] = _Counter(*table.value)
        counter = _counters[key]
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row; whole texts, however long; null counts as empty."""
    count = token_count(docs.sparkSession, tokenizer_file)
    text: Column = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        count(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
