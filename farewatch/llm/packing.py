"""Pack tokenized documents into sequences of power-of-two length.

Each document's token ids (closed by one end id) are cut along the binary
digits of their count: as many pieces of the longest length as fit, then one
piece for each remaining binary digit. A piece is a whole sequence of its own,
so no sequence crosses documents and none needs padding; batches are drawn
from one ``bucket`` of equal lengths at a time.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
#: How this vocabulary's tokenizer splits lower-case text into words; the last
#: choice keeps the spaces that are set between separate chunks of text.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+|\x20")
ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+|\x20")
#: Characters on which the merges below are known to equal the tokenizer's library:
#: Latin, Cyrillic, kana and common Han letters and common signs, no combining marks.
#: A text with any other, or with what may start a special token, is left to the library.
OTHERS = re.compile(
    r"<\||[^\t-\r\x20-\x7e\x80-\u02ff\u0400-\u0481\u048a-\u052f\u2010-\u2027\u20ac\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5]"
)
#: Words a Python worker remembers at most before it starts afresh.
REMEMBERED = 400_000


class WordEncoder:
    """Token ids of whole texts, with the ids of words seen before remembered.

    The vocabulary encodes each word on its own, so a text's ids are those of
    its words in order. Merges run in tiktoken, which is several times faster
    than the vocabulary's own library: a word is its bytes and a line feed,
    which stands for the vocabulary's end-of-word mark (words hold no white
    space). Texts with characters in OTHERS go to the library itself; there the
    strings of special tokens are one id each, as is its default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        self.library = tokenizers.Tokenizer.from_file(path)
        letters = byte_letters()
        ranks = {}
        for token, token_id in vocabulary.items():
            word = token.removesuffix("</w>")
            if all(letter in letters for letter in word):
                ranks[bytes(letters[x] for x in word) + b"\n" * (word != token)] = token_id
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})
        self.space = ranks[b" \n"]
        self.ids: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if OTHERS.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        text = unicodedata.normalize("NFC", text).lower()
        chunks = text.replace("\n", " ").split(" ")
        new = set(chunks).difference(self.ids)
        if new:
            if len(self.ids) + len(new) > REMEMBERED:
                self.ids.clear()
                new = set(chunks)
            self._remember(list(new))
        return b"".join(map(self.ids.__getitem__, chunks))

    def _remember(self, chunks: list[str]) -> None:
        joined = " ".join(chunks) + " "
        words = (ASCII_WORDS if joined.isascii() else WORDS).findall(joined)
        ids = np.array(self.merges.encode_ordinary("\n".join(words) + "\n"), "<u4")
        data, start = ids.tobytes(), 0
        for chunk, end in zip(chunks, (4 * np.flatnonzero(ids == self.space)).tolist()):
            self.ids[chunk] = data[start:end]
            start = end + 4


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes in order
    for the characters from code point 256 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(path)


def binary_pieces(n: int, longest: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens, longest pieces first."""
    pieces = [(start, longest) for start in range(0, n - longest + 1, longest)]
    start, size = len(pieces) * longest, longest // 2
    while size:
        if (n - start) & size:
            pieces.append((start, size))
            start += size
        size //= 2
    return pieces


def pack_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    longest: int = 2048,
    end_id: int = 1,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pieces of every document, one row per piece.

    Columns: the key, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens``
    (with the end id), ``bucket`` (the sequence length), ``sequence_id`` and
    ``offset`` (place in the sequence, always 0).

    ``longest`` must be a power of two. ``tokenizer_file`` defaults to the
    vocabulary in the folder that TOKENIZER_DIR names on each machine. A null or
    empty text is one piece with the end id alone. Repeated rows are packed each
    on its own; other columns of ``docs`` are not read.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).encode
        end = end_id.to_bytes(4, "little")
        names = ["key", "start", "length", "ids", "doc_tokens"]
        for batch in batches:
            rows = []
            for key_value, value in zip(batch["key"], batch["text"]):
                ids = encode(value or "") + end
                n = len(ids) // 4
                rows += [(key_value, s, k, ids[4 * s : 4 * (s + k)], n) for s, k in binary_pieces(n, longest)]
                if len(rows) >= 5_000:  # long texts make many pieces
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
            yield pd.DataFrame(rows, columns=names)

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        pack, f"key {kind}, start long, length long, ids binary, doc_tokens long"
    )
    return pieces.select(
        F.col("key").alias(key),
        "start",
        "length",
        "ids",
        "doc_tokens",
        F.col("length").alias("bucket"),
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
