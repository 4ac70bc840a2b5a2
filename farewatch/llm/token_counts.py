"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A chunk that starts inside a text may be cut in the middle of a token, so its
first tokens can be wrong; after a few tokens it falls into step with the chunk
before. The two are joined behind a token that both hold at the same place. That
join is exact: byte-pair merging keeps a row of tokens if, and only if, it keeps
each pair of neighbours on its own, and every pair of the joined row stands in one
of the two chunks. Where no common token is found, the overlap is doubled, in the
end back to the start of the text.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
#: Texts of more bytes are encoded in chunks of this size.
CHUNK_BYTES = 1 << 16
#: Bytes that a chunk shares with the one before at first.
OVERLAP_BYTES = 256


@cache
def processor(path: str) -> sentencepiece.SentencePieceProcessor:
    """One tokenizer for all tasks of a Python worker."""
    return sentencepiece.SentencePieceProcessor(model_file=path)


def token_ends(tokenizer: sentencepiece.SentencePieceProcessor, data: bytes) -> np.ndarray:
    """Byte offset behind each token; the bytes of an unknown character share its start but for the last."""
    pieces = tokenizer.encode(data.decode(), return_type="proto").pieces
    return np.fromiter((piece.end for piece in pieces), np.int64, len(pieces))


def _character_start(data: bytes, place: int) -> int:
    while 0 < place < len(data) and data[place] & 0xC0 == 0x80:
        place -= 1
    return max(0, min(place, len(data)))


def _behind_common_token(old: np.ndarray, new: np.ndarray) -> tuple[int, int] | None:
    """Places in both rows of token ends behind a token they share.

    The first entry of each row only says where the next token starts.
    """
    shared, i, j = np.intersect1d(old[1:], new[1:], return_indices=True)
    same = (old[i] == new[j]) & (old[i] < shared)
    if not same.any():
        return None
    # Zero-length entries share an end; the common token is the first with its end.
    return int(i[same][0]) + 2, int(j[same][0]) + 2


def joined_ends(encode: Callable[[bytes], np.ndarray], data: bytes, size: int, overlap: int) -> array:
    """Ends of the tokens of ``data``, from chunks that add ``size`` bytes each."""
    ends = array("q")
    reached = 0
    while reached < len(data):
        stop = _character_start(data, reached + max(size, 4))  # a character has up to four bytes
        width = overlap
        while True:
            begin = _character_start(data, reached - width)
            new = begin + encode(data[begin:stop])
            if begin == 0:
                ends = array("q", new.tobytes())
                break
            # The chunk's first token holds the space that is set before every text.
            first = int(np.searchsorted(new, begin, "right"))
            place = bisect_right(ends, begin)
            found = _behind_common_token(np.array(ends[place:], np.int64), new[first:])
            if found:
                del ends[place + found[0] :]
                ends.frombytes(new[first + found[1] :].tobytes())
                break
            width *= 2
        reached = stop
    return ends


def count_tokens(tokenizer: sentencepiece.SentencePieceProcessor, texts: list[str], size: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> list[int]:
    """Tokens of each text."""
    counts = [0] * len(texts)
    short = []
    for i, text in enumerate(texts):
        if len(text) * 4 <= size or len(data := text.encode()) <= size:
            short.append(i)
        else:
            counts[i] = len(joined_ends(lambda part: token_ends(tokenizer, part), data, size, overlap))
    for i, ids in zip(short, tokenizer.encode([texts[i] for i in short], num_threads=1)):
        counts[i] = len(ids)
    return counts


def token_count(text: str | Column, tokenizer_file: str | None = None) -> Column:
    """Tokens of ``text`` without begin and end tokens, as a long column."""

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = processor(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        for batch in batches:
            yield pd.Series(count_tokens(tokenizer, [t or "" for t in batch]), dtype="int64")

    return F.pandas_udf(counted, "long")(F.col(text) if isinstance(text, str) else text)


def with_token_counts(docs: DataFrame, text: str = "text", most_tokens: int = 4096, tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``most_tokens``).

    The tokenizer is a byte-pair model without user-defined symbols; its file
    defaults to the one in the folder that TOKENIZER_DIR names on each machine.
    Null texts count as empty: no bytes and no tokens. Repeated rows keep a row
    each. Columns of ``docs`` with one of the new names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": token_count(whole, tokenizer_file)})
    return counted.withColumn("over_limit", F.col("n_tokens") > most_tokens)
