"""Token counts and token alignment against plain versions that use the tokenizers whole."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from farewatch.llm import token_alignment, token_counts

#: Made up for the tests: bits that meet in odd ways when strung together.
BITS = [
    "a", "b", "the", " ", "  ", "\n", "é", "漢", "字", "\U0001f600", "▁", "ing", "aa", "\x00", "\x1c", "<s>", "0",
    "1234", " and", "'s", " ", "<|endoftext|>", "<0x41>", "́", "\t", "!?",
]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def made_up_texts(n: int, seed: int = 5, least: int = 0, most: int = 120) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choices(BITS[: rnd.randint(2, len(BITS))], k=rnd.randint(least, most))) for _ in range(n)]


def test_joined_chunks_are_the_whole_encoding(folder):
    tokenizer = token_counts.processor(os.path.join(folder, token_counts.VOCABULARY))
    rnd = random.Random(3)
    texts = made_up_texts(400) + ["a" * n for n in range(1, 400, 7)] + [" " * n for n in range(1, 200, 7)]
    for text in texts:
        data = text.encode()
        joined = token_counts.joined_ends(
            lambda part: token_counts.token_ends(tokenizer, part), data, rnd.randint(1, 90), rnd.randint(1, 20)
        )
        assert list(joined) == token_counts.token_ends(tokenizer, data).tolist(), text


def test_token_counts_of_odd_rows(spark, folder):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_counts.VOCABULARY))
    texts = [None, "", "x", "<s> </s>", "word " * 60_000, "z" * 150_000, "x", *made_up_texts(40)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = {r["doc_id"]: r for r in token_counts.with_token_counts(docs, most_tokens=100).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or ""))
        assert (rows[i]["n_bytes"], rows[i]["n_tokens"], rows[i]["over_limit"]) == (len((text or "").encode()), n, n > 100)
    assert token_counts.with_token_counts(docs.limit(0)).count() == 0


def test_pair_table_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 48, 20_000).astype(np.uint64))
    table = token_alignment.PairTable(keys)
    assert sorted(table.places(keys)) == list(range(len(keys)))
    with pytest.raises(KeyError):
        table.places(np.array([1 << 50], np.uint64))


def plain_alignment(folder: str, texts: list[str | None]):
    """Token ids of both libraries on whole texts, compared end by end."""
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, token_alignment.VOCABULARIES[0]))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.VOCABULARIES[1]))
    tokens = token_alignment.token_bytes(folder)
    aligned = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = b" " + (text or "").encode()
        if not text or any(b"".join(side[i] for i in ids) != whole for side, ids in zip(tokens, (a, b))):
            aligned.append(([], []))
            continue
        groups, links, i, j = [], [], 0, 0
        while i < len(a):
            own, other, end_a, end_b = [], [], 0, 0
            while not own or end_a != end_b:
                if end_a <= end_b:
                    own.append(a[i])
                    end_a, i = end_a + len(tokens[0][a[i]]), i + 1
                else:
                    other.append(b[j])
                    end_b, j = end_b + len(tokens[1][b[j]]), j + 1
            groups.append((own, other))
            links.append((own[-1], other[-1]))
        aligned.append((groups, links))
    counts = Counter(link for _, links in aligned for link in links)
    highest: dict[int, int] = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [
        (
            sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
            sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups),
        )
        for groups, links in aligned
    ]


def test_alignment_equals_the_plain_version(spark, folder):
    texts = [None, "", "x", "x", "the same words and the same words", "a▁b", "word " * 3_000, *made_up_texts(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, groups int").repartition(20)
    rows = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_tokens(docs).collect()}
    expected = plain_alignment(folder, texts)
    for i, text in enumerate(texts):
        assert rows[i] == expected[i], text
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0


def test_parts_of_a_text_align_like_the_whole(folder):
    aligner = token_alignment.Aligner(folder)
    for text in made_up_texts(300, seed=9, least=1):
        parts = list(token_alignment.text_parts(text, 5))
        assert " ".join(parts) == text
        for encode in (lambda t: aligner.first.encode_ordinary(" " + t), aligner.second.encode):
            if "▁" not in text:
                assert sum((list(encode(part)) for part in parts), []) == list(encode(text))
