"""Token alignment against a plain version that walks over single bytes. Texts
are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from tests.conftest import rows
from tillroll.llm import alignment

TEXTS = [
    "plain words, and  double  blanks",
    " leading and trailing ",
    "tabs\tand\n\n  lines \n x\u0085 y　 z",
    "café €5 \U0001f600\U0001f601 ꙮ一二三 ﷺ",
    "<|endoftext|> <s> </s> [INST]",
    "reads ▁ as a blank",
    "it's we'll 12345 foo_bar",
    " ",
    "\n",
    "x" * 3000,
    " " * 50 + "a" + " " * 50,
    "",
    None,
    "plain words, and  double  blanks",
]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def owners(tokens: list[tuple[int, bytes]]) -> list[int]:
    """The token that each byte belongs to, by number."""
    return [k for k, (_, data) in enumerate(tokens) for _ in data]


def aligned_by_bytes(texts, paths):
    a = tokenizers.Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    decoded = alignment.TokenPair(*paths)
    out, links_of = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_tokens = [(k, decoded.a_bytes[k]) for k in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        b_tokens = [(k, decoded.b_bytes[k]) for k in b.encode(text or "")]
        if not text or any(b"".join(d for _, d in tokens) != whole for tokens in (a_tokens, b_tokens)):
            out.append([0, 0, 0, 0, ""])
            links_of.append([])
            continue
        pairs = sorted(set(zip(owners(a_tokens), owners(b_tokens))))
        owner = owners(a_tokens), owners(b_tokens)
        groups, group, at = [], ([], []), [0, 0]
        for k in range(len(whole)):
            for side, tokens in enumerate((a_tokens, b_tokens)):
                if k + 1 == len(whole) or owner[side][k + 1] != owner[side][k]:
                    group[side].append(tokens[owner[side][k]][0])
                    at[side] = k + 1
            if at == [k + 1, k + 1]:
                groups.append("|".join(",".join(map(str, ids)) for ids in group))
                group = ([], [])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        out.append([len(a_tokens), len(b_tokens), len(groups), len(pairs), digest])
        links_of.append([(a_tokens[i][0], b_tokens[j][0]) for i, j in pairs])
    docs = Counter(pair for links in links_of for pair in set(links))
    best = {}
    for (token, _), n in docs.items():
        best[token] = max(best.get(token, 0), n)
    return [
        (k, *sizes, sum(docs[pair] == best[pair[0]] for pair in links), sum(docs[pair] for pair in links), digest)
        for k, ((*sizes, digest), links) in enumerate(zip(out, links_of))
    ]


@pytest.mark.parametrize("block", [4_000_000, 20])
def test_alignment_equals_a_walk_over_bytes(spark, paths, block):
    rng = random.Random(4)
    letters = ["a", "the", "ing", " ", "  ", "\n", ".", "é", "一", "\U0001f600", "'s", "1"]
    texts = TEXTS + ["".join(rng.choices(letters, k=30)) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = alignment.vocabulary_alignment(docs.repartition(3), *paths, block=block)
    assert sorted(rows(found)) == aligned_by_bytes(texts, paths)


def test_no_documents(spark, paths):
    docs = spark.createDataFrame([], "doc_id bigint, text string, pairs int")
    assert rows(alignment.vocabulary_alignment(docs, *paths)) == []
