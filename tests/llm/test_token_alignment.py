"""Token alignment against the tokenizers' own libraries and a plain walk over both token lists."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from aewatch.llm.token_alignment import BYTE_LEVEL_FILE, PIECE_FILE, align_tokens, piece_bytes, read_byte_level_ranks

TEXTS = [None, "", " ", "a", "The cat sat.", "The cat sat.", "  two  spaces ", "\n\n\ttabs\r\n", "naïve café — ΑΒΓ 漢字 🙂🙃",
         "<|endoftext|> </s> <s>", "a▁b", "nul\x00 and \x1f", "it's  we'll 12345 !!!", "x" * 3_000, "word " * 20_000, "　 wide",
         "é combined", " hard space", "ends with space  "]


def walked(rows, path):
    first = Tokenizer.from_file(os.path.join(path, BYTE_LEVEL_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(path, PIECE_FILE))
    bytes_a = {i: t for t, i in read_byte_level_ranks(os.path.join(path, BYTE_LEVEL_FILE)).items()}
    bytes_b = piece_bytes(second)
    links, out = {}, {}
    for key, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        whole = f" {text}".encode() if text else b""
        if b"".join(bytes_a[i] for i in a) != whole or b"".join(bytes_b[i] for i in b) != whole:
            a, b = [], []
        groups, links[key], i, j, end_a, end_b = [], [], -1, -1, 0, 0
        while i + 1 < len(a) or end_a < end_b:
            if end_a == end_b:
                groups.append(([], []))
            move_a, move_b = end_a <= end_b, end_b <= end_a
            if move_a:
                i, end_a = i + 1, end_a + len(bytes_a[a[i + 1]])
                groups[-1][0].append(a[i])
            if move_b:
                j, end_b = j + 1, end_b + len(bytes_b[b[j + 1]])
                groups[-1][1].append(b[j])
            links[key].append((a[i], b[j]))
        while end_b < end_a:
            j, end_b = j + 1, end_b + len(bytes_b[b[j + 1]])
            groups[-1][1].append(b[j])
            links[key].append((a[i], b[j]))
        line = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[key] = [len(a), len(b), len(groups), len(links[key]), hashlib.sha256(line.encode()).hexdigest() if line else ""]
    count = Counter(pair for found in links.values() for pair in found)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    return {k: (*v, sum(count[p] == highest[p[1]] for p in links[k]), sum(count[p] for p in links[k]))
            for k, v in out.items()}, count


def _aligned(spark, rows, **options):
    path = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in rows], "doc_id long, text string, a int, block string")
    with open(os.path.join(path, PIECE_FILE), "rb") as file:
        return align_tokens(docs, read_byte_level_ranks(os.path.join(path, BYTE_LEVEL_FILE)), file.read(), **options)


def test_alignment_equals_a_walk_over_the_tokens(spark):
    rows = list(enumerate(TEXTS))
    want, count = walked(rows, os.environ["TOKENIZER_DIR"])
    for block_chars in (1, 50, 1 << 19):
        texts, pairs = _aligned(spark, rows, block_chars=block_chars)
        assert {r["doc_id"]: tuple(r)[1:] for r in texts.collect()} == want
        assert {(r["a"], r["b"]): r["count"] for r in pairs.collect()} == count


def test_no_texts(spark):
    texts, pairs = _aligned(spark, [])
    assert texts.count() == 0 and pairs.count() == 0
