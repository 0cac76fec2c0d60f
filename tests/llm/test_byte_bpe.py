"""Tree encoding against one pass of the tokenizer library over the whole text."""

import os
import random

import pytest

from aewatch.llm import byte_bpe

# Made-up fragments that put contractions, spaces and rare white space next to each other.
FRAGMENTS = ["'s", "'", "re", "ll", " ", "  ", "\n", "\t", "a", "é", "1", "22", "!", "\x85", "\x1c",
             "　", "日本", "🎉", " the", "​"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))


def test_any_leaf_size_gives_the_tokens_of_one_pass(ranks):
    draw, small = random.Random(7), byte_bpe.TreeCodec(ranks, leaf_chars=3)
    for _ in range(3000):
        text = "".join(draw.choices(FRAGMENTS, k=draw.randint(0, 40)))
        ids = small.encode(text)
        assert ids == small.leaf.encode_ordinary(text)
        assert small.decode(ids) == text.encode()


def test_huge_runs_round_trip(ranks):
    codec = byte_bpe.TreeCodec(ranks)
    for text in ("x" + " " * 400_000, "ab" * 200_000, "\n" * 300_000 + "end"):
        assert codec.decode(codec.encode(text)) == text.encode()
    text = "x" + " " * 20_000 + "y"
    assert codec.encode(text) == codec.leaf.encode_ordinary(text)


def test_null_empty_and_clashing_columns(spark, ranks):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "token ids", 5), (3, "token ids", 5)],
                                 "doc_id long, text string, bpe int")
    rows = byte_bpe.encode_texts(docs, ranks).orderBy("doc_id").collect()
    assert [bytes(r.bpe.decoded) for r in rows] == [b"", b"", b"token ids", b"token ids"]
    assert rows[0].bpe.ids == []
    assert byte_bpe.encode_texts(docs.limit(0), ranks).count() == 0
