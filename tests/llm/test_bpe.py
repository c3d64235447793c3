import os
import random

import numpy as np
import pytest
import tiktoken
from rows import ODD, documents, sentence

from tablescope.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def tokens():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.read_ranks(os.path.join(folder, bpe.RANK_FILE))


def test_a_very_long_word(tokens):
    word = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz", k=30_000))
    peer = tiktoken.Encoding("peer", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    assert np.frombuffer(bpe.Encoder(tokens).encode([word])[0], "<u4").tolist() == peer.encode_ordinary(word)


def test_ids_equal_a_reference_encoder(spark, tokens):
    peer = tiktoken.Encoding("peer", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng = random.Random(9)
    texts = [*ODD, *(sentence(rng, 30) for _ in range(20)), "I'll don't\r\n  x ", "ab" * 700, "😀" * 60]
    texts += ["".join(rng.choices("etaoin", k=rng.randint(1, 400))) for _ in range(60)]
    for row in bpe.tokenize(documents(spark, texts), tokens).collect():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == peer.encode_ordinary(row["text"] or "")
        assert row["decoded"].decode() == (row["text"] or "")
        assert row["n_tokens"] * 4 == len(row["token_ids"])
