"""Token files against the tokenizer itself.  All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm.token_files import boundaries, encode_boundaries, new_folder, read_token_files, select_boundary, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n, largest", [(1, 1), (1, 100_000), (255, 3), (257, 1), (3000, 1), (3000, 5000)])
def test_boundaries_round_trip(n, largest):
    ends = np.cumsum(np.random.default_rng(n).integers(1, largest + 1, n))
    bits, low, high, samples = encode_boundaries(ends)
    assert boundaries(bits, low, high, n).tolist() == ends.tolist()
    for i in {0, n // 2, n - 1, min(n - 1, 256), min(n - 1, 255)}:
        assert select_boundary(bits, low, high, samples, i) == ends[i]
    assert len(low) + len(high) <= n * (3 + np.log2(max(2, ends[-1] / n))) / 8 + 2


def test_ids_equal_the_tokenizer(spark):
    rng = random.Random(2)
    odd = ["", " ", "  ", " a", "a ", "a  b", "a\n b", "a \n", "\n\n", "a  b", "a 　b", "don't 12 3x", "<|endoftext|> x <|endoftext|>",
           "é è ñ", "漢字 かな", "\U0001f600 \U0001f600", "a\tb c", "x" * 5000, "tab\t c", "\x1c x", "a\x0b b", " .  . "]
    texts = odd + ["".join(rng.choices(["the", "word", " ", " ", " ", "\n", ",", "É", "9", "'s"], k=rng.randint(1, 400))) for _ in range(300)]
    rows = [(i * 2, t, "x") for i, t in enumerate(texts)] + [(1, None, "x"), (None, "null id", "x"), (4, "  ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(5)
    path = new_folder(spark, "tokens")
    write_token_files(docs, path, TOKENIZER)
    got = sorted((r.start, r.doc_id, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, path).collect())
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    start, want = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((start, doc_id, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_empty_table(spark):
    path = new_folder(spark, "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, TOKENIZER)
    assert read_token_files(spark, path).count() == 0
