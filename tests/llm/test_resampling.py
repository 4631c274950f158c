"""Importance resampling against a plain Python version.  All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pyarrow as pa
import pytest

from kestrel.llm.resampling import checksums, resample


def features(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return words, [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs, target, longest, buckets, least, percent):
    source = Counter(crc32(f) % buckets for _, t in docs for f in features(t, longest)[1])
    wanted = Counter(crc32(f) % buckets for t in target for f in features(t, longest)[1])
    out = []
    for doc_id, text in docs:
        words, found = features(text, longest)
        gains = [floor(1000 * log((wanted[b] + 1) * (source.total() + buckets) / ((source[b] + 1) * (wanted.total() + buckets))))
                 for b in (crc32(f) % buckets for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None, len(words)])
    fit = sorted((r for r in out if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(fit[: len(fit) * percent // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in out]


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (3, 97, 55)])
def test_draw_equals_plain_version(spark, longest, buckets, percent):
    rng = random.Random(longest)
    words = [f"w{i}" for i in range(80)] + ["Été", "ÉTÉ", "x-ray", "don't", "ß", "日本", "\x00", "1234", "y" * 90]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in rng.sample(range(5000), 600)]
    docs += [(None, docs[0][1]), (9000, None), (9001, ""), (9002, " .,!"), (9003, "Z" * 100_000), (9004, "a " * 30_000)] + docs[:5]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(40)] + [None, ""]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, size int").repartition(5)
    got = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets, 20, percent)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]

    def order(row):
        return tuple((x is None, x or 0) for x in row)

    assert sorted(map(tuple, got.collect()), key=order) == sorted(plain_resample(docs, target, longest, buckets, 20, percent), key=order)


def test_no_documents_and_no_target(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample(docs.limit(0), docs).count() == 0
    assert [r["rank"] for r in resample(docs, docs.limit(0), least_words=1, percent=100).collect()] == [1]


def test_checksums_of_all_lengths():
    rng = random.Random(0)
    values = ["".join(rng.choices("abcß日x ", k=size)) for size in [*range(70), 5000, 3, 3]]
    assert checksums(pa.array(values)).tolist() == [crc32(v.encode()) for v in values]
