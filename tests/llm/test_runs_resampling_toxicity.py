"""Periodic runs and importance resampling against brute force, toxicity on held-out texts.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import periodic_runs, resampling, toxicity
from shoplens.llm.span_crc import crc32_spans

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "é🙂 ß"), (5, "é🙂 ß"), (None, "ab ab")]


def frame(spark, rows):
    """Documents with columns whose names clash with the results'."""
    rows = [(i, x, "clash", 0.5, 1) for i, x in rows]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, runs STRING, score DOUBLE, toxicity INT")


def brute_runs(words):
    best = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(24, 3 * p):
                best.setdefault((i, j + p), p)
            i = j + 1
    return sorted(((a, b - a, p) for (a, b), p in best.items()), key=lambda r: (r[0], r[2]))


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def periodic_texts():
    draw, texts = random.Random(6), [[], fibonacci(700), [str(k.bit_count() % 2) for k in range(600)], ["x"] * 2000]
    for _ in range(150):
        words = []
        for _ in range(draw.randint(1, 4)):
            root = draw.choices("abcdefgh"[: draw.choice([2, 3, 8])], k=draw.randint(1, draw.choice([3, 12, 90])))
            words += (root * 6)[: draw.randint(1, 6 * len(root))]
        texts.append(words)
    return texts


def test_runs_equal_brute_force(spark):
    texts = periodic_texts()
    rows = ODD + [(100 + k, "  ".join(x) + "\n") for k, x in enumerate(texts)]
    got = periodic_runs.periodic_runs(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: r for r in got}
    for k, words in enumerate(texts):
        want = brute_runs(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(r) for r in found[100 + k].runs] == want
        assert found[100 + k].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert [found[k].collapsed for k in (1, 2, 3, 4, 5, None)] == ["", "", "", "one", "é🙂 ß", "ab ab"]


def test_run_longer_than_a_chunk():
    words = [f"w{k}" for k in range(150_000)] * 3
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    runs, text = periodic_runs.runs_of_rows(data, np.array([0, len(data)]))
    assert runs.to_pylist() == [[{"start": 0, "length": 450_000, "period": 150_000}]]
    assert text[0].as_py() == " ".join(words[:150_000])


def test_checksums_of_overlapping_and_long_spans():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 100_000).astype(np.uint8)
    starts = rng.integers(0, 50_000, 300)
    ends = starts + np.concatenate([np.arange(1, 201), rng.integers(1, 50_000, 100)])
    assert crc32_spans(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, longest):
    draw = random.Random(7)
    words = ["Able", "baker", "co2", "Übung", "don't", "e-mail", "x" * 150]
    docs = ODD[:5] + [(100 + k, " ".join(draw.choices(words, k=draw.randint(1, 60)))) for k in range(80)]
    target = [(0, "able co2 co2"), (1, None), (2, "x able")]

    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        grams = [" ".join(found[i : i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
        return len(found), [zlib.crc32(x.encode()) % 50 for x in grams]

    s, t = (Counter(b for _, x in rows for b in features(x)[1]) for rows in (docs, target))
    ratio = (t.total() + 50) / (s.total() + 50)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) / ratio)) for b in range(50)}
    want = {}
    for i, x in docs:
        n, found = features(x)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    for place, i in enumerate(long[: 30 * len(long) // 100], 1):
        want[i][4] = place
    got = resampling.resample(frame(spark, docs), frame(spark, target), 30, longest=longest, buckets=50).collect()
    assert {r[0]: list(r[1:]) for r in got} == want and len(got) == len(docs)


def test_resampling_of_no_documents(spark):
    assert resampling.resample(frame(spark, []), frame(spark, [])).collect() == []


def test_toxicity_of_held_out_texts(spark):
    draw = random.Random(8)
    words = [a + b for a in ("ba", "ke", "lo", "mi") for b in ("ta", "ser", "vo", "lin")]

    def text(toxic):
        some = draw.choices(words, k=draw.randint(20, 80))
        if toxic:  # a harmless stand-in for an insult
            some[5:7] = ["Grumbleface,", "you"]
        return " ".join(some)

    rows = [(k, text(k % 4 == 0)) for k in range(600)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)] + [(None, 1), (401, None)], "doc_id LONG, toxic INT")
    model = toxicity.learn(frame(spark, rows), labels)
    assert 0 < len(model.buckets) < 100
    long = "ba " * 1_000_000 + "grumbleface you"
    got = toxicity.score(frame(spark, rows[400:] + ODD + [(9000, long)]), model).select("doc_id", "toxicity").collect()
    assert len(got) == 200 + len(ODD) + 1
    score = {r.doc_id: r.toxicity for r in got}
    assert all((score[k] >= 0.5) == (k % 4 == 0) for k, _ in rows[400:])
    assert score[9000] >= 0.5 and score[1] == score[2] < 0.5


def test_toxicity_without_examples(spark):
    model = toxicity.learn(frame(spark, []), spark.createDataFrame([], "doc_id LONG, toxic INT"))
    assert [r.toxicity for r in toxicity.score(frame(spark, [(1, "a b")]), model).collect()] == [0.5]
