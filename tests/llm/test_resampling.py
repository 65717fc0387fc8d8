"""Importance resampling equals a plain version of its definition."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from wanderlens.llm import resampling


def plain_grams(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_ranks(docs, target, longest, least, share):
    def bucket(gram):
        return crc32(gram.encode()) % 10_000

    everything = Counter(bucket(g) for _, text in docs for g in plain_grams(text, longest)[1])
    wanted = Counter(bucket(g) for text in target for g in plain_grams(text, longest)[1])
    s_all, t_all = everything.total(), wanted.total()
    rows = []
    for i, text in docs:
        words, grams = plain_grams(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((everything[b] + 1) * (t_all + 10_000)))) for b in map(bucket, grams)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: share * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def test_ranks_equal_the_definition(spark):
    rng = random.Random(1)
    words = ["Stone", "river's", "été", "x1", "ÀB", "K", "...", "a b", "lamp\x00post", "42", "green", "walk"]
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, docs[3][1]), (303, "long " * 200_000)]
    target = ["green walk stone", None, "été 42 x1 x1"]
    table = spark.createDataFrame([(i, t, "s", 1.5) for i, t in docs], "doc_id bigint, text string, weight string, score double")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        got = resampling.importance_ranks(table, wanted, longest=longest)
        rows = [tuple(r) for r in got.select("id", "n_features", "weight", "score", "rank").collect()]
        assert sorted(rows) == plain_ranks(docs, target, longest, 20, 10)
    drawn = resampling.resampled(table, wanted)
    assert drawn.columns == table.columns and drawn.count() == got.where("rank is not null").count()


def test_missing_ids_and_empty_tables(spark):
    schema = "doc_id bigint, text string"
    table = spark.createDataFrame([(None, "a " * 30), (None, None), (7, "a " * 30), (7, "a " * 30)], schema)
    rows = resampling.importance_ranks(table, table.limit(0), share_percent=100).collect()
    assert len(rows) == 4 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert resampling.importance_ranks(table.limit(0), table).count() == 0


def test_equal_hashes_with_different_bytes_get_their_own_slots(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda gram: len(gram))
    grams = [b"ab", b"cd", b"ab", b"e", b"cd", b"fgh", b"ab"]
    table = resampling.GramTable(grams, 10_000)
    assert table.count[table.slots].tolist() == [3, 2, 3, 1, 2, 1, 3]
    assert table.bucket[table.slots].tolist() == [crc32(g) % 10_000 for g in grams]
    assert len(np.unique(table.slots)) == 4
