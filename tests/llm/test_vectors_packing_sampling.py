"""Clustering, sequence packing and target sampling against plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourvault.llm import centroids, jobs, sequence_packing, target_sampling
from hourvault.llm.jobs import tokenizer_file
from hourvault.session import work_dir

# Made up for the tests: odd texts, one very long, some repeated.
ODD_TEXTS = [None, "", " \n\t", "!!! 123 ...", "a", "It's  a\n\ntest’s 中文字 ñandú 🎉 <|endoftext|>", "x" * 5000, "word " * 9000, "a"]
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def data_set(spark, **tables):
    """A folder holding each table as a Parquet data set."""
    folder = work_dir(spark, "made-up")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


# ------------------------------------------------------------------ clusters


def plain_clusters(rows, k, rounds, seed):
    """{id: (cluster, distance)} and the centroids, one vector at a time."""
    kept = {
        i: [math.floor(256 * x) for x in v]
        for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    }
    order = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centres = [kept[i] for i in order[:k]]

    def nearest(v):
        return min((sum((x - c) ** 2 for x, c in zip(v, centre)), n) for n, centre in enumerate(centres))

    for _ in range(rounds):
        members = [[] for _ in centres]
        for v in kept.values():
            members[nearest(v)[1]].append(v)
        centres = [[sum(c) // len(m) for c in zip(*m)] if m else centre for m, centre in zip(members, centres)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centres


def test_clusters_match_plain_version(spark):
    rng = random.Random(2)
    rows = [(n, [rng.gauss(n % 3, 1) for _ in range(64)]) for n in range(150)]
    rows += [(200 + n, rows[0][1]) for n in range(30)]  # equal vectors: centroids that lose every tie stay empty
    bad = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] + [1.0] * 63, [math.inf] + [1.0] * 63]
    rows += [(300 + n, vector) for n, vector in enumerate(bad)]
    folder = data_set(spark, embeddings=([(i, v, "c") for i, v in rows], "vec_id long, embedding array<float>, cluster string"))
    single = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    expected, centres = plain_clusters(single, 40, 5, 2)
    found = jobs.embedding_clusters(spark, folder).collect()
    assert {row.vec_id: (row.cluster, row.distance) for row in found} == expected and len(found) == 180
    spread = Counter()
    for cluster, distance in expected.values():
        spread[cluster] += distance
    for row in found:
        assert (row.cluster_inertia, row.inertia) == (spread[row.cluster], sum(spread.values()))
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[row.cluster])).encode()).hexdigest()


def test_clusters_of_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(1, [0.0, 1.0]), (None, [5.0, 5.0]), (1, [0.0, 1.0])], schema)
    found = centroids.cluster_vectors(few, k=9, rounds=2, size=2)
    assert len(found.centroids) == 3 and [row.distance for row in found.assigned.collect()] == [0, 0, 0]
    empty = centroids.cluster_vectors(few.limit(0), k=9, rounds=2, size=2)
    assert empty.centroids == [] and empty.assigned.count() == 0
    folder = data_set(spark, embeddings=([], schema))
    assert jobs.embedding_clusters(spark, folder).count() == 0


# ------------------------------------------------------------------ sequences


def positions(plan, counts):
    """Every piece's length, sequence and offset, read from a plan without Spark."""
    for length, count in enumerate(counts.tolist()):
        for number in range(count):
            run = np.searchsorted(plan.key, length * sequence_packing.NUMBERS + number, "right") - 1
            later = length * sequence_packing.NUMBERS + number - int(plan.key[run])
            sequence, among = divmod(later, int(plan.share[run]))
            yield length, int(plan.sequence[run]) + sequence, int(plan.offset[run]) + among * length


def gapless(pieces, size):
    """Whether pieces (length, sequence, offset) fill their sequences without gaps or overlaps."""
    ends = {}
    for length, sequence, offset in sorted(pieces, key=lambda piece: piece[1:]):
        if offset != ends.get(sequence, 0):
            return False
        ends[sequence] = offset + length
    return max(ends.values()) <= size


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_hardly_more_sequences_than_the_tokens_need(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(5, 120))
    longest = int(rng.integers(1, size + 1))
    counts = np.zeros(size + 1, np.int64)
    counts[1 : longest + 1] = rng.integers(0, 40, longest)
    counts[1] += 5
    pieces = list(positions(sequence_packing.plan_sequences(counts), counts))
    assert len(pieces) == counts.sum() and gapless(pieces, size)
    used = len({sequence for _, sequence, _ in pieces})
    # Pieces above half a sequence cannot share one.
    least = max(-(-int(counts @ np.arange(size + 1)) // size), int(counts[size // 2 + 1 :].sum()))
    assert least <= used <= 1.05 * least + 1


def test_two_pieces_replace_the_shortest_where_they_fill_the_gap():
    # 6 + 3 leaves a gap of one; two pieces of 2 fill it in place of the 3.
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    pieces = sorted(positions(sequence_packing.plan_sequences(counts), counts))
    together = {length for length, sequence, _ in pieces if sequence == pieces[-1][1]}
    assert together == {6, 2}


def test_packed_documents_hold_every_token_once(spark):
    rng = random.Random(4)
    words = "river stone harbour light winter signal".split()
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randrange(1, 900))) for _ in range(60)]
    rows = [(n, text, "l", 7) for n, text in enumerate(texts)]
    folder = data_set(spark, documents=(rows, "doc_id long, text string, length string, task int"))
    found = jobs.packed_sequences(spark, folder).collect()
    tokenizer = Tokenizer.from_buffer(tokenizer_file("word_bpe_49k.json"))
    expected = {}
    for n, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start : start + 4096], "<u4")
            expected[n, piece] = start, len(part), zlib.crc32(part.tobytes())
    assert {(row.doc_id, row.piece): (row.start, row.length, row.ids_crc32) for row in found} == expected
    assert len(found) == len(expected) and gapless([(row.length, row.sequence_id, row.offset) for row in found], 4096)
    tokens = sum(length for _, length, _ in expected.values())
    assert len({row.sequence_id for row in found}) <= -(-tokens // 4096) + 1


def test_packed_sequences_join_ids_in_order(spark):
    docs = spark.createDataFrame([(n, "river stone " * (n % 9)) for n in range(40)] + [(None, None), (3, "river")], "doc_id long, text string")
    pieces = sequence_packing.pack_documents(docs.repartition(5), tokenizer_file("word_bpe_49k.json"), 1, 16).cache()
    whole = {row.sequence_id: row for row in sequence_packing.packed_sequences(pieces).collect()}
    assert pieces.count() == sum(len(row.pieces) for row in whole.values()) >= 42
    for piece in pieces.collect():
        ids = whole[piece.sequence_id].ids
        assert len(ids) <= 64 and ids[4 * piece.offset : 4 * (piece.offset + piece.length)] == piece.ids
    assert sequence_packing.pack_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json"), 1, 16).count() == 0


# ------------------------------------------------------------------ sampling


def plain_features(text):
    words = WORD.findall((text or "").encode().lower())
    return [zlib.crc32(b" ".join(words[i : i + n])) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain_draw(docs, benchmark):
    """{id: (n_features, weight, score, rank)}, one document at a time."""
    corpus = Counter(bucket for _, text in docs for bucket in plain_features(text)[0])
    target = Counter(bucket for text in benchmark for bucket in plain_features(text)[0])
    s_all, t_all = corpus.total() + 10000, target.total() + 10000
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * s_all / ((n + 1) * t_all))) for b, n in corpus.items()}
    rows, drawable = {}, []
    for doc_id, text in docs:
        features, n_words = plain_features(text)
        weight = sum(gain[b] for b in features)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = len(features), weight, score
        if n_words >= 20:
            drawable.append((-score, doc_id))
    ranks = {doc_id: n for n, (_, doc_id) in enumerate(sorted(drawable)[: 5 * len(drawable) // 100], 1)}
    return {doc_id: (*row, ranks.get(doc_id)) for doc_id, row in rows.items()}


def test_drawn_documents_match_plain_version(spark):
    rng = random.Random(6)
    words = "river stone Harbour light ÄRGER winter signal naïve question answer 42".split()
    docs = list(enumerate(ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(300)]))
    benchmark = ["Question: which answer, 42?", None, "question answer question answer"]
    folder = data_set(
        spark,
        documents=([(i, text, "s", 1) for i, text in docs], "doc_id long, text string, score string, place int"),
        benchmark=(list(enumerate(benchmark)), "item_id long, text string"),
    )
    found = jobs.benchmark_like_documents(spark, folder).collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == plain_draw(docs, benchmark)
    assert len(found) == len(docs) and sum(row.rank is not None for row in found) >= 9


def test_features_of_a_text_longer_than_a_block(monkeypatch):
    text = b"one two three four five six seven"
    whole = sorted(target_sampling.feature_buckets(text)[1].tolist())
    monkeypatch.setattr(target_sampling, "BLOCK_WORDS", 2)
    assert sorted(target_sampling.feature_buckets(text)[1].tolist()) == whole and len(whole) == 18


def test_draw_with_null_ids_repeats_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None)], "doc_id long, text string")
    drawn = target_sampling.draw_like_target(docs, docs.limit(0), percent=100, min_words=1)
    assert sorted(row["rank"] or 0 for row in drawn.collect()) == [0, 1, 2, 3]
    assert target_sampling.draw_like_target(docs.limit(0), docs, percent=100, min_words=1).count() == 0


def test_places_follow_the_whole_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("value"))
    placed = target_sampling.in_order(rows, F.col("value").asc()).collect()
    assert all(row.place == row.value + 1 for row in placed) and len(placed) == 5000
