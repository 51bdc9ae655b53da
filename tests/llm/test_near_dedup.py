import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from natalink.llm import frames, near_dedup, shingles
from natalink.llm.components import find_connected_components
from natalink.llm.frames import stored
from natalink.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from natalink.llm.text import mix64
from natalink.llm.weighted_minhash import weighted_jaccard, weighted_minhash_signature
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    has_shuffle_after_last_join,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, frame


def reference_tfidf_weights(texts):
    tokens_by_text = {text: text.split() for text in texts}
    term_freqs = {
        text: Counter(
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        )
        for text, tokens in tokens_by_text.items()
    }
    doc_freqs = Counter(shingle for counts in term_freqs.values() for shingle in counts)
    idf = {
        shingle: math.sqrt(1 + math.log(len(term_freqs) / n))
        for shingle, n in doc_freqs.items()
    }
    return {
        text: Counter(
            {shingle: (1 + math.log(n)) * idf[shingle] for shingle, n in counts.items()}
        )
        for text, counts in term_freqs.items()
    }


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_near_dedup(texts):
    weights = reference_tfidf_weights(texts)
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(enumerate(map(weights.get, texts)), 2)
        if (a & b).total() / (a | b).total() >= 0.8
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    sizes = Counter(roots.values())
    return [
        (doc_id, root, sizes[root], doc_id == root) for doc_id, root in roots.items()
    ]


def make_near_duplicate_chains():
    """Generate texts by editing a few words of earlier ones, so clusters are chains, not cliques."""
    rng, texts = random.Random(1), []
    for seed in range(4):
        variants = [words(seed, 120)]
        for _ in range(24):
            variants.append(list(rng.choice(variants)))
            for pos in rng.sample(range(120), rng.randint(0, 4)):
                variants[-1][pos] = words(rng.random(), 1)[0]
        texts += map(" ".join, variants)
    texts += [
        f"{random_text('shared passage', 60)} {random_text(f'own {n}', 40)}"
        for n in range(10)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [3, 40, 2500])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    keys = np.sort(mix64(np.arange(size + 1, dtype=np.uint64)))
    weights_a, weights_b = rng.lognormal(size=(2, size)).astype(np.float32)
    sets = (keys[:-1], weights_a), (keys[1:], weights_b)
    intersection = np.minimum(weights_a[1:], weights_b[:-1]).sum()
    similarity = intersection / (weights_a.sum() + weights_b.sum() - intersection)
    assert weighted_jaccard(*sets[0], *sets[1]) == pytest.approx(similarity, rel=1e-5)
    sig_a, sig_b = (
        weighted_minhash_signature(*weighted_set, samples=4000, seed=0)
        for weighted_set in sets
    )
    assert (sig_a == sig_b).mean() == pytest.approx(similarity, abs=0.025)


def test_weights_use_exact_frequencies_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingles, "SHINGLES_PER_RANGE", 1000)
    texts = sorted({*make_near_duplicate_chains(), "too short", "a b c d e " * 7})
    blocks = shingles.word_blocks(
        frame(spark, enumerate(texts), "node long, text string")
    )
    weighted = shingles.weighted_shingles(stored(blocks, "test"), 5)
    expected = reference_tfidf_weights(texts)
    assert weighted.count() == len(texts)
    for row in weighted.collect():
        actual = np.sort(np.frombuffer(row.weights, np.float32))
        assert actual == pytest.approx(sorted(expected[texts[row.node]].values()))


@pytest.mark.parametrize(
    "settings, tile_side",
    [
        (NearDedupSettings(), 200_000),
        (NearDedupSettings(bands=6, samples_per_band=1), 800),
    ],
    ids=["production", "crowded buckets in small tiles"],
)
def test_clusters_match_all_pairs_comparison(spark, monkeypatch, settings, tile_side):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_TILE_SIDE", tile_side)
    texts = make_near_duplicate_chains()
    expected = brute_force_near_dedup(texts)
    assert 20 < sum(row[3] for row in expected) < 70
    docs = make_documents_df(spark, enumerate(texts))
    assert_same_rows(find_near_duplicates(docs, settings=settings), expected)


def test_single_cluster_bucket_produces_no_tiles(spark):
    members = [(1, node, 100, 0) for node in range(500)] + [
        (2, 1, 100, 0),
        (2, 600, 50, 600),
    ]
    members = frame(spark, members, "bucket long, node long, size long, label long")
    assert_same_rows(
        near_dedup._split_buckets_into_tiles(members),
        [(2, 0, 1, 0, False), (2, 0, 600, 600, True)],
    )


@pytest.mark.parametrize(
    "hot_rows", [frames.HOT_KEY_ROWS, 1], ids=["no hot class", "hot classes"]
)
def test_handles_edge_case_rows(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(frames, "HOT_KEY_ROWS", hot_rows)
    prefix = random_text("start", 3000)
    long_text = random_text("long", 40_000)
    cases = [
        (1, None, 1, 2, True),
        (2, "", 1, 2, False),
        (3, "?!", 3, 1, True),
        (4, "…", 4, 1, True),
        (5, "Two words", 5, 4, True),
        (5, "Two words", 5, 4, False),
        (6, "two, WORDS", 5, 4, False),
        (None, "two words!", 5, 4, False),
        (None, "no id", None, 1, True),
        (5, "same id", 5, 1, True),
        (7, f"{prefix} {long_text}", 7, 2, True),
        (8, long_text, 7, 2, False),
        (9, f"{prefix} {random_text('other end', 3000)}", 9, 1, True),
    ]
    conflicting_cols = "id node identity digest kept row"
    docs = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases]), conflicting_cols
    )
    assert_same_rows(
        find_near_duplicates(docs), [(case[0], *case[2:]) for case in cases]
    )
    expected = with_conflicting_columns(
        make_documents_df(spark, [case[:2] for case in cases if case[-1]]),
        conflicting_cols,
    )
    actual = drop_near_duplicates(docs)
    assert not has_shuffle_after_last_join(actual)
    assert_same_rows(actual, expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 200)), (7, 7)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = find_connected_components(frame(spark, edges, "node long, other long"))
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )
