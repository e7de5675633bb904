"""Tests for SimHash fingerprints, bit-sliced comparison and near-duplicate grouping."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    brute_force_components,
    create_documents_df,
    generate_prose,
    make_dirty_df,
)
from tests.support import create_df, collect_sorted_rows
from tidemark.llm.bit_planes import find_pairs_within_radius
from tidemark.llm.simhash import group_fingerprints, simhash_groups
from tidemark.llm.workers import map_groups


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def generate_similar_fingerprints(count):
    """Generate fingerprints, each new one within Hamming distance 7 of an earlier one."""
    rng = random.Random(count)
    fingerprints = [0, (1 << 64) - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_planes_find_exactly_the_pairs_within_hamming_radius(radius):
    fingerprints = generate_similar_fingerprints(300)
    indices = np.arange(300)
    ends = np.minimum(indices + 1 + indices % 150, 300)
    batches = find_pairs_within_radius(
        np.array(fingerprints, np.uint64), indices + 1, ends, radius
    )
    candidate_pairs = [(a, b) for a in indices for b in range(a + 1, ends[a])]
    expected = [
        (a, b)
        for a, b in candidate_pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    assert sorted(pair for batch in batches for pair in zip(*batch)) == expected


@pytest.mark.parametrize(("radius", "bucket_size"), [(4, 4096), (4, 8), (6, 4)])
def test_groups_match_brute_force_regardless_of_bucket_size(spark, radius, bucket_size):
    fingerprints = generate_similar_fingerprints(400)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_df(
        spark, list(enumerate(signed_fingerprints)), "doc_id long, fingerprint long"
    )
    actual = collect_sorted_rows(
        group_fingerprints(df, radius, bucket_size), "doc_id", "component_id"
    )
    labels = brute_force_components(
        400, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    assert actual == list(enumerate(labels))


def test_dense_fingerprint_cluster_is_split_into_bounded_buckets(spark, monkeypatch):
    rng, max_bucket_sizes = random.Random(0), []
    cluster = {
        sum(1 << 3 * bit for bit in rng.sample(range(20), 4)) for _ in range(6000)
    }

    def spy_map_groups(buckets_df, *args):
        max_bucket_sizes.extend(
            buckets_df.groupBy("bucket").count().agg({"count": "max"}).first()
        )
        return map_groups(buckets_df, *args)

    monkeypatch.setattr("tidemark.llm.simhash.map_groups", spy_map_groups)
    df = create_df(
        spark, list(enumerate([*cluster, -1])), "doc_id long, fingerprint long"
    )
    group_sizes_df = (
        group_fingerprints(df, 4, bucket_size=500).groupBy("component_id").count()
    )
    assert collect_sorted_rows(group_sizes_df) == [(0, len(cluster)), (len(cluster), 1)]
    assert max_bucket_sizes[0] <= 500


def test_groups_near_duplicates_and_fingerprints_edge_case_texts(spark):
    text = generate_prose(0, 300)
    texts = [
        text,
        text + " One more.",
        generate_prose(1, 300),
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É",
        "é",
    ]
    texts += [
        "a\x0bb\x0cc",
        "a b c d e",
        "a b c d e",
        "x y " * 9,
        generate_prose(2, 4000),
    ]
    rows = collect_sorted_rows(
        simhash_groups(
            make_dirty_df(
                create_documents_df(spark, texts), "doc_id", "fingerprint", "node"
            )
        )
    )
    assert [row[1] % (1 << 64) for row in rows] == [
        reference_fingerprint(text) for text in texts
    ]
    assert [row[2] for row in rows] == [0, 0, 2, 3, 3, 3, 6, 6, *range(8, 15)]


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(create_documents_df(spark, [])).count() == 0
