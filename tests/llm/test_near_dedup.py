"""SimHash groups against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from landfall.llm import near_dedup
from landfall.operators.components import connected_components
from landfall.llm.tables import stored


def plain_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=3):
    """Smallest id that links lead to, for {id: fingerprint}."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= radius and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


@pytest.mark.parametrize("text", ["", None, " \n", "One", "one TWO", "a b c", "É é a b a b a b", "w " * 70_000 + "end"])
def test_fingerprint_matches_its_definition(text):
    assert near_dedup.simhash((text or "").encode()) == plain_simhash(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
@pytest.mark.parametrize("level", [0, 1, 5])
def test_some_mask_misses_any_bits_within_the_radius(radius, level):
    masks = [m % 2**64 for m in near_dedup.covering_masks(radius, level)]
    pick = random.Random(level)
    for bits in (pick.sample(range(64), radius) for _ in range(2000)):
        assert any(mask & sum(1 << b for b in bits) == 0 for mask in masks)


@pytest.mark.parametrize("bucket_size", [1024, 32])
def test_links_join_all_fingerprints_within_the_radius(spark, bucket_size):
    """A dense cloud of fingerprints gives the same groups however small the buckets must be."""
    pick = random.Random(3)
    center = pick.getrandbits(64)
    prints = {center ^ sum(1 << b for b in pick.sample(range(20), pick.randint(0, 6))) for _ in range(150)}
    prints |= {pick.getrandbits(64) for _ in range(50)} | {0, 7, 2**63}
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = near_dedup.link_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 3, bucket_size)
    found = {p: p for p in prints} | {r.node % 2**64: r.root % 2**64 for r in connected_components(links).collect()}
    expected = plain_groups({p: p for p in prints})
    by_root = {}
    for p, root in found.items():
        by_root.setdefault(root, set()).add(expected[p])
    assert all(len(groups) == 1 for groups in by_root.values())
    assert len(by_root) == len(set(expected.values()))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len({found[i] for i in range(301)}) == 1
    assert len({found[1000 + i] for i in range(200)}) == 1
    assert len(set(found.values())) == 2


def test_groups_of_documents(documents):
    words = [f"w{i}" for i in range(400)]
    close = [*words[:200], "changed", *words[201:]]
    rows = [(9, " ".join(words)), (4, " ".join(close)), (5, " ".join(words).upper()), (6, "other text here now"),
            (7, None), (8, ""), (8, ""), (None, " ".join(words))]
    found = near_dedup.near_duplicates(stored(documents(rows))).collect()
    prints = {i: plain_simhash(text) for i, text in rows if i is not None}
    expected = plain_groups(prints)
    assert all(r.component_id == expected[r.id] for r in found if r.id is not None)
    assert {r.id: r.fingerprint % 2**64 for r in found if r.id is not None} == prints
    kept = near_dedup.drop_near_duplicates(documents(rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_empty_table(documents):
    assert near_dedup.drop_near_duplicates(documents([])).count() == 0


def test_bucket_roots_follow_chains():
    prints = np.array([0, 0b111, 0b111111, 0xFF << 40], np.uint64)
    assert near_dedup.bucket_roots(prints, 3).tolist() == [0, 0, 0, 0xFF << 40]
