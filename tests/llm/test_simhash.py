import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelflens.llm.components import find_component_roots
from shelflens.llm.gray_index import leaves, find_near_pairs
from shelflens.llm.simhash import (
    drop_near_duplicates,
    link_similar_fingerprints,
    simhash_groups,
)
from tests.llm import samples
from tests.llm.samples import (
    find_connected_components,
    document,
    frame,
    make_edge_case_documents,
    generate_text,
    get_group_min_ids,
)
from tests.support import assert_same_rows, columns, collect_sorted

ROWS = [
    *make_edge_case_documents(),
    document(1, "Two WORDS"),
    document(2, "two\nwords "),
    *(
        document(10 + n, f"{generate_text(150, n % 5)} {generate_text(n % 4, n)}")
        for n in range(120)
    ),
]


def fingerprint(text):
    words = samples.words_of(samples.ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def make_clustered_fingerprints(count):
    """Generate random fingerprints, bit-flip random walks from them, and a dense cluster varying only in the low 12 bits."""
    rng = random.Random(1)
    fingerprints = [
        0,
        2**63,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(count // 4)),
    ]
    for _ in range(count // 2):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(
        {
            *fingerprints,
            *(fingerprints[5] ^ rng.getrandbits(12) for _ in range(count // 4)),
        }
    )


def test_groups_and_deduplicated_rows_match_brute_force(spark):
    fingerprints = [fingerprint(row["text"]) for row in ROWS]
    doc_ids = [row["doc_id"] for row in ROWS]
    groups = find_connected_components(
        len(ROWS), brute_force_near_pairs(fingerprints, 2)
    )
    component_ids = get_group_min_ids(doc_ids, groups)
    assert len(set(groups)) < len(set(fingerprints))
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{simhash:016x}",
            "component_id": component_id,
        }
        for doc_id, simhash, component_id in zip(doc_ids, fingerprints, component_ids)
    ]
    assert_same_rows(simhash_groups(frame(spark, ROWS), page_size=8), expected)
    canonical_rows = {
        group: row
        for row, group, component_id in zip(ROWS, groups, component_ids)
        if row["doc_id"] == component_id
    }
    assert_same_rows(
        drop_near_duplicates(frame(spark, ROWS)),
        samples.add_passthrough_columns(list(canonical_rows.values())),
    )


@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_near_pairs_match_brute_force(distance):
    fingerprints = make_clustered_fingerprints(700)
    level = leaves(np.array(fingerprints, np.uint64))
    actual = sorted(
        (a, b)
        for left, right in find_near_pairs(level, level, distance)
        for a, b in zip(left, right)
        if a != b
    )
    assert actual == brute_force_near_pairs(fingerprints, distance)


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_connectivity_is_preserved_across_pages(spark, distance):
    fingerprints = make_clustered_fingerprints(1200)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = collect_sorted(
        link_similar_fingerprints(columns(spark, node=signed), distance, page_size=16),
        "node",
        "root",
    )
    actual = find_connected_components(
        len(fingerprints), [(signed.index(a), signed.index(b)) for a, b in edges]
    )
    assert actual == find_connected_components(
        len(fingerprints), brute_force_near_pairs(fingerprints, distance)
    )


def test_components_span_many_blocks(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (400, 401),
        (401, 400),
        (402, 402),
    ]
    left, right = zip(*edges)
    roots = find_component_roots(
        columns(spark, node=left, root=right), links_per_block=40
    )
    expected = [
        (node, root)
        for node, root in enumerate(find_connected_components(403, edges))
        if node != root
    ]
    assert collect_sorted(roots, "node", "root") == expected


def test_empty_table(spark):
    assert (
        simhash_groups(frame(spark, [])).count()
        == drop_near_duplicates(frame(spark, [])).count()
        == 0
    )
