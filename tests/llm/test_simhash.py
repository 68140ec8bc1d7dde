"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose, tokenize_words
from tests.support.compare import collect_sorted_rows
from touchline.llm.components import connected_components
from touchline.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicate_groups,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = tokenize_words(text)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_near_pairs(fingerprints, radius: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


@pytest.mark.parametrize("radius, tile_rows", [(3, 2048), (3, 4), (0, 4), (7, 16)])
def test_tiled_edges_produce_same_components_as_brute_force(spark, radius, tile_rows):
    rng = random.Random(radius)
    bits = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(500):
        bits.append(
            rng.choice(bits)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
        )
    fingerprints = set(map(signed, bits))
    df = spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)}))
    edges = collect_sorted_rows(build_similarity_edges(df, radius, tile_rows))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_pairs(fingerprints, radius)
    )


def test_dense_group_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = {
        signed(1 << a | 1 << b) for a in range(0, 64, 2) for b in range(0, 64, 2)
    }
    edges = collect_sorted_rows(
        build_similarity_edges(
            spark.createDataFrame(pa.table({"fingerprint": list(fingerprints)})), 4
        )
    )
    assert len(set(reference_connected_components(fingerprints, edges).values())) == 1
    assert len(edges) < 10 * len(fingerprints)


@pytest.mark.parametrize("links_per_task", [25, 1000])
def test_connected_components_on_long_chains_and_star_graph(spark, links_per_task):
    shuffled_nodes = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((999, leaf) for leaf in range(500, 600)),
    ]
    edges_df = spark.createDataFrame(
        pa.table(dict(zip("ab", zip(*edges, (7, 7), (1, 0)))))
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = collect_sorted_rows(connected_components(edges_df, links_per_task))
    assert roots == sorted(item for item in expected.items() if item[0] != item[1])


def test_groups_and_deduplicates_edge_case_rows_and_near_duplicates(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, f"{prose(9, 900)} ending{i}") for i in range(12)),
    ]
    fingerprint_by_text = {text: reference_simhash(text) for _, text in rows}
    roots = reference_connected_components(
        fingerprint_by_text.values(), find_near_pairs(fingerprint_by_text.values(), 3)
    )
    assert any(fingerprint != root for fingerprint, root in roots.items())

    def get_canonical_id(text: str | None) -> int | None:
        member_ids = [
            doc_id
            for doc_id, other_text in rows
            if roots[fingerprint_by_text[other_text]]
            == roots[fingerprint_by_text[text]]
        ]
        return min(
            (doc_id for doc_id in member_ids if doc_id is not None), default=None
        )

    df = documents(spark, rows)
    expected = [
        (doc_id, fingerprint_by_text[text], get_canonical_id(text))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(find_near_duplicate_groups(df)) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {row for row in rows if row[0] == get_canonical_id(row[1])}
    )


def test_deduplication_shuffles_document_text_once(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(documents(session, EDGE_CASE_ROWS[:5])).explain()
    plan_above_scan = capsys.readouterr().out.split("Scan")[0]
    assert "SortMergeJoin" in plan_above_scan and plan_above_scan.count("Exchange") == 1


def test_empty_input_produces_no_groups(no_documents):
    assert (
        find_near_duplicate_groups(no_documents).isEmpty()
        and drop_near_duplicates(no_documents).isEmpty()
    )
