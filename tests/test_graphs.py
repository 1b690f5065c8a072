import random
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import collect_list

from fieldops.operators import similarity
from fieldops.operators.graphs import connected_components, find_roots, page_rank
from fieldops.operators.similarity import build_one_edit_edges
from fieldops.sources.literals import literal_frame
from tests import brute_force
from tests.support import assert_same_rows


def get_non_singleton_groups(group_by_node: dict) -> set[frozenset]:
    return {frozenset(group) for group in group_by_node.values() if len(group) > 1}


def test_connected_components_on_path_star_and_cycle(spark, as_if_large):
    path = list(pairwise(range(120)))
    cycle = list(pairwise([*range(500, 510), 500]))
    edges = [
        *path,
        *cycle,
        *((200, leaf) for leaf in range(201, 400)),
        (700, 700),
        (1, 0),
    ]
    components_df = connected_components(
        literal_frame(spark, edges, "source bigint, target bigint")
    )
    members = components_df.groupBy("component").agg(collect_list("node")).collect()
    expected = brute_force.find_components(
        {node for edge in edges for node in edge}, edges
    )
    assert {frozenset(nodes) for _, nodes in members} == get_non_singleton_groups(
        expected
    )


def test_find_roots_resolves_deep_chain_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 150)]
    special_cases = [
        (200, 200),
        (201, None),
        (300, 301),
        (301, 302),
        (302, 300),
        (303, 302),
    ]
    roots_df = find_roots(
        literal_frame(spark, chain + special_cases, "node bigint, parent bigint")
    )
    expected = [(node, 1, node - 1) for node, _ in chain] + [
        (200, 200, 0),
        (201, 201, 0),
    ]
    assert_same_rows(
        roots_df, expected + [(node, None, None) for node in range(300, 304)]
    )


def test_page_rank_redistributes_dangling_node_scores(spark, as_if_large):
    weights = {(0, leaf): leaf for leaf in range(1, 30)} | {
        (1, 2): 3,
        (2, 0): 1,
        (40, 1): 2,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = literal_frame(spark, rows, "source bigint, target bigint, weight bigint")
    assert_same_rows(
        page_rank(edges_df, 3, damping=0.85), brute_force.page_rank(weights, 3)
    )


@pytest.mark.parametrize("piece", [1, 2, similarity.MAX_PIECE_LENGTH])
def test_one_edit_edges_match_brute_force_components(
    spark, as_if_large, monkeypatch, piece
):
    monkeypatch.setattr(similarity, "MAX_PIECE_LENGTH", piece)
    words = [
        "".join(letters)
        for size in range(1, 8)
        for letters in product("aé😀", repeat=size)
    ]
    sampled_words = ["a", "é", *random.Random(3).sample(words[3:], 250)]
    rows = [(node, word, "here") for node, word in enumerate(sampled_words)] + [
        (-1, "a", "elsewhere")
    ]
    texts_df = literal_frame(spark, rows, "node bigint, word string, place string")

    edges = build_one_edit_edges(texts_df, "word", within="place").collect()

    nodes = range(len(sampled_words))
    expected_pairs = [
        (left, right)
        for left, right in combinations(nodes, 2)
        if brute_force.within_one_edit(sampled_words[left], sampled_words[right])
    ]
    assert {(target, source) for source, target in edges} <= set(expected_pairs)
    assert brute_force.find_components(nodes, edges) == brute_force.find_components(
        nodes, expected_pairs
    )


def test_one_edit_edge_count_is_linear_when_all_texts_are_similar(spark):
    rows = [(node, f"flat{chr(0x4E00 + node)}", "here") for node in range(500)]
    texts_df = literal_frame(spark, rows, "node bigint, word string, place string")
    assert build_one_edit_edges(texts_df, "word", within="place").count() == 499


def test_one_edit_edges_compare_long_texts_in_full(spark):
    text = "".join(random.Random(1).choices("abcé", k=50_000))
    variants = [
        text,
        text[:-1],
        text[:30_000] + "!" + text[30_000:],
        "!" + text[1:-1] + "!",
    ]
    rows = [(node, variant, "here") for node, variant in enumerate(variants)]
    texts_df = literal_frame(spark, rows, "node bigint, word string, place string")
    assert set(build_one_edit_edges(texts_df, "word", within="place").collect()) == {
        (1, 0),
        (2, 0),
    }
