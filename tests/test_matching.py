"""Tests comparing graph operators and name matching with brute-force results. Company names are synthetic."""

import random
from collections import Counter
from itertools import combinations

from revspan.hierarchy import name_matching
from revspan.hierarchy.name_matching import fuzzy_customer_matching, find_name_matches
from revspan.operators import relational
from revspan.operators.graph import connected_components, trace_to_roots
from revspan.sources.inputs import create_small_dataframe


def test_trace_to_roots_handles_deep_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1, 2) for node in range(1500)]
    cycle = [(5000, 5001, 1), (5001, 5000, 1), (5002, 5001, 1)]
    roots_df = trace_to_roots(
        create_small_dataframe(
            spark, chain + cycle, "id BIGINT, parent BIGINT, weight BIGINT"
        )
    )
    assert sorted(map(tuple, roots_df.collect())) == [
        (node, 0, node, 2 * node) for node in range(1500)
    ]


def test_connected_components_match_brute_force(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [
        (1000, node) for node in range(500, 700)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert (
        dict(
            connected_components(
                create_small_dataframe(spark, edges, "a BIGINT, b BIGINT")
            ).collect()
        )
        == expected
    )


def collect_name_matches(
    spark, counts: dict[str | None, int]
) -> dict[tuple[str, str], str]:
    names_df = create_small_dataframe(
        spark,
        [(name, "billing") for name, count in counts.items() for _ in range(count)],
        "name STRING, source STRING",
    )
    return {
        (row.customer_name, row.matched_name): row.match_kind
        for row in find_name_matches(names_df).collect()
    }


def test_variants_match_the_more_frequent_name(spark):
    canonical_name = "Café Miller & Sons Ltd"
    long_name = "Long " + "winded " * 300 + "Traders"
    expected = {
        (" CAFE  MILLER and SONS ltd.", canonical_name): "spelling",
        ("Café Miller & Sons, Inc.", canonical_name): "legal_form",
        ("Cafe Miler & Sons Ltd", canonical_name): "typo",
        (long_name[:-1], long_name): "typo",
        ("Veimark AG", "Viemark AG"): "typo",
        ("Orbtia Inc", "Orbita Inc"): "typo",
        ("Abd", "Abc"): "typo",
        ("Nortwind Tradres", "Northwind Traders"): "typo",
        ("Quarry Pebble", "Pebble Quarry"): "word_order",
        ("Wokrs Zinc", "Zinc Works"): "typo",
    }
    unrelated = [
        "Cafe Muller & Daughters",
        "Harbour Depot 12",
        "Harbour Depot 21",
        "Xy",
        "Xz",
        "!!",
        "??",
        "",
        None,
    ]
    counts = (
        dict.fromkeys(unrelated, 1)
        | {variant: 1 for variant, _ in expected}
        | {name: 3 for _, name in expected}
    )
    assert collect_name_matches(spark, counts) == expected


def test_most_frequent_match_does_not_suppress_other_matches(spark):
    names = ["Harbour Bills", "Harbour Hills", "Harbour Mills"]
    assert set(
        collect_name_matches(
            spark, {name: count for count, name in enumerate(names, 1)}
        )
    ) == set(combinations(names, 2))


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_char != right_char),
                )
            )
    return row[-1]


def are_names_similar(left: list[str], right: list[str]) -> bool:
    left_counts = Counter("".join(left))
    right_counts = Counter("".join(right))
    distances = (
        edit_distance("".join(order_fn(left)), "".join(order_fn(right)))
        for order_fn in (list, sorted)
    )
    bag_distance = max(
        (left_counts - right_counts).total(), (right_counts - left_counts).total()
    )
    return bag_distance <= 2 and min(distances) <= min(
        max(left_counts.total(), right_counts.total()) // 3, 4
    )


def test_typo_matching_with_split_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(relational, "PAIRS_PER_TASK", 20)
    rng = random.Random(5)
    spellings = sorted(
        {"".join(rng.choices("uwxz", k=rng.randint(2, 11))) for _ in range(250)}
    )
    names = [f"{letters[:4]} {letters[4:]}" for letters in spellings]
    expected = {
        (left, right)
        for left, right in combinations(names, 2)
        if are_names_similar(left.split(), right.split())
    }
    assert len(expected) > 100
    assert (
        set(
            collect_name_matches(
                spark, {name: count for count, name in enumerate(names, 1)}
            )
        )
        == expected
    )


def test_dissimilar_anagrams_are_filtered_within_blocks(spark, monkeypatch):
    monkeypatch.setattr(name_matching, "LARGE_BLOCK", 30)
    monkeypatch.setattr(relational, "PAIRS_PER_TASK", 500)
    rng = random.Random(6)
    candidate_dfs = []
    original_close_stems = name_matching._close_stems
    anagrams = (
        "".join(rng.sample(letters, 7))
        for letters in ["uwxzkqj"] * 60 + ["bdfhmrt"] * 25
    )
    names = sorted({*anagrams, "bdfhmrt", "dbfhmrt", "uwxzkqj", "wuxzkqj"})
    expected = {
        (left, right)
        for left, right in combinations(names, 2)
        if are_names_similar([left], [right])
    }

    def spy_close_stems(stems):
        candidate_dfs.append(original_close_stems(stems))
        return candidate_dfs[-1]

    monkeypatch.setattr(name_matching, "_close_stems", spy_close_stems)
    assert (
        set(
            collect_name_matches(
                spark, {name: count for count, name in enumerate(names, 1)}
            )
        )
        == expected
    )
    assert candidate_dfs[0].count() == len(expected)


def test_names_are_matched_across_all_three_sources(spark, awkward_dir):
    matches = {
        row.customer_name: row
        for row in fuzzy_customer_matching(spark, awkward_dir).collect()
    }
    variants = {"Acme", "acme", " Acme", 'Acme, "Inc"'}
    (canonical_name,) = variants - set(matches)
    assert {matches[name].matched_name for name in variants - {canonical_name}} == {
        canonical_name
    }
    sources = {
        source
        for row in matches.values()
        for source in f"{row.sources},{row.matched_sources}".split(",")
    }
    assert sources == {"accounts", "billing", "export"}
