import random
from collections import Counter

import numpy as np
import pytest

from feedweir.llm import queries, set_links, tiles
from feedweir.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from feedweir.llm.similarity_sketch import EMPTY_BIN, LshBanding, compute_sketches
from feedweir.llm.words import RaggedArray
from tests.helpers import collect_multiset, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    get_shingles,
    add_conflicting_columns,
)


def find_duplicates_brute_force(texts, shingle_width, threshold_pct):
    shingles = {doc_id: get_shingles(text, shingle_width) for doc_id, text in texts}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, left in shingles.items():
        for right_id, right in shingles.items():
            if (
                left_id < right_id
                and left
                and 100 * len(right) >= threshold_pct * len(left)
            ):
                overlap = len(left & right)
                if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                    groups |= dict.fromkeys(
                        merged := groups[left_id] | groups[right_id], merged
                    )
    return Counter(
        (n, len(shingles[n]), min(group), n == min(group))
        for n, group in groups.items()
    )


def to_ragged_array(*lists):
    return RaggedArray(
        np.concatenate(lists).astype(np.int64), np.cumsum([0, *map(len, lists)])
    )


def test_sketches_of_nonempty_sets_have_no_empty_bins():
    sketches = compute_sketches(
        to_ragged_array([], [7], np.arange(5), np.arange(5000)), 128
    )
    assert (sketches[0] == EMPTY_BIN).all() and (sketches[1:] != EMPTY_BIN).all()
    assert (
        compute_sketches(to_ragged_array(np.arange(5)), 128)[0] == sketches[2]
    ).all()


@pytest.mark.parametrize("union", [20, 200, 2000])
def test_sketches_estimate_jaccard_similarity(union):
    shift = union // 10
    pairs = [
        (n + np.arange(union - shift), n + np.arange(shift, union))
        for n in range(0, 10**6, 5000)
    ]
    sets = to_ragged_array(*(elements for pair in pairs for elements in pair))
    sketches = compute_sketches(sets, 256)
    banding = LshBanding.for_threshold(0.8, 1e-6)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    band_keys = banding.keys(sets).values.reshape(-1, banding.bands)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01) and estimates.std() < 0.03
    assert (band_keys[::2] == band_keys[1::2]).mean() == pytest.approx(
        0.8**banding.rows, abs=0.02
    )


def test_query_matches_brute_force(spark, sample_dir):
    texts = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    groups_df = queries.near_duplicate_groups(spark, sample_dir)
    assert collect_multiset(groups_df) == find_duplicates_brute_force(texts, 3, 85)


def test_splitting_groups_preserves_clusters_and_transitive_matches(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 8)
    original = generate_text(150, 1)
    omitted_original = generate_text(150, 2)
    shared_prefix = generate_text(120, 3)
    texts = [original] * 30 + [
        replace_random_words(original, n % 7, n) for n in range(80)
    ]
    texts += [
        replace_random_words(text, 1, n) for n, text in enumerate(texts[30:60], 100)
    ]
    texts += [
        replace_random_words(omitted_original, 2 + n % 3, 200 + n) for n in range(60)
    ]
    texts += [
        f"{shared_prefix} {generate_text(5 + n % 40, 300 + n)}" for n in range(80)
    ]
    chain_words = generate_text(400, 4).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 6)]
    threshold_words = generate_text(22, 5).split()
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:19]).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(documents(spark, texts), 3, 0.85)
    assert collect_multiset(groups_df) == find_duplicates_brute_force(
        enumerate(texts), 3, 85
    )


@pytest.fixture
def tiled(monkeypatch):
    """Record the number of sets passed to each `links_in_tiles` call."""
    counts = []

    def spy_links_in_tiles(sets, threshold):
        counts.append(sets.count())
        return tiles.links_in_tiles(sets, threshold)

    monkeypatch.setattr(set_links, "links_in_tiles", spy_links_in_tiles)
    return counts


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_cell_partitioning_preserves_matches_among_copies_with_shared_edits(
    spark, monkeypatch, tiled, width, percent
):
    monkeypatch.setattr(tiles, "BLOCK_SETS", 4)
    rng = random.Random(0)
    versions = [generate_text(120, 1).split()]
    for _ in range(900):
        words = list(rng.choice([versions[0], versions[0], rng.choice(versions)]))
        for _ in range(rng.randint(1, 5)):
            pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choices(
                [0, 1, 1, 2], k=2
            )
            words[pos : pos + num_deleted] = generate_text(num_inserted, pos).split()
        versions.append(words)
    texts = list(map(" ".join, versions))
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), width, percent / 100
    )
    assert collect_multiset(groups_df) == find_duplicates_brute_force(
        enumerate(texts), width, percent
    )
    assert tiled[0] < len(texts) * len(texts) / 4 / 5


def test_large_clusters_avoid_all_pairs_comparison(spark, tiled):
    original = generate_text(100, 1)
    shared_prefix = generate_text(100, 2)
    texts = [f"{original} copy{n}" for n in range(1500)]
    texts += [f"{shared_prefix} {generate_text(18, 10 + n)}" for n in range(1500)]
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    expected = Counter({(0,): 1500}) + Counter((n,) for n in range(1500, 3000))
    assert collect_multiset(groups_df, "component_id") == expected and tiled[0] < len(
        texts
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(100_000, 1)
    short_text = generate_text(60, 2)
    rows = [
        (5, long_text),
        (3, replace_random_words(long_text, 500, 0)),
        (7, short_text),
        (7, short_text),
        (8, short_text),
    ]
    rows += [(None, short_text), (10, None), (11, ""), (12, "")]
    input_df = add_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows), "kept", "digest", "rows"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "kept") == {
        (n, "clash"): 1 for n in (3, 7, None, 10, 11, 12)
    }


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
