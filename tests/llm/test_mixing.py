import random
from collections import defaultdict
from fractions import Fraction

import pytest

from millrace.llm.mixing import (
    apportion,
    assign_cyclic_weights,
    mix_sources,
    repeat_rows,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support.events import get_physical_plan, table
from tests.support.results import assert_rows, to_sorted_tuples


def _make_docs_df(spark, rows):
    return table(spark, "doc_id BIGINT, source STRING, size BIGINT", rows)


def _make_weights_df(spark, **weights):
    return table(spark, "source STRING, weight DOUBLE", weights.items())


def _redistributed_targets(sizes, weights):
    targets, capped = {}, set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        remaining_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                2.0 * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / remaining_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_apportion_matches_sequential_sainte_lague_allocation(spark):
    rng, rows, expected = random.Random(0), [], []
    for group_id in range(60):
        votes = [
            rng.choice([0, 1, 3, 3, 5, rng.randrange(1000)])
            for _ in range(rng.randint(1, 9))
        ]
        n_seats, seats = rng.choice([0, 1, 2, 7, 300]), [0] * len(votes)
        for _ in range(n_seats if any(votes) else 0):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        rows += [(group_id, party, count, n_seats) for party, count in enumerate(votes)]
        expected += [(group_id, party, count) for party, count in enumerate(seats)]
    votes_df = table(spark, "house INT, list INT, votes BIGINT, total BIGINT", rows)
    assert_rows(
        apportion(votes_df, ["house"], "list", "votes", "total").select(
            "house", "list", "seats"
        ),
        expected,
    )


def test_mix_approximates_redistributed_targets_and_is_deterministic(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["B", "a", "c", "é", "😀", None], [5, 40, 20, 1, 14, 20], k=1500
    )
    docs_df = _make_docs_df(
        spark,
        [(doc_id, source, rng.randrange(900)) for doc_id, source in enumerate(sources)],
    )

    def run_mix(df, seed=0):
        return mix_sources(
            df, assign_cyclic_weights(df, [3, 1, 2]), 1.5, 2, seed, shard_documents=100
        )

    rows, sizes, sampled_sizes = (
        to_sorted_tuples(mixed_df := run_mix(docs_df)),
        defaultdict(int),
        defaultdict(int),
    )
    for _, source, size, _, _, n_sampled, copies in rows:
        assert 0 <= n_sampled <= 2 * size and abs(copies * size - n_sampled) <= size / 2
        sizes[source] += size
        sampled_sizes[source] += n_sampled
    targets = _redistributed_targets(
        sizes, {"B": 3, "a": 1, "c": 2, "é": 3, "😀": 1, None: 2}
    )
    for _, source, _, source_size, target, _, _ in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
    assert sampled_sizes == pytest.approx(targets, rel=0.002)
    assert (
        to_sorted_tuples(run_mix(docs_df.repartition(7)))
        == rows
        != to_sorted_tuples(run_mix(docs_df, seed=1))
    )
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)


def test_handles_edge_case_sizes_ids_weights_and_conflicting_columns(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 10**12),
        (2, "a", None),
        (3, "a", -4),
        (4, "c", 5),
        (5, "b", 0),
    ]
    docs_df = with_conflicting_columns(
        _make_docs_df(spark, rows), "target", "weight", "shard", "_copy"
    )
    weights_df = _make_weights_df(spark, a=1.0, b=1.0, absent=9.0)
    mixed_df = mix_sources(
        docs_df, weights_df, budget_share=9, max_epochs=2, max_block_tokens=1
    )
    assert_rows(
        mixed_df.select("doc_id", "taken"),
        [(1, 20), (1, 20), (None, 2 * 10**12), (2, 0), (3, 0), (4, 0), (5, 0)],
    )
    assert_rows(
        repeat_rows(mixed_df).select("doc_id", "shard"),
        [(1, "stranger")] * 4 + [(None, "stranger")] * 2,
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", 0)]])
def test_handles_empty_or_zero_size_corpus(spark, rows):
    assert_rows(
        mix_sources(_make_docs_df(spark, rows), _make_weights_df(spark, a=1.0)),
        [(*row, 0, 0.0, 0, 0) for row in rows],
    )
