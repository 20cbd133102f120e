import random

from millrace.llm.components import connected_components
from tests.llm.corpus import smallest_reachable
from tests.support.events import table
from tests.support.results import assert_rows


def test_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 990)),
        (7777, 7777),
        (999, 900),
    ]
    edges += [(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(200)]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        table(spark, "a BIGINT, b BIGINT", [*edges, (None, 1)])
    )
    assert_rows(
        result_df,
        [
            (node, component_id)
            for node, component_id in expected.items()
            if node != component_id
        ],
    )
