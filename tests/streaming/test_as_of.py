from millrace.plans.cards.customers import (
    enrich_transaction_stream,
    join_latest_profile,
)
from millrace.streaming.tables import UpsertTable
from tests.support.results import assert_rows, to_sorted_tuples
from tests.support.side_by_side import scenario


@scenario
def test_accounts_share_state_pages_and_late_profile_upserts_only_affected_transactions(
    feeds,
):
    def assert_matches_batch_join():
        enriched_df = feeds.run(enrich_transaction_stream, stripes=2, buckets=1)
        assert_rows(
            enriched_df,
            to_sorted_tuples(join_latest_profile(feeds.spark, str(feeds.landing))),
        )

    def send_transactions(*times):
        transactions = (
            (account_id, time) for time in times for account_id in [None, *range(399)]
        )
        feeds.send("card_transactions", "account_id event_time", *transactions)

    feeds.spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    feeds.send(
        "account_profiles",
        "account_id event_time tier",
        *((account_id, 20, "basic") for account_id in range(300)),
    )
    send_transactions(10, 20, 30)
    assert_matches_batch_join()
    assert (
        feeds.state_rows(stateVarName="events"),
        feeds.state_rows(stateVarName="versions"),
    ) == (4, 2)

    send_transactions(5, 25, 40)
    feeds.send("card_transactions", "account_id", (7,))
    assert_matches_batch_join()
    assert feeds.state_rows(stateVarName="events") == 6

    feeds.send(
        "account_profiles",
        "account_id event_time tier",
        (7, 20, "gold"),
        (350, 40, "plus"),
    )
    assert_matches_batch_join()
    upserted_df = UpsertTable.open(
        feeds.spark, f"{feeds.output}/transactions"
    ).written_by(2)
    assert_rows(
        upserted_df.select("account_id", "version.tier"),
        [(7, "gold")] * 4 + [(350, "plus")],
    )


@scenario
def test_large_seq_tiebreak_keeps_precision_when_a_transaction_has_null_event_time(
    feeds,
):
    large_seq = 2**62
    feeds.send("card_transactions", "account_id", (1,))
    feeds.send("card_transactions", "account_id event_time", (1, -5))
    profiles = [
        (large_seq + 1, 1, -5, "basic"),
        (large_seq, 1, -5, "plus"),
        (large_seq + 1, 1, -5, "basic"),
    ]
    feeds.send("account_profiles", "seq account_id event_time tier", *profiles)
    expected = [
        (1, 1, None, None, None, None),
        (2, 1, None, large_seq + 1, None, "basic"),
    ]
    assert_rows(feeds.run(enrich_transaction_stream), expected)
