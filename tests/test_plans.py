"""Physical-plan checks: pushdown, pruning, no row-at-a-time UDFs, no cartesian products."""

import pytest

from cartwheel.plans import batch


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prior_filter_and_projection_reach_the_scan(spark, roots):
    text = plan_text(batch.prior_orders(spark, roots["sf0.001"]))
    assert "EqualTo(eval_set,prior)" in text
    assert "ReadSchema: struct<order_id:bigint,user_id:bigint,eval_set:string>" in text


def test_known_event_filter_is_pushed_into_both_scans(spark, roots):
    text = plan_text(batch.known_events(spark, roots["sf0.001"]))
    assert text.count("In(event, [addtocart,transaction,view])") == 2


@pytest.mark.parametrize("name", ["recommend_landing", "jaccard_pairs", "co_purchasers",
                                  "recommend_view", "recommend_cart", "answer_request_log",
                                  "interaction_edges", "rejected_event_rows",
                                  "unanswered_requests"])
def test_no_python_rows_and_no_cartesian_products(spark, roots, name):
    text = plan_text(getattr(batch, name)(spark, roots["sf0.001"]))
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_only_the_summary_row_uses_a_nested_loop_join(spark, roots):
    text = plan_text(batch.similarity_stats(spark, roots["sf0.001"]))
    assert "BatchEvalPython" not in text
    assert text.count("BroadcastNestedLoopJoin") + text.count("CartesianProduct") <= 1


def test_listed_seed_peers_are_not_shuffled_again(spark, roots):
    """Only the requests are dealt out for the join; its rows, one per request and buyer, stay where they are."""
    assert plan_text(batch.seed_peers(spark, roots["sf0.001"])).count("REBALANCE") == 1
