"""Physical plans: broadcasts where bounded, no needless shuffles, pruned scans, no Python."""

import pytest

from recordsmith.plans import patents, stocks, text


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("query", [patents.patent_class_names_or_null,
                                   patents.patents_per_class_year])
def test_small_lookups_are_broadcast(spark, sf001, query):
    assert "BroadcastHashJoin" in formatted(query(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = formatted(stocks.volume_by_symbol(spark, sf001))
    assert "ReadSchema: struct<exchange:string,stock_symbol:string,stock_volume:string>" in plan


def test_rollup_is_one_aggregation_exchange(spark, sf001):
    plan = formatted(stocks.volume_rollup(spark, sf001))
    assert "Expand" in plan
    assert plan.count("Exchange (") == 1


def test_word_count_aggregates_map_side(spark, sf001):
    plan = formatted(text.word_count(spark, sf001))
    assert plan.count("HashAggregate") >= 2  # partial before the exchange, final after it


@pytest.mark.parametrize("query", [text.word_count, text.word_count_normalized, text.normalized_tokens,
                                   stocks.monthly_high, patents.assignee_patents,
                                   text.merge_partial_counts])
def test_no_python_in_plans(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_subtotal_report_numbers_and_orders_in_one_range_exchange(spark, sf001):
    plan = formatted(stocks.volume_subtotal_report(spark, sf001))
    assert plan.count("Exchange (") == 2  # the rollup's aggregate, then one range exchange
    assert "rangepartitioning(symbol" in plan
