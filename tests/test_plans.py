"""Physical plans keep the properties the jobs rely on at scale."""

import re

from keyflow.plans import fraud, students, transactions, words


def final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    # Subqueries carry their own nested plans; cut at the top-level marker.
    return text.split("\n+- == Initial Plan ==")[0]


def keyed_exchanges(plan: str, key: str) -> tuple[int, int]:
    """(exchanges, reuses) on (key, block) in a final plan."""
    pattern = rf"Exchange hashpartitioning\({key}#\d+L, _block#\d+L"
    reused = sum(1 for line in plan.splitlines() if "ReusedExchange" in line and re.search(pattern, line))
    return len(re.findall(pattern, plan)) - reused, reused


def test_fraud_rule_shuffles_the_input_once(spark, small_root):
    plan = final_plan(fraud.alerts_by_arrival(spark, small_root))
    assert keyed_exchanges(plan, "account_id") == (1, 1)
    # Copies are collapsed by one distinct shuffle, planned once and reused by the key count.
    distinct = [line for line in plan.splitlines() if re.search(r"Exchange hashpartitioning\(seq#\d+L, account_id", line)]
    assert sum("ReusedExchange" not in line for line in distinct) == 1


def test_scan_prunes_columns_and_pushes_filters(spark, small_root):
    plan = final_plan(fraud.alerts_by_arrival(spark, small_root))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert re.search(r"FileScan parquet \[seq#\d+L,account_id#\d+L,arrival_ts#\d+,amount#\d+\]", scan)
    assert "DataFilters: [isnotnull(account_id" in scan


def test_window_join_shuffles_each_side_once(spark, small_root):
    plan = final_plan(students.joined(spark, small_root))
    assert len(re.findall(r"Exchange hashpartitioning\(id#\d+, window_start#\d+", plan)) == 2
    assert "SortAggregate" not in plan


def test_word_counts_aggregate_before_the_shuffle(spark, small_root):
    plan = final_plan(words.totals(spark, small_root))
    assert "partial_count" in plan
    assert len(re.findall(r"Exchange hashpartitioning\(word#\d+", plan)) == 1


def test_running_totals_reuse_their_exchange(spark, small_root):
    plan = final_plan(transactions.account_running(spark, small_root))
    assert keyed_exchanges(plan, "account_id") == (1, 1)


def test_parity_windows_combine_before_the_shuffle(spark, small_root):
    plan = final_plan(students.parity_days(spark, small_root))
    assert "partial_max_by" in plan and "partial_sum" in plan


def test_document_words_are_counted_before_any_shuffle(spark, small_root):
    plan = final_plan(words.document_keywords(spark, small_root))
    assert "Exchange" in plan
    assert not re.search(r"hashpartitioning\(doc_id#\d+L, _group#\d+, word", plan)
