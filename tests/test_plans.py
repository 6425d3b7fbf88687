"""Physical plan shapes: partial aggregation, no Python on hot paths, pushdown."""

from __future__ import annotations

from lineworks.plans import documents, integers, keyvalues, landing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_is_jvm_only_with_a_partial_aggregate(spark, sf001):
    p = plan(documents.document_word_count(spark, sf001))
    assert "partial_count" in p
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "ReadSchema: struct<text:string>" in p


def test_replay_removal_is_a_hash_aggregate(spark, sf001):
    p = plan(keyvalues.key_sum_wrap_audit(spark, sf001))
    assert "SortAggregate" not in p and "EvalPython" not in p
    assert "ReadSchema: struct<path:string,line_no:bigint,line:string>" in p


def test_integer_folds_aggregate_before_the_shuffle(spark, sf001):
    p = plan(integers.odd_value_check_by_set(spark, sf001))
    assert "partial_count" in p and "partial_bit_xor" in p


def test_only_decompression_runs_in_python_for_lines(spark, sf001):
    p = plan(landing.read_lines(spark, sf001))
    assert p.count("ArrowEvalPython") == 1
    assert "content" in p and "file_id" in p


def test_report_totals_do_not_rescan_the_input(spark, sf001):
    p = plan(keyvalues.hot_key_report(spark, sf001))
    assert "kv_lines.parquet" not in p
