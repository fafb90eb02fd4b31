"""Physical plans: one shuffle for cleaning, no Python evaluation, top-k without a sort."""

from conftest import data_dir
from orderlens import jobs
from orderlens.operators import cleaning as CL
from orderlens.operators import feed as FD
from orderlens.operators import reports as R
from orderlens.operators.comparisons import PURCHASE_COLUMNS, customer_price_changes, high_value_by_product_line, sales_cube
from orderlens.plans.cleaning import clean_columns, clean_order_lines, cleaned_copies, typed_order_lines
from orderlens.plans.line_history import LineHistory
from orderlens.plans.report_set import REPORT_INPUT_COLUMNS, report_set


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_has_one_exchange_and_no_python(spark):
    text = plan_text(jobs.lines(spark, data_dir("sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_lines_are_dealt_once_and_by_order(spark):
    raw = jobs.raw_lines(spark, data_dir("sf0.001"))
    typed = typed_order_lines(raw)
    versions = FD.with_no_version(clean_order_lines(raw))
    for df in (CL.dedup_order_lines(typed), CL.duplicate_order_lines(typed)):
        dealt = [x for x in plan_text(df).splitlines() if "Exchange" in x]
        assert len(dealt) == 1 and "hashpartitioning(__order" in dealt[0]
    for df in (FD.current_lines(versions), FD.line_history(versions)):
        assert all("hashpartitioning(__order" in x for x in plan_text(df).splitlines() if "Exchange" in x)


def test_line_history_deals_cleaned_lines_only_once(spark):
    raw = jobs.raw_lines(spark, data_dir("sf0.001"))
    dealt = FD.with_no_version(clean_order_lines(raw, dealt=True))
    messages = CL.by_order(FD.delivered_lines(jobs.feed(spark, data_dir("sf0.001"))).drop("reason"))
    text = plan_text(FD.line_history(dealt.unionByName(messages)))
    assert len([x for x in text.splitlines() if "Exchange" in x]) == 2  # one for the lines, one for the messages


def test_lines_and_feed_are_dealt_together(spark, scratch):
    raw = jobs.raw_lines(spark, data_dir("sf0.001"))
    assert "Exchange" not in plan_text(cleaned_copies(raw))
    history = LineHistory(spark, f"{scratch}/lines")
    history.start(cleaned_copies(raw))
    history.apply_feed(jobs.feed(spark, data_dir("sf0.001")))
    assert len([x for x in plan_text(history.current()).splitlines() if "Exchange" in x]) == 1


def test_columns_that_nobody_reads_are_not_shuffled(spark):
    raw = jobs.raw_lines(spark, data_dir("sf0.001"))
    assert "PHONE" not in plan_text(clean_columns(raw, PURCHASE_COLUMNS))
    assert "TERRITORY" not in plan_text(clean_columns(raw, REPORT_INPUT_COLUMNS))


def test_purchases_are_dealt_once_after_cleaning(spark):
    lines = clean_columns(jobs.raw_lines(spark, data_dir("sf0.001")), PURCHASE_COLUMNS)
    assert len([x for x in plan_text(customer_price_changes(lines)).splitlines() if "Exchange" in x]) == 2


def test_thresholds_go_to_the_lines(spark):
    text = plan_text(high_value_by_product_line(jobs.lines(spark, data_dir("sf0.001"))))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_subtotals_do_not_multiply_the_orders_in_the_shuffle(spark):
    text = plan_text(sales_cube(jobs.lines(spark, data_dir("sf0.001"))))
    assert not [x for x in text.splitlines() if "Exchange hashpartitioning(Month" in x and "OrderNumber" in x]


def test_building_the_chain_runs_no_job(spark):
    raw = jobs.raw_lines(spark, data_dir("sf0.001"))  # opening the table looks up its stored columns
    sc = spark.sparkContext
    sc.setJobGroup("orderlens-plan-only", "plan building")
    try:
        R.monthly_sales_by_region(clean_order_lines(raw))
        assert list(sc.statusTracker().getJobIdsForGroup("orderlens-plan-only")) == []
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_top_k_is_take_ordered(spark):
    text = plan_text(R.top_customers_by_profit(jobs.lines(spark, data_dir("sf0.001"))))
    assert "TakeOrderedAndProject" in text


def test_report_set_reuses_the_cleaning_shuffle(spark):
    df = report_set(jobs.lines(spark, data_dir("sf0.001")))
    df.collect()
    assert "ReusedExchange" in plan_text(df)


def test_scan_prunes_columns(spark):
    text = plan_text(R.monthly_sales_by_region(jobs.lines(spark, data_dir("sf0.001"))))
    assert "ReadSchema" in text
