"""Physical plans: one scan per conversion, pushed-down filters, pruned
columns and no Python evaluation in the SQL-expressible analyses."""

from shopflow.operators import activity, conversion, funnel, prepare
from shopflow.sources.tables import read_event_log


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_conversion_is_one_scan_without_join(spark, sf001):
    plan = _plan(conversion.product_conversion(read_event_log(spark, sf001)))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "PushedFilters: [In(event_type" in plan
    assert "ReadSchema: struct<event_type:string,product_id:string>" in plan


def test_hot_paths_stay_in_the_jvm(spark, sf001):
    raw = read_event_log(spark, sf001)
    parsed = prepare.parse_events(raw)
    for df in (
        funnel.device_user_funnel(raw),
        activity.top_viewed_by_location(prepare.clean_events(raw)),
        activity.hourly_trend(parsed),
        activity.user_histories(parsed),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_daily_metrics_parse_each_time_once(spark, sf001):
    plan = _plan(activity.daily_store_metrics(prepare.parse_events(read_event_log(spark, sf001))))
    assert plan.split("== Initial Plan ==")[0].count("RLIKE") == 1


def test_top_n_per_location_is_cut_before_the_shuffle(spark, sf001):
    plan = _plan(activity.top_viewed_by_location(prepare.clean_events(read_event_log(spark, sf001))))
    assert "WindowGroupLimit" in plan


def _final_scans(df):
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    return final.count("FileScan parquet")
