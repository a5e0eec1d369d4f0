"""Reports over a few rows made up for each test, with their results worked out by hand."""

import datetime as dt

import pytest

from strata.plans import audit, receipts_forecast, sales_reports

DAY = 86400
JAN_5, FEB_3 = 19362 * DAY, 19391 * DAY  # 2023-01-05 and 2023-02-03
ORDERS = "order_number long, customer_id long, order_date long, sales string, unit_price double, state string, _source_file string"


def store(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")
    return folder


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_monthly_revenue_sees_through_dirty_lines(spark, scratch):
    f = "orders/orders_20230106_0001.csv"
    store(spark, scratch, "sales_orders_raw", [
        (1, 7, JAN_5, "2.9", 10.0, "NY", f), (1, 7, JAN_5, "2.9", 10.0, "NY", f),  # one line, sent twice
        (2, 7, JAN_5 * 1000, " -1 ", 4.0, " ｎＹ", f), (2, 7, JAN_5, "N/A", 4.0, "ny", f),
        (None, None, None, "1", 1.0, " ", f)], ORDERS)
    assert rows_of(sales_reports.monthly_revenue(spark, scratch)) == [
        (None, None, 1, 0, 1.0, 0), (dt.date(2023, 1, 1), "NY", 3, 2, 16.0, 1)]


def test_cohorts_follow_the_first_month(spark, scratch):
    line = lambda account, at: (1, account, at, "1", 1.0, "NY", "f")
    store(spark, scratch, "sales_orders_raw", [
        line(1, JAN_5), line(1, FEB_3 * 1000), line(1, FEB_3), line(2, JAN_5), line(3, FEB_3),
        line(None, JAN_5), line(4, None)], ORDERS)
    january, february = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    assert rows_of(sales_reports.cohort_retention(spark, scratch)) == [
        (january, 0, 2, 2, 1.0), (january, 1, 2, 1, 0.5), (february, 0, 1, 1, 1.0)]


def test_late_lines_need_more_than_a_week(spark, scratch):
    line = lambda at, f: (1, 1, at, "1", 1.0, "NY", f)
    f = "orders/orders_20230113_0001.csv"
    store(spark, scratch, "sales_orders_raw", [
        line(JAN_5, f), line(JAN_5, f), line(JAN_5 - DAY, f), line(JAN_5 + DAY, f), line(None, f), line(JAN_5 * 1000, f),
        line(JAN_5, "orders/orders_20230112_0001.csv"), line(JAN_5, "orders/orders_20231399_0001.csv")], ORDERS)
    assert rows_of(audit.late_arrivals(spark, scratch)) == [
        (f, dt.date(2023, 1, 13), 6, 3, dt.date(2023, 1, 4), 2, 9)]


WEEKLY = "warehouse string, week_start date, cases long"


def test_forecast_covers_known_warehouses_and_ignores_the_future(spark):
    origin = receipts_forecast.ORIGIN
    week = lambda n: origin + dt.timedelta(weeks=n)
    past = [("A", week(-1), 520), ("B", week(-52), 1040), ("B", week(-3), 1040), ("C", week(-53), 99)]
    later = [("A", week(0), 5), ("D", week(1), 7)]
    plan = lambda rows: receipts_forecast.forecast_weeks(
        spark.createDataFrame(rows, WEEKLY), horizon=2).orderBy("warehouse", "week_start").collect()
    found = plan(past + later)
    assert [(r[0], r[1], r[3]) for r in found] == [("A", week(0), 5), ("A", week(1), 0), ("B", week(0), 0), ("B", week(1), 0)]
    assert [r[2] for r in found] == [r[2] for r in plan(past)]
    assert sum(r[2] for r in found) == pytest.approx(2 * (10 + 40))
    assert 10 <= found[0][2] <= found[2][2] <= 40


def test_forecast_beats_the_plain_mean_where_warehouses_are_alike(spark, data_root):
    weekly = receipts_forecast.weekly_cases(spark.read.parquet(f"{data_root}/sf0.01/ubs_landing.parquet")).cache()
    found = receipts_forecast.forecast_weeks(weekly).collect()
    origin, past = receipts_forecast.ORIGIN, {}
    for r in weekly.collect():
        if origin - dt.timedelta(weeks=52) <= r.week_start < origin:
            past[r.warehouse] = past.get(r.warehouse, 0) + r.cases / 52
    error = lambda forecast: sum((forecast(r) - r.actual_cases) ** 2 for r in found)
    assert error(lambda r: r.forecast_cases) <= error(lambda r: past[r.warehouse])
    assert {r.warehouse for r in found} == set(past)


def test_forecast_of_nothing_is_empty(spark):
    assert receipts_forecast.forecast_weeks(spark.createDataFrame([], WEEKLY)).count() == 0
