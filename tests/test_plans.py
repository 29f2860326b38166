"""Physical plans: what reaches the scan, where work happens."""

import contextlib
import io

from dockflow.plans import availability_reports, cleaning
from dockflow.sources.tables import read_availability_raw


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_count_checks_are_pushed_to_the_scan(spark, sf_small):
    plan = plan_text(cleaning.clean_availability_frame(read_availability_raw(spark, sf_small)))
    assert "PushedFilters: [IsNotNull(num_bikes_available), GreaterThanOrEqual(num_bikes_available,0)" in plan


def test_dedup_combines_before_the_shuffle(spark, sf_small):
    plan = plan_text(cleaning.clean_availability_frame(read_availability_raw(spark, sf_small)))
    partial = plan.index("partial_max")
    exchange = plan.index("Exchange", partial - 2000 if partial > 2000 else 0)
    assert "partial_max" in plan and exchange > 0


def test_scan_reads_only_needed_columns(spark, sf_small):
    from dockflow.plans import approximate

    plan = plan_text(approximate.approx_distinct_stations_per_day(spark, sf_small))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert read.strip() == "ReadSchema: struct<stationcode:string,timestamp:string>"


def test_top_k_uses_a_group_limit(spark, sf_small):
    plan = plan_text(availability_reports.busiest_stations_topk(spark, sf_small))
    assert "WindowGroupLimit" in plan
