"""Tests for the physical plan properties that determine query cost at scale."""

import re
from datetime import date

import pytest

from tillhouse.cli import discover_plans
from tillhouse.operators import products
from tillhouse.plans import layers
from tillhouse.reports import audits, buyers, journeys, sales, search, sketches, traffic
from tillhouse.session import configured

MODULES = [layers, audits, buyers, journeys, sales, search, sketches, traffic]
PLANS = [plan for module in MODULES for plan in discover_plans(module)]


@pytest.fixture
def explain(spark, small_dir, capsys):
    def get_physical_plan(plan):
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with configured(spark, conf):
            plan(spark, small_dir).explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(explain, plan):
    assert not re.search("Broadcast|Cartesian|Python|Pandas", explain(plan))


def test_scan_prunes_unused_nested_fields(explain):
    physical_plan = explain(layers.explode_keywords)
    assert "EqualTo(page.page_id,good_list)" in physical_plan
    assert (
        "ReadSchema: struct<seq:bigint,page:struct<page_id:string,item:string>>"
        in physical_plan
    )
    assert "ReadSchema: struct<common:struct<mid:string>,ts:bigint>" in explain(
        traffic.retention_cohorts
    )


@pytest.mark.parametrize("plan", [layers.route_changes, layers.parse_order_facts])
def test_each_message_is_parsed_once(explain, plan):
    assert explain(plan).count("parseJson") == 1


@pytest.fixture
def unstored(monkeypatch):
    """Disable intermediate materialization so the full lineage appears in one plan."""
    monkeypatch.setattr(layers, "materialize", lambda df: df)


def test_product_stats_scan_actions_once_and_do_not_rejoin_orders(explain):
    plan = explain(layers.product_stats)
    assert plan.count("sku_action.parquet") == 1 and "order_info.parquet" not in plan


def test_product_measures_are_aggregated_in_bounded_partitions(
    spark, small_dir, explain, monkeypatch
):
    monkeypatch.setattr(products, "PORTION_ROWS", 20)
    event_count = layers.build_product_measures(
        lambda name: layers.load(spark, small_dir, name)
    ).count()
    repartition_marker = f", {event_count // 20 + 1}), REPARTITION_BY_NUM"
    downstream, upstream = explain(layers.product_stats).split(repartition_marker)
    assert "partial_sum" in downstream and "partial_sum" not in upstream


def test_visitor_stats_do_not_rescan_page_log(explain):
    assert "page_log.parquet" not in explain(layers.visitor_stats)


@pytest.mark.usefixtures("unstored")
def test_product_keywords_do_not_read_displays_or_payments(explain):
    assert not re.search("displays|payment_info", explain(layers.product_keyword_stats))


def test_daily_visitors_are_partially_aggregated_before_single_shuffle(explain):
    stages = explain(layers.daily_visitors).split("Exchange")
    assert len(stages) == 2 and "partial_min_by" in stages[1]


def test_top_n_limit_is_applied_before_shuffle(explain):
    assert re.search(
        r"WindowGroupLimit .* Partial", explain(sales.top_skus_per_category)
    )
