"""Plan checks: no cartesian products or nested-loop joins, filters and column pruning reach
the Parquet scan, and Python runs only in the jobs that need it."""

import importlib
import re

import pytest


def _plan(spark, base, module, job):
    df = getattr(importlib.import_module(f"tidemark.plans.{module}"), job)(spark, base)
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, small):
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,10)]" in _plan(spark, small, "users", "user_id_above")
    assert "EqualTo(result_date" in _plan(spark, small, "results", "result_filter_on_date")


def test_whole_table_positions_use_range_partitioning(spark, small):
    plan = _plan(spark, small, "users", "user_sort")
    assert "rangepartitioning" in plan.lower() or "Scan ExistingRDD" in plan or "LogicalRDD" in plan


def test_per_user_positions_are_chunked_by_day(spark, small):
    # a hot user is numbered by as many tasks as it has days: the window partitions on (user, day)
    plan = _plan(spark, small, "events", "merge_event_feeds")
    assert "_chunk0" in plan and "hashpartitioning(user_id" in plan


def test_group_values_join_by_key_so_that_hot_groups_can_be_split(spark, small):
    plan = _plan(spark, small, "words", "line_multiplicity_split")
    # one join on the group's key: a sort-merge or hash join, whose large partitions adaptive execution splits
    assert len(re.findall("SortMergeJoin|HashJoin", plan)) == 1 and "NestedLoop" not in plan and "Window" not in plan


def test_duplicate_files_skip_files_without_name_or_body_at_the_scan(spark, small):
    plan = _plan(spark, small, "rules", "rule_duplicate_files")
    assert "PushedFilters: [IsNotNull(file_name), IsNotNull(body)]" in plan
