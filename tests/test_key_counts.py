"""Test that integer keys are validated and counted exactly, without shuffling one row per key."""

import re
from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from tests.samples import create_df, rows
from tripmart.operators import constraints
from tripmart.plans.contents import summarize_facts_by_month

KEYS = [-(1 << 63), *range(-65, 130), 1 << 32, (1 << 63) - 1]


def test_unique_keys_pass_without_grouping_by_key(spark):
    with patch.object(
        constraints, "repeated_keys", side_effect=AssertionError("grouped by key")
    ):
        constraints.require_unique(
            create_df(spark, "k long", [(key,) for key in (*KEYS, None, None)]),
            ["k"],
            "t",
        )


@pytest.mark.parametrize("repeat", [KEYS[0], -1, 63, 64, KEYS[-1]])
def test_detects_single_duplicate_key_at_block_boundary(spark, repeat):
    with pytest.raises(
        constraints.ConstraintViolation, match=f'1 found, such as {{"k":{repeat},'
    ):
        constraints.require_unique(
            create_df(spark, "k long", [(key,) for key in (*KEYS, repeat)]), ["k"], "t"
        )


def test_monthly_summary_counts_distinct_keys_without_shuffling_by_key(spark, capsys):
    keys = {1: [*KEYS, 63, 63, None], 2: [63, 64], 3: [None]}
    records = [
        (date(2025, month, 1), key, Decimal("1.25"))
        for month in keys
        for key in keys[month]
    ]
    facts = create_df(
        spark,
        "trip_date date, trip_key long, total_amount decimal(12,2)",
        [*records, (None, 5, None)],
    )
    monthly_summary = summarize_facts_by_month(facts)
    monthly_summary.explain()
    assert not re.search(r"hashpartitioning\(.*trip_key#", capsys.readouterr().out)
    assert rows(monthly_summary) == [
        (1, 201, Decimal("251.25"), KEYS[0], KEYS[-1], 198),
        (2, 2, Decimal("2.50"), 63, 64, 2),
        (3, 1, Decimal("1.25"), None, None, 0),
        (None, 1, 0, 5, 5, 1),
    ]
