from dataclasses import replace

from tests.support import RawRows, customer, create_df, item, make_payment, values
from tillhouse.operators.cleaning import get_rejected_rows, validate_and_clean
from tillhouse.operators.validation import (
    REASON_COLUMN,
    add_quarantine_reason,
    record_counts,
    split,
)
from tillhouse.sources.catalog import CUSTOMERS, ITEMS, PAYMENTS, REVIEWS, at_least
from tillhouse.sources.raw import conform


def get_rejection_reasons(spark, source, rows):
    validated_df = add_quarantine_reason(
        RawRows(spark, **{source.name: rows}).rows(source), source
    )
    return [row[REASON_COLUMN] for row in validated_df.collect()]


def test_first_failed_rule_sets_quarantine_reason(spark):
    rows = [
        customer(state="\t sp \n"),
        customer(None, state="S"),
        customer(state="NA"),
        customer(state="S"),
        customer("  "),
    ]
    assert get_rejection_reasons(spark, CUSTOMERS, rows) == [
        None,
        "Missing required column: customer_id",
        "Missing required column: customer_state",
        "Invalid state length (must be 2)",
        None,
    ]


def test_missing_schema_column_overrides_other_reasons(spark):
    df = create_df(
        spark, "customer_id string, customer_city string", [("c1", "x"), (None, "y")]
    )
    validated_df = add_quarantine_reason(conform(df, CUSTOMERS), CUSTOMERS)
    assert (
        values(validated_df, REASON_COLUMN)
        == ["Missing column from schema: customer_unique_id"] * 2
    )


def test_amounts_are_validated_before_rounding(spark):
    prices = ["0", "-0.001", "abc", "inf"]
    expected = [None, *["Price less than 0.0 or invalid"] * 3]
    assert (
        get_rejection_reasons(
            spark, ITEMS, [item(price=price, freight="junk") for price in prices]
        )
        == expected
    )
    assert get_rejection_reasons(spark, PAYMENTS, [make_payment(value=" ")]) == [
        "Payment value less than 0.0 or invalid"
    ]


def test_source_without_rules_accepts_all_rows(spark):
    assert get_rejection_reasons(spark, REVIEWS, [{}]) == [None]


def test_custom_rule_is_applied(spark):
    strict_source = replace(
        ITEMS, checks=(*ITEMS.checks, at_least("freight_value", "Freight"))
    )
    rows = [item(), item(freight=None)]
    assert get_rejection_reasons(spark, strict_source, rows) == [
        None,
        "Freight less than 0.0 or invalid",
    ]


def test_split_preserves_raw_values_in_valid_and_rejected_rows(spark):
    df = RawRows(
        spark, customers=[customer(city=" a "), customer(city=" b ", state="S")]
    ).rows(CUSTOMERS)
    valid_df, rejected_df = split(df, CUSTOMERS)
    assert (
        values(valid_df, "customer_city"),
        values(rejected_df, "customer_city"),
    ) == ([" a "], [" b "])
    assert values(get_rejected_rows(validate_and_clean(df, CUSTOMERS))) == values(
        rejected_df
    )
    assert values(add_quarantine_reason(df, CUSTOMERS).agg(*record_counts())) == [
        (2, 1, 1)
    ]
