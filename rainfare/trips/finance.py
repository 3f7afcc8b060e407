"""Fare checks, refunds and revenue. Validation rejects negative amounts; these reports treat them as refunds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions.numeric import amounts_differ, finite, is_finite, sum_or_zero
from rainfare.operators.rules import REASONS_COLUMN, Rule, is_rejected
from rainfare.policy import DEFAULT_PERIOD, Period
from rainfare.trips.validation import INVALID_AMOUNT, SOURCE_DROPOFF, SOURCE_PICKUP

FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# A refund matches the charge it reverses on these columns.
_REFUND_KEY_COLUMNS = (
    "vendor_id",
    SOURCE_PICKUP,
    SOURCE_DROPOFF,
    "pu_location_id",
    "do_location_id",
)


def fare_rules() -> list[Rule]:
    """Return fare consistency rules for ``operators.rules.tag``. A rule with a non-finite operand does not fire."""
    has_total_mismatch = amounts_differ(
        F.col("total_amount"), F.expr(" + ".join(FARE_COMPONENTS))
    )
    return [
        Rule(
            "total_mismatch",
            has_total_mismatch & is_finite("total_amount", *FARE_COMPONENTS),
        ),
        Rule(
            "tip_above_fare",
            f"tip_amount > greatest(fare_amount, 0) AND {finite('tip_amount', 'fare_amount')}",
        ),
        Rule("no_passengers", "passenger_count = 0"),
    ]


def match_refunds(trips: DataFrame) -> DataFrame:
    """Count refunds, charges and unmatched refunds for each refund key and absolute amount that has a refund.

    Counting both sides in a single aggregation reconciles them one-to-one without a self-join.
    """
    return (
        trips.filter(is_finite("total_amount") & (F.col("total_amount") != 0))
        .groupBy(*_REFUND_KEY_COLUMNS, F.abs("total_amount").alias("amount"))
        .agg(
            F.expr("count_if(total_amount < 0) AS refund_count"),
            F.expr("count_if(total_amount > 0) AS charge_count"),
        )
        .filter("refund_count > 0")
        .withColumn(
            "unmatched_refunds", F.expr("greatest(refund_count - charge_count, 0)")
        )
    )


def daily_revenue(validated: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Aggregate charges, refunds and net revenue by pickup date and payment type, with a running net total.

    Charges are the accepted trips. Refunds are trips rejected only for a finite, negative amount. Each
    amount is rounded half-up to cents, and sums remain exact decimals until the final projection.
    """
    amount = F.col("total_amount")
    is_refund = amount < 0
    fails_only_amount_rule = F.col(REASONS_COLUMN) == F.array(F.lit(INVALID_AMOUNT))
    transactions = validated.filter(
        is_finite("total_amount") & (fails_only_amount_rule | ~is_rejected())
    )

    # Validation sets no upper limit on amounts. Those that overflow the decimal have no cents to round.
    rounded_amount = F.abs(amount).try_cast("decimal(18,2)")
    oversized_amount = F.when(rounded_amount.isNull(), F.abs(amount))
    daily = transactions.groupBy(
        period.clock.date("pickup_time").alias("pickup_date"), "payment_type"
    ).agg(
        F.count_if(~is_refund).alias("charge_count"),
        F.count_if(is_refund).alias("refund_count"),
        sum_or_zero(F.when(~is_refund, rounded_amount)).alias("gross"),
        sum_or_zero(F.when(is_refund, rounded_amount)).alias("refunds"),
        sum_or_zero(F.when(~is_refund, oversized_amount)).alias("oversized_gross"),
        sum_or_zero(F.when(is_refund, oversized_amount)).alias("oversized_refunds"),
    )
    running_window = Window.partitionBy("payment_type").orderBy("pickup_date")
    net = daily.gross - daily.refunds
    oversized_net = daily.oversized_gross - daily.oversized_refunds
    return daily.select(
        "pickup_date",
        "payment_type",
        "charge_count",
        "refund_count",
        (daily.gross + daily.oversized_gross).alias("gross_amount"),
        (daily.refunds + daily.oversized_refunds).alias("refund_amount"),
        (net + oversized_net).alias("net_amount"),
        (
            F.sum(net).over(running_window) + F.sum(oversized_net).over(running_window)
        ).alias("month_to_date_net"),
    )
