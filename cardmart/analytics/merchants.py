"""Merchant analytics: Pareto ranking and category history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions.dates import month_start
from cardmart.functions.money import cents, from_cents
from cardmart.functions.rows import top_by_weight
from cardmart.model import Star
from cardmart.operators.running import group_sum, running_sum, with_running_measures
from cardmart.operators.spending import dated_debits, debits, assigned_categories

TIER_A_PERCENT = 80
TIER_B_PERCENT = 95


def merchant_pareto(star: Star) -> DataFrame:
    """Rank all merchants by total debits, with cumulative share and ABC tier.

    Tier A covers the first 80% of spend and tier B the next 15%. Each tier includes the merchant
    that crosses its upper threshold.
    """
    merchant_totals = (
        debits(star)
        .groupBy("merchant_id")
        .agg(F.sum(cents()).alias("cents"))
        .join(star.merchants, "merchant_id")
        .groupBy("merchant")
        .agg(F.sum("cents").alias("cents"))
    )
    ranked = with_running_measures(
        merchant_totals,
        by=[],
        order=[F.desc("cents"), "merchant"],
        position=running_sum(F.lit(1)),
        so_far=running_sum("cents"),
        overall=group_sum("cents"),
    )
    prior_total = from_cents(F.col("so_far") - F.col("cents"))
    overall_total = from_cents("overall")
    tier = (
        F.when(prior_total * 100 < overall_total * TIER_A_PERCENT, "A")
        .when(prior_total * 100 < overall_total * TIER_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "merchant",
        from_cents("cents").alias("total"),
        "position",
        from_cents("so_far").alias("running_total"),
        (F.col("so_far") / F.col("overall")).alias("running_share"),
        tier.alias("tier"),
    )


def merchant_category_history(star: Star) -> DataFrame:
    """Build an SCD Type 2 history of each merchant's category, one row per validity period.

    Each month uses the most frequent category among the merchant's debits, so an occasional
    miscategorized transaction does not create a new version.
    """
    monthly_categories = (
        dated_debits(star)
        .filter(F.isnotnull("merchant_id"))
        .join(assigned_categories(star), "category_id")
        .groupBy(
            "merchant_id", month_start("purchase_date").alias("valid_from"), "category"
        )
        .count()
        .groupBy("merchant_id", "valid_from")
        .agg(top_by_weight("category", "count").alias("category"))
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy("valid_from")
    valid_to = F.lead("valid_from").over(merchant_window)
    return (
        monthly_categories.withColumn(
            "previous", F.lag("category").over(merchant_window)
        )
        .filter(~F.col("category").eqNullSafe(F.col("previous")))
        .select(
            "merchant_id",
            F.row_number().over(merchant_window).alias("version"),
            "category",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
