"""Assign rows to segments using conditions defined in code or in a rule table.

A rule table has a `segment` column and one column per attribute. A row matches a rule if it equals all of the
rule's non-null attributes. Nulls act as wildcards, so a rule with only null attributes matches every row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from crowdgauge.functions import sketches
from crowdgauge.functions.columns import sum_where, sum_columns
from crowdgauge.functions.segments import Segments, holds, unpivot_segments
from crowdgauge.operators.co_audience import (
    WORD_BITS,
    assign_item_slots,
    slot_bits,
    explode_bits,
)
from crowdgauge.sources.constants import constant_table


def explode_by_segment(df: DataFrame, segments: Segments) -> DataFrame:
    """Return one row per input row and matching segment condition, adding a `segment` column."""
    matches = unpivot_segments(segments, _matches=lambda name: holds(segments[name]))
    return df.select(matches, "*").filter("_matches").drop("_matches")


def create_segment_names_df(spark: SparkSession, segments: Segments) -> DataFrame:
    return constant_table(spark, [[name] for name in segments], "segment string")


def get_rule_attributes(rules: DataFrame) -> list[str]:
    return [name for name in rules.columns if name != "segment"]


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per input row and matching rule, adding a `segment` column.

    A row can only match rules that specify a subset of its attribute values. Enumerating these few subsets
    as join keys makes the match an equi-join, whose cost does not depend on the number of rules.
    """
    attributes = get_rule_attributes(rules)
    join_keys = []
    for size in range(len(attributes) + 1):
        for subset in combinations(attributes, size):
            not_null_sql = " AND ".join(
                ["true", *[f"`{name}` IS NOT NULL" for name in subset]]
            )
            fields_sql = ", ".join(
                f"if({name in subset}, `{name}`, NULL) AS `{name}`"
                for name in attributes
            )
            join_keys.append(expr(f"if({not_null_sql}, struct({fields_sql}), NULL)"))
    keyed_df = df.withColumn("_demand", explode(array(*join_keys)))
    return keyed_df.join(
        rules.select("segment", struct(*attributes).alias("_demand")), "_demand"
    ).drop("_demand")


class RuleSet:
    """A rule table with a slot index per rule, so a row's segments can be encoded as a bitmask.

    This shuffles one row per user, regardless of how many overlapping segments they belong to. If the rules
    fit in one word, the mask is a column expression. Larger rule tables require a join.
    """

    def __init__(self, rules: DataFrame) -> None:
        self._attributes = get_rule_attributes(rules)
        self._first_rules = rules.take(WORD_BITS + 1)
        self._fits_one_word = len(self._first_rules) <= WORD_BITS
        if self._fits_one_word:
            indexed_rules = [
                (*rule, slot) for slot, rule in enumerate(self._first_rules)
            ]
            schema = StructType(list(rules.schema)).add("slot", "long")
            self._rules = constant_table(rules.sparkSession, indexed_rules, schema)
        else:
            self._rules = assign_item_slots(rules)
        self.catalogue = self._rules.select("segment", "slot")

    def mark(self, df: DataFrame) -> DataFrame:
        """Add `word` and `bits` columns. A row may be replicated, but each matching rule's bit is set only once."""
        if self._fits_one_word:
            mask = reduce(
                Column.bitwiseAND, map(self._satisfied_rules, self._attributes)
            )
            return df.withColumns({"word": lit(0).cast("bigint"), "bits": mask})
        matched_df = match_rules(
            df, self._rules.select(col("slot").alias("segment"), *self._attributes)
        )
        return matched_df.select(*df.columns, *slot_bits("segment"))

    def users(self, views: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the bitmask (`word`, `bits`) of rules matched by any of a user's views, per group and user."""
        bitmask_df = self.mark(views.filter("user_id IS NOT NULL"))
        return bitmask_df.groupBy(*by, "user_id", "word").agg(
            bit_or("bits").alias("bits")
        )

    def name(self, bitmask_df: DataFrame, keep_unmatched: bool = False) -> DataFrame:
        """Explode each row into one row per set bit, adding `bit` and `segment` columns.

        With `keep_unmatched`, a null-filled row is added per rule so unmatched rules still appear after aggregation.
        """
        segment_df = explode_bits(bitmask_df).join(self.catalogue, "slot")
        return (
            segment_df.unionByName(self.catalogue, allowMissingColumns=True)
            if keep_unmatched
            else segment_df
        )

    def _satisfied_rules(self, attribute: str) -> Column:
        """Return the bitmask of rules whose `attribute` is either null (a wildcard) or equal to the row's value."""

        def build_mask(value) -> Column:
            slots = [
                slot
                for slot, rule in enumerate(self._first_rules)
                if rule[attribute] in (None, value)
            ]
            return lit(sum(1 << slot for slot in slots)).cast("bigint")

        rule_values = sorted({rule[attribute] for rule in self._first_rules} - {None})
        return coalesce(
            *[
                when(col(attribute) == value, build_mask(value))
                for value in rule_values
            ],
            build_mask(None),
        )


def sketch_segments(views: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's `segment`, `views` count and user `sketch` (null if it has no views).

    Each view is added only to the sketch for its combination of matching rules. These are then merged per segment.
    """
    rule_set = RuleSet(rules)
    mask_sketches = (
        rule_set.mark(views)
        .groupBy("word", "bits")
        .agg(count("*").alias("views"), sketches.sketch("user_id").alias("sketch"))
    )
    return (
        rule_set.name(mask_sketches, keep_unmatched=True)
        .groupBy("segment")
        .agg(*sum_columns("views"), hll_union_agg("sketch").alias("sketch"))
    )


def count_segments(
    views: DataFrame, rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count exact `views` and `users` for every rule or, with `by`, for every group and rule that has views.

    Two grouping sets count the views per bitmask and aggregate each user's bitmask in a single pass.
    """
    rule_set = RuleSet(rules)
    group_cols = [*by, "word"]
    bitmask_df = rule_set.mark(views).withColumn("view_bits", col("bits"))
    mask_counts = (
        bitmask_df.groupingSets(
            [[*group_cols, "user_id"], [*group_cols, "view_bits"]],
            *group_cols,
            "user_id",
            "view_bits",
        )
        .agg(bit_or("bits").alias("bits"), count("*").alias("views"))
        .groupBy(*group_cols, "bits")
        .agg(
            sum_where(isnotnull("view_bits"), "views").alias("views"),
            count("user_id").alias("users"),
        )
    )
    return (
        rule_set.name(mask_counts, keep_unmatched=not by)
        .groupBy(*by, "segment")
        .agg(*sum_columns("views", "users"))
    )


def add_catch_all_rule(rules: DataFrame) -> DataFrame:
    """Append an all-null rule that matches every row, so the total audience is computed in the same pass."""
    catch_all_rule = rules.sparkSession.range(1, numPartitions=1).drop("id")
    return rules.unionByName(catch_all_rule, allowMissingColumns=True)


def compute_segment_shares(views: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute each rule's exact `views` and `users`, and its fraction of all users as `audience_share`."""
    counts = count_segments(views, add_catch_all_rule(rules))
    share = try_divide("users", F.max("users").over(Window.partitionBy()))
    return counts.withColumn("audience_share", share).filter("segment IS NOT NULL")
