"""Fuzzy name matching and detection of spelling variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagebasket.columns import CATEGORY
from wagebasket.functions.text import normalize_text
from wagebasket.operators.joins import size_aware_join
from wagebasket.sources.workspace import checkpoint


def fuzzy_match_names(
    queries: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Match each query name to the closest candidate within ``max_edits`` edits, if any.

    Case and surrounding spaces are ignored; ties go to the candidate that sorts first. To avoid a
    cross join, each candidate is split into ``max_edits + 1`` segments. A matching name must contain
    at least one segment unchanged and shifted by at most ``max_edits`` positions, so an equi-join
    on the segments finds every match.

    Args:
        queries: Distinct names in a column ``wanted``.
        candidates: Distinct names in a column ``listed``.

    Returns:
        ``wanted``, ``listed`` and their Levenshtein distance, ``edits``.
    """
    num_segments = max_edits + 1

    def explode_range(first: Column | int, last: Column | int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last)))

    def extract_segment(text_col: str, shift: Column | int) -> Column:
        start = F.floor(F.col("length") * F.col("place") / num_segments)
        end = F.floor(F.col("length") * (F.col("place") + 1) / num_segments)
        return F.substring(
            text_col, F.greatest(start + shift, F.lit(0)) + 1, end - start
        )

    segment_index = (
        candidates.withColumn("listed_form", F.lower(F.trim("listed")))
        .withColumn("length", F.length("listed_form"))
        .withColumn("place", explode_range(0, max_edits))
        .withColumn("piece", extract_segment("listed_form", 0))
    )
    query_length = F.length("wanted_form")
    probes = (
        queries.withColumn("wanted_form", F.lower(F.trim("wanted")))
        .withColumn(
            "length", explode_range(query_length - max_edits, query_length + max_edits)
        )
        .withColumn("place", explode_range(0, max_edits))
        .withColumn("shift", explode_range(-max_edits, max_edits))
        .withColumn("piece", extract_segment("wanted_form", F.col("shift")))
    )
    return (
        probes.join(segment_index, ["length", "place", "piece"])
        .withColumn("edits", F.levenshtein("wanted_form", "listed_form", max_edits))
        .filter(F.col("edits") >= 0)
        .groupBy("wanted")
        .agg(F.min(F.struct("edits", "listed")).alias("best"))
        .select("wanted", "best.listed", "best.edits")
    )


def unlisted_countries(
    economies: DataFrame, countries: DataFrame, max_edits: int
) -> DataFrame:
    """Find indicator countries missing from the country list and suggest a close match, if any."""
    unmatched = (
        economies.groupBy("country")
        .agg(F.count_distinct("year").alias("year_count"))
        .join(countries, "country", "left_anti")
    )
    suggestions = fuzzy_match_names(
        unmatched.select(F.col("country").alias("wanted")),
        countries.select(F.col("country").alias("listed")).distinct(),
        max_edits,
    )
    return unmatched.join(
        suggestions.toDF("country", "suggested_country", "edit_distance"),
        "country",
        "left",
    )


def food_name_variants(categories: DataFrame) -> DataFrame:
    """Find foods with duplicate names after normalising case, accents and whitespace.

    Groups are aggregated and joined back; a window would send all foods with the same name to a
    single task.
    """
    normalized = checkpoint(
        categories.select(
            F.col("code").alias(CATEGORY),
            normalize_text(F.col("name")).alias("folded_name"),
        )
    ).filter(F.col("folded_name") != "")
    groups = (
        normalized.groupBy("folded_name")
        .agg(F.count("*").alias("group_size"), F.min(CATEGORY).alias("first_code"))
        .filter(F.col("group_size") > 1)
    )
    return size_aware_join(normalized, groups, ["folded_name"]).select(
        CATEGORY, *groups.columns
    )
