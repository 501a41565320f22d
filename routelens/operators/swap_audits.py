"""Data quality audits for raw swaps: filter impact and request validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    explode,
    expr,
    isnull,
    when,
)

from routelens.functions.routes import classify_request_error
from routelens.functions.strict_json import json_type, variant_members, parse_strict
from routelens.functions.text import token_match_key
from routelens.operators.legs import SwapFilter, with_route
from routelens.plans.columns import with_column_once
from routelens.plans.parameters import create_parameter_df
from routelens.schemas import CHAIN_DAY_KEY

# Expected sum of the leg weights within one sub-router.
EXPECTED_WEIGHT_SUM = 100


def build_swap_filter_funnel(swaps: DataFrame, swap_filter: SwapFilter) -> DataFrame:
    """Count all swaps per chain-day by outcome: the first filter that drops them, 'no_legs' or 'routed'."""
    tokens_allowed = swap_filter.tokens_are_allowed()
    drop_reason = (
        when(~swap_filter.chain_is_configured(), "unconfigured_chain")
        .when(isnull("request"), "no_request")
        .when(~tokens_allowed, "excluded_token")
        .when(isnull(tokens_allowed), "null_token")
    )
    classified = swaps.withColumn("dropped_as", drop_reason)
    parsed = with_route(
        classified.withColumn("request", expr("if(dropped_as IS NULL, request, NULL)"))
    )
    outcome = expr(
        "coalesce(dropped_as, if(size(venues) > 0, 'routed', 'no_legs')) AS outcome"
    )
    return parsed.groupBy(*CHAIN_DAY_KEY, outcome).agg(count("*").alias("swap_count"))


def bad_requests(swaps: DataFrame) -> DataFrame:
    """Return the swaps whose request can't be parsed, with the failure `reason`."""
    requests = swaps.select(*CHAIN_DAY_KEY, "hour", "order_id", "file_id", "request")
    return with_column_once(
        requests, "reason", classify_request_error("request")
    ).filter("reason IS NOT NULL")


def measure_exclusion_impact(
    swaps: DataFrame, excluded_tokens: Sequence[str]
) -> DataFrame:
    """Count the swaps and orders each excluded token removes, and the swaps it misses due to case or whitespace."""
    tokens = create_parameter_df(
        swaps.sparkSession, [(token,) for token in set(excluded_tokens)], "token string"
    )
    token_keys = array_distinct(
        array(token_match_key("input_token"), token_match_key("output_token"))
    )
    impact = (
        swaps.withColumn("match_key", explode(token_keys))
        .join(tokens.withColumn("match_key", token_match_key("token")), "match_key")
        .withColumn("exact", expr("token <=> input_token OR token <=> output_token"))
        .groupBy("token")
        .agg(
            expr("count_if(exact) AS exact_swaps"),
            expr("count(DISTINCT if(exact, order_id, NULL)) AS exact_orders"),
            expr("count_if(NOT exact) AS near_swaps"),
        )
    )
    return tokens.join(impact, "token", "left").fillna(0)


def weight_split_audit(swaps: DataFrame) -> DataFrame:
    """Count sub-routers per chain-day by weight sum: unknown, exactly 100, under or over."""
    splits = (
        with_route(swaps)
        .selectExpr(*CHAIN_DAY_KEY, "explode(flatten(route)) AS hop")
        .filter("size(hop) > 0")
        .withColumn(
            "weight", expr("aggregate(hop, 0L, (total, leg) -> total + leg.weight)")
        )
    )
    return splits.groupBy(*CHAIN_DAY_KEY).agg(
        expr("count(*) AS splits"),
        expr("count_if(weight IS NULL) AS unknown_splits"),
        expr(f"count_if(weight = {EXPECTED_WEIGHT_SUM}) AS full_splits"),
        expr(f"count_if(weight < {EXPECTED_WEIGHT_SUM}) AS under_splits"),
        expr(f"count_if(weight > {EXPECTED_WEIGHT_SUM}) AS over_splits"),
    )


def request_schema_drift(swaps: DataFrame) -> DataFrame:
    """Profile request and swapInfo fields by JSON type, with the first and last date each was seen."""
    documents = with_column_once(
        swaps, "document", parse_strict("request", "map<string, variant>")
    )
    fields = (
        documents.withColumn("swap_info", variant_members(expr("document['swapInfo']")))
        .selectExpr(
            *CHAIN_DAY_KEY,
            "stack(2, 'request', document, 'swapInfo', swap_info) AS (parent, members)",
        )
        .selectExpr(*CHAIN_DAY_KEY, "parent", "explode(members) AS (field, value)")
    )
    return fields.groupBy(
        "chain_id", "parent", "field", json_type("value").alias("json_type")
    ).agg(
        count("*").alias("swap_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
