"""Audits of ingested HTTP attempts: endpoint health and poller compliance with the retry policy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lag,
    least,
    lit,
    pmod,
    struct,
    when,
)

from tidemark.functions import clock
from tidemark.ingest.publish import (
    FINAL_ENDPOINT_BY_TAG,
    ENDPOINTS,
    INITIAL_BACKOFF_MS,
    MAX_BACKOFF_MS,
    MAX_ATTEMPTS,
    STATUS_OK,
    STATUS_THROTTLED,
    resolve_request_outcomes,
)
from tidemark.operators.copies import count_occurrences
from tidemark.operators.histograms import nearest_rank_quantile, with_cumulative_counts
from tidemark.operators.neighbours import with_bounded_window
from tidemark.sources.datasets import load


def deduplicate_attempts(responses: DataFrame) -> DataFrame:
    """Drop the response body and deduplicate. Attempts ingested twice are exact duplicates."""
    return responses.drop("body").distinct()


def hourly_health(responses: DataFrame) -> DataFrame:
    """Compute outcome counts, distinct pollers and exact latency quantiles by endpoint and hour."""
    keys = ["endpoint", "hour_start_ms"]
    hour_start = col("fetched_ms") - pmod(
        "fetched_ms", lit(clock.HOUR // clock.MILLISECOND)
    )
    attempts = deduplicate_attempts(responses).withColumn("hour_start_ms", hour_start)
    status = col("status")
    outcome_conditions = {
        "succeeded": status == STATUS_OK,
        "throttled": status == STATUS_THROTTLED,
        "unanswered": isnull(status),
        "failed": ~status.isin(STATUS_OK, STATUS_THROTTLED),
    }
    counts = attempts.groupBy(*keys).agg(
        count("*").alias("attempts"),
        *(
            count_if(condition).alias(name)
            for name, condition in outcome_conditions.items()
        ),
        count_distinct("poller_id").alias("pollers"),
    )
    histogram = with_cumulative_counts(
        count_occurrences(attempts, *keys, "latency_ms"), keys, "latency_ms"
    )
    latencies = histogram.groupBy(*keys).agg(
        nearest_rank_quantile("latency_ms", 0.5).alias("p50_latency_ms"),
        nearest_rank_quantile("latency_ms", 0.95).alias("p95_latency_ms"),
    )
    return counts.join(latencies, keys)


def audit_retry_backoff(responses: DataFrame) -> DataFrame:
    """Return each retry with its actual wait, required backoff and compliance verdict."""
    attempt = col("attempt")
    previous_attempt = lag(struct("attempt", "status", "fetched_ms"))
    retries = with_bounded_window(
        deduplicate_attempts(responses),
        "attempt",
        lambda window: {"earlier": previous_attempt.over(window)},
        back=1,
        keys=["cycle_id", "endpoint"],
    ).filter(attempt >= 2)

    has_predecessor = col("earlier.attempt").eqNullSafe(attempt - 1)
    started_ms = col("fetched_ms") - col("latency_ms")
    wait_ms = when(has_predecessor, started_ms - col("earlier.fetched_ms"))
    backoff_ms = least(
        F.pow(2, attempt - 2) * INITIAL_BACKOFF_MS, lit(MAX_BACKOFF_MS)
    ).cast("int")
    verdict = (
        when(attempt > MAX_ATTEMPTS, "over_limit")
        .when(~has_predecessor, "no_predecessor")
        .when(~col("earlier.status").eqNullSafe(STATUS_THROTTLED), "not_retryable")
        .when(isnull(wait_ms), "unknown_wait")
        .when(wait_ms < backoff_ms, "too_early")
        .otherwise("ok")
    )
    return retries.select(
        "cycle_id",
        "endpoint",
        "attempt",
        "poller_id",
        wait_ms.alias("wait_ms"),
        backoff_ms.alias("due_ms"),
        verdict.alias("verdict"),
    )


def summarize_cycle_outcomes(responses: DataFrame) -> DataFrame:
    """Count polling cycles and lost messages by first failed endpoint and failure reason.

    A failure skips the rest of its cycle, so errors at an early endpoint also affect later feeds.
    ``stopped_at`` is null for complete cycles.
    """
    outcomes = (
        resolve_request_outcomes(responses)
        .groupBy("cycle_id")
        .agg(
            *(
                F.max(when(col("endpoint") == e, col("outcome"))).alias(e)
                for e in ENDPOINTS
            )
        )
        .fillna("missing", subset=ENDPOINTS)
    )

    def build_result(
        endpoint: str | None, outcome: Column, messages_lost: int
    ) -> Column:
        stopped_at = lit(endpoint).cast("string").alias("stopped_at")
        return struct(
            stopped_at, outcome.alias("outcome"), lit(messages_lost).alias("lost")
        )

    failures = [
        when(
            col(name) != "admitted",
            build_result(name, col(name), _count_remaining_messages(i)),
        )
        for i, name in enumerate(ENDPOINTS)
    ]
    cycle_result = coalesce(*failures, build_result(None, lit("complete"), 0))
    return (
        outcomes.select(cycle_result.alias("ending"))
        .groupBy("ending.stopped_at", "ending.outcome")
        .agg(count("*").alias("cycles"), F.sum("ending.lost").alias("messages_lost"))
    )


def _count_remaining_messages(start_index: int) -> int:
    return sum(
        endpoint in FINAL_ENDPOINT_BY_TAG.values()
        for endpoint in ENDPOINTS[start_index:]
    )


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly request outcomes and latency for each upstream endpoint."""
    return hourly_health(load(spark, data_dir, "poll_responses"))


def retry_backoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each retry for backoff policy violations that could get a poller blocked."""
    return audit_retry_backoff(load(spark, data_dir, "poll_responses"))


def cycle_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where polling cycles fail and how many messages are lost per failure type."""
    return summarize_cycle_outcomes(load(spark, data_dir, "poll_responses"))
