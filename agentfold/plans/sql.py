"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the feeds as views named after them (``governance_events``,
``risk_assessment_feed``, ``risk_bands``, ``risk_weights``) and is used by the
tests to check the Spark jobs on real inputs.  Timestamps are taken in UTC.
"""

from __future__ import annotations

FIRST_ARRIVALS = """
first_arrivals AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY governance_event_id ORDER BY received_at) AS rn
        FROM governance_events
    ) WHERE rn = 1
)"""

EVENT_DAILY_COUNTS = f"""
WITH {FIRST_ARRIVALS}
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, event_type,
       count(*) AS events, count(DISTINCT agent_id) AS agents
FROM first_arrivals WHERE event_ts IS NOT NULL
GROUP BY ALL
"""

EVENT_ARRIVAL_LAG = f"""
WITH {FIRST_ARRIVALS},
lags AS (
    SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
           (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS lag
    FROM first_arrivals WHERE event_ts IS NOT NULL
),
ranked AS (
    SELECT day, lag, row_number() OVER (PARTITION BY day ORDER BY lag) AS r, count(*) OVER (PARTITION BY day) AS n
    FROM lags
)
SELECT day, max(n) AS events, count_if(lag > 3600) AS late_events,
       CAST(max(CASE WHEN r = greatest(ceil(0.5 * n), 1) THEN lag END) AS DOUBLE) AS p50_lag_s,
       CAST(max(CASE WHEN r = greatest(ceil(0.95 * n), 1) THEN lag END) AS DOUBLE) AS p95_lag_s
FROM ranked GROUP BY day
"""

APPEND_GOVERNANCE_EVENTS = f"""
WITH {FIRST_ARRIVALS}
SELECT governance_event_id, agent_id, event_type, event_ts, actor_name, status, notes,
       received_at AS created_ts, CASE WHEN agent_id IS NOT NULL THEN sha256(agent_id) END AS agent_internal_id
FROM first_arrivals
"""

NORMALIZE_EVENT_STATUS = f"""
WITH {FIRST_ARRIVALS},
norm AS (
    SELECT governance_event_id, status AS old,
           nullif(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')), '') AS new
    FROM first_arrivals
)
SELECT governance_event_id, new AS status, old IS DISTINCT FROM new AS changed FROM norm
"""

# The current version of an assessment carries the values of its newest observation.
CURRENT_ASSESSMENTS = """
current_assessments AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY risk_assessment_id ORDER BY received_at DESC) AS rn
        FROM risk_assessment_feed
    ) WHERE rn = 1
)"""

BAND_OF = """
    (SELECT class_name FROM risk_bands b WHERE b.lower_bound <= {score} ORDER BY b.lower_bound DESC LIMIT 1)
"""

SCORE_RISK = f"""
WITH {CURRENT_ASSESSMENTS},
w AS (
    SELECT max(CASE WHEN component = 'aivss_score' THEN weight END) AS wa,
           max(CASE WHEN component = 'regulatory_risk_score' THEN weight END) AS wr
    FROM risk_weights
),
hundredths AS (
    SELECT risk_assessment_id, agent_id, aivss_score, regulatory_risk_score,
           coalesce(CAST(aivss_score * 100 AS BIGINT) * CAST(wa * 100 AS BIGINT), 0)
             + coalesce(CAST(regulatory_risk_score * 100 AS BIGINT) * CAST(wr * 100 AS BIGINT), 0) AS num,
           CASE WHEN aivss_score IS NOT NULL THEN CAST(wa * 100 AS BIGINT) ELSE 0 END
             + CASE WHEN regulatory_risk_score IS NOT NULL THEN CAST(wr * 100 AS BIGINT) ELSE 0 END AS den
    FROM current_assessments, w
),
blended AS (
    -- mean in integer hundredths, rounded half-up, so no floating point is involved
    SELECT risk_assessment_id, agent_id, aivss_score, regulatory_risk_score,
           CASE WHEN den > 0 THEN ((2 * num + den) // (2 * den)) * CAST(0.01 AS DECIMAL(10,2)) END
             AS computed_blended_score
    FROM hundredths
)
SELECT risk_assessment_id, agent_id, computed_blended_score,
       {BAND_OF.format(score='computed_blended_score')} AS computed_blended_class,
       {BAND_OF.format(score='aivss_score')} AS aivss_band,
       {BAND_OF.format(score='regulatory_risk_score')} AS regulatory_band
FROM blended
"""

RISK_TREND = f"""
WITH {CURRENT_ASSESSMENTS},
ranked AS (
    SELECT agent_id, risk_assessment_id, blended_risk_score,
           row_number() OVER (PARTITION BY agent_id
                              ORDER BY assessment_ts DESC NULLS LAST, risk_assessment_id DESC) AS r
    FROM current_assessments
),
pair AS (
    SELECT a.agent_id, a.risk_assessment_id AS latest_assessment_id, a.blended_risk_score AS latest_score,
           b.risk_assessment_id AS previous_assessment_id, b.blended_risk_score AS previous_score
    FROM ranked a LEFT JOIN ranked b ON a.agent_id = b.agent_id AND b.r = 2
    WHERE a.r = 1
)
SELECT *, CAST(latest_score - previous_score AS DECIMAL(10,2)) AS score_change,
       CASE WHEN latest_score > previous_score THEN 'up' WHEN latest_score < previous_score THEN 'down'
            WHEN latest_score = previous_score THEN 'same' END AS direction
FROM pair
"""

REFERENCE_SQL = {
    "event_daily_counts": EVENT_DAILY_COUNTS,
    "event_arrival_lag": EVENT_ARRIVAL_LAG,
    "append_governance_events": APPEND_GOVERNANCE_EVENTS,
    "score_risk": SCORE_RISK,
    "risk_trend": RISK_TREND,
}
