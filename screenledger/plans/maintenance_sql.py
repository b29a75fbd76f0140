"""Reference SQL for the `maintenance` plans, using full recomputes instead of incremental loads."""

from screenledger.plans import audits_sql, coverage_sql, ledger_sql
from screenledger.plans.shared_sql import SITE_RANKING, TODAY, case_flags_sql

PUBLISH_REPORTS = "\nUNION ALL\n".join(
    f"SELECT '{report}' AS report, '{kind}' AS kind, count(*) AS row_count FROM ({query})"
    for report, kind, query in [
        ("daily_case_summary", "view", ledger_sql.DAILY_CASE_SUMMARY),
        ("lead_case_ledger", "view", ledger_sql.LEAD_CASE_LEDGER),
        ("case_ledger", "view", ledger_sql.CASE_LEDGER),
        ("case_ledger_by_rank", "view", ledger_sql.CASE_LEDGER_BY_RANK),
        ("fleet_coverage", "view", coverage_sql.FLEET_COVERAGE),
        ("rank_band_rate", "view", coverage_sql.RANK_BAND_RATE),
        ("current_snapshot", "view", coverage_sql.CURRENT_SNAPSHOT),
        ("reconcile_closed_cases", "table", audits_sql.RECONCILE_CLOSED_CASES),
        ("case_device_audit", "query", audits_sql.CASE_DEVICE_AUDIT),
        ("recent_closed_cases", "query", audits_sql.RECENT_CLOSED_CASES),
    ]
)

LOAD_ISSUE_FEED = """
SELECT date,
    CASE
        WHEN date IS NULL THEN 'no_date'
        WHEN coalesce(trim(asset_id, ' '), '') = '' THEN 'no_asset'
        WHEN date > loaded_at::DATE THEN 'future'
        ELSE 'stored'
    END AS outcome,
    count(*) AS row_count, max(loaded_at) AS last_loaded_at
FROM issue_daily GROUP BY ALL
"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_RECORD = f"^{_FIELD},{_FIELD},{_FIELD}$"

_PARSED_LINES = f"""split AS (
    SELECT *, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN [
            regexp_extract(line_text, '{_RECORD}', 1),
            regexp_extract(line_text, '{_RECORD}', 2),
            regexp_extract(line_text, '{_RECORD}', 3)
        ]
    ] AS fields
    FROM export_lines WHERE line_no > 1
),
classified AS (
    SELECT *, try_strptime(fields[2], '%m/%d/%Y')::DATE AS parsed_date,
        CASE
            WHEN line_text = '' THEN 'blank'
            WHEN NOT regexp_matches(line_text, '{_RECORD}') THEN 'malformed'
            WHEN NOT regexp_full_match(fields[2], '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
                OR coalesce(year(parsed_date), 0) < 1 THEN 'bad_date'
            WHEN NOT regexp_full_match(fields[3], '[0-9]{{1,18}}') THEN 'bad_number'
            ELSE 'ok'
        END AS outcome
    FROM split
),
parsed AS (
    SELECT file_name, line_no, outcome, exported_on,
        if(outcome = 'ok', nullif(fields[1], ''), NULL) AS asset_name,
        if(outcome = 'ok', parsed_date, NULL) AS completed_date,
        if(outcome = 'ok', try_cast(fields[3] AS BIGINT), NULL) AS case_number
    FROM classified
)"""

LOAD_TICKET_EXPORTS = f"WITH {_PARSED_LINES} SELECT * EXCLUDE (exported_on) FROM parsed"

MERGE_TICKET_EXPORTS = f"""
WITH {_PARSED_LINES},
loaded AS (
    SELECT case_number, asset_name, max(completed_date) AS old_date, true AS existed
    FROM closed_case_export WHERE case_number IS NOT NULL AND asset_name <> '' GROUP BY ALL
),
winners AS (
    SELECT case_number, asset_name, completed_date AS new_date
    FROM parsed WHERE asset_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY case_number, asset_name ORDER BY exported_on DESC, completed_date DESC
    ) = 1
)
SELECT case_number, asset_name, coalesce(new_date, old_date) AS completed_date,
    CASE
        WHEN existed IS NULL THEN 'inserted'
        WHEN new_date IS NULL OR new_date = old_date THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM loaded FULL JOIN winners USING (case_number, asset_name)
"""

UPSERT_LATEST_INVENTORY = """
SELECT ams_id, cmh_id, asset_tag, status, product,
    min(export_date) OVER (PARTITION BY ams_id) AS first_export, export_date AS last_export
FROM assets_history WHERE ams_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ams_id
    ORDER BY export_date DESC, cmh_id DESC, asset_tag DESC, status DESC, product DESC
) = 1
"""

_FLAGS_OF_YESTERDAY = case_flags_sql(
    "known_then", feed="known_then", today=f"{TODAY} - 1"
)

REFRESH_CASE_SUMMARY = f"""
WITH known_then AS (SELECT * FROM issue_daily WHERE loaded_at::DATE < {TODAY}),
earlier AS ({ledger_sql.case_summary(_FLAGS_OF_YESTERDAY)})
SELECT n.*,
    CASE
        WHEN o.open_cases IS NULL THEN 'inserted'
        WHEN (n.open_cases, n.new_cases, n.previously_opened_cases, n.closed_cases)
            = (o.open_cases, o.new_cases, o.previously_opened_cases, o.closed_cases)
            THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM ({ledger_sql.DAILY_CASE_SUMMARY}) n
LEFT JOIN earlier o
    ON o.device_type IS NOT DISTINCT FROM n.device_type AND o.date IS NOT DISTINCT FROM n.date
"""

BACKFILL_SNAPSHOTS = f"""
WITH {SITE_RANKING},
known AS (
    SELECT run_date, ranking, asset_id, date = run_date AS is_of_day,
        count(DISTINCT date) OVER (PARTITION BY run_date, asset_id) = 2 AS on_both_days
    FROM (SELECT DISTINCT loaded_at::DATE AS run_date FROM issue_daily)
    JOIN issue_daily ON date BETWEEN run_date - 1 AND run_date AND loaded_at::DATE <= run_date
    LEFT JOIN site_ranking USING (cmh_id)
    WHERE asset_id IS NOT NULL AND ams_id IN (SELECT ams_id FROM assets WHERE status = 'Installed')
)
SELECT run_date, ranking,
    count(DISTINCT asset_id) FILTER (is_of_day) AS open_cases,
    count(DISTINCT asset_id) FILTER (
        is_of_day AND NOT on_both_days AND run_date > (SELECT min(date) FROM issue_daily)
    ) AS new_cases,
    count(DISTINCT asset_id) FILTER (NOT is_of_day AND NOT on_both_days) AS closed_cases
FROM known GROUP BY run_date, ranking
"""

DEPLOY_REPORTS = f"FROM ({PUBLISH_REPORTS}) WHERE kind != 'query'"

LOAD_INVENTORY_EXPORTS = """
WITH exports AS (
    SELECT export_date, count(DISTINCT ams_id) AS devices, count(*) AS row_count
    FROM assets_history GROUP BY ALL
),
judged AS (
    SELECT *, quantile_disc(devices, 0.5) OVER earlier AS baseline
    FROM exports WINDOW earlier AS (ORDER BY export_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT export_date, export_date::DATE - 1 AS date, devices, baseline,
    if(devices * 10 < baseline * 9, 'held', 'published') AS outcome,
    if(outcome = 'held', 0, row_count) AS stored_rows, row_count - stored_rows AS held_rows
FROM judged
"""


def _unique_value_sql(column: str) -> str:
    return f"if(count(DISTINCT {column}) = 1, min({column}), NULL) AS found_{column}"


REPAIR_ISSUE_FEED = f"""
WITH feed AS MATERIALIZED (SELECT *, row_number() OVER () AS feed_row FROM issue_daily),
evidence AS (
    SELECT export_date, ams_id, cmh_id, nullif(upper(trim(asset_tag, ' ')), '') AS tag
    FROM assets_history WHERE ams_id IS NOT NULL
),
by_tag AS (
    SELECT feed_row, {_unique_value_sql("ams_id")} FROM (
        SELECT feed_row, evidence.* FROM feed JOIN evidence ON tag = upper(trim(asset_id, ' '))
        WHERE feed.ams_id IS NULL AND export_date::DATE - 1 <= date
        QUALIFY export_date = max(export_date) OVER (PARTITION BY feed_row)
    ) GROUP BY ALL
),
identified AS (
    SELECT *, coalesce(ams_id, found_ams_id) AS id FROM feed LEFT JOIN by_tag USING (feed_row)
),
by_id AS (
    SELECT feed_row, {_unique_value_sql("tag")}, {_unique_value_sql("cmh_id")} FROM (
        SELECT feed_row, evidence.* FROM identified JOIN evidence ON evidence.ams_id = id
        WHERE export_date::DATE - 1 <= date
        QUALIFY export_date = max(export_date) OVER (PARTITION BY feed_row)
    ) GROUP BY ALL
)
SELECT date, coalesce(asset_id, found_tag) AS asset_id, id AS ams_id,
    coalesce(cmh_id, found_cmh_id) AS cmh_id, device_type, loaded_at,
    CASE
        WHEN asset_id || ams_id || cmh_id IS NOT NULL THEN 'complete'
        WHEN coalesce(asset_id, found_tag) || id || coalesce(cmh_id, found_cmh_id) IS NOT NULL
            THEN 'repaired'
        ELSE 'incomplete'
    END AS outcome
FROM identified LEFT JOIN by_id USING (feed_row)
"""

ARRANGE_INPUTS = """
SELECT 'issue_daily' AS table_name, date, count(*) AS row_count, count(DISTINCT asset_id) AS devices
FROM issue_daily GROUP BY date
UNION ALL
SELECT 'assets_history', export_date::DATE - 1 AS date, count(*), count(DISTINCT ams_id)
FROM assets_history GROUP BY date
"""

RUN_DAILY_CYCLE = f"""
WITH stored_feed AS (
    FROM issue_daily WHERE date <= loaded_at::DATE AND trim(asset_id, ' ') != ''
),
published_history AS MATERIALIZED (
    FROM assets_history WHERE export_date IN (
        SELECT export_date FROM ({LOAD_INVENTORY_EXPORTS}) WHERE outcome = 'published'
    )
),
repaired_feed AS MATERIALIZED (
    WITH issue_daily AS (FROM stored_feed), assets_history AS (FROM published_history)
    FROM ({REPAIR_ISSUE_FEED})
),
merged_tickets AS MATERIALIZED (
    SELECT asset_name, completed_date, case_number FROM ({MERGE_TICKET_EXPORTS})
),
counted AS (
    SELECT date, count(*) FILTER (kind = 'feed') AS feed_rows,
        count(*) FILTER (kind = 'repaired') AS repaired_rows,
        count(*) FILTER (kind = 'history') AS history_rows,
        count(*) FILTER (kind = 'ticket') AS ticket_rows
    FROM (
        SELECT date, 'feed' AS kind FROM stored_feed
        UNION ALL SELECT date, outcome FROM repaired_feed
        UNION ALL SELECT export_date::DATE - 1, 'history' FROM published_history
        UNION ALL SELECT completed_date, 'ticket' FROM merged_tickets
    )
    WHERE date IS NOT NULL GROUP BY date
)
FROM (
    WITH issue_daily AS (FROM repaired_feed), assets_history AS (FROM published_history),
        closed_case_export AS (FROM merged_tickets)
    SELECT * REPLACE (coalesce(reconciled_rows, 0) AS reconciled_rows)
    FROM counted
    LEFT JOIN (
        SELECT completed_date AS date, count(*) AS reconciled_rows
        FROM ({audits_sql.RECONCILE_CLOSED_CASES}) GROUP BY ALL
    ) USING (date)
    LEFT JOIN (
        SELECT date, sum(net_cases)::BIGINT AS net_cases
        FROM ({ledger_sql.CASE_LEDGER}) GROUP BY ALL
    ) USING (date)
    LEFT JOIN (
        SELECT date, sum(total_wrs)::BIGINT AS total_wrs,
            sum(total_disconnectd)::BIGINT AS total_disconnectd
        FROM ({coverage_sql.FLEET_COVERAGE}) GROUP BY ALL
    ) USING (date)
)
"""
