"""Reference SQL for the `inventory` plans."""

from screenledger.plans.shared_sql import (
    DATED_HISTORY,
    SCREEN_ROWS,
    TAG_TYPES,
    VALID_FEED,
)

INVENTORY_PERIODS = f"""
WITH {DATED_HISTORY},
kept AS (
    SELECT *, (cmh_id, asset_tag, status, product) AS state
    FROM described WHERE ams_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ams_id, date
        ORDER BY export_date DESC, cmh_id DESC, asset_tag DESC, status DESC, product DESC
    ) = 1
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY ams_id ORDER BY date) AS changed
    FROM kept
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY ams_id ORDER BY date) AS period_no
    FROM marked
)
SELECT ams_id, min(date) AS valid_from,
    lead(min(date)) OVER (PARTITION BY ams_id ORDER BY period_no) AS valid_to,
    max(date) AS last_seen, count(*) AS days_seen, cmh_id, asset_tag, status, product
FROM numbered GROUP BY ams_id, period_no, cmh_id, asset_tag, status, product
"""

INSTALLED_FLEET_LEDGER = f"""
WITH {SCREEN_ROWS},
steps AS (
    SELECT date, lag(date) OVER (ORDER BY date) AS previous_date
    FROM (SELECT DISTINCT date FROM described)
),
fleet AS (
    SELECT date, ams_id, max(cmh_id) AS site FROM screen_rows WHERE ams_id IS NOT NULL GROUP BY ALL
),
previous_fleet AS (
    SELECT steps.date, ams_id, site AS old_site, true AS was_in
    FROM steps JOIN fleet ON fleet.date = previous_date
),
compared AS (
    SELECT * FROM (SELECT *, true AS is_in FROM fleet) FULL JOIN previous_fleet USING (date, ams_id)
)
SELECT date, previous_date,
    count(was_in) AS starting_screens,
    count(is_in) FILTER (was_in IS NULL) AS added,
    count(was_in) FILTER (is_in IS NULL) AS removed,
    count(*) FILTER (was_in AND is_in AND site IS DISTINCT FROM old_site) AS moved,
    count(is_in) AS ending_screens
FROM steps LEFT JOIN compared USING (date)
WHERE previous_date IS NOT NULL
GROUP BY ALL
"""

_RESOLVED_STATUS = "if(bool_or(status = 'Installed'), 'Installed', max(status))"

INVENTORY_STATUS_DRIFT = f"""
WITH listed AS (
    SELECT ams_id, {_RESOLVED_STATUS} AS current_status FROM assets WHERE ams_id IS NOT NULL GROUP BY ALL
),
exported AS (
    SELECT ams_id, {_RESOLVED_STATUS} AS export_status
    FROM assets_history
    WHERE ams_id IS NOT NULL AND export_date = (SELECT max(export_date) FROM assets_history)
    GROUP BY ALL
)
SELECT coalesce(listed.ams_id, exported.ams_id) AS ams_id,
    CASE
        WHEN exported.ams_id IS NULL THEN 'only_current'
        WHEN listed.ams_id IS NULL THEN 'only_export'
        WHEN current_status IS DISTINCT FROM export_status THEN 'status_differs'
    END AS finding,
    current_status, export_status
FROM listed FULL JOIN exported ON listed.ams_id = exported.ams_id
WHERE finding IS NOT NULL
"""

DEVICE_TYPE_CONFLICTS = f"""
WITH {TAG_TYPES},
claims AS (
    SELECT upper(asset_id) AS tag, 'feed' AS source, device_type AS platform
    FROM issue_daily WHERE device_type IN ('LMP', 'AMP')
    UNION
    SELECT tag, 'registry', if(type_name = 'LINUX_MEDIA_PLAYER', 'LMP', 'AMP')
    FROM tag_types WHERE type_name IN ('LINUX_MEDIA_PLAYER', 'ANDROID_MEDIA_PLAYER')
    UNION
    SELECT upper(asset_id), 'devices', if(type = 'LinuxMediaPlayer', 'LMP', 'AMP')
    FROM devices WHERE type IN ('LinuxMediaPlayer', 'AndroidMediaPlayer')
),
verdicts AS (
    SELECT tag, source, if(count(*) = 2, 'BOTH', min(platform)) AS says FROM claims GROUP BY ALL
)
SELECT tag,
    min(says) FILTER (source = 'feed') AS feed_says,
    min(says) FILTER (source = 'registry') AS registry_says,
    min(says) FILTER (source = 'devices') AS devices_says
FROM verdicts WHERE tag <> ''
GROUP BY tag HAVING bool_or(says <> 'LMP') AND bool_or(says <> 'AMP')
"""

TAG_SYSTEM_COVERAGE = """
WITH feed AS (SELECT upper(asset_id) AS tag FROM issue_daily WHERE tag <> ''),
inventory AS (SELECT upper(asset_tag) AS tag FROM assets_history WHERE tag <> ''),
registry AS (SELECT upper(field_services_tag) AS tag FROM asset_registry WHERE tag <> ''),
enrolled AS (SELECT upper(asset_id) AS tag FROM devices WHERE tag <> ''),
placed AS (
    SELECT tag, tag IN (FROM feed) AS in_feed, tag IN (FROM inventory) AS in_inventory,
        tag IN (FROM registry) AS in_registry, tag IN (FROM enrolled) AS in_devices
    FROM (FROM feed UNION FROM inventory UNION FROM registry UNION FROM enrolled)
)
SELECT in_feed, in_inventory, in_registry, in_devices, count(*) AS tags, min(tag) AS first_tag
FROM placed GROUP BY ALL
"""

DEVICE_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT ams_id, nullif(upper(trim(asset_id, ' ')), '') AS tag
    FROM (
        SELECT ams_id, asset_id FROM issue_daily UNION SELECT ams_id, asset_tag FROM assets_history
    )
    WHERE ams_id IS NOT NULL
),
reached(ams_id, other) AS (
    SELECT ams_id, ams_id FROM links
    UNION
    SELECT reached.ams_id, far.ams_id
    FROM reached JOIN links near ON near.ams_id = other JOIN links far ON far.tag = near.tag
),
members AS (SELECT ams_id, min(other) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT ams_id) AS group_devices, count(DISTINCT tag) AS group_tags
    FROM members JOIN links USING (ams_id) GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
"""

ACCOUNT_GROUP_OUTAGES = f"""
WITH RECURSIVE {VALID_FEED},
sites AS (
    SELECT cmh_id, max(parent_cmh_id) AS parent FROM accounts WHERE cmh_id IS NOT NULL GROUP BY ALL
),
edges AS (SELECT * FROM sites WHERE parent IN (SELECT cmh_id FROM sites)),
above(cmh_id, ancestor) AS (
    SELECT cmh_id, parent FROM edges
    UNION
    SELECT above.cmh_id, parent FROM above JOIN edges ON edges.cmh_id = ancestor
),
tree AS (
    SELECT * FROM edges
    WHERE cmh_id NOT IN (SELECT cmh_id FROM above GROUP BY cmh_id HAVING min(ancestor) = cmh_id)
),
paths(cmh_id, ancestor, steps) AS (
    SELECT cmh_id, cmh_id, 0 FROM sites
    UNION ALL
    SELECT paths.cmh_id, parent, steps + 1 FROM paths JOIN tree ON tree.cmh_id = ancestor
),
own AS (
    SELECT cmh_id, count(date) AS own_asset_days
    FROM sites LEFT JOIN (SELECT DISTINCT cmh_id, asset_id, date FROM usable) USING (cmh_id)
    GROUP BY ALL
),
upward AS (
    SELECT cmh_id, arg_max(ancestor, steps) AS root_cmh_id, max(steps) AS depth
    FROM paths GROUP BY ALL
),
downward AS (
    SELECT ancestor AS cmh_id, count(*) AS tree_sites,
        sum(own_asset_days)::BIGINT AS tree_asset_days
    FROM paths JOIN own USING (cmh_id) GROUP BY ancestor
)
SELECT * FROM upward JOIN own USING (cmh_id) JOIN downward USING (cmh_id)
"""
