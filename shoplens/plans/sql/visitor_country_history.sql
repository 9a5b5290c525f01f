WITH picks AS (
    SELECT user_pseudo_id, occurrence_date, geo.country AS country
    FROM visitor_profiles
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id, occurrence_date
        ORDER BY last_updated_date DESC, last_active_timestamp DESC, geo.country DESC NULLS LAST) = 1
),
marked AS (
    SELECT *,
           LAG(occurrence_date) OVER w IS NULL
           OR LAG(country) OVER w IS DISTINCT FROM country AS new_spell
    FROM picks
    WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY occurrence_date)
),
spells AS (SELECT * FROM marked WHERE new_spell)
SELECT user_pseudo_id,
       country,
       CAST(strptime(occurrence_date, '%Y%m%d') AS DATE) AS valid_from,
       CAST(strptime(LEAD(occurrence_date) OVER w, '%Y%m%d') AS DATE) AS valid_to,
       LEAD(occurrence_date) OVER w IS NULL AS is_current
FROM spells
WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY occurrence_date)
