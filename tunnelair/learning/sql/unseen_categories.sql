SELECT feature, label, count(*) AS n,
       (SELECT count(*)::INT FROM vocabulary v WHERE v.feature = seen.feature) AS idx
FROM (
    SELECT unnest(['station', 'line', 'weather', 'event']) AS feature,
           unnest([station_id, line_id, weather, event]) AS label
    FROM clean_feed
) seen ANTI JOIN vocabulary USING (feature, label)
WHERE label IS NOT NULL GROUP BY feature, label
