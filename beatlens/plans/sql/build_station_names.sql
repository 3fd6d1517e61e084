WITH shortened AS (
    SELECT *, list_reduce(
        [' Crosslink$', '^City ', ' (Central|East|North|South|West)$', ' Terminal .+$', ' Tram$',
            ' Station$', ' for .+$', '\b\(+\)\b'],
        lambda kept, pattern: regexp_replace(kept, pattern, ''),
        station_name
    ).regexp_replace('\s+', ' ', 'g').trim(' ') AS short_name
    FROM stations
    WHERE NOT starts_with(station_name, 'Gates ')
)
SELECT station_id, coalesce(overrides.clean_label, aliases.clean_label, short_name) AS place_name,
    longitude, latitude
FROM shortened
LEFT JOIN label_map AS aliases
    ON aliases.field_name = 'station_alias' AND aliases.raw_label = short_name
LEFT JOIN label_map AS overrides
    ON overrides.field_name = 'station_override' AND overrides.raw_label = station_name
