WITH regions AS (
    SELECT local_authority_ons_code AS ons, min(region_ons_code) AS region_ons_code
    FROM local_authorities
    GROUP BY local_authority_ons_code
),
stranded AS (
    SELECT local_authoirty_ons_code, count_time, count_rows, region_ons_code
    FROM {{weather_matches}} LEFT JOIN regions ON ons = local_authoirty_ons_code
    WHERE weather_time IS NULL
),
on_offer AS (SELECT * FROM {{parse_weather_reports}} JOIN regions USING (ons))
SELECT stranded.*, weather_time, description, ons AS lending_authority
FROM stranded
LEFT JOIN on_offer
    ON on_offer.region_ons_code = stranded.region_ons_code
    AND weather_time > count_time - 10800 AND weather_time < count_time + 10800
QUALIFY row_number() OVER (
    PARTITION BY local_authoirty_ons_code, count_time
    ORDER BY abs(count_time - weather_time), weather_time, description, ons
) = 1
