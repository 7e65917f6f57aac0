"""DuckDB SQL reference queries for the weather jobs."""

PERIOD_MEANS = """
SELECT station, latitude, longitude,
       count(early) AS n_early, round(avg(early), 9) AS mean_early,
       count(late) AS n_late, round(avg(late), 9) AS mean_late,
       round(avg(late) - avg(early), 9) + 0.0 AS tdiff
FROM (
    SELECT *, CASE WHEN year(obs_date) <= 1996 THEN tmax END AS early,
              CASE WHEN year(obs_date) >= 1997 THEN tmax END AS late
    FROM tmax_readings
    WHERE station IS NOT NULL AND year(obs_date) BETWEEN 1977 AND 2017
      AND isfinite(latitude) AND isfinite(longitude) AND isfinite(tmax)
)
GROUP BY ALL
"""

WEATHER_PERIOD_CHANGE = f"""
SELECT station, latitude, longitude, tdiff,
       CASE WHEN tdiff >= 9 THEN '+9° & above'
            WHEN tdiff >= 7 THEN '+7° - +8°'
            WHEN tdiff >= 4 THEN '+4° - +6°'
            WHEN tdiff >= 2 THEN '+2° - +3°'
            WHEN tdiff >= 1 THEN '+1°'
            WHEN tdiff >= 0 THEN '+0°'
            WHEN tdiff >= -1 THEN '-1°'
            WHEN tdiff >= -3 THEN '-2° to -3°'
            WHEN tdiff >= -6 THEN '-4° to -6°'
            WHEN tdiff >= -8 THEN '-7° to -8°'
            ELSE '<= -9°' END AS category
FROM ({PERIOD_MEANS})
WHERE tdiff IS NOT NULL
"""

STATION_ELEVATION_LOOKUP = """
SELECT sites.*, elevation AS grid_elevation
FROM (
    SELECT station, latitude, longitude, count(*) AS n_readings,
           max(elevation) FILTER (isfinite(elevation)) AS reported_elevation
    FROM tmax_readings
    WHERE station IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
    GROUP BY ALL
) sites
LEFT JOIN elevation_grid ON cell_lat = floor(latitude) AND cell_lon = floor(longitude)
"""
