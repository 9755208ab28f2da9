"""DuckDB reference SQL giving the exact expected results of the queries in `learning`."""

from fenceline.plans.shared_sql import percentile

JOINT_OUTLIER_DISTANCE = """
    WITH standardised AS (
        SELECT id, machine_id, corr(temperature, humidity) OVER w AS r,
               (temperature - avg(temperature) OVER w) / stddev_pop(temperature) OVER w AS a,
               (humidity - avg(humidity) OVER w) / stddev_pop(humidity) OVER w AS b
        FROM sensor_data WHERE isfinite(temperature) AND isfinite(humidity)
        WINDOW w AS (PARTITION BY machine_id)
        QUALIFY count(*) OVER w >= 30 AND abs(r) <= 0.9999
            AND stddev_pop(temperature) OVER w >= 0.001 AND stddev_pop(humidity) OVER w >= 0.001)
    SELECT id, machine_id, (a * a - 2 * r * a * b + b * b) / (1 - r * r) AS distance
    FROM standardised WHERE distance > 13.8155"""

DAILY_CYCLE_BASELINE = """
    WITH waves AS (
        SELECT machine_id, temperature AS y, hour(sent_time) AS clock_hour,
               sin(2 * pi() * epoch(sent_time::TIME) / 86400) AS s, cos(2 * pi() * epoch(sent_time::TIME) / 86400) AS c
        FROM sensor_data WHERE sent_time IS NOT NULL AND isfinite(temperature)),
    slopes AS (
        SELECT machine_id, var_pop(s) * var_pop(c) - covar_pop(s, c) ** 2 AS determinant,
               (covar_pop(s, y) * var_pop(c) - covar_pop(c, y) * covar_pop(s, c)) / determinant AS sine,
               (covar_pop(c, y) * var_pop(s) - covar_pop(s, y) * covar_pop(s, c)) / determinant AS cosine
        FROM waves GROUP BY machine_id HAVING count(DISTINCT clock_hour) >= 12),
    fits AS (
        SELECT machine_id, sine, cosine, avg(y - sine * s - cosine * c) AS base,
               stddev_pop(y - sine * s - cosine * c) AS scatter
        FROM waves JOIN slopes USING (machine_id) GROUP BY ALL)
    SELECT machine_id, hour_of_day,
           base + sine * sin(pi() * hour_of_day / 12) + cosine * cos(pi() * hour_of_day / 12) AS expected,
           expected - 3 * scatter AS lower_bound, expected + 3 * scatter AS upper_bound
    FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM fits)"""

LEVEL_SHIFT_SEGMENTS = f"""
    WITH RECURSIVE medians AS (
        SELECT machine_id, date_trunc('hour', sent_time) AS since, {percentile("temperature", 0.5)} AS middle
        FROM sensor_data WHERE sent_time IS NOT NULL AND isfinite(temperature) GROUP BY 1, 2),
    pieces(machine_id, starts, v) AS (
        SELECT machine_id, list(since ORDER BY since), list(middle ORDER BY since) FROM medians GROUP BY machine_id
        UNION ALL
        SELECT machine_id, unnest([starts[:cut], starts[cut + 1:]]), unnest([v[:cut], v[cut + 1:]])
        FROM (SELECT *, 11 + list_position([cost <= list_min(costs) + 1e-9 FOR cost IN costs], true) AS cut
              FROM (SELECT *, [k * list_var_pop(v[:k]) + (len(v) - k) * list_var_pop(v[k + 1:])
                               FOR k IN range(12, len(v) - 11)] AS costs
                    FROM pieces WHERE len(v) >= 24))
        WHERE abs(list_avg(v[:cut]) - list_avg(v[cut + 1:])) > 2.500001)
    SELECT machine_id, starts[1] AS first_hour, starts[-1] AS last_hour, len(v) AS points, list_avg(v) AS level
    FROM pieces QUALIFY len(v) = min(len(v)) OVER (PARTITION BY machine_id, starts[1])"""
