SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY state ORDER BY minutes) AS survival
FROM (
    SELECT
        state,
        minutes,
        (SELECT count() FROM episodes AS e WHERE e.state = own.state AND e.minutes >= own.minutes)
            AS at_risk,
        count() FILTER (next_state IN ('normal', 'empty', 'full')) AS ended,
        count() - ended AS censored
    FROM episodes AS own
    WHERE state IN ('empty', 'full')
    GROUP BY state, minutes
)
