SELECT *, product(1 - ended / at_risk) OVER (ORDER BY days_listed) AS survival
FROM (
    SELECT days_listed, (sum(count(*)) OVER (ORDER BY days_listed DESC))::BIGINT AS at_risk,
           count(*) FILTER (NOT still_listed) AS ended, count(*) FILTER (still_listed) AS censored
    FROM lifetimes
    GROUP BY days_listed
)
