SELECT skill, count(*) AS posting_count, quantile_cont(monthly_mid, 0.25) AS pay_p25,
       median(monthly_mid) AS pay_median, quantile_cont(monthly_mid, 0.75) AS pay_p75,
       median(monthly_mid) / nullif((SELECT median(monthly_mid) FROM pay), 0) AS median_ratio
FROM pay JOIN posting_skills USING (posting_id)
GROUP BY skill
HAVING count(*) >= 3
