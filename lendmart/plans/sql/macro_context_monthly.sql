SELECT * FROM ${turnover_monthly} FULL JOIN ${labour_monthly} USING (period_month)
