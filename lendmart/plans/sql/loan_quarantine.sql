SELECT loan_key,
       concat_ws(',',
           if(loan_id IS NULL OR trim(loan_id, ' ') = '', 'blank_id', NULL),
           if(issue_month IS NULL, 'missing_month', NULL),
           if(day(issue_month) > 1, 'mid_month', NULL),
           if(loan_amount_usd > 0, NULL, 'bad_amount'),
           if(default_flag < 0 OR default_flag > 1, 'bad_flag', NULL),
           if(default_flag = 1 - is_defaulted::INTEGER, 'flag_conflict', NULL)) AS reasons
FROM loans
WHERE reasons <> ''
