SELECT unnest(['business_structure', 'business_turnover', 'labour_force']) AS dataset
