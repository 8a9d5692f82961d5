"""Statistical models and iterative analyses of the loan book and the economic time series."""
