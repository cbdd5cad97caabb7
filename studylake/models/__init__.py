"""Statistical models of sites, subjects and visits.

Unlike the plans, these run jobs when they are called, to fit their parameters. Rows stay on the
cluster: only coefficients and small sufficient statistics come back.
"""
