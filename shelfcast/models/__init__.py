"""Training, scoring, persistence and evaluation of regressors for next month's unit sales."""
