"""Jobs that fit models and produce forecasts."""
