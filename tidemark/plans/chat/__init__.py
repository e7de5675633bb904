"""Weather bot pipelines that route chat requests, answer them from forecasts, and count them."""
