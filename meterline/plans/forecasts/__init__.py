"""Month-end forecasts that improve on the daily-mean baseline, and forecast accuracy metrics."""
