"""Football jobs: build form features, league reports and forecasts from match and XML event data."""
