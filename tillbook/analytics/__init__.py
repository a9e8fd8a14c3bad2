"""Analytics beyond the standard reports: time series, rankings, markdowns and data cleaning."""
