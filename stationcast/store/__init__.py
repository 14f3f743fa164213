"""Storage for job outputs: feature tables, views, models, reports and published files."""
