"""DataFrame transformations. Each processes all stations in a single lazy plan and performs no writes."""
