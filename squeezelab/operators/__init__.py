"""DataFrame → DataFrame operators: ingest, time series, marts, report panels and checks."""
