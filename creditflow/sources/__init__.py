"""Feed schemas, typed scans, CSV round trips, writers and catalog tables."""
