"""DataFrame-to-DataFrame transforms: curation, zones, features, reports and checks."""
