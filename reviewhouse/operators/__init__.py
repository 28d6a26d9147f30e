"""DataFrame-to-DataFrame transformations, reports and checks."""
