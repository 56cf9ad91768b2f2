"""DataFrame-to-DataFrame operators for keyed record streams."""
