"""DataFrame-to-DataFrame operators over stacked item-response tables."""
