"""DataFrame-to-DataFrame operators of the activity report."""
