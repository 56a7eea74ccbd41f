"""DataFrame-to-DataFrame operators over raw lines, clean trips, the
warehouse and the run log. None of them has side effects."""
