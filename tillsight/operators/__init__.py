"""DataFrame-to-DataFrame operators of the till report."""
