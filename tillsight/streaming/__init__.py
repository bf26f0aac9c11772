"""Keeping the sales table current while receipt lines arrive as a stream."""
