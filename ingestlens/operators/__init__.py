"""DataFrame-in, DataFrame-out report operators."""
