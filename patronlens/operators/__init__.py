"""DataFrame-in, DataFrame-out building blocks for profiling, cleaning, scoring and reporting."""
