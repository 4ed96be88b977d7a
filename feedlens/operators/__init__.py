"""DataFrame-to-DataFrame transforms: cleaning, joins, rankings, medians and checks."""
