"""Models that impute missing fields, so cleaning need not drop titles, and cluster by theme."""
