"""Models that impute missing serving table values, with distributed training and inference."""
