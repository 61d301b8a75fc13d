"""Models learned from the feeds with Spark ML.

Features are built with column expressions and assembled into vectors on the
executors; fitting uses Spark ML's distributed estimators (tree-aggregated
gradients for logistic regression, distributed k-means), so neither training
nor scoring gathers the data on one machine."""
