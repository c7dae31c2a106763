"""Per-batch computations for three small neural networks. ``learning.epochs`` trains them on Spark."""
